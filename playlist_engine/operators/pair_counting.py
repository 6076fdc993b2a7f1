"""The vectorised inner loop of `cooccurrence`: count one block's pairs within a single task."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Small enough for one batch's arrays to fit in the CPU cache.
PAIRS_PER_BATCH = 32_000

# Approximate number of partner list entries (slots) per chunk when reading a block.
SLOTS_PER_CHUNK = 250_000

COUNT_COLUMNS = ["code", "other_code", "counted", "at_home", "place"]


class _ItemIndex:
    """A dictionary encoder for flattened lists. `fields` holds the distinct items, sorted by code.

    Lists are added chunk by chunk, and only four bytes are stored per list entry (slot).
    """

    def __init__(self):
        self.fields: dict[str, np.ndarray] = {}
        self._arrivals = array("i")

    def add(self, **columns: pa.Array) -> None:
        inverse, codes = pd.factorize(np.asarray(columns["code"]), sort=True)
        slots = np.empty(len(codes), np.int64)
        slots[inverse] = np.arange(len(inverse))
        known_codes = self.fields.get("code", codes[:0])
        insert_at = np.searchsorted(known_codes, codes)
        is_new = insert_at == np.searchsorted(known_codes, codes, "right")
        new_items = {
            name: np.asarray(values)[slots[is_new]] for name, values in columns.items()
        }
        new_items["arrival"] = np.arange(
            len(known_codes), len(known_codes) + is_new.sum(), dtype=np.intc
        )
        for name, values in new_items.items():
            self.fields[name] = np.insert(
                self.fields.get(name, values[:0]), insert_at[is_new], values
            )
        insertion_ids = self.fields["arrival"][insert_at + np.cumsum(is_new) - is_new]
        self._arrivals.frombytes(insertion_ids[inverse].tobytes())

    def finish(self) -> np.ndarray:
        """Return the index in `fields` of each slot's item."""
        index_by_insertion_id = np.argsort(self.fields.pop("arrival"))
        slots = np.frombuffer(self._arrivals, np.intc)
        for chunk in np.array_split(slots, len(slots) // SLOTS_PER_CHUNK + 1):
            chunk[:] = index_by_insertion_id[chunk]
        return slots


class _Block:
    """The dictionary-encoded subject and partner lists of one block."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        subjects, partners = _ItemIndex(), _ItemIndex()
        partner_ranges, offset = [], 0
        for chunk in _rechunk_batches(batches):
            flattened = chunk["subjects"].flatten()
            subjects.add(
                **{field.name: flattened.field(field.name) for field in flattened.type}
            )
            partners.add(code=chunk["codes"].flatten(), home=chunk["homes"].flatten())
            row_indices = np.asarray(chunk["subjects"].value_parent_indices())
            lengths = np.asarray(chunk["codes"].value_lengths(), np.int64)
            starts = offset + np.cumsum(lengths) - lengths
            partner_ranges.append(
                np.stack([starts, lengths, np.asarray(chunk["weight"])])[:, row_indices]
            )
            offset += lengths.sum()
        # For each subject slot: the start offset, length and weight of its row's partner list.
        self.starts, self.lengths, self.weights = np.hstack(partner_ranges)
        self.subject = subjects.finish().astype(np.int64)
        self.partner = partners.finish()
        self.subjects = subjects.fields
        self.partners = partners.fields

    def pairs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subject, partner and weight of every pair for the given subject slots."""
        lengths = self.lengths[slots]
        return (
            np.repeat(self.subject[slots], lengths),
            self.partner[_concat_ranges(self.starts[slots], lengths)],
            np.repeat(self.weights[slots], lengths),
        )

    def tally(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        """Like `_sum_by_pair`, but batched, for a subject with too many pairs to expand at once."""
        totals = np.zeros(len(self.partners["code"]), np.int64)
        for batch in _split_by_label(
            slots, np.cumsum(self.lengths[slots]) // PAIRS_PER_BATCH
        ):
            np.add.at(totals, *self.pairs(batch)[1:])
        for start in range(0, len(totals), PAIRS_PER_BATCH):
            nonzero = start + np.flatnonzero(totals[start : start + PAIRS_PER_BATCH])
            yield np.stack(
                [
                    np.full(len(nonzero), self.subject[slots[0]]),
                    nonzero,
                    totals[nonzero],
                ]
            )

    def best(self, counts: np.ndarray, k: int, min_shared: int) -> np.ndarray:
        """Keep each subject's top k pairs reaching `min_shared`, adding rows `at_home` and `place`.

        Self-pairs are dropped. Subjects split across blocks keep all their other pairs, unranked.
        """
        subject, partner, pair_count = counts[:3]
        is_distinct = self.subjects["code"][subject] != self.partners["code"][partner]
        is_split = self.subjects["is_split"][subject]
        shares_home = self.subjects["home"][subject] == self.partners["home"][partner]
        home_count = self.subjects["home_weight"][subject] * shares_home
        total_count = pair_count + home_count
        eligible = np.flatnonzero(is_distinct & ~is_split & (total_count >= min_shared))
        rank = np.zeros(len(subject), np.int64)
        rank[eligible] = _rank_within_groups(subject[eligible], total_count[eligible])
        keep = np.flatnonzero(is_distinct & is_split | (rank > 0) & (rank <= k))
        return np.stack(
            [
                values[keep]
                for values in (subject, partner, pair_count, home_count, rank)
            ]
        )


def count_cooccurrences(
    batches: Iterable[pa.RecordBatch], k: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Yield each subject's top k partners, with their rank in `place`.

    For a subject split across blocks, all partial counts are emitted with `place` set to 0.

    Each input row pairs a list of `subjects` with a list of partner `codes` and `homes`, and adds
    its `weight` to each of these pairs. Items with the same home basket also co-occur in it.
    """
    block = _Block(batches)
    # `tally` scans all partners, which only pays off for a subject paired with many of them.
    hot_threshold = max(PAIRS_PER_BATCH, len(block.partners["code"]) // 16)
    for slots, is_hot in _batch_by_subject(block.subject, block.lengths, hot_threshold):
        counts = (
            block.tally(slots)
            if is_hot
            else [np.stack(_sum_by_pair(*block.pairs(slots)))]
        )
        top_pairs = (block.best(batch, k, min_shared) for batch in counts)
        if is_hot and not block.subjects["is_split"][block.subject[slots[0]]]:
            top_pairs = [block.best(np.hstack(list(top_pairs)), k, min_shared)]
        for subject, partner, *metrics in top_pairs:
            codes = block.subjects["code"][subject], block.partners["code"][partner]
            yield pa.record_batch([*codes, *metrics], names=COUNT_COLUMNS)


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, pa.Array]]:
    """Split and merge record batches into column dicts of about `SLOTS_PER_CHUNK` partners each."""

    def concat_columns(parts: list[pa.RecordBatch]) -> dict[str, pa.Array]:
        names = parts[0].schema.names
        return {
            name: pa.concat_arrays([part[name] for part in parts]) for name in names
        }

    buffer, slot_count = [], 0
    for batch in batches:
        lengths = np.asarray(batch["codes"].value_lengths(), np.int64)
        for indices in _split_by_label(
            np.arange(len(batch)), np.cumsum(lengths) // SLOTS_PER_CHUNK
        ):
            if buffer and slot_count + lengths[indices].sum() > SLOTS_PER_CHUNK:
                yield concat_columns(buffer)
                buffer, slot_count = [], 0
            buffer.append(batch.take(indices))
            slot_count += lengths[indices].sum()
    yield concat_columns(buffer)


def _batch_by_subject(
    subject: np.ndarray, pair_counts: np.ndarray, hot_threshold: int
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield `(positions, is_hot)` batches of about `PAIRS_PER_BATCH` pairs, keeping subjects whole.

    A hot subject, one with more than `hot_threshold` pairs, gets its own batch.
    """
    subject_totals = np.bincount(subject, pair_counts)
    is_hot = subject_totals > hot_threshold
    batch_ids = (
        np.cumsum(subject_totals) // PAIRS_PER_BATCH + 2 * np.cumsum(is_hot) - is_hot
    )
    positions = np.argsort(subject)
    for batch in _split_by_label(positions, batch_ids[subject[positions]]):
        yield batch, is_hot[subject[batch[0]]]


def _split_by_label(values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Split `values` wherever the label changes."""
    return np.split(values, np.flatnonzero(np.diff(labels)) + 1)


def _sum_by_pair(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their total weights. Optimised for weights of 1."""
    keys = left << 32 | right
    sorted_keys = np.sort(keys)
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    pairs = sorted_keys[run_starts]
    totals = np.diff(run_starts, append=len(sorted_keys))
    weighted = np.flatnonzero(weights > 1)
    np.add.at(totals, np.searchsorted(pairs, keys[weighted]), weights[weighted] - 1)
    return pairs >> 32, pairs & 0xFFFFFFFF, totals


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Rank scores per group, highest first, breaking ties by position. `groups` must be sorted."""
    ranks = np.empty(len(groups), np.int64)
    index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
    ranks[np.lexsort((-scores, groups))] = index_in_group + 1
    return ranks
