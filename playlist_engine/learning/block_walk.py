"""Vectorized inner loop of `embeddings`: runs one block's propagation steps within a task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def pack_block(holdings: pa.Table) -> pa.Table:
    """Serialize a block into one row, sorted so shared tracks have the same order in all blocks."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, holdings.schema) as writer:
        writer.write_table(holdings.sort_by("track_id"))
    return pa.table(
        {"block": holdings["block"][:1], "packed": [sink.getvalue().to_pybytes()]}
    )


class BlockWalk:
    """A block's track vectors, computed by replaying its `messages` for `exchanges` rounds.

    A message is (exchange, sender, payload). Exchange 0 delivers the serialized block. Odd
    exchanges send partial sums of passage means to each track's owner (`home`) block, completing a
    propagation step. Even exchanges send the updated vectors back to the blocks holding replicas.
    """

    def __init__(
        self, messages: Iterable[tuple], exchanges: int, dimensions: int, fading: float
    ):
        inbox = defaultdict(dict)
        for exchange, sender, payload in sorted(
            messages, key=lambda message: message[:2]
        ):
            inbox[exchange][sender] = payload
        [(self._block, serialized)] = inbox[0].items()
        self._exchanges = exchanges
        self._unpack(pa.ipc.open_stream(serialized).read_all(), dimensions)
        self._walks = np.zeros((dimensions, len(self._at_home)))
        for exchange in range(1, exchanges + 1):
            if exchange % 2:
                self._vectors = self._sum_passage_means()
                for sender, partial_sums in inbox[exchange].items():
                    self._vectors[:, self._lent[sender]] += partial_sums
                self._vectors /= self._passages / fading
                self._walks += self._vectors[:, self._at_home]
            else:
                for sender, updated_vectors in inbox[exchange].items():
                    self._vectors[:, self._guests[sender]] = updated_vectors

    def letters(self) -> Iterator[tuple[int, tuple]]:
        """Yield this block's outgoing (receiver, message) pairs for the next exchange."""
        if self._exchanges % 2:
            vectors, routes = self._vectors, self._lent
        else:
            vectors = self._sum_passage_means()
            routes = self._guests
        for receiver, track_indices in routes.items():
            yield int(receiver), (
                self._exchanges + 1,
                self._block,
                vectors[:, track_indices],
            )

    def step_size(self) -> float:
        """Return the squared L2 norm of the latest step over the tracks this block owns."""
        return float(np.square(self._vectors[:, self._at_home]).sum())

    def rows(self) -> Iterator[tuple]:
        """Return (track id, passage count, accumulated vector) for each track this block owns."""
        passage_counts = self._passages[self._at_home].tolist()
        return zip(
            self._ids.to_pylist(), passage_counts, map(np.ndarray.tolist, self._walks.T)
        )

    def _unpack(self, holdings: pa.Table, dimensions: int) -> None:
        columns = {
            name: holdings[name].combine_chunks() for name in holdings.column_names
        }
        self._track, self._passage = _flatten_lists(columns["numbers"])
        self._passages, owners = np.asarray(columns["passages"]), np.asarray(
            columns["home"]
        )
        self._guests = _group_by_block(np.arange(len(owners)), owners)
        self._at_home = self._guests.pop(self._block, np.arange(0))
        self._lent = _group_by_block(*_flatten_lists(columns["hosts"]))
        self._ids = columns["track_id"].take(self._at_home)
        hashes = np.asarray(columns["signature"].flatten()).reshape(len(owners), -1)
        self._vectors = np.empty((dimensions, len(owners)))
        for dim in range(dimensions):
            self._vectors[dim] = (hashes[:, dim // 64] >> dim % 64 & 1) - 0.5

    def _sum_passage_means(self) -> np.ndarray:
        lengths = np.bincount(self._passage)
        sums = np.empty_like(self._vectors)
        for dim, values in enumerate(self._vectors):
            means = np.bincount(self._passage, values[self._track]) / lengths
            sums[dim] = np.bincount(self._track, means[self._passage])
        return sums


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array of integer lists into parent row indices and values."""
    return np.asarray(lists.value_parent_indices()), np.asarray(
        lists.flatten(), np.int64
    )


def _group_by_block(tracks: np.ndarray, blocks: np.ndarray) -> dict[int, np.ndarray]:
    return {
        block: tracks[idx]
        for block, idx in pd.Series(blocks).groupby(blocks).indices.items()
    }
