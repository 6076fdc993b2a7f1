"""Tests for sequence packing: exact token round trips, and best-fit placement versus a linear search."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlist_engine.llm.jobs import packed_pieces
from playlist_engine.llm.packing import sequences, tokens
from playlist_engine.llm.packing.best_fit import BestFitPacker
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_multiset, read_table_rows


def read_tokenizer_definition(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def encode_texts(texts, name: str = tokens.DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpacked(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(7)
    fragments = [
        *"  \n\n\t\r.,!'ste1é-\u00a0\u2003\x85\x1c😀",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(6000)),
    ]
    texts += [
        f"a{chr(code_point)}'s"
        for code_point in (*range(0x3100), *range(0xE000, 0x32000, 13))
    ]
    texts += [" " * 1_100_000 + "x", "abc" * 50_000]
    encoded = tokens.Encoder(read_tokenizer_definition(name))(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == encode_texts(texts, name)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_bin(capacity):
    rng = Random(capacity)
    packer = BestFitPacker(capacity)
    free_space = defaultdict(lambda: capacity)
    for _ in range(1000):
        length = rng.randint(1, capacity)
        best_fit_space = min(
            (free for free in free_space.values() if free >= length), default=capacity
        )
        bin_id, offset = packer.place(length)
        assert free_space[bin_id] == best_fit_space == capacity - offset
        free_space[bin_id] -= length


def test_shards_per_task_are_bounded_with_few_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SHARD_BYTES_PER_TOKEN", 1)
    pieces_df = sequences.pack_documents(
        documents(spark, ["a b c d e f "] * 100), sequence_tokens=16
    )
    assert pieces_df.rdd.getNumPartitions() * sequences.MAX_SHARDS_PER_TASK >= 100


def test_packs_each_token_exactly_once_regardless_of_partitioning(
    scattered, monkeypatch
):
    monkeypatch.setattr(sequences, "SHARD_BYTES_PER_TOKEN", 300)
    rng = Random(8)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randint(1, 50)) for _ in range(300)]
    docs_df = documents(scattered, texts).withColumns(
        {"start": F.lit(5), "shard": F.lit(None)}
    )
    pieces_df = sequences.pack_documents(docs_df, sequence_tokens=64)
    assert collect_multiset(pieces_df) == collect_multiset(
        sequences.pack_documents(docs_df.repartition(7), None, 64)
    )

    sequences_by_id = {
        row.sequence_id: row
        for row in sequences.assemble_sequences(pieces_df, 64).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.start % 64 == 0
        assert piece.offset in sequences_by_id[piece.sequence_id].offsets
        token_ids = unpacked(sequences_by_id[piece.sequence_id].token_ids)
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert tokens_by_doc == {
        doc_id: [*token_ids, 0] for doc_id, token_ids in enumerate(encode_texts(texts))
    }
    for row in sequences_by_id.values():
        assert len(row.token_ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )


def test_handles_duplicates_null_ids_and_empty_input(spark):
    pieces = sequences.pack_documents(
        documents(spark, ["a", "a", None], [1, 1, None])
    ).collect()
    assert sequence_lengths(pieces) == [5]
    assert sequences.pack_documents(documents(spark, [])).count() == 0


def test_job_has_high_packing_efficiency_and_correct_checksums(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*token_ids, 0]
        for row, token_ids in zip(rows, encode_texts(r["text"] for r in rows))
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) == sum(
        map(len, tokens_by_doc.values())
    )
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
