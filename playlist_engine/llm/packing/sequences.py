"""Pack documents using best-fit decreasing, splitting only those longer than a sequence.

Chunks are hash-partitioned into fixed-size shards, and each shard is packed independently in one
streaming pass, longest chunk first. The result does not depend on the input partitioning, so a
retried task produces the same sequences.

Documents require `doc_id` and `text`; other columns are ignored. Null or empty text yields only
the end token. Rows with a null or duplicate id are packed like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlist_engine.llm.expressions import add_struct_fields, make_struct
from playlist_engine.llm.packing.best_fit import BestFitPacker
from playlist_engine.llm.packing.tokens import ID_BYTES, token_ids
from playlist_engine.session import get_shuffle_partitions

SEQUENCE_TOKENS = 1024

# Bytes of text per shard for each token of sequence length: about 5,000 sequences per shard.
SHARD_BYTES_PER_TOKEN = 16 << 10
MAX_SHARDS_PER_TASK = 16

_WINDOW_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = 0,
) -> DataFrame:
    """Return one row per chunk, with its `token_ids` and sequence assignment.

    `doc_id`, `doc_tokens`, `start` and `length` locate the chunk in its document, counting the end
    token. `sequence_id` and `offset` locate it in the output. Sequence ids are not consecutive.
    Chunks of equal length are placed in `doc_id` order.
    """
    total_bytes_df = documents.select(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ID_BYTES)
    )
    num_shards = ceil(
        (total_bytes_df.first()[0] or 1) / (SHARD_BYTES_PER_TOKEN * sequence_tokens)
    )
    num_tasks = max(
        get_shuffle_partitions(documents.sparkSession),
        ceil(num_shards / MAX_SHARDS_PER_TASK),
    )
    ids = F.concat(
        token_ids(F.col("text"), tokenizer_file), _repeat_token_bytes(end_token)
    )
    chunks = _split_into_chunks(
        add_struct_fields(documents.select("doc_id", "text"), make_struct(ids=ids)),
        sequence_tokens,
    )
    output_schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.withColumn(
            "shard", F.pmod(F.xxhash64(*chunks.columns), num_shards).cast("int")
        )
        .repartitionById(min(num_shards, num_tasks), "shard")
        .sortWithinPartitions("shard", F.desc("length"), *chunks.columns)
        .mapInArrow(partial(_pack_chunks, sequence_tokens), output_schema)
    )


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, padding_token: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with padded `token_ids`, `n_tokens` and chunk `offsets`.

    Sequences whose length is a power of two are left unpadded so they can be batched by length.
    """
    grouped_df = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    length = F.col("n_tokens")
    pad_length = F.when(F.bit_count(length) == 1, 0).otherwise(sequence_tokens - length)
    padding = F.substring(
        _repeat_token_bytes(padding_token, sequence_tokens), 1, ID_BYTES * pad_length
    )
    content = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        F.concat(content, padding).alias("token_ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _repeat_token_bytes(token_id: int, count: int = 1) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little") * count)


def _split_into_chunks(tokenized_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each document into chunks of `chunk_size` tokens. The last chunk may be shorter."""
    doc_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    start = F.col("start")
    chunk_starts = F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(chunk_size)))
    return tokenized_df.withColumn("start", chunk_starts).select(
        "doc_id",
        "start",
        F.least(doc_tokens - start, F.lit(chunk_size)).alias("length"),
        doc_tokens.alias("doc_tokens"),
        F.substring("ids", ID_BYTES * start + 1, ID_BYTES * chunk_size).alias(
            "token_ids"
        ),
    )


def _pack_chunks(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = None
    packer = BestFitPacker(capacity)
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            bin_id, offset = packer.place(length)
            sequence_ids.append(shard << _WINDOW_BITS | bin_id)
            offsets.append(offset)
        yield (
            batch.drop_columns("shard")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
