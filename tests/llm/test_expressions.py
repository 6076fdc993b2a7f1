"""Tests for the shared column expressions."""

from __future__ import annotations

import operator
import re
from itertools import accumulate

from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    add_struct_fields,
    find_all,
    merge_spans,
    make_struct,
    prefix_scan,
)
from playlist_engine.llm.sampling import bounded_sample
from tests.support import collect_rows


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [
        [(7 * i) % 1000 for i in range(size)] for size in (0, 1, 255, 256, 257, 1024)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "v array<int>")
    result = df.select(
        prefix_scan(F.col("v"), operator.add), prefix_scan(F.col("v"), F.greatest)
    )
    assert result.collect() == [
        ([*accumulate(v)], [*accumulate(v, max)]) for v in arrays
    ]


def test_find_all_returns_code_point_offsets(spark):
    texts = ["", "none", "12", "😀é 1 22x333", "1 " * 600]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    matches_df = df.select(find_all(F.col("text"), F.lit("[0-9]+")).alias("found"))
    expected = [
        (tuple((*m.span(), m[0]) for m in re.finditer("[0-9]+", t)),) for t in texts
    ]
    assert collect_rows(matches_df) == expected


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [([],), ([(8, 9), (0, 6), (1, 2), (5, 8), (20, 21), (20, 21)],)]
    df = spark.createDataFrame(spans, "spans array<struct<start: int, end: int>>")
    merged_df = df.select(merge_spans(F.col("spans")).alias("merged"))
    assert collect_rows(merged_df) == [((),), (((0, 8), (8, 9), (20, 21)),)]


def test_add_struct_fields_overwrites_only_columns_with_matching_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "Total", "c`d"])
    result = add_struct_fields(df, make_struct(total=F.col("total") + 1))
    assert (result.columns, collect_rows(result)) == (
        ["a.b", "c`d", "total"],
        [(1, 3, 3)],
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, n), 5000, 100, "id").collect()
        for n in (1, 7)
    )
    assert (
        len(single_partition_sample) == 100
        and single_partition_sample == multi_partition_sample
    )
