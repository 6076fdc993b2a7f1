"""Find and remove benchmark passages in training text, with built-in functions only.

The benchmark's word windows are broadcast as a hash table. Every window of every document probes
it, and a hit counts only if the words themselves are equal. No document is shuffled to find hits.

Documents need `doc_id` and `text`; a benchmark needs `item_id` and `text`. A null text has no
words. Texts of any length are read whole. Rows with a null or repeated `doc_id` are judged each
by its own text. A repeated item counts once, and one with a null id hits but is not listed.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    SEPARATORS,
    WORD_PATTERN,
    add_struct_fields,
    bind,
    complement_spans,
    merge_spans,
    tokenize_words,
    make_struct,
    text_or_empty,
    unique_column_name,
)
from playlist_engine.session import materialize, materialize_measured

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 96
_ELEMENT_BYTES = 32


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add what each document shares with the benchmark.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. The
    added columns are `n_words`, `spans` (the word intervals that windows cover, from 0, end
    exclusive), `n_hit` (the words in them), `item_ids` (as sorted strings) and `contaminated`.
    """
    rows = documents.drop("n_words", "spans", "n_hit", "item_ids", "contaminated")
    found = _compute_overlaps(rows, benchmark, window_words)
    spans = F.coalesce(found["spans"], F.array())
    no_words = F.lit(0).cast("long")
    # The text is used up ahead of the join, so that a report of counts never shuffles it.
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), no_words)
    text_hash = unique_column_name(rows, "text_hash")
    counted = rows.withColumns({"n_words": n_words, text_hash: F.xxhash64("text")})
    return counted.join(
        found,
        _document_join_condition(found, rows["doc_id"], counted[text_hash]),
        "left",
    ).select(
        rows["*"],
        "n_words",
        spans.alias("spans"),
        F.aggregate(spans, no_words, lambda n, s: n + s["end"] - s["start"]).alias(
            "n_hit"
        ),
        F.coalesce(found["item_ids"], F.array()).alias("item_ids"),
        found["spans"].isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The documents in which no window of the benchmark occurs, unchanged."""
    found = _compute_overlaps(documents, benchmark, window_words)
    is_hit = _document_join_condition(
        found, documents["doc_id"], F.xxhash64(documents["text"])
    )
    return documents.join(found, is_hit, "left_anti")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """As `mark_contamination`, but `text` loses the hit words and the separators after each."""
    lead = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    words = F.regexp_extract_all("text", F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)

    def remainder(words: Column) -> Column:
        kept = F.transform(
            complement_spans(F.col("spans"), F.size(words)),
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.concat(lead, F.array_join(F.flatten(kept), ""))

    return mark_contamination(documents, benchmark, window_words).withColumn(
        "text",
        F.when(F.col("contaminated"), bind(words, remainder)).otherwise(F.col("text")),
    )


def _document_join_condition(
    found: DataFrame, doc_id: Column, text_hash: Column
) -> Column:
    return found["found_in"].eqNullSafe(doc_id) & (found["text_hash"] == text_hash)


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """One row per contaminated text, marked for broadcast if the whole table is measured small."""
    per_text = (
        _find_matches(documents, benchmark, window_words)
        .groupBy(F.col("doc_id").alias("found_in"), "text_hash")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
        .withColumn("item_ids", F.sort_array(F.array_distinct(F.flatten("item_ids"))))
    )
    row_bytes = _ROW_BYTES + _ELEMENT_BYTES * (F.size("spans") + F.size("item_ids"))
    found, size = materialize_measured(per_text, total=F.sum(row_bytes))
    return F.broadcast(found) if (size["total"] or 0) <= MAX_BROADCAST_BYTES else found


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """All verified hits. A benchmark too large for one broadcast takes one scan per share."""
    windows, figures = materialize_measured(
        _benchmark_windows(benchmark, window_words),
        sizes=F.collect_set("window_size"),
        total=F.sum(
            _ROW_BYTES + F.octet_length("window") + _ELEMENT_BYTES * F.size("item_ids")
        ),
    )
    probes = _document_windows(documents, sorted(figures["sizes"]) or [window_words])
    shares = ceil((figures["total"] or 1) / MAX_BROADCAST_BYTES)
    if shares == 1:
        return _verify_matches(probes, windows)
    scans = [
        materialize(
            _verify_matches(
                probes, windows.filter(F.pmod("window_hash", shares) == share)
            )
        )
        for share in range(shares)
    ]
    return reduce(DataFrame.unionByName, scans)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    window = F.slice("words", F.col("start") + 1, window_words)
    return (
        items.withColumn("start", _explode_window_starts(window_words))
        .groupBy(
            F.xxhash64(_word_hashes(window)).alias("window_hash"),
            F.size(window).alias("window_size"),
            F.array_join(window, " ").alias("window"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _document_windows(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per word position and window size. Generated code shares the arrays among them."""
    split = bind(
        tokenize_words(text_or_empty()),
        lambda words: make_struct(
            words=words, hashes=_word_hashes(words), text_hash=F.xxhash64("text")
        ),
    )
    return (
        add_struct_fields(documents.select("doc_id", "text"), split)
        .withColumn("start", _explode_window_starts(sizes[0]))
        .withColumn("size", F.explode(F.lit(sizes)))
    )


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_window_starts(size: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0))))


def _verify_matches(probes: DataFrame, windows: DataFrame) -> DataFrame:
    start = F.col("start")
    same_hash = F.xxhash64(F.slice("hashes", start + 1, F.col("size"))) == F.col(
        "window_hash"
    )
    # This names both sides, so it is no join key and is evaluated for hash hits only.
    words = F.array_join(F.slice("words", start + 1, F.col("window_size")), " ")
    return probes.join(
        F.broadcast(windows), same_hash & (words == F.col("window"))
    ).select(
        "doc_id",
        "text_hash",
        make_struct(start=start, end=start + F.col("window_size")).alias("span"),
        "item_ids",
    )
