"""Tests for column expressions."""

from __future__ import annotations

from datetime import date

import pytest

from playlist_engine.functions.dates import (
    period_number,
    release_year,
    utc_month,
    utc_week,
)
from playlist_engine.functions.status import retry_after_seconds
from playlist_engine.functions.titles import (
    normalize_title,
    extract_version_note,
    normalize_base_title,
)
from playlist_engine.sources.fetch import RetryPolicy
from tests.odd_catalog import EPOCH, RETRY_AFTER_VALUES
from tests.support import assert_rows, timestamp_at, settings


def assert_expression_results(spark, schema, expressions, expected):
    """Check expressions against `expected`, where each row is an input followed by its outputs."""
    df = spark.createDataFrame([row[:1] for row in expected], schema)
    assert_rows(df.select("*", *expressions), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_release_year_parses_only_valid_dates_with_year_month_or_day_precision(
    spark, ansi
):
    valid = [
        ("2020-03-15", 2020),
        ("2005-07", 2005),
        ("1999", 1999),
        ("2024-02-29", 2024),
    ]
    invalid = [
        None,
        "",
        "0000",
        "2023-02-29",
        "2020-13",
        "2020-00",
        "2020-3",
        "1999\n",
        "١٩٩٩",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            "d STRING",
            [release_year("d")],
            valid + [(text, None) for text in invalid],
        )


def test_calendar_periods_ignore_session_time_zone(scattered):
    expected = [
        (timestamp_at(), date(2026, 1, 5), "2026-01", 20458),
        (timestamp_at(microseconds=-1), date(2025, 12, 29), "2026-01", 20457),
        (timestamp_at(days=-4, microseconds=-1), date(2025, 12, 29), "2025-12", 20453),
        (EPOCH.replace(1969, 12, 31, 23), date(1969, 12, 29), "1969-12", -1),
    ]
    periods = [utc_week("t"), utc_month("t"), period_number("t", 86_400)]
    assert_expression_results(scattered, "t TIMESTAMP", periods, expected)


def test_retry_after_expression_matches_retry_policy(spark):
    expected = [(header, RetryPolicy().pause(header)) for header in RETRY_AFTER_VALUES]
    assert [delay for _, delay in expected] == [0, 2, 7, 999_999_999] + [3] * 8
    assert_expression_results(
        spark, "retry_after STRING", [retry_after_seconds()], expected
    )


def test_normalize_title_preserves_accents_and_suffixes(spark):
    expected = [(" CAFÉ \t\n(Live) ", "café (live)"), ("a b", "a b"), (None, None)]
    assert_expression_results(spark, "name STRING", [normalize_title("name")], expected)


def test_normalize_base_title_strips_only_version_notes(spark):
    expected = [
        ("Café - 2011 Remaster", "cafe", "2011 remaster"),
        ("CAFE  (feat. Bo) [Short Edit]", "cafe", "feat bo short edit"),
        ("Don't (Look Back) - Live", "dont look back", "live"),
        ("Live Wire, Pt. 2", "live wire pt 2", None),
        ("Alive (Olive)", "alive olive", None),
        ("(Live)", "live", None),
        ("ズ", "ズ", None),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        "name STRING",
        [normalize_base_title("name"), extract_version_note("name")],
        expected,
    )
