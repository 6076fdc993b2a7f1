"""Tests for format-preserving pseudonymization. All PII and keys are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playlist_engine.llm.jobs import KEY_ENV_VAR, pseudonymized_documents
from playlist_engine.llm.pii.feistel import KeyedPermutation
from playlist_engine.llm.pii.pseudonyms import (
    pseudonymize,
    restore_originals,
    replace_pii,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
)
from tests.support import read_table_rows

KEY = b"made-up key"
FORWARD = KeyedPermutation(KEY)
BACK = KeyedPermutation(KEY, step=-1)

PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (017) 555-0123": "phone",
    "212.555.0123": "phone",
    "+49 30 1234567": "phone",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "12/25/2001": "date",
    "25/12/2001": "date",
    "Zoë.Ng_7@mail.example.com": "email",
}


def pseudonymize_text(text: str) -> str:
    return replace_pii(text, FORWARD)[0]


def character_classes(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_bijective_without_fixed_points(size):
    permuted_values = [FORWARD.number(value, size, "t") for value in range(size)]
    assert (
        [BACK.number(permuted, size, "t") for permuted in permuted_values]
        == sorted(permuted_values)
        == [*range(size)]
    )
    assert all(permuted != value for value, permuted in enumerate(permuted_values))


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_is_valid_and_preserves_format(value):
    text = f"😀 at {value}."
    pseudonymized, spans = replace_pii(text, FORWARD)
    assert spans == [(PII_SAMPLES[value], 5, 5 + len(value))]
    assert pseudonymized not in (
        text,
        replace_pii(text, KeyedPermutation(b"another"))[0],
    )
    assert character_classes(pseudonymized) == character_classes(text)
    assert replace_pii(pseudonymized, BACK) == (text, spans)


def test_ignores_invalid_and_embedded_numbers():
    text = """4111111111111112 DE88370400440532013000 666-05-1120 256.1.1.1 01.2.3.4 1.2.3.4.5
        2021-02-29 1500-01-01 x4111111111111111 0.4111111111111111 version 2.0, 12 @ 5"""
    assert replace_pii(text, FORWARD) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", pseudonymize_text(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+12125550123") == "1" + get_pseudonym_digits(
        "(212) 555-0123"
    )
    assert pseudonymize_text("AB@Example.com").lower() == pseudonymize_text(
        "ab@example.com"
    )
    expected_date = date.fromisoformat(pseudonymize_text("2020-03-05"))
    date_formats = {
        "March 5, 2020": "%B %d, %Y",
        "5 March 2020": "%d %B %Y",
        "5.3.2020": "%d.%m.%Y",
    }
    for text, date_format in date_formats.items():
        assert (
            datetime.strptime(pseudonymize_text(text), date_format).date()
            == expected_date
        )


def test_round_trip_restores_edge_case_rows(spark):
    all_pii = "; ".join([*PII_SAMPLES, "May 5, 2020", "10.0.0.1"])
    texts = [
        all_pii,
        all_pii,
        f"{'a' * 300_000} 1@{'b' * 300_000} {'7' * 100_000} {all_pii}",
        *EDGE_CASE_TEXTS,
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, texts).withColumn("pii", F.lit("x")), KEY
    )
    rows = collect_sorted(pseudonymized_df)
    assert rows[0][1:] == rows[1][1:] and len(rows[2].pii) == len(PII_SAMPLES) + 2
    assert rows[0].pii[-1].end == len(rows[0].text)
    assert [row[1:] for row in rows[3:]] == [(text, []) for text in EDGE_CASE_TEXTS]
    assert [
        row.text for row in collect_sorted(restore_originals(pseudonymized_df, KEY))
    ] == texts
    assert not re.search("Exchange|made-up", get_executed_plan(pseudonymized_df))
    assert pseudonymize(documents(spark, []), KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        pseudonymize(pseudonymized_df, b"")


def test_job_replaces_all_emails_phone_numbers_and_ip_addresses(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setenv(KEY_ENV_VAR, KEY.decode())
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    for row in pseudonymized_documents(spark, sample_dir).collect():
        pii_values = re.findall(
            r"\S+@\S+\.com|\(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b", texts[row.doc_id]
        )
        assert not any(value in row.text for value in pii_values)
        assert replace_pii(row.text, BACK)[0] == texts.pop(row.doc_id)
    assert not texts
