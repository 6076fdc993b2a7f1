"""Tests for license detection, checked against a brute-force scan of every text with every rule."""

from __future__ import annotations

import re
from random import Random

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlist_engine.llm.jobs import license_findings
from playlist_engine.llm.licenses.rules import (
    KEY_PHRASES,
    parse_rules,
    load_default_rules,
)
from playlist_engine.llm.licenses.scan import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    collect_sorted,
    split_normalized_words,
)
from tests.support import read_table_rows

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Copyright (c) 2019. ALL RIGHTS\nRESERVED. GPLv3": [
        "copyright",
        "reserved",
        "gpl-3.0",
    ],
    "Tous droits réservés": ["reserved"],
    "Distributed under the Frobnicator License": ["unknown"],
    "Sie kam mit dem Auto. An Apache helicopter. My driving license. Soccer by night.": [],
}


def brute_force_detections(text, rules) -> list[tuple]:
    padded_text = f" {' '.join(split_normalized_words(text))} "
    return sorted(
        (
            padded_text.count(" ", 0, m.start()),
            padded_text.count(" ", 0, m.end()),
            rule_index,
            *rule[:2],
        )
        for rule_index, rule in enumerate(rules)
        for m in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    )


def resolve_overlaps(detections: list[tuple]) -> list[tuple]:
    def supersedes(other, detection) -> bool:
        if other[4] != detection[4]:
            return (
                other[4] > detection[4]
                and other[0] < detection[1]
                and detection[0] < other[1]
            )
        if other[:2] == detection[:2]:
            return other[2] < detection[2]
        return other[0] <= detection[0] and detection[1] <= other[1]

    return [
        detection
        for detection in detections
        if not any(supersedes(other, detection) for other in detections)
    ]


def phrases_for(rules) -> list[str]:
    phrases = set()
    for rule in rules:

        @settings(
            max_examples=4,
            derandomize=True,
            database=None,
            deadline=None,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def collect_phrase(phrase):
            phrases.add(phrase)

        collect_phrase()
    return sorted(phrases)


def test_assigns_most_specific_label_to_common_statements(spark):
    result = find_licenses(documents(spark, list(LICENSE_STATEMENTS)))
    assert_runs_in_the_jvm(result)
    assert {
        row.text: [d.label for d in row.licenses] for row in result.collect()
    } == LICENSE_STATEMENTS


def test_prefiltered_scan_matches_brute_force_for_every_rule(spark):
    rules = [*KEY_PHRASES, *load_default_rules()]
    rng = Random(5)
    phrases = phrases_for(rules)
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        *(" ".join(rng.sample(phrases, 6)) for _ in range(50)),
    ]
    expected = [brute_force_detections(text, rules) for text in texts]
    assert {d[2] for detections in expected for d in detections} == set(
        range(len(rules))
    )
    for row, detections in zip(
        collect_sorted(find_licenses(documents(spark, texts))), expected, strict=True
    ):
        assert (row.n_words, row.licenses) == (
            len(split_normalized_words(row.text)),
            resolve_overlaps(detections),
        )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rules = parse_rules("""
        [name]
        first   b   a b
        second  b   a b
        inner   b   b
        partial c   b c
        [hint]
        outer   d   a b c d
        apart   e   e
        """)
    row = find_licenses(documents(spark, ["a b c d e"]), rules).first()
    assert [d.label for d in row.licenses] == ["first", "partial", "apart"]


def test_handles_long_texts_duplicates_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, ["x CC-BY 4.0; " * 5000] * 2, [None, None])
    rows = find_licenses(docs_df.withColumn("licenses", F.lit(1))).collect()
    assert [(len(row.licenses), row.key_phrases[-1].start) for row in rows] == [
        (5000, 24996)
    ] * 2
    assert find_licenses(documents(spark, [])).count() == 0


def test_job_reports_all_key_phrases(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = license_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        detections = brute_force_detections(texts[row.doc_id], KEY_PHRASES)
        starts = [d[0] for d in detections]
        labels = sorted({d[3] for d in detections})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert row[2:6] == (len(detections), first_start, last_start, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
