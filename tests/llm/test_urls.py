"""Test URL verdicts and Bloom filter cascades against brute-force rule matching."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from playlist_engine.llm.jobs import URL_RULES, url_verdicts
from playlist_engine.llm.urls import verdicts
from playlist_engine.llm.urls.cascade import BloomCascade, fingerprint
from tests.llm.support import assert_job_matches_sql, lower, get_executed_plan
from tests.support import assert_rows, collect_rows

EDGE_CASE_URLS = [
    None,
    "",
    "a.org/",
    "://",
    "x://a.org",
    "x://a.org?/",
    "x://ORG/#",
    "x://a.org:80/",
]
EDGE_CASE_URLS += [
    "x://notexample.org/es/",
    "x://É.org/\n",
    "?u=x://a.com/de/://b.org/",
]


def judge(spark, urls, rules):
    pages_df = spark.createDataFrame(
        [(url, "x") for url in urls], "url string, rule string"
    )
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return verdicts.apply_url_rules(pages_df, rules_df)


def brute_force_verdict(url, rules) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lower(host), slash + rest
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return url, host, path, rule, verdict


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).withColumn(
        "fingerprint", fingerprint(F.expr("string(id)"))
    )
    cascade = BloomCascade.build(
        universe_df.filter("id % 20 = 0"), universe_df.union(universe_df)
    )
    is_member = cascade.contains(F.array("fingerprint"))[0]
    assert universe_df.filter(is_member != (F.col("id") % 20 == 0)).count() == 0
    assert len(cascade.levels) >= 3
    assert sum(layout.words for layout, _ in cascade.levels) * 64 < 20 * 3000


@pytest.mark.parametrize("rules_per_cascade", [verdicts.RULES_PER_CASCADE, 80])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, rules_per_cascade):
    monkeypatch.setattr(verdicts, "RULES_PER_CASCADE", rules_per_cascade)
    rng = Random(6)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xX/", k=rng.randrange(max_parts)))

    rules = [
        *URL_RULES,
        *(
            (rng.choice(("allow", "block")), *random_host_and_path(3))
            for _ in range(120)
        ),
    ]
    urls = [*EDGE_CASE_URLS, *EDGE_CASE_URLS, "x://a.org/" + "x" * 500_000]
    urls += ["https://{}{}?q".format(*random_host_and_path(5)) for _ in range(1000)]
    result = judge(spark, urls, rules)
    assert not re.search("Join|Exchange", get_executed_plan(result))
    assert_rows(result, [brute_force_verdict(url, rules) for url in urls])


def test_handles_invalid_rules_and_empty_tables(spark):
    rules = [
        ("block", "A.org", None),
        ("block", None, "/"),
        (None, "b", "/"),
        ("block", "b", "c"),
    ]
    result = judge(spark, ["x://a.org", "x://b/", "x://bc", None], rules)
    assert collect_rows(result, "rule") == [("a.org",), (None,), (None,), (None,)]
    assert collect_rows(judge(spark, ["x://a/"], []), "verdict") == [("allow",)]
    assert judge(spark, [], URL_RULES).count() == 0


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_job_matches_sql(url_verdicts, spark, sample_dir)
