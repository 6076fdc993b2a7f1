"""Allow or block each URL by its longest matching rule, without joining pages to rules.

A URL's lookup keys each combine a host suffix with a path prefix. One cascade, whose universe is
the keys of all pages, identifies the keys that match a rule. A second, over the rule keys,
identifies the block rules. Pages are never shuffled, so skew toward one host is harmless.

Pages only require a `url` column and must be deterministic across reads. A URL that is null or has
no "://" gets an empty host and path and matches no rule. There is no limit on URL length.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import (
    add_struct_fields,
    ascii_lower,
    bind,
    make_struct,
    text_or_empty,
)
from playlist_engine.llm.urls.cascade import BloomCascade, fingerprint
from playlist_engine.session import materialize_measured

# A level takes at most 58 bits per rule, so no broadcast is larger than 70 MB.
RULES_PER_CASCADE = 10_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` (its host and path, or null) and the `verdict`.

    A rule has a `verdict` ("allow" or "block"), a `host` and a `path`. It matches that host and its
    subdomains if its path is a prefix of the URL's path; a null path is treated as empty. Host
    matching is ASCII case-insensitive and includes the port. Ties between equally long rules go to
    the longer host, then to "block". Rules with no host or an unknown verdict are ignored.
    """
    rule_keys, metrics = materialize_measured(
        _build_rule_keys(rules), rules=F.count("*"), shapes=F.collect_set("shape")
    )
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = add_struct_fields(
        pages, make_struct(host=ascii_lower(host), path=path)
    )
    keys = _build_lookup_keys(F.col("host"), F.col("path"), sorted(metrics["shapes"]))
    fingerprints = F.transform(keys["rule"], fingerprint)
    universe = parsed_pages.select(F.explode(fingerprints).alias("fingerprint"))

    num_shards = max(1, ceil(metrics["rules"] / RULES_PER_CASCADE))
    matches = []
    for shard in range(num_shards):
        shard_keys = rule_keys.filter(
            F.pmod(F.xxhash64("fingerprint"), num_shards) == shard
        )
        is_listed = BloomCascade.build(shard_keys, universe).contains(fingerprints)
        is_blocked = BloomCascade.build(
            shard_keys.filter("blocks"), shard_keys
        ).contains(fingerprints)
        lookups = F.arrays_zip(
            keys.alias("key"), is_listed.alias("listed"), is_blocked.alias("blocks")
        )
        matches.append(F.filter(lookups, lambda lookup: lookup["listed"]))

    def resolve_verdict(best_match: Column) -> Column:
        verdict = (
            F.when(best_match.isNull(), default_verdict)
            .when(best_match["blocks"], "block")
            .otherwise("allow")
        )
        return make_struct(rule=best_match["key"]["rule"], verdict=verdict)

    return add_struct_fields(
        parsed_pages, bind(F.array_max(F.concat(*matches)), resolve_verdict)
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's fingerprint, block flag and shape (host label count, path length)."""
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    is_matchable = host.rlike("^[^/]+$") & path.rlike("^(/|$)")
    return rules.filter(is_matchable & F.col("verdict").isin("allow", "block")).select(
        fingerprint(F.concat(host, path)).alias("fingerprint"),
        (F.col("verdict") == "block").alias("blocks"),
        F.array(F.size(F.split(host, r"\.")), F.length(path)).alias("shape"),
    )


def _build_lookup_keys(
    host: Column, path: Column, shapes: Sequence[list[int]]
) -> Column:
    """Build a URL's lookup key for each rule shape, as structs that sort by precedence."""

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function("substring_index", host, F.lit("."), -shape[0])
        rule = F.concat(host_suffix, F.left(path, shape[1]))
        return make_struct(
            length=F.length(rule), host_length=F.length(host_suffix), rule=rule
        )

    return F.transform(F.from_json(F.lit(str(shapes)), "array<array<int>>"), build_key)
