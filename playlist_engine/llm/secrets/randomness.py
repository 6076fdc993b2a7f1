"""Randomness tests that distinguish generated keys from identifiers, paths and numbers.

Each token is interpreted in the smallest encoding that contains all its symbols. Three tests each
produce a z-score that is standard normal for a uniformly random token: a chi-squared test on
symbol counts, a runs test on character classes, and a serial correlation test on adjacent symbols.
The Euclidean norm of these scores is the token's distance from randomness.

Passing the tests is weak evidence for a short token, so the null hypothesis is reversed: the token
is human-made, and its squared distance grows by at least `STRUCTURE_PER_SYMBOL` per symbol. The
p-value therefore depends on the token's length.

Many real identifiers look nearly as random as a short key, so the distance alone cannot detect a
key among hundreds of tokens. A likelihood-ratio test on the spelling can, and the smaller of the
two p-values is used.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import bind, struct_array_literal
from playlist_engine.llm.secrets.spelling import spelling_log_likelihood

# Squared distance grows by 1.2 to 1.4 per symbol for the median identifier, but by under 0.55 for
# 5% of them. At 1.2 or above, the false positive rate on real identifiers exceeds the p-value.
STRUCTURE_PER_SYMBOL = 0.8

# Random tokens almost never exceed this distance, regardless of length.
MAX_RANDOM_DISTANCE = 5.5

_BASE62 = digits + ascii_uppercase + ascii_lowercase
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base58": re.sub("[0OIl]", "", _BASE62),
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
}

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


class _Encoding(NamedTuple):
    """An alphabet and the probabilities that two or three random symbols share a class."""

    alphabet: str
    two_alike: float
    three_alike: float

    @classmethod
    def of(cls, alphabet: str) -> _Encoding:
        class_probs = [
            len(re.findall(char_class, alphabet)) / len(alphabet)
            for char_class in _CHARACTER_CLASSES
        ]
        return cls(
            alphabet, sum(p**2 for p in class_probs), sum(p**3 for p in class_probs)
        )


def human_made_p_value(token: Column) -> Column:
    """Upper-bound the probability that a human-made token of this length looks this random.

    The token must have at least three symbols. Tokens that match no encoding get a p-value of 1.
    """

    def compute_distance(encoding: Column) -> Column:
        tests = (_uniformity_score, _runs_score, _serial_score)
        return F.sqrt(sum(F.pow(test(token, encoding), 2) for test in tests))

    def compute_p_value(distance: Column, encoding: Column) -> Column:
        distance_p_value = _normal_cdf(
            distance - F.sqrt(STRUCTURE_PER_SYMBOL * F.length(token))
        )
        # Bonferroni correction: double the smaller of the two p-values.
        adjusted_p_value = 2 * F.least(
            distance_p_value, _spelling_p_value(token, encoding), F.lit(0.5)
        )
        return F.when(distance <= MAX_RANDOM_DISTANCE, adjusted_p_value).otherwise(1)

    return bind(
        _infer_encoding(token),
        lambda encoding: bind(
            compute_distance(encoding),
            lambda distance: compute_p_value(distance, encoding),
        ),
    )


def benjamini_hochberg_cutoff(p_values: Column, false_discovery_rate: float) -> Column:
    """Return the largest p-value that is significant under Benjamini-Hochberg, or null if none."""
    return bind(
        F.sort_array(p_values),
        lambda sorted_p_values: F.array_max(
            F.filter(
                sorted_p_values,
                lambda p, i: p * F.size(sorted_p_values)
                <= false_discovery_rate * (i + 1),
            )
        ),
    )


def _infer_encoding(token: Column) -> Column:
    encodings = struct_array_literal(
        map(_Encoding.of, sorted(ALPHABETS.values(), key=len)),
        "alphabet: string, two_alike: double, three_alike: double",
    )
    return F.get(
        F.filter(
            encodings, lambda candidate: F.btrim(token, candidate["alphabet"]) == ""
        ),
        0,
    )


def _spelling_p_value(token: Column, encoding: Column) -> Column:
    """Return the token's likelihood ratio: identifier versus key in a uniformly chosen encoding.

    By Markov's inequality, this ratio is a valid p-value.
    """
    key_log_likelihood = -(F.length(token) - 1) * F.log(F.length(encoding["alphabet"]))
    return len(ALPHABETS) * F.exp(spelling_log_likelihood(token) - key_log_likelihood)


def _uniformity_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared statistic as a z-score, using Fisher's square-root transform."""
    n = F.length(token)
    k = F.length(encoding["alphabet"])
    sum_squared_counts = F.aggregate(
        F.split(encoding["alphabet"], ""),
        F.lit(0.0),
        lambda acc, symbol: acc + F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    chi_squared = F.greatest(sum_squared_counts * k / n - n, F.lit(0.0))
    return F.sqrt(2 * chi_squared) - F.sqrt(2 * k - 3)


def _runs_score(token: Column, encoding: Column) -> Column:
    num_pairs = F.length(token) - 1
    p_same_class = encoding["two_alike"]
    num_runs = F.regexp_count(
        token, F.lit("|".join(f"{char_class}+" for char_class in _CHARACTER_CLASSES))
    )
    covariance = encoding["three_alike"] - p_same_class * p_same_class
    variance = (
        num_pairs * p_same_class * (1 - p_same_class) + 2 * (num_pairs - 1) * covariance
    )
    return (num_runs - 1 - num_pairs * (1 - p_same_class)) / F.sqrt(variance)


def _serial_score(token: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    num_pairs = F.length(token) - 1
    k = F.length(alphabet)
    centred_ranks = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - (k + 1) / 2
    )
    lag_products = bind(
        centred_ranks,
        lambda values: F.transform(
            F.slice(values, 2, num_pairs), lambda v, i: v * values[i]
        ),
    )
    total = F.aggregate(lag_products, F.lit(0.0), lambda acc, x: acc + x)
    return total / ((k * k - 1) / 12) / F.sqrt(num_pairs)


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00014 with a logistic fit (Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))
