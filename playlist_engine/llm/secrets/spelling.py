"""Model the spelling of human-written tokens as a Markov chain over ten character groups."""

from __future__ import annotations

import json
from math import log
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlist_engine.llm.expressions import bind

# Transition frequencies per thousand (minimum 1) from the row's group to each group. Measured on
# identifiers and paths in open-source Python and Java libraries, with the case of constants swapped.
# Long numbers are rare there, so digit-to-digit is raised from 460 to cover dates and serial numbers.
_TRANSITION_WEIGHTS = {
    "aeiou": (102, 711, 68, 22, 12, 32, 11, 1, 4, 38),
    "cdlmnprst": (432, 264, 103, 4, 24, 69, 22, 1, 8, 74),
    "bfghkvwy": (475, 190, 33, 8, 29, 77, 26, 3, 20, 140),
    "jqxz": (496, 354, 18, 1, 12, 37, 9, 1, 13, 59),
    "AEIOU": (37, 681, 93, 115, 11, 47, 12, 2, 2, 1),
    "CDLMNPRST": (669, 213, 53, 2, 12, 32, 13, 3, 2, 1),
    "BFGHKVWY": (729, 177, 30, 2, 13, 29, 6, 2, 11, 2),
    "JQXZ": (559, 153, 28, 2, 35, 143, 48, 6, 25, 1),
    digits: (10, 23, 13, 8, 9, 24, 9, 1, 750, 154),
    "+/_-": (236, 405, 170, 30, 25, 70, 26, 5, 30, 4),
}

# Letter frequencies per thousand in the same corpus. Other characters are weighted equally.
_LETTER_WEIGHTS = {
    **dict(zip("abcdefghijklm", (82, 14, 50, 36, 124, 16, 22, 21, 61, 3, 8, 43, 30))),
    **dict(zip("nopqrstuvwxyz", (57, 73, 40, 4, 81, 70, 100, 28, 10, 5, 7, 12, 2))),
}


def _symbol_probabilities(group: str) -> list[float]:
    weights = [_LETTER_WEIGHTS.get(symbol.lower(), 1) for symbol in group]
    return [weight / sum(weights) for weight in weights]


_SYMBOLS = "".join(_TRANSITION_WEIGHTS)
_SYMBOL_GROUP_INDICES = [
    index for index, group in enumerate(_TRANSITION_WEIGHTS) for _ in group
]

# Indexed by the current symbol's group, then by the next symbol.
_TRANSITION_LOG_PROBS = [
    [
        log(symbol_prob * weight / sum(weights))
        for group, weight in zip(_TRANSITION_WEIGHTS, weights)
        for symbol_prob in _symbol_probabilities(group)
    ]
    for weights in _TRANSITION_WEIGHTS.values()
]


def spelling_log_likelihood(token: Column) -> Column:
    """Return the token's log-likelihood under the spelling model, given its first character.

    Constants are written in uppercase, so the token is also scored with its case swapped and the
    higher score is returned. The token must contain only ASCII letters, digits and `+/_-`.
    """
    group_indices = F.from_json(F.lit(json.dumps(_SYMBOL_GROUP_INDICES)), "array<int>")
    log_probs = F.from_json(
        F.lit(json.dumps(_TRANSITION_LOG_PROBS)), "array<array<double>>"
    )

    def sum_log_probs(indices: Column) -> Column:
        transition_log_probs = F.transform(
            F.slice(indices, 2, F.size(indices)),
            lambda next_index, i: log_probs[group_indices[indices[i]]][next_index],
        )
        return F.aggregate(transition_log_probs, F.lit(0.0), lambda acc, x: acc + x)

    def score_with_alphabet(alphabet: str) -> Column:
        indices = F.transform(
            F.split(token, ""), lambda s: F.position(s, F.lit(alphabet)) - 1
        )
        return bind(indices, sum_log_probs)

    return F.greatest(
        score_with_alphabet(_SYMBOLS), score_with_alphabet(_SYMBOLS.swapcase())
    )
