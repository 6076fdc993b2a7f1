"""Track title normalization for matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName
from playlist_engine.schemas import STRING

# Title suffix keywords that indicate a version or featured artist rather than a different song.
_VERSION_WORDS = (
    "acoustic bonus deluxe demo edit edited extended feat featuring ft instrumental live mix mono "
    "remaster remastered remix stereo unplugged version"
).split()

_VERSION_WORD_PATTERN = rf"\b(?:{'|'.join(_VERSION_WORDS)})\b"
_BRACKETED_VERSION_PATTERN = rf"[(\[][^()\[\]]*{_VERSION_WORD_PATTERN}[^()\[\]]*[)\]]"
_DASH_VERSION_PATTERN = rf"\s\p{{Pd}}\s[^\p{{Pd}}(\[]*{_VERSION_WORD_PATTERN}.*"
_VERSION_NOTE_PATTERN = (
    rf"(?isU)(?!\A)(?:{_BRACKETED_VERSION_PATTERN}|{_DASH_VERSION_PATTERN})"
)
_LATIN_ACCENTS_PATTERN = r"(?<=[A-Za-z])[\u0300-\u036f]+"


def normalize_title(title: ColumnOrName) -> Column:
    """Normalize a title's case, whitespace and Unicode composition, preserving everything else."""
    return F.trim(
        F.regexp_replace(F.lower(_normalize_unicode(title)), r"[ \t\r\n]+", " ")
    )


def normalize_base_title(title: ColumnOrName) -> Column:
    """Lowercase a title and strip version notes, punctuation and accents on Latin letters.

    Diacritics in other scripts are preserved because they distinguish letters. "Part 2" is not
    treated as a version note.
    """
    base_title = F.translate(
        F.regexp_replace(title, _VERSION_NOTE_PATTERN, " "), "'’", ""
    )
    return _normalize_words(_normalize_unicode(base_title, fold=True))


def extract_version_note(title: ColumnOrName) -> Column:
    """Extract a title's version note, such as `live` or `short edit`, or null if it has none."""
    notes = F.array_join(
        F.regexp_extract_all(title, F.lit(_VERSION_NOTE_PATTERN), 0), " "
    )
    return F.nullif(_normalize_words(notes), F.lit(""))


def _normalize_words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\p{P}]+", " "))


def _normalize_unicode(text: ColumnOrName, fold: bool = False) -> Column:
    """Apply Unicode NFC normalization, which has no Spark built-in.

    With `fold`, also strip Latin accents and normalize typographic variants.
    """

    @F.pandas_udf(STRING)
    def normalize_udf(values: pd.Series) -> pd.Series:
        if fold:
            values = values.str.normalize("NFKD").str.replace(
                _LATIN_ACCENTS_PATTERN, "", regex=True
            )
        return values.str.normalize("NFC")

    # Marked non-deterministic only to prevent a downstream filter from re-evaluating the UDF.
    return normalize_udf.asNondeterministic()(text)
