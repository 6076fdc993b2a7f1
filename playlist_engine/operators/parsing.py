"""Validate and parse a column of JSON text, entirely inside the JVM.

`from_json` alone is not enough. It ignores trailing content after the first value, returns the same
all-null row for `{}` and for malformed text, and drops a whole array if one element has the wrong
type. The text is therefore parsed inside a wrapper object whose end marker is reached only if the
text is exactly one value. Text that matches the schema takes one pass. The rest is validated
without a schema and cast field by field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, MapType

from playlist_engine.operators.json_values import (
    JSON_WHITESPACE,
    mark_strings,
    quote_literal,
    parse_as,
)
from playlist_engine.schemas import STRING, struct

# Randomly generated per process, so that input text cannot spoof it.
_END_MARKER = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""


def parse_json(df: DataFrame, text: str, schema: DataType) -> DataFrame:
    """Parse the column or SQL expression `text` as `schema`, adding `doc` and `json_kind`.

    `json_kind` is one of `blank` (including null text), `malformed`, `null`, `scalar`, `array`,
    `empty_object` and `object`, regardless of the schema. In `doc`, a missing or wrongly typed
    value becomes null without affecting its siblings, except that a string field accepts any other
    value's JSON text. For duplicate keys, either value may be returned.
    """
    first_char = _first_character(text, skipping=JSON_WHITESPACE)
    char_after_brace = _first_character(text, skipping=JSON_WHITESPACE + "{")
    # Each single-element `transform` binds a parse result to a variable so that it is evaluated
    # once. The enclosing generator stops Spark from inlining the parses into downstream filters.
    parse_expr = f"""
        inline(transform(array({_parse_wrapped(text, schema)}), typed ->
            transform(array(IF({_is_fully_parsed("typed")}, NULL, {_parse_wrapped(mark_strings(text), STRING)})),
                loose -> named_struct(
                    'doc', CASE
                        WHEN loose IS NULL THEN typed.frame.value
                        WHEN {_is_fully_parsed("loose")} THEN {parse_as("loose.frame.value", schema)}
                    END,
                    'json_kind', CASE
                        WHEN coalesce({first_char}, '') = '' THEN 'blank'
                        WHEN loose IS NOT NULL AND NOT {_is_fully_parsed("loose")} THEN 'malformed'
                        WHEN {first_char} = '{{' THEN IF({char_after_brace} = '"', 'object', 'empty_object')
                        WHEN {first_char} = '[' THEN 'array'
                        WHEN {first_char} = 'n' THEN 'null'
                        ELSE 'scalar'
                    END))[0]))"""
    return df.selectExpr("*", parse_expr)


def _parse_wrapped(text: str, schema: DataType) -> str:
    wrapped = f"""concat('{{"frame":{{"value":', {text}, ',"{_END_MARKER}":null}}}}')"""
    wrapper_schema = struct(frame=MapType(STRING, schema), error=STRING)
    return f"from_json({wrapped}, {quote_literal(wrapper_schema.json())}, {_STRICT_JSON_OPTIONS})"


def _is_fully_parsed(parsed: str) -> str:
    reached_end = f"map_keys({parsed}.frame) <=> array('value', '{_END_MARKER}')"
    return f"({parsed}.error IS NULL AND {reached_end})"


def _first_character(text: str, skipping: str) -> str:
    return f"substring(trim(LEADING {quote_literal(skipping)} FROM {text}), 1, 1)"
