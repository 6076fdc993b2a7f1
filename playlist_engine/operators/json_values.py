"""SQL expression builders for traversing arbitrary JSON, preserving field case, order and type.

When asked for a string, Spark's JSON parser returns the JSON text of any non-string value, so a
document can be parsed one level at a time. That alone would confuse the string "12" with the number
12, so every string is first prefixed with a marker. In this module, a *value* is null, a marker
followed by a string's content, or JSON text with marked strings.

Spark's variant type is similar, but it sorts an object's fields and, depending on a session
setting, rejects duplicate keys.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from playlist_engine.schemas import STRING, struct

JSON_WHITESPACE = " \t\r\n"

_STRING_MARKER = "$"
_REST_OF_STRING = r'((?:[^"\\]++|\\[\s\S])*+"?)'


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escapes = {"\\": r"\\", "'": r"\'", "\t": r"\t", "\r": r"\r", "\n": r"\n"}
    return "'" + text.translate(str.maketrans(escapes)) + "'"


def mark_strings(json_text: str) -> str:
    """Prefix each JSON string with the marker. A marked object or array is a valid *value*."""
    trimmed = f"trim(LEADING {quote_literal(JSON_WHITESPACE)} FROM {json_text})"
    return _replace_string_prefixes(trimmed, '"', f'"\\{_STRING_MARKER}')


def normalize_shape(value: str) -> str:
    """Replace the strings and numbers in an object or array with 0, keeping field names and types.

    Consecutive strings in an array collapse into one. Runs of 19 or more digits are preserved,
    since they determine whether a number fits a `bigint`.
    """
    prefix = f'"\\{_STRING_MARKER}'
    content = r'(?>[^"\\]*(?:\\.[^"\\]*)*+)'
    preserved = rf'((?:[^"\d]+|"{content}"\s*:|\d{{19,}})*+)'
    string_run = rf'({prefix}){content}(")(?:\s*,\s*{prefix}{content}"(?!\s*:))*+'
    # Each match is anchored to the end of the previous one, so it never starts inside a field name.
    pattern = rf"\G{preserved}(?:\d+|{string_run})"
    replacement = r"$1$2\0$3"
    return f"regexp_replace({value}, {quote_literal(pattern)}, {quote_literal(replacement)})"


def infer_json_type(value: str) -> str:
    """Infer `struct`, `array`, `string`, `boolean`, `bigint` or `double`; null for a null value."""
    return f"""
        CASE left({value}, 1)
            WHEN '{{' THEN 'struct'
            WHEN '[' THEN 'array'
            WHEN '{_STRING_MARKER}' THEN 'string'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            ELSE IF({value} IS NULL, NULL, nvl2(TRY_CAST({value} AS BIGINT), 'bigint', 'double'))
        END"""


def elements(value: str) -> str:
    """Extract an array's elements, or null if the value is not an array."""
    return _opened(value, "[", "array<string>")


def get_object_fields(value: str) -> str:
    """Extract an object's fields as (`name`, `value`) structs, or null if it is not an object."""
    entries = "map_entries({})".format(_opened(value, "{", "map<string, string>"))
    return f"transform({entries}, e -> named_struct('name', substr(e.key, 2), 'value', e.value))"


def get_object_field(value: str, name: str) -> str:
    """Extract the value of the field `name` from an object."""
    return f"{_select_fields(value, [name])}.field0"


def parse_as(value: str, schema: DataType) -> str:
    """Parse a value as `schema`. Type mismatches become null, but strings accept any JSON text."""
    if schema == STRING:
        unmarked = _replace_string_prefixes(value, f'"\\{_STRING_MARKER}', '"')
        return f"IF(startswith({value}, '{_STRING_MARKER}'), substr({value}, 2), {unmarked})"
    if isinstance(schema, NumericType):
        return f"TRY_CAST({value} AS {schema.simpleString()})"
    if isinstance(schema, ArrayType):
        return f"transform({elements(value)}, element -> {parse_as('element', schema.elementType)})"
    if isinstance(schema, StructType):
        fields = ", ".join(
            f"{quote_literal(field.name)}, {parse_as(f'object.field{index}', field.dataType)}"
            for index, field in enumerate(schema)
        )
        return f"""transform(array({_select_fields(value, schema.names)}),
            object -> IF(object IS NULL, NULL, named_struct({fields})))[0]"""
    json_array = f"""IF(startswith({value}, '{_STRING_MARKER}'),
        to_json(array(substr({value}, 2))), concat('[', {parse_as(value, STRING)}, ']'))"""
    return f"get(from_json({json_array}, {quote_literal(ArrayType(schema).json())}), 0)"


def _replace_string_prefixes(text: str, old: str, new: str) -> str:
    return f"regexp_replace({text}, {quote_literal(old + _REST_OF_STRING)}, {quote_literal(new + '$1')})"


def _opened(value: str, bracket: str, schema: str) -> str:
    return f"from_json(IF(startswith({value}, '{bracket}'), {value}, NULL), {quote_literal(schema)})"


def _select_fields(value: str, names: list[str]) -> str:
    """Select fields into a struct, renamed by position because SQL names are case-insensitive."""
    read_schema = struct(**{_STRING_MARKER + name: STRING for name in names})
    indexed_fields = ", ".join(f"field{index}: STRING" for index in range(len(names)))
    return "CAST({} AS STRUCT<{}>)".format(
        _opened(value, "{", read_schema.json()), indexed_fields
    )
