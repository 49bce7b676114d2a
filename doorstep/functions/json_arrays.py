"""Expressions that parse and serialise the raw table's JSON-encoded string arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, let, full_match

_STRING = r'"(?:[^"\\]++|\\["\\/bfnrtu])*+"'
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_ARRAY = (
    rf"{_WHITESPACE}\[(?:{_WHITESPACE}{_STRING}{_WHITESPACE},?)*+\]{_WHITESPACE}"
)


def parse_string_array(json_text: ColumnOrName) -> Column:
    """Parses a valid JSON array of strings, returning an empty array for any other input.

    ``from_json`` alone would coerce numbers to strings and ignore trailing text.
    """
    elements = F.when(
        full_match(json_text, _STRING_ARRAY), F.from_json(json_text, "array<string>")
    )
    return F.coalesce(elements, F.array())


def to_json_array(strings: Column) -> Column:
    """Serialises a string array as JSON with ``', '`` separators, or ``''`` if it is empty."""
    formatted = F.regexp_replace(F.to_json(strings), rf"\G(\[?{_STRING}),", "$1, ")
    return let(
        formatted,
        lambda text: F.when(text == "[]", "")
        .when(text.contains("\\u"), _lower_case_escapes(text))
        .otherwise(text),
    )


def _lower_case_escapes(json_text: Column) -> Column:
    """Lowercases Spark's uppercase hex escapes for control characters to match the archive."""
    tokens = F.regexp_extract_all(json_text, F.lit(r"\\u.{4}|\\.|[^\\]+"), 0)
    normalised = F.transform(
        tokens,
        lambda token: F.when(token.startswith("\\u"), F.lower(token)).otherwise(token),
    )
    return F.array_join(normalised, "")
