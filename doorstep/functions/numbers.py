"""Parses numeric strings more strictly than a cast, which accepts whitespace and suffixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, full_match, remove_substring

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_price(price: ColumnOrName) -> Column:
    """Parses a listed price as whole pounds, returning 0 for ``POA``, overflow or invalid input."""
    number = F.regexp_extract(remove_substring(price, ","), _DECIMAL, 0)
    pounds = number.try_cast("double").try_cast("bigint")
    # The cast clamps 2^63 to the maximum bigint; adding one detects that overflow.
    return F.coalesce(F.try_add(pounds, F.lit(1)) - 1, F.lit(0))


def is_digits(text: ColumnOrName) -> Column:
    """Checks whether the text contains only ASCII digits, the format of the site's listing ids."""
    return full_match(text, "[0-9]+")


def parse_id(listing_id: ColumnOrName) -> Column:
    """Parses an id as a signed 64-bit integer, returning null if invalid."""
    return F.regexp_extract(listing_id, r"\A[+-]?[0-9]+\z", 0).try_cast("bigint")


def obfuscate_id(listing_id: ColumnOrName, key: Column | int) -> Column:
    """Returns id XOR key as a decimal string, or null for a non-numeric id. Self-inverse."""
    return parse_id(listing_id).bitwiseXOR(key).cast("string")


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divides a positive ``dividend`` by ``divisor``, rounding up. Exact over the 64-bit range."""
    return floor_div(dividend - 1, divisor) + 1


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Performs integer division, avoiding the floating-point conversion of ``/``."""
    return F.call_function("div", dividend, F.lit(divisor))
