"""Text helpers. Whitespace always means Unicode whitespace, which Spark's ``trim`` ignores."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is used."""
    return F.transform(F.array(value), func)[0]


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|\s(?<=\S\s)\s*+\z", "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normal_form(text: ColumnOrName) -> Column:
    """Normalise case and whitespace for comparison."""
    return collapse_whitespace(F.lower(text))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace ``''`` with null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(col_name: str) -> Column:
    """Check that the column is neither null nor ``''``. Supports Parquet predicate pushdown."""
    return F.isnotnull(col_name) & (F.col(col_name) != "")


def remove_substring(text: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this does not ignore a final newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))
