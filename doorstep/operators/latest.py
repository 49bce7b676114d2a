"""Deduplicate by key, keeping the first, the last or an arbitrary row.

Spark applies a ``row_number() = 1`` filter in every task before the shuffle, so a hot key
contributes at most one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName
from doorstep.schemas import SCRAPE_ORDER


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by``."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def once_per(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``. Outperforms ``dropDuplicates`` on rows with large text columns."""
    return first_per_key(rows, keys, keys[-1:])


def get_latest_listings(raw: DataFrame, *fields: ColumnOrName) -> DataFrame:
    """Return ``property_id`` and ``fields`` from each listing's latest raw row.

    The fields are computed first to avoid shuffling large text columns.
    """
    projected = raw.select("property_id", *fields, *SCRAPE_ORDER)
    return last_per_key(projected, ["property_id"], SCRAPE_ORDER).drop(*SCRAPE_ORDER)


def newest_stated(field: str) -> Column:
    """Aggregate raw rows to the latest non-blank value of ``field``, or null if there is none."""
    is_non_blank = F.col(field).cast("string").rlike(r"(?U)\S")
    return F.max_by(field, F.when(is_non_blank, F.struct(*SCRAPE_ORDER))).alias(field)
