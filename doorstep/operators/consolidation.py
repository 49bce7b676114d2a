"""Merge all records of a listing into one raw row, backfilling missing fields."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.text import is_non_empty
from doorstep.schemas import RAW_COLUMNS

# Columns that the merge adds to the raw schema.
PROVENANCE_COLUMNS = ("first_scraped", "last_scraped", "sources", "restored_fields")

_FIELDS = sorted(set(RAW_COLUMNS) - {"property_id", "scrape_timestamp"})


def merge_listing_records(**sources: DataFrame) -> DataFrame:
    """Merge the named sources of raw rows by listing, taking each field's latest non-empty value.

    Ties go to the greatest value. ``restored_fields`` lists fields backfilled from older records.
    Every aggregate is a min or max, so hot keys are partially aggregated before the shuffle.
    """
    records = reduce(
        DataFrame.union,
        (
            df.select(*RAW_COLUMNS, F.lit(name).alias("source"))
            for name, df in sources.items()
        ),
    )
    valid_records = records.where(
        is_non_empty("property_id") & is_non_empty("scrape_timestamp")
    )
    latest_value_sql = "max(if({0} != '', struct(scrape_timestamp AS seen, {0} AS value), null)) AS {0}"
    merged = valid_records.groupBy("property_id").agg(
        *(F.expr(latest_value_sql.format(name)) for name in _FIELDS),
        F.min("scrape_timestamp").alias("first_scraped"),
        F.max("scrape_timestamp").alias("last_scraped"),
        F.array_compact(
            F.array(
                *(
                    F.when(F.max(F.col("source") == name), name)
                    for name in sorted(sources)
                )
            )
        ).alias("sources"),
    )
    restored = (
        F.when(F.col(f"{name}.seen") < F.col("last_scraped"), name) for name in _FIELDS
    )
    return merged.withColumns(
        {
            "restored_fields": F.array_compact(F.array(*restored)),
            **{name: F.col(f"{name}.value") for name in _FIELDS},
        }
    )
