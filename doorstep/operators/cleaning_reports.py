"""Reports on the rows that cleaning drops or modifies, and on the effect of alternative settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import listing_fields as fields
from doorstep.functions.dates import parse_date_prefix
from doorstep.functions.numbers import obfuscate_id
from doorstep.functions.price_ranges import breakpoint_array
from doorstep.functions.text import is_non_empty, null_to_empty
from doorstep.operators.cleaning import (
    FILTERS,
    TEXT_LIMITS,
    add_filter_flags,
    funnel_counts,
    passes_filters,
    join_row_settings,
)
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.schemas import ROW_KEY
from doorstep.settings import DEFAULTS, Settings


def funnel_per_run(
    raw: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Count each run's rows in total and after each filter, using the run's own settings."""
    rows, settings = join_row_settings(once_per(raw, ROW_KEY), runs, defaults)
    return add_filter_flags(rows, settings).groupBy("run_id").agg(*funnel_counts())


def dropped_rows(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the deduplicated raw rows that cleaning drops, with all columns and all ``reasons``."""
    reasons = [
        F.when(~passes_filters(name), "listing_type" if name == "type" else name)
        for name in FILTERS
    ]
    return (
        add_filter_flags(raw, settings)
        .where(~passes_filters(*FILTERS))
        .select(
            *raw.columns,
            F.array_compact(F.array(*reasons)).alias("reasons"),
            "parsed_price"
        )
        .transform(once_per, ROW_KEY)
        .withColumn("first_reason", F.get("reasons", 0))
    )


def repairs_per_broker(raw: DataFrame) -> DataFrame:
    """Count the rows that need each default, inferred value or truncation, per exact broker name."""
    raw_limits = {
        name.replace("square_footage", "square_footage_raw"): max_length
        for name, max_length in TEXT_LIMITS.items()
    }
    repairs = {
        "beds_defaulted": fields.lacks_rooms("num_beds_raw"),
        "baths_defaulted": fields.lacks_rooms("num_baths_raw"),
        "size_from_text": ~is_non_empty("square_footage_raw")
        & (fields.size_in_description() != ""),
        "tenure_unknown": fields.stated_tenure().isNull(),
        "band_unknown": fields.stated_band().isNull(),
        "date_unreadable": parse_date_prefix("date_posted").isNull(),
        "text_cut": F.greatest(
            *(F.length(name) > max_length for name, max_length in raw_limits.items())
        ),
    }
    flagged = raw.withColumns({"broker_name": null_to_empty("broker_name"), **repairs})
    return (
        flagged.select(*ROW_KEY, "broker_name", *repairs)
        .distinct()
        .groupBy("broker_name")
        .agg(
            F.count("*").alias("raw_rows"),
            *(F.count_if(name).alias(name) for name in repairs)
        )
    )


def build_id_mapping(raw: DataFrame, xor_key: int) -> DataFrame:
    """Map each id to its obfuscated and restored forms, flagging invalid ids and collisions."""
    ids = (
        raw.groupBy(F.col("property_id").alias("original_property_id"))
        .agg(F.count_distinct("run_id").alias("runs"))
        .withColumn("property_id", obfuscate_id("original_property_id", xor_key))
    )
    collisions = ids.groupBy("property_id").count().where(F.col("count") > 1)
    return lookup_join(ids, collisions, ["property_id"], "left").select(
        "original_property_id",
        "property_id",
        obfuscate_id("property_id", xor_key).alias("restored_id"),
        F.isnotnull("property_id").alias("valid"),
        F.isnotnull("count").alias("collides"),
        "runs",
    )


def sweep_min_price(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows, listings and runs retained at a minimum price of 0 and at each breakpoint.

    A listing or run is retained if its highest-priced row is, so each is pre-aggregated to the
    highest threshold it meets. Only the few resulting counts are compared with every threshold.
    """
    thresholds = sorted({0, *settings.price_breakpoints} - {None})
    price = F.col("parsed_price")
    price_bucket = F.coalesce(
        *(F.when(price >= threshold, threshold) for threshold in reversed(thresholds))
    )
    rows = add_filter_flags(raw, settings).where(
        passes_filters(*(name for name in FILTERS if name != "price"))
    )
    metric_keys = {
        "kept_rows": ROW_KEY,
        "kept_listings": ["property_id"],
        "kept_runs": ["run_id"],
    }
    metric = (
        F.when(F.grouping("row_no") == 0, "kept_rows")
        .when(F.grouping("property_id") == 0, "kept_listings")
        .otherwise("kept_runs")
    )
    bucket_counts = (
        rows.withColumn("reached", price_bucket)
        .groupingSets(list(metric_keys.values()), *ROW_KEY, "property_id")
        .agg(metric.alias("unit"), F.max("reached").alias("reached"))
        .groupBy("unit", "reached")
        .count()
    )

    def count_retained(metric_name: str) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            is_included = (bucket["unit"] == metric_name) & (
                bucket["reached"] >= F.col("min_price")
            )
            return F.when(is_included, acc + bucket["count"]).otherwise(acc)

        return F.aggregate("tallies", F.lit(0).cast("bigint"), add_bucket).alias(
            metric_name
        )

    # There is at most one count per metric and threshold, so they fit in a single row.
    return (
        bucket_counts.agg(F.collect_list(F.struct("*")).alias("tallies"))
        .withColumn("min_price", F.explode(breakpoint_array(tuple(thresholds))))
        .select("min_price", *map(count_retained, metric_keys))
    )
