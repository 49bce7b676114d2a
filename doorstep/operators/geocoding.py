"""Fill missing postcodes from stored geocoder responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.postcodes import (
    address_district,
    address_key,
    district,
    geocoded_postcode,
    postcode_area,
)
from doorstep.functions.responses import has_status
from doorstep.functions.text import is_non_empty, null_to_empty, empty_to_null
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import first_per_key, get_latest_listings, once_per
from doorstep.operators.run_requests import with_run_settings
from doorstep.schemas import ROW_KEY, RUN_LISTING_KEY
from doorstep.settings import DEFAULTS, Settings

_RESPONSE_ORDER = ("requested_at", "response_id")


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """Extract each response's ``address_key`` and ``postcode`` (``''`` for a miss or failure)."""
    return responses.select(
        F.col("address_query").alias("address_key"),
        *_RESPONSE_ORDER,
        geocoded_postcode(F.col("status"), F.col("body")).alias("postcode"),
    )


def build_postcode_lookup(responses: DataFrame) -> DataFrame:
    """Map each requested ``address_key`` to the ``postcode`` from its earliest response."""
    earliest = first_per_key(responses, ["address_query"], _RESPONSE_ORDER)
    return parse_geocoder_responses(earliest).drop(*_RESPONSE_ORDER)


def cache_entries(answers: DataFrame) -> DataFrame:
    """Return each key's earliest response and request count. ``answers`` must be deduplicated."""
    earliest = F.min(F.struct(*_RESPONSE_ORDER, "postcode")).alias("earliest")
    per_key = answers.groupBy("address_key").agg(
        earliest, F.count("*").alias("requests")
    )
    return per_key.select(
        "address_key", "earliest.postcode", "earliest.response_id", "requests"
    )


def with_locations(
    df: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``location_name`` of each row's run, which lookups strip from the address."""
    return with_run_settings(df, runs, defaults, "location_name")


def with_address_keys(
    df: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``address_key`` to look up; null for rows that have a postcode or no address."""
    return _add_address_key(with_locations(df, runs, defaults))


def with_postcode_lookups(
    df: DataFrame, runs: DataFrame, postcodes: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Add ``address_key`` and its ``postcode``: ``''`` for a miss, null if never requested."""
    return _join_postcodes(with_locations(df, runs, defaults), postcodes)


def coalesce_postcode() -> Column:
    """Return the row's own postcode, else the one from ``with_postcode_lookups``, else ``''``."""
    return F.coalesce(empty_to_null("postal_code_raw"), "postcode", F.lit(""))


def fill_missing_postcodes(
    df: DataFrame, runs: DataFrame, postcodes: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Fill an empty ``postal_code_raw`` from the geocoder response for the row's address."""
    return fill_postcodes_with_location(
        with_locations(df, runs, defaults), postcodes
    ).select(df.columns)


def fill_postcodes_with_location(df: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Fill missing postcodes for rows that already have ``location_name``, then drop that column."""
    filled = _join_postcodes(df, postcodes).withColumn(
        "postal_code_raw", coalesce_postcode()
    )
    return filled.select([name for name in df.columns if name != "location_name"])


def backfill_missing_postcodes(
    raw: DataFrame, runs: DataFrame, postcodes: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return the lookup outcome for each raw row that has an address but no postcode."""
    pending = once_per(raw.where(_needs_lookup()), ROW_KEY)
    outcome = (
        F.when(F.col("address_key") == "", "no_key")
        .when(F.isnull("postcode"), "unasked")
        .when(F.col("postcode") == "", "miss")
        .otherwise("found")
    )
    return with_postcode_lookups(pending, runs, postcodes, defaults).select(
        *ROW_KEY,
        "property_id",
        "address_key",
        null_to_empty("postcode").alias("postcode"),
        outcome.alias("outcome"),
    )


def waiting_rows(
    raw: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw rows that have an ``address_key`` but no postcode, including duplicates."""
    keyed = with_address_keys(raw.where(_needs_lookup()), runs, defaults)
    return keyed.where(F.col("address_key") != "")


def find_unrequested_addresses(
    raw: DataFrame, runs: DataFrame, responses: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return address keys never sent to the geocoder, with their pending row and listing counts."""
    pending = once_per(waiting_rows(raw, runs, defaults), ROW_KEY)
    per_key = pending.groupBy("address_key").agg(
        F.count("*").alias("waiting_rows"),
        F.count_distinct("property_id").alias("listings"),
        F.min("scrape_timestamp").alias("first_needed"),
    )
    requested_keys = responses.select(
        F.col("address_query").alias("address_key")
    ).distinct()
    return lookup_join(per_key, requested_keys, ["address_key"], "left_anti")


def find_false_misses(responses: DataFrame) -> DataFrame:
    """Return keys cached as misses that never got an HTTP 200 response or were resolved later.

    ``postcode`` comes from the earliest response that has one; if it is null, retry the request.
    """
    parsed = responses.withColumn(
        "postcode", geocoded_postcode(F.col("status"), F.col("body"))
    )
    sort_key = F.struct(*_RESPONSE_ORDER)
    is_hit = F.col("postcode") != ""
    per_key = parsed.groupBy(F.col("address_query").alias("address_key")).agg(
        F.min_by(is_hit, sort_key).alias("is_cached"),
        F.min_by("status", sort_key).alias("first_status"),
        F.min_by("postcode", F.when(is_hit, sort_key)).alias("postcode"),
        F.max(has_status(200)).alias("was_answered"),
    )
    is_false_miss = ~F.col("is_cached") & (
        F.isnotnull("postcode") | ~F.col("was_answered")
    )
    return per_key.where(is_false_miss).select(
        "address_key", "first_status", "postcode"
    )


def find_conflicting_postcodes(raw: DataFrame) -> DataFrame:
    """Return listings whose postcode district differs from the one at the end of their address."""
    listings = get_latest_listings(
        raw, "property_address", "postal_code_raw"
    ).withColumns(
        {
            "address_district": address_district("property_address"),
            "postcode_district": district("postal_code_raw"),
        }
    )
    same_area = postcode_area("address_district") == postcode_area("postcode_district")
    conflicts = listings.where(F.col("address_district") != F.col("postcode_district"))
    return conflicts.withColumn("same_area", same_area)


def _add_address_key(df: DataFrame) -> DataFrame:
    key = F.when(
        _needs_lookup(), address_key("property_address", F.col("location_name"))
    )
    return df.withColumn("address_key", key).drop("location_name")


def _join_postcodes(df: DataFrame, postcodes: DataFrame) -> DataFrame:
    lookup = postcodes.where(F.col("address_key") != "").select(
        "address_key", "postcode"
    )
    return lookup_join(
        _add_address_key(df), lookup, ["address_key"], "left", spread_by=RUN_LISTING_KEY
    )


def _needs_lookup() -> Column:
    return ~is_non_empty("postal_code_raw") & is_non_empty("property_address")
