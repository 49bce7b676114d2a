"""Streaming cleaning, postcode lookup and price tracking for raw listings.

These jobs keep no state outside their tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.numbers import parse_price
from doorstep.functions.text import is_non_empty
from doorstep.operators import cleaning
from doorstep.operators.geocoding import (
    coalesce_postcode,
    build_postcode_lookup,
    with_postcode_lookups,
)
from doorstep.schemas import CLEAN_COLUMNS, ROW_KEY, SCRAPE_ORDER, text_schema
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.stored_tables import MergedTable, StoredTable
from doorstep.sources.tables import read_tables, stream_table
from doorstep.streaming.runner import run_available_now
from doorstep.workspace import materialize, output_folder, table_folder


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each batch's cleaned rows to ``clean`` and its filter counts to ``funnel``."""
    folder = table_folder(spark, output_dir, "clean_listings")
    schema = f"run_id bigint, row_no bigint, {text_schema(CLEAN_COLUMNS)}"
    clean_table = StoredTable(spark, f"{folder}/clean", schema)
    funnel_table = StoredTable(spark, f"{folder}/funnel")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = cleaning.add_filter_flags(batch_df, settings)
        clean_df = cleaning.clean_checked(flagged_df, settings, *ROW_KEY)
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        counts = flagged_df.agg(batch_id_col, *cleaning.funnel_counts())
        run_concurrently(
            spark,
            lambda: clean_table.append_batch(clean_df, batch_id),
            lambda: funnel_table.append_batch(counts, batch_id),
        )

    run_available_now(
        stream_table(spark, data_dir, "raw_listings"),
        f"{folder}/checkpoint",
        process_batch,
    )
    return clean_table.read()


def stream_postcode_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each row's postcode to ``completed`` and queue addresses to geocode in ``unasked``."""
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "postcode_lookup")
    schema = "run_id bigint, row_no bigint, property_id string, postal_code string, origin string"
    completed_table = StoredTable(spark, f"{folder}/completed", schema)
    pending_table = _pending_addresses_table(spark, output_dir)
    runs, geocode_responses = read_tables(
        spark, data_dir, "crawl_runs", "geocode_responses"
    )
    postcodes = materialize(build_postcode_lookup(geocode_responses))
    origin = (
        F.when(is_non_empty("postal_code_raw"), "row")
        .when(is_non_empty("postcode"), "lookup")
        .otherwise("none")
    )
    postcode_cols = coalesce_postcode().alias("postal_code"), origin.alias("origin")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = materialize(
            with_postcode_lookups(batch_df, runs, postcodes, settings)
        )
        results = enriched_df.select(*ROW_KEY, "property_id", *postcode_cols)
        pending_df = enriched_df.where(
            is_non_empty("address_key") & F.isnull("postcode")
        ).select("address_key")
        run_concurrently(
            spark,
            lambda: completed_table.append_batch(results, batch_id),
            lambda: pending_table.merge(pending_df.distinct()),
        )

    raw_listings = stream_table(spark, data_dir, "raw_listings")
    addresses = raw_listings.select(
        *ROW_KEY, "property_id", "property_address", "postal_code_raw"
    )
    run_available_now(addresses, f"{folder}/checkpoint", process_batch)
    return completed_table.read()


def read_pending_addresses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the distinct addresses queued by ``stream_postcode_lookup``."""
    return _pending_addresses_table(spark, output_dir).read()


def _pending_addresses_table(spark: SparkSession, output_dir: str) -> MergedTable:
    path = f"{output_dir}/postcode_lookup/unasked"
    return MergedTable(
        spark, path, ["address_key"], DataFrame.distinct, "address_key string"
    )


def stream_price_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each listing's first, latest and peak price into ``prices``, based on scrape time."""
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "price_watch")
    price_struct = F.struct(*SCRAPE_ORDER, "price")
    price_updates = (
        stream_table(spark, data_dir, "raw_listings")
        .withColumn("price", parse_price("price"))
        .where(F.col("price") > 0)
        .select(
            "property_id",
            price_struct.alias("first"),
            price_struct.alias("latest"),
            F.col("price").alias("peak_price"),
        )
    )
    prices_table = _prices_table(spark, output_dir)
    run_available_now(
        price_updates,
        f"{folder}/checkpoint",
        lambda batch_df, _: prices_table.merge(_aggregate_prices(batch_df)),
    )
    return read_price_watch(spark, output_dir)


def read_price_watch(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the prices stored by ``stream_price_watch``, one row per listing."""
    return (
        _prices_table(spark, output_dir)
        .read()
        .select(
            "property_id",
            F.col("first.price").alias("first_price"),
            F.col("latest.price").alias("latest_price"),
            "peak_price",
            (F.col("peak_price") - F.col("latest.price")).alias("reduction"),
            F.col("latest.scrape_timestamp").alias("last_scraped"),
        )
    )


def _prices_table(spark: SparkSession, output_dir: str) -> MergedTable:
    price_struct_type = (
        "struct<scrape_timestamp string, run_id bigint, row_no bigint, price bigint>"
    )
    schema = f"property_id string, first {price_struct_type}, latest {price_struct_type}, peak_price bigint"
    path = f"{output_dir}/price_watch/prices"
    return MergedTable(spark, path, ["property_id"], _aggregate_prices, schema)


def _aggregate_prices(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("property_id").agg(
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.max("peak_price").alias("peak_price"),
    )
