"""Jobs that maintain one current row per listing, for the database and for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.cleaning import clean, typed_listings
from doorstep.operators.consolidation import PROVENANCE_COLUMNS, merge_listing_records
from doorstep.operators.extraction import extract_listings
from doorstep.operators.geocoding import build_postcode_lookup
from doorstep.operators.latest import last_per_key
from doorstep.operators.raw_files import split_records
from doorstep.schemas import CLEAN_COLUMNS, SCRAPE_ORDER, text_schema
from doorstep.session import get_shuffle_partitions
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.stored_tables import MergedTable, StoredTable
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import materialize, output_folder, stage, table_folder

_LAST_SEEN_COLUMNS = ("last_scraped", "last_run_id", "last_row_no")


def upsert_listing_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upserts clean rows into the ``listings`` table in monthly batches, keeping the latest values.

    The upsert is idempotent and does not depend on the order of the batches.
    """
    clean_rows = clean(
        read_table(spark, data_dir, "raw_listings"), settings, *SCRAPE_ORDER
    )
    updates = clean_rows.withColumnsRenamed(
        dict(zip(SCRAPE_ORDER, _LAST_SEEN_COLUMNS))
    ).withColumns(
        {
            "first_scraped": F.col("last_scraped"),
            "month": F.substring("last_scraped", 1, 7),
        }
    )
    # Stage all batches in one pass, so that each merge reads only its own month's partition.
    batches = stage(_merge_latest_values(updates, "month"), "month")
    output_dir = output_folder(spark, output_dir)
    table = _get_listing_table(spark, output_dir)
    months = [
        row.month
        for row in batches.select("month").distinct().orderBy("month").collect()
    ]
    for month in months:
        table.merge(batches.where(F.col("month").eqNullSafe(month)).drop("month"))
    table.compact()
    return read_listing_table(spark, output_dir)


def read_listing_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Reads the table maintained by ``upsert_listing_table``, with one row per listing."""
    listings = _get_listing_table(spark, output_dir).read()
    return listings.select(
        *CLEAN_COLUMNS, "first_scraped", "last_scraped", "last_run_id"
    )


def _get_listing_table(spark: SparkSession, output_dir: str) -> MergedTable:
    string_columns_ddl = text_schema((*CLEAN_COLUMNS, "first_scraped", "last_scraped"))
    schema = f"{string_columns_ddl}, last_run_id bigint, last_row_no bigint"
    merge_keys = ["original_property_id"]
    return MergedTable(
        spark, f"{output_dir}/listings", merge_keys, _merge_latest_values, schema
    )


def _merge_latest_values(updates: DataFrame, *within: str) -> DataFrame:
    latest_values = F.max_by(
        F.struct(*CLEAN_COLUMNS[1:], *_LAST_SEEN_COLUMNS), F.struct(*_LAST_SEEN_COLUMNS)
    )
    merged = updates.groupBy(*within, "original_property_id").agg(
        latest_values.alias("newest"), F.min("first_scraped").alias("first_scraped")
    )
    return merged.select(*within, "original_property_id", "newest.*", "first_scraped")


def publish_typed_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Writes each listing's latest row, cleaned and typed, to ``typed_listings`` by postal area."""
    raw_listings = read_table(spark, data_dir, "raw_listings")
    latest_rows = last_per_key(raw_listings, ["property_id"], SCRAPE_ORDER)
    typed_rows = materialize(typed_listings(clean(latest_rows, settings)))
    table = StoredTable(spark, table_folder(spark, output_dir, "typed_listings"))
    # Range partitioning keeps a small area in one file and spreads a large one over many tasks.
    repartitioned = typed_rows.repartitionByRange(
        get_shuffle_partitions(typed_rows), "postal_area", "property_id"
    )
    table.replace(repartitioned, "postal_area")
    return table.read().select(typed_rows.columns)


def consolidate_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merges the archive, saved CSV files and stored pages into the clean ``consolidated`` table.

    Fields missing from a listing's latest record are filled from earlier records before cleaning.
    """
    archive, files = read_tables(spark, data_dir, "raw_listings", "raw_files")
    pages = read_table(spark, data_dir, "detail_pages")
    runs, geocode_responses = read_tables(
        spark, data_dir, "crawl_runs", "geocode_responses"
    )
    extracted = extract_listings(
        pages, runs, build_postcode_lookup(geocode_responses), settings
    )
    merged = merge_listing_records(
        archive=archive,
        file=split_records(files).where(F.isnull("problem")),
        page=extracted.where(F.isnull("reason")),
    )
    table = StoredTable(spark, table_folder(spark, output_dir, "consolidated"))
    table.replace(
        clean(merged, settings, *PROVENANCE_COLUMNS).select(
            *CLEAN_COLUMNS, *PROVENANCE_COLUMNS
        )
    )
    return table.read()
