"""Jobs that extract the raw table from stored detail pages."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.extraction import (
    extract_work_list_entries,
    extract_listings,
    get_rejected_responses,
    format_scrape_timestamp,
)
from doorstep.operators.geocoding import build_postcode_lookup
from doorstep.schemas import RAW_COLUMNS, RUN_LISTING_KEY, text_schema
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.folders import write_report
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import (
    execution_folder,
    output_folder,
    stage,
    table_folder,
    write_and_reload,
)

FIRST_PASS_END = datetime(2025, 12, 25, tzinfo=timezone.utc)


def extract_raw_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract each run's listings, quarantine failed pages and report both counts.

    A single partitioned write produces ``listings/outcome=saved`` (the raw table) and
    ``listings/outcome=failed``.
    """
    pages = read_table(spark, data_dir, "detail_pages")
    runs, geocodes = read_tables(spark, data_dir, "crawl_runs", "geocode_responses")
    folder = execution_folder(spark, output_dir, "extraction")
    is_saved = F.isnull("reason")
    metrics = Observation()
    outcome = F.when(is_saved, "saved").otherwise("failed").alias("outcome")
    listings = (
        extract_listings(pages, runs, build_postcode_lookup(geocodes), settings)
        .select("run_id", *RAW_COLUMNS, "fetch_id", "reason", outcome)
        .observe(
            metrics,
            F.count_if(is_saved).alias("saved"),
            F.count("reason").alias("failed"),
        )
    )
    reloaded = write_and_reload(listings, f"{folder}/listings", "outcome")
    write_report(spark, folder, metrics.get)
    return reloaded.where("outcome = 'saved'").select("run_id", *RAW_COLUMNS)


def rejected_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine successful responses that yield no raw row in ``rejected_pages``, with HTML."""
    quarantine = StoredTable(spark, table_folder(spark, output_dir, "rejected_pages"))
    quarantine.replace(
        get_rejected_responses(read_table(spark, data_dir, "detail_pages"))
    )
    return quarantine.read().select("fetch_id", *RUN_LISTING_KEY, "reason")


def extract_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Incrementally append missing listings to ``raw``, with the pass number in ``written_in``.

    Pages of listings already in the table are not reread, and their rows are not rewritten.
    """
    pages = read_table(spark, data_dir, "detail_pages")
    runs, geocodes = read_tables(spark, data_dir, "crawl_runs", "geocode_responses")
    schema = f"run_id bigint, {text_schema(RAW_COLUMNS)}, written_in int"
    table = StoredTable(spark, table_folder(spark, output_dir, "raw"), schema)
    finished_passes = len(table.current_folders())
    if fetched_before:
        pages = pages.where(F.col("fetched_at") < F.lit(fetched_before))
    existing_keys = table.read().select(*RUN_LISTING_KEY)
    missing_keys = stage(
        pages.select(*RUN_LISTING_KEY)
        .distinct()
        .join(existing_keys, [*RUN_LISTING_KEY], "left_anti")
    )
    new_rows = extract_work_list_entries(
        missing_keys, pages, runs, build_postcode_lookup(geocodes), settings
    )
    table.append(new_rows.withColumn("written_in", F.lit(finished_passes + 1)))
    return table.read()


def restart_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stopped_at: datetime = FIRST_PASS_END,
) -> DataFrame:
    """Extract the pages fetched before ``stopped_at``, then restart and append missing listings.

    ``written_in`` is 1 for responses fetched before ``stopped_at`` and 2 otherwise, regardless of
    how many times the extraction has been interrupted since.
    """
    folder = output_folder(spark, output_dir)
    if not StoredTable(spark, f"{folder}/raw").exists():
        extract_missing(spark, data_dir, folder, settings, fetched_before=stopped_at)
    is_before_cutoff = F.col("scrape_timestamp") < format_scrape_timestamp(
        F.lit(stopped_at)
    )
    listings = extract_missing(spark, data_dir, folder, settings)
    return listings.withColumn("written_in", F.when(is_before_cutoff, 1).otherwise(2))
