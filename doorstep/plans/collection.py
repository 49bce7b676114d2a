"""Jobs that use search pages and id lists to report what runs found and plan further requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators import collection, id_lists, search_planning
from doorstep.operators.price_bands import balance_bands
from doorstep.schemas import RUN_LISTING_KEY
from doorstep.session import get_shuffle_partitions
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.id_files import write_sorted_id_lists
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import execution_folder


def collect_listing_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each run's distinct ids in first-seen order, and write the lists as text files."""
    first_seen = collection.get_first_occurrences(
        read_table(spark, data_dir, "search_pages")
    )
    # Write cost is dominated by the file count, so partitions are not coalesced by size.
    ids = collection.sort_by_occurrence(first_seen, get_shuffle_partitions(first_seen))
    sorted_ids = ids.rows.sortWithinPartitions(*ids.keys, *ids.order)
    write_sorted_id_lists(sorted_ids, execution_folder(spark, output_dir, "ids"))
    return ids.with_position("position").rows.select(
        *RUN_LISTING_KEY,
        "position",
        F.col("fetch_id").alias("first_fetch_id"),
        "pages_seen"
    )


def read_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved id files as ordered work lists, flagging duplicates and invalid ids."""
    return id_lists.build_work_lists(read_table(spark, data_dir, "id_file_lines"))


def id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each saved id list into at most 25 contiguous batches, one per fetcher."""
    return id_lists.build_contiguous_batches(
        read_table(spark, data_dir, "id_file_lines")
    )


def id_batch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``id_batches`` batches as one row per entry, which scales to any list length."""
    return id_lists.assign_batches(read_table(spark, data_dir, "id_file_lines"))


def known_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ids from all sources into one registry, flagging those not yet fetched."""
    sources = read_tables(
        spark, data_dir, "search_pages", "id_file_lines", "raw_listings", "detail_pages"
    )
    return collection.build_id_registry(*sources)


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's collected ids with the site's reported total, and count missing pages."""
    return collection.coverage(read_table(spark, data_dir, "search_pages"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches that return the same listings, so that redundant ones can be dropped."""
    pages, runs = read_tables(spark, data_dir, "search_pages", "crawl_runs")
    return collection.find_overlapping_searches(pages, runs)


def pagination_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each first result page into its pagination URLs, flagging those already fetched."""
    return search_planning.expand_pagination(
        read_table(spark, data_dir, "search_pages")
    )


def visit_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan each run's next requests: price segments for a large search, otherwise pagination."""
    pages, runs = read_tables(spark, data_dir, "search_pages", "crawl_runs")
    return search_planning.plan_visits(pages, runs, settings)


def replay_price_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay price segment bisection to find ranges that are unfetched or over the result cap."""
    pages, runs = read_tables(spark, data_dir, "search_pages", "crawl_runs")
    return search_planning.replay_segments(pages, runs, settings)


def missing_search_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the search, segment and page URLs that each full run still has to fetch."""
    pages, runs = read_tables(spark, data_dir, "search_pages", "crawl_runs")
    return search_planning.find_outstanding_requests(pages, runs, settings)


def balanced_price_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bisect price bands until each band's known listings fit in one search or one result page."""
    return balance_bands(
        read_table(spark, data_dir, "raw_listings"), settings.price_breakpoints
    )
