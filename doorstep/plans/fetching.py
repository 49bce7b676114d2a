"""Jobs that plan which requests the crawler should make."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import fetch_planning, result_cards, search_cover
from doorstep.sources.tables import read_table, read_tables


def recrawl_schedule(
    spark: SparkSession, data_dir: str, stale_percent: int = 25
) -> DataFrame:
    """Schedule each search's next crawl from its rate of new, removed and repriced listings."""
    raw, runs = read_tables(spark, data_dir, "raw_listings", "crawl_runs")
    return fetch_planning.build_crawl_schedule(raw, runs, stale_percent)


def reusable_pages(
    spark: SparkSession, data_dir: str, max_age_days: int = 30
) -> DataFrame:
    """Check whether each id found by a run has a stored page recent enough to reuse."""
    search_pages, detail_pages = read_tables(
        spark, data_dir, "search_pages", "detail_pages"
    )
    return fetch_planning.plan_page_requests(search_pages, detail_pages, max_age_days)


def photo_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate gallery photos, keeping the largest size seen, and flag stock images."""
    return fetch_planning.plan_photo_requests(
        read_table(spark, data_dir, "raw_listings")
    )


def search_cover_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select searches and price segments that cover every known listing in few page requests."""
    return search_cover.plan_searches(read_table(spark, data_dir, "search_pages"))


def result_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new and repriced listings from search result cards, without their detail pages."""
    search_pages, raw = read_tables(spark, data_dir, "search_pages", "raw_listings")
    return result_cards.compare_with_archive(
        result_cards.get_latest_cards(search_pages), raw
    )
