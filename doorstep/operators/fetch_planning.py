"""Plan upcoming requests to avoid refetching data that is already stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.dates import to_utc_date
from doorstep.functions.json_arrays import parse_string_array
from doorstep.functions.numbers import floor_div
from doorstep.functions.responses import is_valid_page
from doorstep.operators.collection import sightings
from doorstep.operators.entities import STOCK_PHOTO_THRESHOLD
from doorstep.operators.history import changes_between_runs, full_crawls
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordering import OrderedGroups
from doorstep.schemas import RUN_LISTING_KEY
from doorstep.workspace import stage

# Captures the width and height from a photo's URL path.
_PHOTO_SIZE_PATTERN = r"/([0-9]{1,9})/([0-9]{1,9})/[^/]*\z"


def build_crawl_schedule(
    raw: DataFrame,
    runs: DataFrame,
    stale_percent: int,
    default_wait_days: int = 28,
    max_wait_days: int = 90,
) -> DataFrame:
    """Estimate the date by which each search's changes reach ``stale_percent`` of its listings.

    A search's change rate is its ``changes`` (listings added, removed or repriced between crawls)
    divided by its ``listing_days`` (each crawl's listing count times the days until the next). A
    search crawled on only one day has no rate yet and uses ``default_wait_days``.
    """
    listings = raw.groupBy("run_id").agg(
        F.count_distinct("property_id").alias("listings")
    )
    changes = (
        changes_between_runs(raw, runs)
        .groupBy("run_id")
        .agg(F.count("*").alias("changes"))
    )
    crawls = full_crawls(raw, runs).withColumn("day", to_utc_date("started_at"))
    ordered_crawls = OrderedGroups.of(crawls, ["search_url"], ["started_at", "run_id"])
    searches = (
        ordered_crawls.with_neighbours("day")
        .rows.join(listings, "run_id")
        .join(changes, "run_id", "left")
        .groupBy("search_url")
        .agg(
            F.count("*").alias("crawls"),
            F.max("day").alias("last_crawl"),
            F.zeroifnull(F.sum("changes")).alias("changes"),
            F.zeroifnull(
                F.sum(F.col("listings") * F.datediff("next.day", "day"))
            ).alias("listing_days"),
        )
    )
    days_until_stale = floor_div(
        F.col("listing_days") * stale_percent, F.col("changes") * 100
    )
    wait_days = (
        F.when(F.col("listing_days") == 0, default_wait_days)
        .when(F.col("changes") == 0, max_wait_days)
        .otherwise(
            F.least(F.greatest(days_until_stale, F.lit(1)), F.lit(max_wait_days))
        )
        .cast("int")
    )
    return searches.withColumns(
        {"wait_days": wait_days, "due_on": F.date_add("last_crawl", wait_days)}
    )


def plan_page_requests(
    search_pages: DataFrame, detail_pages: DataFrame, max_age_days: int
) -> DataFrame:
    """Classify the detail page of each id that a run found as ``new``, ``stale`` or ``reuse``.

    A valid response from an earlier UTC day, in any run, can be reused for ``max_age_days``. The
    window has one row per day, so a listing that appears in every run does not cause skew.
    """
    day = to_utc_date("fetched_at").alias("day")
    listing_day_key = ["property_id", "day"]
    found = sightings(search_pages).groupBy(*RUN_LISTING_KEY)
    found = stage(
        found.agg(F.min("fetched_at").alias("fetched_at")).select(*RUN_LISTING_KEY, day)
    )
    fetches = detail_pages.where(is_valid_page()).select(
        "property_id", day, day.alias("fetched_on")
    )
    prior_days_window = (
        Window.partitionBy("property_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_fetches = (
        fetches.unionByName(found.select(listing_day_key), allowMissingColumns=True)
        .groupBy(listing_day_key)
        .agg(F.max("fetched_on").alias("fetched_on"))
        .select(
            *listing_day_key,
            F.max("fetched_on").over(prior_days_window).alias("last_fetched")
        )
    )
    cache_status = (
        F.when(F.isnull("last_fetched"), "new")
        .when(F.datediff("day", "last_fetched") > max_age_days, "stale")
        .otherwise("reuse")
    )
    return lookup_join(found, last_fetches, listing_day_key).select(
        *RUN_LISTING_KEY,
        F.col("day").alias("found_on"),
        "last_fetched",
        cache_status.alias("verdict")
    )


def plan_photo_requests(
    raw: DataFrame, stock_listings: int = STOCK_PHOTO_THRESHOLD
) -> DataFrame:
    """Deduplicate gallery photos by file name, keeping the highest-resolution ``url``.

    Ties go to the greatest URL. Photos in more than ``stock_listings`` listings are marked stock.
    """
    galleries = raw.select("property_id", "all_image_urls_json").distinct()
    urls = F.explode(parse_string_array("all_image_urls_json")).alias("url")
    width, height = (
        F.regexp_extract("url", _PHOTO_SIZE_PATTERN, n).try_cast("bigint")
        for n in (1, 2)
    )
    resolution_key = F.struct(F.zeroifnull(width * height).alias("pixels"), "url")
    return (
        galleries.select("property_id", urls)
        .withColumn("photo", F.substring_index("url", "/", -1))
        .where(F.col("photo") != "")
        .groupBy("photo")
        .agg(
            F.max(resolution_key)["url"].alias("url"),
            F.count_distinct("property_id").alias("listings"),
        )
        .withColumn("is_stock", F.col("listings") > stock_listings)
    )
