"""Plan each run's search requests from the result counts on its stored pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import ceil_div
from doorstep.functions.price_ranges import (
    can_split,
    halves,
    bisection_path,
    contains_price,
    price_range,
    ranges_between,
)
from doorstep.functions.responses import is_valid_page
from doorstep.functions.search_results import (
    listing_ids,
    page_url,
    result_count,
    segment_bounds,
    segment_url,
)
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import first_per_key
from doorstep.operators.run_requests import filter_by_run_action, resolve_run_setting
from doorstep.schemas import FETCH_ORDER
from doorstep.session import get_shuffle_partitions
from doorstep.settings import DEFAULTS, PAGE_SIZE, RESULT_CAP, TEST_RUN_IDS, Settings
from doorstep.workspace import materialize

_REQUEST_KEY = ["run_id", "url"]
_PAGES_PER_BLOCK = 100_000


def expand_pagination(search_pages: DataFrame) -> DataFrame:
    """Expand each first result page into the URLs of pages 2 onwards, with a ``fetched`` flag."""
    responses = materialize(_get_first_good_responses(search_pages))
    first_pages = responses.where(~F.col("url").rlike("[?&]pn="))
    pages = _explode_page_numbers(first_pages).select(
        "run_id",
        F.col("url").alias("base_url"),
        "page_no",
        page_url("url", "page_no").alias("page_url"),
    )
    fetched_pages = responses.withColumnRenamed("url", "page_url")
    return pages.join(fetched_pages, ["run_id", "page_url"], "left").select(
        *pages.columns, F.isnotnull("result_count").alias("fetched")
    )


def plan_visits(
    search_pages: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Plan each run's next requests: price segments if over the result cap, otherwise more pages.

    Test runs are never segmented, and need no further requests if the first page has enough ids.
    """
    responses = _get_first_good_responses(
        search_pages, F.size(listing_ids("html")).alias("id_count")
    )
    searches = materialize(_get_search_responses(responses, runs, defaults))
    segments = searches.select(
        *_REQUEST_KEY, F.posexplode("segments").alias("at", "segment")
    ).select(
        "run_id",
        (F.col("at") + 1).cast("bigint").alias("step_no"),
        F.lit("segment").alias("kind"),
        segment_url("url", "segment.price_min", "segment.price_max").alias("url"),
    )
    is_test_complete = F.col("test_mode") & (F.col("id_count") >= TEST_RUN_IDS)
    pages = _explode_page_numbers(
        searches.where(F.isnull("segments") & ~is_test_complete)
    ).select("run_id", F.col("page_no") - 1, F.lit("page"), page_url("url", "page_no"))
    return segments.union(pages)


def replay_segments(
    search_pages: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's required price segments and outcomes, bisecting those over the cap."""
    return _get_reached_segments(
        materialize(_get_first_good_responses(search_pages)), runs, defaults
    )


def find_outstanding_requests(
    search_pages: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return the requests that each full search is known to need but has no valid response for.

    ``kind`` is ``search``, ``segment`` or ``page``. The pages of a split segment are covered by its
    child segments. ``beyond_cap`` flags pages past the last one the site is known to populate.
    """
    responses = materialize(_get_first_good_responses(search_pages))
    search_runs = filter_by_run_action("search", runs, runs)
    segments = materialize(_get_reached_segments(responses, search_runs, defaults))
    unsegmented = _get_search_responses(responses, search_runs, defaults).where(
        F.isnull("segments")
    )
    leaf_segments = segments.where(F.col("outcome").isin("complete", "over_cap"))
    columns = *_REQUEST_KEY, "result_count"
    pages = _explode_page_numbers(
        unsegmented.select(*columns).union(leaf_segments.select(*columns))
    )
    beyond_cap = F.col("page_no") > RESULT_CAP // PAGE_SIZE
    required_requests = (
        search_runs.select(
            "run_id", F.col("search_url").alias("url"), F.lit("search").alias("kind")
        )
        .union(segments.select(*_REQUEST_KEY, F.lit("segment")))
        .withColumn("beyond_cap", F.lit(False))
        .union(
            pages.select(
                "run_id", page_url("url", "page_no"), F.lit("page"), beyond_cap
            )
        )
    )
    return required_requests.join(responses, _REQUEST_KEY, "left_anti")


def _get_reached_segments(
    responses: DataFrame, runs: DataFrame, defaults: Settings
) -> DataFrame:
    over_cap = responses.where(F.col("result_count") > RESULT_CAP)
    planned = _get_search_responses(over_cap, runs, defaults).withColumnRenamed(
        "url", "search_url"
    )
    searches = materialize(
        planned.select(
            "run_id", "search_url", F.array_distinct("segments").alias("roots")
        )
    )
    root_segments = searches.select(
        "run_id", "search_url", F.inline("roots"), F.lit(0).alias("depth")
    )
    split_segments = _find_split_segments(over_cap, searches)
    child_ranges = F.array(*halves(F.col("segment")))
    child_segments = split_segments.select(
        "run_id", "search_url", F.inline(child_ranges), "halvings"
    )
    reached_segments = (
        root_segments.where(F.isnotnull("price_min"))
        .union(child_segments)
        .withColumn("url", segment_url("search_url", "price_min", "price_max"))
        .groupBy(*_REQUEST_KEY, "price_min", "price_max")
        .agg(F.min("depth").alias("depth"))
    )
    outcome = (
        F.when(F.isnull("result_count"), "missing")
        .when(F.col("result_count") <= RESULT_CAP, "complete")
        .when(can_split(F.struct("price_min", "price_max")), "split")
        .otherwise("over_cap")
    )
    return reached_segments.join(responses, _REQUEST_KEY, "left").withColumn(
        "outcome", outcome
    )


def _find_split_segments(over_cap: DataFrame, searches: DataFrame) -> DataFrame:
    """Find stored over-cap segments whose ancestors, up to a planned root, are all over the cap.

    ``halvings`` counts the segment and its ancestors, so it equals the depth of its children.
    """
    bounds = segment_bounds("url")
    splittable = (
        lookup_join(over_cap, searches, ["run_id"])
        .where(F.col("url") == segment_url("search_url", *bounds.values()))
        .select(
            "run_id",
            "search_url",
            "roots",
            price_range(*bounds.values()).alias("segment"),
        )
        .where(can_split(F.col("segment")))
    )
    price_min = F.col("segment.price_min")
    paths = (
        splittable.withColumn(
            "root",
            F.explode(F.filter("roots", lambda root: contains_price(root, price_min))),
        )
        .withColumn("path", bisection_path(F.col("root"), price_min))
        .withColumn("halvings", F.array_position("path", F.col("segment")).cast("int"))
        .withColumn("ancestor", F.explode(F.slice("path", 1, F.col("halvings"))))
    )
    ancestors = splittable.select("run_id", F.col("segment").alias("ancestor"))
    return (
        lookup_join(paths, ancestors, ["run_id", "ancestor"], "left_semi")
        .groupBy("run_id", "search_url", "root", "segment", "halvings")
        .count()
        .where(F.col("count") == F.col("halvings"))
    )


def _get_first_good_responses(
    search_pages: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the ``result_count`` of the earliest valid response for each run and URL."""
    responses = search_pages.where(is_valid_page()).select(
        *_REQUEST_KEY,
        *FETCH_ORDER,
        result_count("html").alias("result_count"),
        *extra_columns,
    )
    return first_per_key(responses, _REQUEST_KEY, FETCH_ORDER).drop(*FETCH_ORDER)


def _get_search_responses(
    responses: DataFrame, runs: DataFrame, defaults: Settings
) -> DataFrame:
    """Return each run's initial search response and ``segments`` to request (null if unsegmented)."""
    searches = runs.select(
        "run_id", F.col("search_url").alias("url"), "test_mode", "price_breakpoints"
    )
    must_segment = (F.col("result_count") > RESULT_CAP) & ~F.col("test_mode")
    segments = F.when(
        must_segment, ranges_between(resolve_run_setting("price_breakpoints", defaults))
    )
    search_responses = responses.join(searches, _REQUEST_KEY)
    return search_responses.withColumn("segments", segments).drop("price_breakpoints")


def _explode_page_numbers(searches: DataFrame) -> DataFrame:
    """Return one row per ``page_no``, from 2 to the last page of each search.

    The reported result count is unbounded, so page ranges are split into blocks and repartitioned
    across tasks before being exploded.
    """
    last_page = ceil_div(F.col("result_count"), PAGE_SIZE)
    start = F.col("block_start")
    block_starts = F.sequence(F.lit(2), last_page, F.lit(_PAGES_PER_BLOCK))
    page_numbers = F.sequence(start, F.least(start + _PAGES_PER_BLOCK - 1, last_page))
    return (
        searches.where(F.col("result_count") > PAGE_SIZE)
        .select(
            *_REQUEST_KEY, "result_count", F.explode(block_starts).alias("block_start")
        )
        .repartition(get_shuffle_partitions(searches), *_REQUEST_KEY, "block_start")
        .withColumn("page_no", F.explode(page_numbers))
    )
