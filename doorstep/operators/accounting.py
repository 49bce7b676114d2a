"""Per-run reconciliation of listing ids: saved rows, failed ids, retries and outages."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import page_fields
from doorstep.functions.dates import seconds_between
from doorstep.functions.responses import is_valid_page
from doorstep.operators.collection import (
    limit_first_occurrences,
    get_first_occurrences,
    sightings,
)
from doorstep.operators.extraction import with_fields_if_good
from doorstep.operators.id_lists import parse_listed_ids
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordering import OrderedGroups
from doorstep.operators.run_requests import filter_by_run_action, validate_requests
from doorstep.schemas import FETCH_ORDER, RUN_LISTING_KEY
from doorstep.workspace import materialize


def fetch_results(detail_pages: DataFrame) -> DataFrame:
    """Return the fetch result per run and listing. ``failure`` is null if it produced a raw row."""
    is_valid = F.col("good")
    responses = with_fields_if_good(detail_pages, page_fields.verdict()).select(
        *RUN_LISTING_KEY,
        *FETCH_ORDER,
        "status",
        "good",
        F.isnull("reason").alias("parses"),
    )
    sort_key = F.struct(*FETCH_ORDER)
    first_valid_parses = F.min_by("parses", F.when(is_valid, sort_key))
    failure = F.when(first_valid_parses.isNull(), "no_good_response").when(
        ~first_valid_parses, "not_parsed"
    )
    return (
        responses.distinct()
        .groupBy(*RUN_LISTING_KEY)
        .agg(
            failure.alias("failure"),
            F.count("*").alias("responses"),
            F.max_by("status", sort_key).alias("last_status"),
        )
    )


def unresolved(
    search_pages: DataFrame, id_lines: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Return each run's discovered or listed ids that produced no raw row, with the ``reason``."""
    discovered_ids = sightings(search_pages)
    listed_ids = parse_listed_ids(id_lines)
    known_ids = discovered_ids.select(*RUN_LISTING_KEY).union(
        listed_ids.select(*RUN_LISTING_KEY)
    )
    reason = F.when(F.isnull("responses"), "never_requested").otherwise(
        F.col("failure")
    )
    return (
        known_ids.distinct()
        .join(fetch_results(detail_pages), list(RUN_LISTING_KEY), "left")
        .select(
            *RUN_LISTING_KEY,
            reason.alias("reason"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
            "last_status",
        )
        .where(F.isnotnull("reason"))
    )


def summarise_runs(
    runs: DataFrame,
    search_pages: DataFrame,
    id_lines: DataFrame,
    detail_pages: DataFrame,
) -> DataFrame:
    """Return a summary of each accepted run that started searching or reading its id file."""
    discovered_ids = materialize(get_first_occurrences(search_pages))
    work_lists = (
        filter_by_run_action("search", discovered_ids, runs),
        limit_first_occurrences(filter_by_run_action("test", discovered_ids, runs)),
        filter_by_run_action("resume", parse_listed_ids(id_lines), runs),
    )
    work_items = reduce(
        DataFrame.union, (df.select(*RUN_LISTING_KEY) for df in work_lists)
    )
    results = lookup_join(
        work_items, fetch_results(detail_pages), RUN_LISTING_KEY, "left"
    )

    # Union all inputs to the summary so that a single aggregation computes it.
    is_saved = F.isnotnull("responses") & F.isnull("failure")
    has_started = F.lit(True).alias("began")
    events = [
        results.select("run_id", is_saved.alias("is_saved")),
        search_pages.select(
            "run_id", F.col("fetched_at").alias("searched_at"), has_started
        ),
        id_lines.select("run_id", has_started),
        detail_pages.select("run_id", "fetched_at"),
    ]
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
        .groupBy("run_id")
        .agg(
            F.max("began").alias("began"),
            F.count("is_saved").alias("listed"),
            F.count_if("is_saved").alias("saved"),
            seconds_between(F.min("searched_at"), F.max("searched_at")).alias(
                "search_seconds"
            ),
            seconds_between(F.min("fetched_at"), F.max("fetched_at")).alias(
                "detail_seconds"
            ),
        )
    )
    accepted_runs = validate_requests(runs).where(F.isnotnull("action"))
    num_listed = F.col("listed")
    num_saved = F.col("saved")
    outcome = (
        F.when(num_listed == 0, "no_ids")
        .when(num_saved == 0, "nothing_saved")
        .otherwise("done")
    )
    return (
        totals.where("began")
        .join(accepted_runs, "run_id")
        .select(
            "run_id",
            "action",
            "listed",
            "saved",
            (num_listed - num_saved).alias("failed"),
            outcome.alias("outcome"),
            "search_seconds",
            "detail_seconds",
        )
    )


def _get_response_statuses(detail_pages: DataFrame) -> DataFrame:
    """Return deduplicated response keys with the validity flag ``good``."""
    return detail_pages.select(
        *RUN_LISTING_KEY, *FETCH_ORDER, is_valid_page().alias("good")
    ).distinct()


def retries_per_run(detail_pages: DataFrame) -> DataFrame:
    """Count each run's listings that were fetched on the first attempt, after retries or never."""
    responses = materialize(
        _get_response_statuses(detail_pages).withColumn("order", F.struct(*FETCH_ORDER))
    )
    sort_key, first_attempt, first_valid = map(F.col, ("order", "first", "first_good"))
    first_responses = responses.groupBy(*RUN_LISTING_KEY).agg(
        F.min(sort_key).alias("first"),
        F.min(F.when(F.col("good"), sort_key)).alias("first_good"),
    )
    # Count each listing once, at its first response.
    is_first_attempt = sort_key == first_attempt
    is_recovered = is_first_attempt & (first_valid > first_attempt)
    recovery_seconds = seconds_between("first.fetched_at", "first_good.fetched_at")
    return (
        lookup_join(responses, first_responses, RUN_LISTING_KEY)
        .groupBy("run_id")
        .agg(
            F.count_if(is_first_attempt).alias("listings"),
            F.count_if(is_first_attempt & F.col("good")).alias("at_once"),
            F.count_if(is_recovered).alias("recovered"),
            F.count_if(is_first_attempt & first_valid.isNull()).alias("lost"),
            F.count("*").alias("responses"),
            F.count_if(sort_key > first_valid).alias("needless"),
            F.avg(F.when(is_recovered, recovery_seconds)).alias(
                "mean_recovery_seconds"
            ),
        )
    )


def find_outages(detail_pages: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive invalid responses within a run.

    Uses gaps-and-islands grouping: the responses in a streak, and the valid response that ends
    it, are all preceded by the same number of valid responses.
    """
    is_valid = F.col("good")
    ordered = OrderedGroups.of(
        _get_response_statuses(detail_pages), ["run_id"], FETCH_ORDER
    )
    running_counts = ordered.with_running_total(
        "good_so_far", is_valid.cast("int")
    ).rows
    streaks = running_counts.groupBy(
        "run_id", F.col("good_so_far") - is_valid.cast("int")
    ).agg(
        F.min(F.struct(*FETCH_ORDER)).alias("first"),
        F.max(F.when(~is_valid, F.col("fetched_at"))).alias("ended_at"),
        F.count_if(~is_valid).alias("responses"),
        F.count_distinct(F.when(~is_valid, F.col("property_id"))).alias("listings"),
        F.max(is_valid).alias("recovered"),
    )
    return streaks.where(F.col("responses") >= min_failures).select(
        "run_id",
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.fetched_at").alias("started_at"),
        "ended_at",
        "responses",
        "listings",
        "recovered",
    )
