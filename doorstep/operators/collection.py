"""Stage one: extract listing ids from stored search pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_digits
from doorstep.functions.responses import is_valid_page
from doorstep.functions.search_results import listing_ids, reported_count
from doorstep.operators.id_lists import parse_listed_ids
from doorstep.operators.joins import lookup_join, bloom_semi_join
from doorstep.operators.latest import first_per_key, once_per
from doorstep.operators.ordering import OrderedGroups
from doorstep.operators.run_requests import filter_by_run_action, get_run_ids_for_action
from doorstep.schemas import FETCH_ORDER, RUN_LISTING_KEY
from doorstep.settings import TEST_RUN_IDS
from doorstep.workspace import materialize

_OCCURRENCE_ORDER = (*FETCH_ORDER, "place")


def sightings(search_pages: DataFrame) -> DataFrame:
    """Return one row per id per valid response, including duplicates. Supports streaming."""
    return search_pages.where(is_valid_page()).select(
        "run_id",
        *FETCH_ORDER,
        F.posexplode(listing_ids("html")).alias("place", "property_id"),
    )


def get_first_occurrences(search_pages: DataFrame) -> DataFrame:
    """Return each id's first occurrence in each run and the number of pages it appeared on."""
    pages = search_pages.where(is_valid_page()).select(
        "run_id", *FETCH_ORDER, listing_ids("html").alias("ids")
    )
    return (
        once_per(pages, ["fetch_id"])
        .select(
            "run_id", *FETCH_ORDER, F.posexplode("ids").alias("place", "property_id")
        )
        .groupBy(*RUN_LISTING_KEY)
        .agg(
            F.min(F.struct(*_OCCURRENCE_ORDER)).alias("first"),
            F.count("*").alias("pages_seen"),
        )
        .select(*RUN_LISTING_KEY, "first.*", "pages_seen")
    )


def get_first_occurrences_for_action(
    action: str, search_pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each id's first occurrence in each run with ``action``, without shuffling pages.

    Pages are not counted here, so no shuffle is needed to deduplicate them either.
    """
    pages = bloom_semi_join(
        search_pages, get_run_ids_for_action(action, runs), ["run_id"]
    )
    return filter_by_run_action(
        action,
        first_per_key(sightings(pages), RUN_LISTING_KEY, _OCCURRENCE_ORDER),
        runs,
    )


def sort_by_occurrence(
    first_occurrences: DataFrame, num_slices: int | None = None
) -> OrderedGroups:
    """Sort the output of ``get_first_occurrences`` by occurrence order within each run."""
    return OrderedGroups.of(
        first_occurrences, ["run_id"], _OCCURRENCE_ORDER, num_slices
    )


def occurrence_sort_key() -> Column:
    """Return a key that sorts a run's ``get_first_occurrences`` rows in occurrence order."""
    return F.struct(*_OCCURRENCE_ORDER)


def limit_first_occurrences(
    first_occurrences: DataFrame, limit: int = TEST_RUN_IDS
) -> DataFrame:
    """Keep the earliest ``limit`` ids of each run. Tasks apply the limit before the shuffle."""
    position = F.row_number().over(
        Window.partitionBy("run_id").orderBy(*_OCCURRENCE_ORDER)
    )
    limited = first_occurrences.withColumn("position", position).where(
        F.col("position") <= limit
    )
    return limited.select(*RUN_LISTING_KEY, F.col("position").cast("bigint"))


def build_id_registry(
    search_pages: DataFrame,
    id_lines: DataFrame,
    raw: DataFrame,
    detail_pages: DataFrame,
) -> DataFrame:
    """Return every id found in any source, with the number of runs containing it per source."""
    sources = {
        "search_runs": sightings(search_pages),
        "file_runs": parse_listed_ids(id_lines),
        "raw_runs": raw,
        "page_runs": detail_pages.where(is_valid_page()),
    }
    occurrences = reduce(
        DataFrame.union,
        (
            df.select(
                *RUN_LISTING_KEY,
                *(F.lit(name == source).alias(name) for name in sources),
            )
            for source, df in sources.items()
        ),
    )
    per_run = occurrences.groupBy(*RUN_LISTING_KEY).agg(
        *(F.max(name).alias(name) for name in sources)
    )
    registry = per_run.groupBy("property_id").agg(
        *(F.count_if(name).alias(name) for name in sources), F.count("*").alias("runs")
    )
    never_fetched = (F.col("raw_runs") == 0) & (F.col("page_runs") == 0)
    return registry.withColumn("to_fetch", is_digits("property_id") & never_fetched)


def coverage(search_pages: DataFrame) -> DataFrame:
    """Compare each run's collected id count with the site's reported total; count failed URLs."""
    is_valid = F.col("good")
    responses = materialize(
        search_pages.withColumn("good", is_valid_page())
        .select(
            "run_id",
            "url",
            *FETCH_ORDER,
            "good",
            reported_count("html").alias("reported"),
            F.when(is_valid, listing_ids("html")).otherwise(F.array()).alias("ids"),
        )
        .transform(once_per, ["fetch_id"])
    )
    per_url = responses.groupBy("run_id", "url").agg(
        F.min(F.when(is_valid, F.struct(*FETCH_ORDER, "reported"))).alias("first_good"),
        F.sum(F.size("ids")).alias("sightings"),
    )
    per_run = per_url.groupBy("run_id").agg(
        F.min("first_good")["reported"].alias("reported"),
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("urls"),
        F.count_if(F.isnull("first_good")).alias("lost_urls"),
    )
    id_counts = (
        responses.select("run_id", F.explode("ids"))
        .distinct()
        .groupBy("run_id")
        .count()
    )
    collected = F.coalesce("count", F.lit(0))
    return per_run.join(id_counts, "run_id", "left").select(
        "run_id",
        "reported",
        "sightings",
        collected.alias("collected"),
        "urls",
        "lost_urls",
        F.try_divide(collected, "reported").alias("coverage"),
    )


def find_overlapping_searches(
    search_pages: DataFrame, runs: DataFrame, advert_threshold: int = 50
) -> DataFrame:
    """Return pairs of searches that share listings, with their Jaccard similarity.

    An id that appears in more than ``advert_threshold`` searches is treated as an advert. Adverts
    are filtered out by count before ``collect_list``, which bounds the array size. Listings with
    the same set of searches are aggregated before the search pairs are generated.
    """
    searches = runs.select("run_id", "search_url").where(F.isnotnull("search_url"))
    results = lookup_join(sightings(search_pages), searches, ["run_id"])
    results = materialize(results.select("property_id", "search_url").distinct())
    adverts = (
        results.groupBy("property_id").count().where(F.col("count") > advert_threshold)
    )
    search_sets = materialize(
        lookup_join(results, adverts, ["property_id"], "left_anti")
        .groupBy("property_id")
        .agg(F.sort_array(F.collect_list("search_url")).alias("searches"))
        .groupBy("searches")
        .count()
    )
    members = search_sets.select("*", F.posexplode("searches").alias("at", "search_a"))
    sizes = members.groupBy("search_a").agg(F.sum("count"))
    later_members = F.slice("searches", F.col("at") + 2, advert_threshold)
    pairs = (
        members.select("search_a", F.explode(later_members).alias("search_b"), "count")
        .groupBy("search_a", "search_b")
        .agg(F.sum("count").alias("shared"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, sizes.toDF(f"search_{side}", f"listings_{side}"), [f"search_{side}"]
        )
    union_size = F.col("listings_a") + F.col("listings_b") - F.col("shared")
    return pairs.select(
        "search_a",
        "search_b",
        "listings_a",
        "listings_b",
        "shared",
        (F.col("shared") / union_size).alias("overlap"),
    )
