"""Select a small set of searches that covers every listing, using greedy weighted set cover.

The greedy algorithm repeatedly selects the search with the most uncovered listings per page,
breaking ties by lowest URL. A search's marginal gain can only decrease, so one that outranks every
search it shares an uncovered listing with is guaranteed to be selected before them. Selecting such
searches in any order gives exactly the sequential greedy result.

Searches are partitioned by URL range into blocks of bounded size, which keeps an area's price
segments together. In each iteration, every block selects as many searches as it can independently
of the other blocks. A chain of searches that each outrank the next therefore needs an extra
iteration only where it crosses a block boundary.
"""

from collections import defaultdict
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import floor_div
from doorstep.functions.responses import is_valid_page
from doorstep.functions.search_results import first_page_url, listing_ids
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordering import OrderedGroups
from doorstep.workspace import stage


def plan_searches(search_pages: DataFrame) -> DataFrame:
    """Return every search with its ``pages`` and ``listings`` counts and a ``chosen`` flag.

    Searches are aggregated across runs, and each price segment is a separate search. Pages are
    counted from all responses, listings only from valid ones. ``sole_listings`` counts listings
    that no other chosen search covers; it is positive for every chosen search.
    """
    ids = F.when(is_valid_page(), listing_ids("html")).alias("ids")
    responses = stage(
        search_pages.select(first_page_url("url").alias("search_url"), "url", ids)
    )
    searches = responses.groupBy("search_url").agg(
        F.count_distinct("url").alias("pages")
    )
    search_listings = responses.select(
        "search_url", F.explode("ids").alias("property_id")
    ).distinct()
    coverage = stage(
        lookup_join(_group_into_listing_sets(search_listings), searches, ["search_url"])
    )
    selected = drop_redundant_searches(
        lookup_join(coverage, greedy_set_cover(coverage), ["search_url"])
    )
    listing_counts = coverage.groupBy("search_url").agg(
        F.sum("listings").alias("listings")
    )
    return (
        searches.join(listing_counts, "search_url", "left")
        .join(selected, "search_url", "left")
        .select(
            "search_url",
            "pages",
            F.coalesce("listings", F.lit(0)).alias("listings"),
            F.isnotnull("sole_listings").alias("chosen"),
            F.coalesce("sole_listings", F.lit(0)).alias("sole_listings"),
        )
    )


def _group_into_listing_sets(search_listings: DataFrame) -> DataFrame:
    """Group listings that appear in exactly the same searches into one listing set (``lot``).

    Promoted listings appear in nearly all searches, so the grouping key uses a 128-bit hash of the
    search URLs instead of the full list.
    """
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "search_url")) for seed in range(2)]
    listing_sets = (
        search_listings.groupBy("property_id")
        .agg(F.array(*hash_parts).alias("hash"), F.count("*").alias("searches"))
        .groupBy("hash", "searches")
        .agg(F.min("property_id").alias("lot"), F.count("*").alias("listings"))
        .select("lot", "listings", (F.col("searches") == 1).alias("exclusive"))
    )
    return lookup_join(
        search_listings.withColumnRenamed("property_id", "lot"), listing_sets, ["lot"]
    )


def greedy_set_cover(offers: DataFrame, block_offers: int = 2**16) -> DataFrame:
    """Return the ``search_url`` of each search in the greedy set cover.

    ``offers`` has one row per search and listing set. A search with an ``exclusive`` listing set is
    required in every cover, so iteration stops when only those remain. Each task holds fewer than
    ``2 * block_offers`` rows at a time. This limit does not affect the result.
    """
    selected = offers.where("exclusive").select("search_url")
    offers = stage(
        lookup_join(offers, _assign_blocks(offers, block_offers), ["search_url"])
    )
    while True:
        ranked = stage(
            offers.groupBy("search_url").agg(
                (-F.sum("listings") / F.max("pages")).alias("rank"),
                F.max("exclusive").alias("certain"),
            )
        )
        if ranked.where(~F.col("certain")).isEmpty():
            return selected.distinct()
        newly_selected = stage(
            _sure_winners(
                _with_best_competitor(lookup_join(offers, ranked, ["search_url"]))
            )
        )
        covered_sets = (
            lookup_join(offers, newly_selected, ["search_url"]).select("lot").distinct()
        )
        selected = selected.union(newly_selected)
        offers = stage(lookup_join(offers, covered_sets, ["lot"], "left_anti"))


def _assign_blocks(offers: DataFrame, block_offers: int) -> DataFrame:
    """Assign each search to a ``block``. An oversized search gets its own, with a negative id."""
    sizes = offers.groupBy("search_url").count().withColumn("all", F.lit(0))
    size, end_offset = F.col("count"), F.col("end")
    offsets = (
        OrderedGroups.of(sizes, ["all"], ["search_url"])
        .with_running_total("end", size)
        .rows
    )
    block_id = F.when(size > block_offers, -end_offset).otherwise(
        floor_div(end_offset, block_offers)
    )
    return offsets.select("search_url", block_id.alias("block"))


def _with_best_competitor(ranked_coverage: DataFrame) -> DataFrame:
    """Add ``rival``: the best-ranked search in any other block that covers the same listing set.

    An oversized search is alone in its block and covers all of its listing sets or none, so its
    rows are aggregated into one.
    """
    best_search = F.min(F.struct("rank", "search_url", "block")).alias("bid")
    row_number = F.row_number().over(Window.partitionBy("lot").orderBy("bid"))
    top_two = (
        ranked_coverage.groupBy("lot", "block")
        .agg(best_search)
        .withColumn("place", row_number)
        .where("place <= 2")
    )
    top_searches = top_two.groupBy("lot").agg(F.collect_list("bid").alias("leaders"))
    competitor = F.array_min(
        F.filter("leaders", lambda search: search.block != F.col("block"))
    )
    return (
        lookup_join(ranked_coverage, top_searches, ["lot"])
        .withColumn("lot", F.when(F.col("block") >= 0, F.col("lot")))
        .groupBy("block", "search_url", "pages", "lot")
        .agg(F.sum("listings").alias("listings"), F.min(competitor).alias("rival"))
    )


def _sure_winners(offers: DataFrame) -> DataFrame:
    """Return the searches that each block can independently confirm are in the greedy cover.

    A search outranked by a competitor in another block is deferred, as is any later search that
    shares a listing set with a deferred one.
    """

    def is_outranked(priority: tuple[float, str], competitor: dict | None) -> bool:
        return (
            competitor is not None
            and (competitor["rank"], competitor["search_url"]) < priority
        )

    def solve_block(block: pa.Table) -> pa.Table:
        rows_by_url = defaultdict(list)
        for row in block.to_pylist():
            rows_by_url[row["search_url"]].append(row)
        heap, covered_sets, deferred_sets, selected_urls = (
            [(-inf, url) for url in sorted(rows_by_url)],
            set(),
            set(),
            [],
        )
        while heap:
            rank, url = heappop(heap)
            if not (
                uncovered := [
                    row for row in rows_by_url[url] if row["lot"] not in covered_sets
                ]
            ):
                continue
            listing_sets = {row["lot"] for row in uncovered}
            priority = (
                -sum(row["listings"] for row in uncovered) / uncovered[0]["pages"],
                url,
            )
            if priority > (rank, url):
                heappush(heap, priority)
            elif listing_sets & deferred_sets or any(
                is_outranked(priority, row["rival"]) for row in uncovered
            ):
                deferred_sets |= listing_sets
            else:
                covered_sets |= listing_sets
                selected_urls.append(url)
        return pa.table({"search_url": pa.array(selected_urls, pa.string())})

    return offers.groupBy("block").applyInArrow(solve_block, "search_url string")


def drop_redundant_searches(offers: DataFrame) -> DataFrame:
    """Drop searches made redundant by later selections and return the rest with ``sole_listings``.

    Two searches can make each other redundant, so each listing set retains one search: a required
    one if possible, otherwise the one with the fewest pages. The most expensive redundant search is
    never retained, which guarantees termination.
    """
    while True:
        search_counts = offers.groupBy("lot").count()
        sole_listings = F.sum(F.when(F.col("count") == 1, F.col("listings"))).alias(
            "sole_listings"
        )
        unique_coverage = stage(
            lookup_join(offers, search_counts, ["lot"])
            .groupBy("search_url")
            .agg(sole_listings)
        )
        is_redundant = F.isnull("sole_listings")
        if unique_coverage.where(is_redundant).isEmpty():
            return unique_coverage
        preferred_url = F.min(F.struct(is_redundant, "pages", "search_url"))[
            "search_url"
        ]
        by_listing_set = lookup_join(offers, unique_coverage, ["search_url"]).groupBy(
            "lot"
        )
        retained = (
            by_listing_set.agg(preferred_url.alias("search_url"))
            .select("search_url")
            .distinct()
        )
        offers = stage(lookup_join(offers, retained, ["search_url"]))
