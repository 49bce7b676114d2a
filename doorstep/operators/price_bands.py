"""Compute price bands that fit the site's result cap, based on previously scraped listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import parse_price
from doorstep.functions.price_ranges import (
    breakpoint_array,
    can_split,
    halves,
    bisection_path,
    contains_price,
    midpoint,
    ranges_between,
)
from doorstep.operators.latest import get_latest_listings
from doorstep.settings import PAGE_SIZE, PRICE_BREAKPOINTS, RESULT_CAP


def balance_bands(
    raw_df: DataFrame,
    breakpoints: tuple[int | None, ...] = PRICE_BREAKPOINTS,
    caps: Sequence[int] = (RESULT_CAP, PAGE_SIZE),
) -> DataFrame:
    """For each cap, recursively bisect bands with too many listings and return the leaf bands.

    A band never has more listings than its parent, so bisection reaches every band over the cap.
    The result is therefore the initial bands plus the halves of bands that need splitting,
    excluding any that need splitting themselves.
    """

    def needs_split() -> Column:
        return can_split(F.col("band")) & (F.col("listings") > F.col("cap"))

    def build_candidate(band: Column, count: Column, depth: Column) -> Column:
        return F.struct(
            band.alias("band"), count.alias("listings"), depth.alias("depth")
        )

    band, count, lower_count, depth = map(
        F.col, ("band", "listings", "in_lower_half", "depth")
    )
    lower, upper = halves(band)
    unsplit_band = F.array(build_candidate(band, count, depth))
    child_bands = F.array(
        build_candidate(lower, lower_count, depth + 1),
        build_candidate(upper, count - lower_count, depth + 1),
    )
    candidates = F.when(needs_split(), child_bands).when(depth == 0, unsplit_band)
    return (
        _count_listings_at_all_depths(raw_df, breakpoints)
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .select("cap", F.inline(candidates))
        .where(~needs_split())
        .select("cap", "band.*", "listings", "depth")
    )


def _count_listings_at_all_depths(
    raw_df: DataFrame, breakpoints: tuple[int | None, ...]
) -> DataFrame:
    """Count the listings in each initial band and in all of its non-empty sub-bands."""
    price = F.col("price")
    initial_bands = ranges_between(breakpoint_array(breakpoints))
    price_counts_df = (
        get_latest_listings(raw_df, parse_price("price").alias("price"))
        .groupBy("price")
        .count()
    )
    # Add a zero-count placeholder to each initial band so empty bands stay in the result.
    placeholders_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(initial_bands["price_min"]), F.lit(0)
    )
    path = bisection_path(F.col("start"), price)
    lower_count = F.when(price < midpoint(F.col("band")), F.col("count")).otherwise(0)
    return (
        price_counts_df.union(placeholders_df)
        .withColumn(
            "start",
            F.explode(
                F.filter(initial_bands, lambda band: contains_price(band, price))
            ),
        )
        .select("price", "count", F.posexplode(path).alias("depth", "band"))
        .groupBy("band", "depth")
        .agg(
            F.sum("count").alias("listings"), F.sum(lower_count).alias("in_lower_half")
        )
    )
