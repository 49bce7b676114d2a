"""Values individual listings against comparable listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.operators.market import (
    beds,
    get_priced_listings,
    get_listings_with_floor_area,
)
from doorstep.operators.quantiles import exact_median, with_median
from doorstep.settings import DEFAULTS
from doorstep.workspace import materialize

_PEER_GROUP_KEYS = ["district", "beds"]

# Makes the median absolute deviation of normal data comparable to its standard deviation.
_MAD_PER_SIGMA = 0.6745


def best_value(
    raw: DataFrame, min_price: int = DEFAULTS.min_price, top: int = 10
) -> DataFrame:
    """Return the ``top`` listings with the lowest price per square foot in each district.

    Spark applies the rank limit within each task before the shuffle.
    """
    listings = materialize(get_listings_with_floor_area(raw, min_price))
    rank_window = Window.partitionBy("district").orderBy(
        "price_per_sq_ft", "property_id"
    )
    ranked = listings.withColumn("value_rank", F.row_number().over(rank_window))
    medians = exact_median(listings, ["district"], "price_per_sq_ft", "district_median")
    return (
        ranked.where(F.col("value_rank") <= top)
        .join(medians, "district")
        .select(
            "district",
            "value_rank",
            "property_id",
            "price",
            "floor_sq_ft",
            "price_per_sq_ft",
            "district_median",
        )
    )


def comparables(
    raw: DataFrame, min_price: int = DEFAULTS.min_price, count: int = 5
) -> DataFrame:
    """Find each listing's nearest peers by floor area and compute the price they imply.

    Within a peer group, listings with the same floor area share their nearest neighbours
    (excluding themselves), so neighbours are computed once per floor area. Ties are broken by id,
    so the only candidates are the first ``count + 1`` ids of each floor area, up to ``count``
    distinct floor areas away on either side. Floor areas are integers up to 100,000, which bounds
    the partition size of the window over them.
    """
    size_keys = [*_PEER_GROUP_KEYS, "floor_sq_ft"]
    listings = materialize(get_listings_with_floor_area(raw, min_price, beds()))
    id_rank = F.row_number().over(Window.partitionBy(*size_keys).orderBy("property_id"))
    candidate_struct = F.struct("floor_sq_ft", "property_id", "price_per_sq_ft")
    candidates_by_size = (
        listings.withColumn("place", id_rank)
        .where(F.col("place") <= count + 1)
        .groupBy(*size_keys)
        .agg(F.collect_list(candidate_struct).alias("firsts"))
    )
    size_window = (
        Window.partitionBy(*_PEER_GROUP_KEYS)
        .orderBy("floor_sq_ft")
        .rowsBetween(-count, count)
    )
    distances = F.transform(
        "nearby",
        lambda candidate: F.struct(
            F.abs(candidate["floor_sq_ft"] - F.col("floor_sq_ft")).alias("distance"),
            candidate["property_id"].alias("id"),
            candidate["price_per_sq_ft"].alias("rate"),
        ),
    )
    nearest = candidates_by_size.withColumn(
        "nearby", F.flatten(F.collect_list("firsts").over(size_window))
    ).select(
        *size_keys, F.slice(F.sort_array(distances), 1, count + 1).alias("nearest")
    )
    without_self = F.filter(
        "nearest", lambda candidate: candidate["id"] != F.col("property_id")
    )
    neighbours = F.slice(without_self, 1, count)
    total_rate = F.aggregate("others.rate", F.lit(0.0), lambda acc, rate: acc + rate)
    mean_rate = F.try_divide(total_rate, F.size("others"))
    return (
        lookup_join(listings, nearest, size_keys)
        .withColumn("others", neighbours)
        .select(
            "property_id",
            "price",
            F.col("others.id").alias("comparable_ids"),
            (mean_rate * F.col("floor_sq_ft")).alias("implied_price"),
        )
    )


def find_price_outliers(
    raw: DataFrame, min_group_size: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Find listings whose log price has a modified z-score beyond ``threshold`` among peers."""
    listings = materialize(
        get_priced_listings(raw, 1, beds()).withColumn("log_price", F.log("price"))
    )
    centred = materialize(
        with_median(
            listings, _PEER_GROUP_KEYS, "log_price", "centre", size="group_size"
        )
        .where(F.col("group_size") >= min_group_size)
        .withColumn("offset", F.col("log_price") - F.col("centre"))
        .withColumn("deviation", F.abs("offset"))
    )
    z_score = F.try_divide(_MAD_PER_SIGMA * F.col("offset"), "spread")
    return (
        with_median(centred, _PEER_GROUP_KEYS, "deviation", "spread")
        .select(
            "property_id",
            *_PEER_GROUP_KEYS,
            "price",
            "group_size",
            z_score.alias("score")
        )
        .where(F.abs("score") > threshold)
    )
