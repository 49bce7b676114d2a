"""Archive-wide summaries whose size stays fixed as the archive grows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.json_arrays import parse_string_array
from doorstep.functions.numbers import parse_price
from doorstep.functions.postcodes import area_label
from doorstep.functions.text import normal_form
from doorstep.operators.latest import get_latest_listings
from doorstep.operators.market import ALL
from doorstep.settings import DEFAULTS
from doorstep.workspace import materialize

# Sketches of 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a breakpoint is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def listing_sketches(raw: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the listing ids in each postal area and month."""
    area = area_label("postal_code_raw").alias("postal_area")
    month = F.substring("scrape_timestamp", 1, 7).alias("scrape_month")
    sketch = F.hll_sketch_agg(F.xxhash64("property_id"), _SKETCH_BITS)
    return raw.groupBy(area, month).agg(sketch.alias("sketch"))


def _estimate_distinct_listings() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listings")


def distinct_listing_cube(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings by area and month, with subtotals and a grand total."""
    keys = ["postal_area", "scrape_month"]
    return sketches.cube(*keys).agg(_estimate_distinct_listings()).fillna(ALL, keys)


def distinct_listings_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct listings per area over an inclusive range of ``yyyy-MM`` months."""
    in_range = sketches.where(F.col("scrape_month").between(first_month, last_month))
    return in_range.groupBy("postal_area").agg(_estimate_distinct_listings())


def estimate_quantile_breakpoints(
    raw: DataFrame, min_price: int = DEFAULTS.min_price, num_bands: int = 24
) -> DataFrame:
    """Estimate price quantiles that split listings into equal-size bands, per area and overall."""
    listings = get_latest_listings(raw, "postal_code_raw", "price").select(
        area_label("postal_code_raw").alias("postal_area"),
        parse_price("price").alias("price"),
    )
    quantiles = [i / num_bands for i in range(1, num_bands)]
    return (
        listings.where(F.col("price") >= min_price)
        .rollup("postal_area")
        .agg(
            F.count("*").alias("listings"),
            F.percentile_approx("price", quantiles, _QUANTILE_ACCURACY).alias("cuts"),
        )
        .select(
            "postal_area", "listings", F.posexplode("cuts").alias("at", "breakpoint")
        )
        .select(
            "postal_area", (F.col("at") + 1).alias("cut_no"), "listings", "breakpoint"
        )
        .fillna(ALL, ["postal_area"])
    )


def find_common_features(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the features that account for at least ``min_share`` of all mentions.

    Each task pre-aggregates its feature strings before the shuffle, which keeps exact counts cheap.
    """
    raw_features = raw.select(
        F.explode(parse_string_array("features_json")).alias("wording")
    )
    features = materialize(
        raw_features.groupBy("wording")
        .count()
        .groupBy(normal_form("wording").alias("feature"))
        .agg(F.sum("count").alias("mentions"))
    ).where(F.col("feature") != "")
    with_total = features.withColumn(
        "total_mentions", features.agg(F.sum("mentions")).scalar()
    )
    return with_total.where(F.col("mentions") / F.col("total_mentions") >= min_share)
