"""Asking price aggregations by location, month, agent, feature and lease. All medians are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import listing_fields as fields
from doorstep.functions.dates import parse_date_prefix
from doorstep.functions.numbers import parse_price
from doorstep.functions.postcodes import district, postcode_area
from doorstep.functions.text import normal_form, empty_to_null
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import last_per_key, get_latest_listings
from doorstep.operators.quantiles import exact_median, exact_quantiles, with_median
from doorstep.schemas import SCRAPE_ORDER
from doorstep.settings import DEFAULTS
from doorstep.workspace import materialize

# Placeholder for a dimension that is aggregated over in a rollup row.
ALL = "*"


def beds() -> Column:
    """Return the bedroom count used to group comparable listings."""
    return fields.room_count("num_beds_raw").alias("beds")


def get_priced_listings(
    raw_df: DataFrame, min_price: int, *extra_cols: Column | str
) -> DataFrame:
    """Return the latest listings with a valid ``district`` and ``price``, plus ``extra_cols``."""
    listings_df = get_latest_listings(raw_df, "postal_code_raw", "price", *extra_cols)
    return _filter_valid_district_and_price(listings_df, min_price)


def get_listings_with_floor_area(
    raw_df: DataFrame, min_price: int, *extra_cols: Column | str
) -> DataFrame:
    """Filter ``get_priced_listings`` to rows with a floor area and add ``price_per_sq_ft``."""
    listings_df = get_priced_listings(
        raw_df, min_price, fields.floor_area().alias("floor_sq_ft"), *extra_cols
    )
    with_floor_area_df = listings_df.where(F.isnotnull("floor_sq_ft"))
    return with_floor_area_df.withColumn(
        "price_per_sq_ft", F.col("price") / F.col("floor_sq_ft")
    )


def _filter_valid_district_and_price(df: DataFrame, min_price: int) -> DataFrame:
    return (
        df.withColumns(
            {"district": district("postal_code_raw"), "price": parse_price("price")}
        )
        .where(F.isnotnull("district") & (F.col("price") >= max(min_price, 1)))
        .withColumn("postal_area", postcode_area("district"))
        .drop("postal_code_raw")
    )


def price_rollup(raw_df: DataFrame, min_price: int = DEFAULTS.min_price) -> DataFrame:
    """Roll up price statistics by market, area, district and bedroom count within a district."""
    dimensions = ["postal_area", "district", "beds"]
    keys = ["level", *dimensions]
    rollup_levels = [
        F.struct(
            F.lit(level).alias("level"),
            *dimensions[:depth],
            *(F.lit(ALL).alias(dimension) for dimension in dimensions[depth:]),
        )
        for depth, level in enumerate(("all", "area", "district", "beds"))
    ]
    listings_df = materialize(
        get_priced_listings(raw_df, min_price, beds()).select(*dimensions, "price")
    )
    exploded_df = listings_df.select(F.inline(F.array(*rollup_levels)), "price")
    probabilities = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}
    quartiles_df = exact_quantiles(exploded_df, keys, "price", probabilities)
    stats_df = exploded_df.groupBy(*keys).agg(
        F.count("*").alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
    return stats_df.join(quartiles_df, keys).select(
        *keys,
        "listings",
        "min_price",
        "p25",
        "median_price",
        "p75",
        "max_price",
        "mean_price",
    )


def monthly_trend(raw_df: DataFrame, min_price: int = DEFAULTS.min_price) -> DataFrame:
    """Compute each area's monthly median price and like-for-like change from the prior month."""
    month = F.trunc(parse_date_prefix("scrape_timestamp"), "month").alias("month_start")
    scrapes_df = raw_df.select(
        "property_id", month, *SCRAPE_ORDER, "postal_code_raw", "price"
    )
    dated_df = scrapes_df.where(F.isnotnull("month_start"))
    monthly_df = last_per_key(dated_df, ["property_id", "month_start"], SCRAPE_ORDER)
    priced_df = _filter_valid_district_and_price(monthly_df, min_price)

    # Rows are already deduplicated to one per listing and month, so window partitions stay small.
    listing_window = Window.partitionBy("property_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(listing_window) == F.add_months(
        "month_start", -1
    )
    log_change = F.when(
        is_consecutive, F.log(F.col("price") / F.lag("price").over(listing_window))
    )
    keys = ["postal_area", "month_start"]
    changes_df = materialize(
        priced_df.select(*keys, "price", log_change.alias("change"))
    )
    like_for_like_df = changes_df.groupBy(*keys).agg(
        F.count("change").alias("matched"),
        F.exp(F.avg("change")).alias("like_for_like"),
    )
    medians_df = exact_median(
        changes_df, keys, "price", "median_price", size="listings"
    )
    return medians_df.join(like_for_like_df, keys).select(
        *keys, "listings", "median_price", "matched", "like_for_like"
    )


def broker_shares(raw_df: DataFrame, min_price: int = DEFAULTS.min_price) -> DataFrame:
    """Compute each agent's market share, rank and median price by area, plus its overall stats."""
    listings_df = materialize(
        get_priced_listings(raw_df, min_price, "broker_name")
        .select(
            "postal_area",
            empty_to_null(normal_form("broker_name")).alias("broker"),
            "price",
        )
        .where(F.isnotnull("broker"))
    )
    areas = F.explode(F.array("postal_area", F.lit(ALL)))
    exploded_df = listings_df.withColumn("postal_area", areas)
    stats_df = materialize(
        exact_median(
            exploded_df,
            ["postal_area", "broker"],
            "price",
            "median_price",
            size="listings",
        )
    )
    by_area_df = stats_df.where(F.col("postal_area") != ALL)
    overall_df = stats_df.where(F.col("postal_area") == ALL).select(
        "broker",
        F.col("listings").alias("overall_listings"),
        F.col("median_price").alias("overall_median_price"),
    )
    ranked_df = lookup_join(
        by_area_df, _compute_shares_and_ranks(by_area_df), ["postal_area", "listings"]
    )
    return lookup_join(ranked_df, overall_df, ["broker"]).select(
        "postal_area",
        "broker",
        "listings",
        "share",
        "area_rank",
        "median_price",
        "overall_listings",
        "overall_median_price",
    )


def _compute_shares_and_ranks(brokers_df: DataFrame) -> DataFrame:
    """Compute the market share and rank for each distinct listing count in each area.

    An area with n listings has fewer than sqrt(2n) distinct counts, for any number of agents.
    """
    ties_df = brokers_df.groupBy("postal_area", "listings").count()
    area_window = Window.partitionBy("postal_area")
    tie_count = F.col("count")
    higher_ranked_count = (
        F.sum(tie_count).over(area_window.orderBy(F.desc("listings"))) - tie_count
    )
    return ties_df.select(
        "postal_area",
        "listings",
        (
            F.col("listings") / F.sum(F.col("listings") * tie_count).over(area_window)
        ).alias("share"),
        (higher_ranked_count + 1).cast("int").alias("area_rank"),
    )


def feature_premiums(
    raw_df: DataFrame, min_price: int = DEFAULTS.min_price
) -> DataFrame:
    """Compute each feature's frequency and median price relative to comparable local listings."""
    listings_df = materialize(
        get_priced_listings(raw_df, min_price, beds(), "features_json").select(
            "district", "beds", "price", fields.distinct_features().alias("features")
        )
    )
    relative_prices_df = materialize(
        with_median(listings_df, ["district", "beds"], "price", "usual_price").select(
            "features", F.try_divide("price", "usual_price").alias("relative_price")
        )
    )
    features_df = relative_prices_df.select(
        F.explode("features").alias("feature"), "relative_price"
    )
    medians_df = exact_median(
        features_df,
        ["feature"],
        "relative_price",
        "median_relative_price",
        size="listings",
    )
    share = F.col("listings") / listings_df.agg(F.count("*")).scalar()
    return medians_df.select(
        "feature", "listings", share.alias("share"), "median_relative_price"
    )


def lease_discounts(
    raw_df: DataFrame, min_price: int = DEFAULTS.min_price
) -> DataFrame:
    """Compute the median price per square foot by remaining lease term, in ten-year buckets.

    Prices are reported both in absolute terms and relative to the district median.
    """
    years = F.regexp_extract("tenure", r"(?U)\(([0-9]{1,4})\s+years?\)", 1).try_cast(
        "int"
    )
    decade = F.when(
        fields.stated_tenure() == "Leasehold", (F.floor(years / 10) * 10).cast("int")
    )
    listings_df = materialize(
        get_listings_with_floor_area(raw_df, min_price, "tenure").select(
            "district",
            F.col("price_per_sq_ft").alias("rate"),
            decade.alias("years_from"),
        )
    )
    leases_df = materialize(
        with_median(listings_df, ["district"], "rate", "district_rate")
        .where(F.isnotnull("years_from"))
        .withColumn("relative_rate", F.try_divide("rate", "district_rate"))
        .unpivot("years_from", ["rate", "relative_rate"], "measure", "value")
    )
    medians_df = exact_median(
        leases_df, ["years_from", "measure"], "value", "median", size="listings"
    )
    return medians_df.groupBy("years_from").agg(
        F.max("listings").alias("listings"),
        *(
            F.max(F.when(F.col("measure") == measure, F.col("median"))).alias(
                f"median_{measure}"
            )
            for measure in ("rate", "relative_rate")
        ),
    )
