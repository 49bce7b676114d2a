"""Market analysis jobs, based on the latest record for each listing."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import estimates, market, valuation
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_table
from doorstep.workspace import table_folder


def district_price_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise asking prices overall and by postal area, district and bedroom count."""
    return market.price_rollup(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def monthly_price_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each postal area's monthly median price and like-for-like change."""
    return market.monthly_trend(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def broker_market_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank estate agents by their share of listings in each postal area."""
    return market.broker_shares(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def feature_price_premium(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's frequency and its price premium over comparable listings."""
    return market.feature_premiums(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def lease_length_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how the price per square foot falls as leases get shorter."""
    return market.lease_discounts(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def best_value_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten listings with the lowest price per square foot in each district."""
    return valuation.best_value(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def comparable_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value each listing from the five closest in size with the same district and bedroom count."""
    return valuation.comparables(
        read_table(spark, data_dir, "raw_listings"), settings.min_price
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers among similar nearby listings, whether typos or real bargains."""
    return valuation.find_price_outliers(read_table(spark, data_dir, "raw_listings"))


def approx_price_breakpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate price breakpoints for the next crawl: 24 bands of roughly equal size per area."""
    raw = read_table(spark, data_dir, "raw_listings")
    return estimates.estimate_quantile_breakpoints(raw, settings.min_price)


def approx_common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently advertised features across the archive."""
    return estimates.find_common_features(read_table(spark, data_dir, "raw_listings"))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listings by area and month from sketches stored in ``listing_sketches``."""
    table = StoredTable(spark, table_folder(spark, output_dir, "listing_sketches"))
    table.replace(
        estimates.listing_sketches(read_table(spark, data_dir, "raw_listings"))
    )
    return estimates.distinct_listing_cube(table.read())
