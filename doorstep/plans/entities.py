"""Entity resolution jobs for homes and estate agent firms."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import entities, relisting
from doorstep.sources.tables import read_table


def same_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same home (relisted or with multiple agents) by shared photos."""
    return entities.group_homes(read_table(spark, data_dir, "raw_listings"))


def relisted_home_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings of the same home that share no photos, using address, size, text and price."""
    return relisting.find_relisted_homes(read_table(spark, data_dir, "raw_listings"))


def broker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group estate agent name variants and branches into firms by shared phone numbers."""
    return entities.group_brokers(read_table(spark, data_dir, "raw_listings"))
