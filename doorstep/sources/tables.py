"""Readers for the crawl tables, each stored as a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.schemas import TABLES
from doorstep.session import apply_default_options

# Limit the micro-batch size when a stream starts with a large backlog.
_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    apply_default_options(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    apply_default_options(spark)
    # The file source rejects a plain path to a single file but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", _BATCH_BYTES
    )
    # The default maxFileAge skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
