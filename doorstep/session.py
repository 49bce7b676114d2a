"""Helpers for configuring the Spark session and running actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Options that can only be set when a session starts.
_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning options where Spark's defaults do not suit this data. None of them affects results.
_RUNTIME_OPTIONS = {
    # A page can be hundreds of kilobytes, so a batch of 4096 would overflow a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Spark's default, listed so that it is restored after a job lowers it for smaller tasks.
    "spark.sql.files.maxPartitionBytes": str(128 * 2**20),
    # HTML compresses so well that one megabyte on disk is enough work for a task.
    "spark.sql.files.openCostInBytes": str(2**20),
    # Small batches let the JVM apply the field rules to one batch while Python parses the next.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
    # A run's partition has only a file or two, so one listing task each would be mostly overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Defaults applied by jobs are recorded under this prefix, to distinguish them from user settings.
_APPLIED_DEFAULT_PREFIX = "spark.doorstep.filledIn."


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Gets or creates a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("doorstep").config(
        map=_STARTUP_OPTIONS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_options(
    spark: SparkSession, overrides: dict[str, str] | None = None
) -> None:
    """Applies the default runtime options, skipping any that the user has set.

    A job's ``overrides`` take precedence over the defaults and values applied by earlier jobs.
    """
    for name, value in (_RUNTIME_OPTIONS | (overrides or {})).items():
        current = spark.conf.get(name, None)
        if current != value and current in (
            None,
            spark.conf.get(_APPLIED_DEFAULT_PREFIX + name, None),
        ):
            spark.conf.set(name, value)
            spark.conf.set(_APPLIED_DEFAULT_PREFIX + name, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Returns the session's shuffle partition count, for work that AQE coalesces poorly."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Runs independent Spark actions concurrently, so none waits for another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
