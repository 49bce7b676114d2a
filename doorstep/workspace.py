"""Job output locations and shared storage for intermediate results."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources.folders import next_numbered_folder

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doorstep-"))
    return configured_dir or sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{shared_folder(spark)}/doorstep-{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the folder for an output that every execution of a job updates."""
    folder = f"{output_folder(spark, output_dir)}/{name}"
    log.info("Updating %s", folder)
    return folder


def execution_folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return a new numbered folder for the output of a single job execution."""
    folder = next_numbered_folder(spark, output_folder(spark, output_dir), label)
    log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet instead of a checkpoint.

    This enables column pruning and gives Spark accurate size statistics when it decides
    whether to broadcast the result.
    """
    return write_and_reload(
        df, f"{output_folder(df.sparkSession)}-staged", *partition_by
    )


def write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
