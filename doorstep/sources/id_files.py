"""Read and write newline-delimited ID lists, as plain files or ``run_id=<run>`` partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.ordering import OrderedGroups
from doorstep.sources.layout import NO_CHECKSUM_OPTIONS, sort_for_partitioned_write


def write_id_lists(ids: DataFrame, path: str, place: str) -> None:
    """Write each run's ``property_id`` values ordered by ``place``. Empty runs get no partition."""
    write_sorted_id_lists(sort_for_partitioned_write(ids, "run_id", place), path)


def write_sorted_id_lists(ids: DataFrame, path: str) -> None:
    """Write IDs that are already sorted by run and position, within and across partitions."""
    lines_df = ids.select("run_id", "property_id")
    lines_df.write.options(**NO_CHECKSUM_OPTIONS).partitionBy("run_id").text(path)


def read_id_lists(
    spark: SparkSession, path: str, run_id: int | None = None
) -> DataFrame:
    """Read a text file of any name and size, or a directory of them, as an ``id_file_lines`` table.

    If ``run_id`` is omitted, it is inferred from each file's partition directory. Each run's files
    are ordered by name.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")
    partition_run_id = F.regexp_extract(
        file_path, r"/run_id=(-?[0-9]+)/[^/]*\z", 1
    ).try_cast("bigint")
    missing_run_id_error = F.raise_error(
        F.concat(F.lit("Name the run (--run-id) to resume from "), file_path)
    )
    positioned_df = lines_df.select(
        F.coalesce(
            F.lit(run_id).cast("bigint"), partition_run_id, missing_run_id_error
        ).alias("run_id"),
        file_path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # Stable across retries: a task always reads its text blocks in the same order.
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    ordered_groups = OrderedGroups.of(
        positioned_df, ["run_id"], ["file", "block", "place"]
    )
    return ordered_groups.with_position("line_no").rows.select(
        "run_id", "line_no", "line_text"
    )
