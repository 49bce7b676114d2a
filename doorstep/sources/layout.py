"""Helpers for writing output partitioned by run or input file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from doorstep.functions.numbers import floor_div
from doorstep.session import get_shuffle_partitions

# Writer options for files that may be edited by hand. On local disk, Hadoop otherwise writes a hidden
# checksum sidecar and refuses to read the file once modified. Other file systems are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Block sizes for distributing a run or file across tasks, in positions or seconds of crawl time.
_POSITIONS_PER_BLOCK = 100_000
_SECONDS_PER_BLOCK = 3600


def sort_for_partitioned_write(
    df: DataFrame, partition_column: str, sort_column: str
) -> DataFrame:
    """Globally sort rows by ``partition_column`` and then ``sort_column``.

    ``sort_column`` must be unique per partition value, and either an integer or a struct whose
    first field is ``fetched_at``. A small output partition fits in one block and produces one file.
    A large one is written by multiple tasks, with file names that sort in row order. The task count
    is fixed because the cost depends on file count, while adaptive coalescing only considers bytes.
    """
    if isinstance(df.schema[sort_column].dataType, IntegralType):
        block_id = floor_div(F.col(sort_column), _POSITIONS_PER_BLOCK)
    else:
        block_id = floor_div(
            F.unix_seconds(F.col(sort_column)["fetched_at"]), _SECONDS_PER_BLOCK
        )
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), partition_column, block_id
    )
    return partitioned_df.sortWithinPartitions(partition_column, sort_column)
