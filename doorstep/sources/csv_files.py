"""Reads and writes standard CSV: UTF-8, a header row, doubled quotes and empty fields for nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.text import null_to_empty
from doorstep.schemas import text_schema
from doorstep.session import get_shuffle_partitions
from doorstep.sources.layout import NO_CHECKSUM_OPTIONS, sort_for_partitioned_write
from doorstep.sources.single_files import write_one_file

# By default, Spark escapes quotes with a backslash and trims every value.
_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        header=True, lineSep="\n", **_DIALECT, **NO_CHECKSUM_OPTIONS
    )


def to_csv_record(columns: tuple[str, ...]) -> Column:
    """Formats the columns as one CSV record, terminated by a line feed."""
    return F.concat(F.to_csv(F.struct(*columns), _DIALECT), F.lit("\n"))


def append_csv(df: DataFrame, path: str) -> None:
    """Appends CSV files with headers to ``path``. Empty input produces one header-only file."""
    _csv_writer(df).mode("append").csv(path)


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    columns: tuple[str, ...],
    partition_col: str,
    order_col: str,
) -> None:
    """Writes ``columns`` to ``<partition_col>=<value>`` folders, each sorted by ``order_col``."""
    _csv_writer(
        sort_for_partitioned_write(df, partition_col, order_col).select(
            partition_col, *columns
        )
    ).partitionBy(partition_col).csv(path)


def write_partition_headers(
    partitions: DataFrame, path: str, columns: tuple[str, ...], partition_col: str
) -> None:
    """Appends a header-only file to each of ``partitions``, so that empty ones still have output."""
    header_fields = (F.lit(name).alias(name) for name in columns)
    headers = partitions.repartition(
        get_shuffle_partitions(partitions), partition_col
    ).select(partition_col, *header_fields)
    _csv_writer(headers).option("header", False).mode("append").partitionBy(
        partition_col
    ).csv(path)


def write_single_csv(
    df: DataFrame,
    columns: tuple[str, ...],
    order_cols: Sequence[str],
    folder: str,
    file_name: str,
) -> None:
    """Writes a single RFC 4180 CSV file, with CRLF line endings and minimal quoting."""

    def format_field(name: str) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(F.col(name).rlike('[,"\r\n]'), quoted).otherwise(
            null_to_empty(name)
        )

    def format_line(*fields: Column) -> Column:
        return F.concat(F.concat_ws(",", *fields), F.lit("\r\n")).alias("text")

    # The header's sort key (``place``) is null, so it sorts first.
    header = df.sparkSession.range(0, 1, 1, 1).select(format_line(*map(F.lit, columns)))
    records = df.select(
        F.struct(*order_cols).alias("place"), format_line(*map(format_field, columns))
    )
    write_one_file(
        records.unionByName(header, allowMissingColumns=True),
        ["place"],
        folder,
        file_name,
    )


def read_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...], **options
) -> DataFrame:
    """Reads well-formed CSV files of any size as string columns. Fails on a header mismatch."""
    reader = spark.read.schema(text_schema(columns)).options(**options)
    return reader.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
