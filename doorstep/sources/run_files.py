"""Write each run's outputs as single files under ``run_id=<run>``, named by mode and start time."""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from doorstep.session import get_shuffle_partitions
from doorstep.sources.csv_files import to_csv_record
from doorstep.sources.many_files import Splitter, read_files
from doorstep.sources.single_files import write_files

# File name template for each output kind (%s is the run's label), and columns for the CSV outputs.
_FILE_NAME_TEMPLATES = {
    "ids": "ids_%s.txt",
    "raw": "raw_output_%s.csv",
    "clean": "cleaned_output_%s.csv",
}
_COLUMNS_BY_KIND = {"raw": RAW_COLUMNS, "clean": CLEAN_COLUMNS}


def deliver(kind: str, rows: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write one file per run in ``runs`` (run_id, output_label), with ``rows`` ordered by ``place``.

    CSV files include a header even when there are no rows. ID lists have no trailing newline.
    """
    if kind == "ids":
        header = F.lit("")
        line = F.concat(F.when(F.col("place") > 1, "\n").otherwise(""), "property_id")
    else:
        header = F.lit(",".join(_COLUMNS_BY_KIND[kind]) + "\n")
        line = to_csv_record(_COLUMNS_BY_KIND[kind])
    file_names_df = runs.select(
        "run_id",
        F.format_string(_FILE_NAME_TEMPLATES[kind], "output_label").alias("name"),
    )
    lines_df = lookup_join(
        rows.select("run_id", "place", line.alias("text")), file_names_df, ["run_id"]
    )
    headers_df = file_names_df.withColumns({"place": F.lit(None), "text": header})
    write_by_run(lines_df.unionByName(headers_df), folder)


def write_by_run(lines_df: DataFrame, folder: str) -> None:
    """Write each run's ``text`` values, ordered by ``place``, to a single file called ``name``.

    Each file is a single stream written by one task. The sort spills to disk if needed.
    """
    partitioned_df = lines_df.repartition(get_shuffle_partitions(lines_df), "run_id")
    path = F.format_string("run_id=%d/%s", "run_id", "name")
    write_files(
        partitioned_df.sortWithinPartitions("run_id", "place").withColumn("path", path),
        folder,
    )


def build_delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the delivered files and return each one's run, kind, name, record count and ID range."""
    splitters = {
        template % "*": _make_id_reader(_COLUMNS_BY_KIND.get(kind))
        for kind, template in _FILE_NAME_TEMPLATES.items()
    }
    file_stats_df = (
        read_files(spark, folder, splitters)
        .groupBy("path")
        .agg(
            (F.count("*") - 1).alias("records"),
            F.min("part").cast("string").alias("least_id"),
            F.max("part").cast("string").alias("greatest_id"),
        )
    )
    file_name = F.substring_index("path", "/", -1)
    kind_exprs = (
        F.when(file_name.like(template % "%"), kind)
        for kind, template in _FILE_NAME_TEMPLATES.items()
    )
    return file_stats_df.select(
        F.regexp_extract("path", r"/run_id=(-?[0-9]+)/[^/]*\z", 1)
        .cast("bigint")
        .alias("run_id"),
        F.coalesce(*kind_exprs).alias("kind"),
        file_name.alias("file_name"),
        "records",
        "least_id",
        "greatest_id",
    )


def _make_id_reader(columns: tuple[str, ...] | None) -> Splitter:
    """Return a splitter that streams IDs from a CSV file with ``columns``, or an ID list if None."""

    def read_ids(file: pa.NativeFile) -> Iterator[bytes | None]:
        # Emit a sentinel so files with no records still appear in the result.
        yield None
        lines = io.TextIOWrapper(file, "utf-8", errors="replace", newline="")
        if not columns:
            yield from (line.rstrip("\r\n").encode() for line in lines)
            return
        csv.field_size_limit(2**31 - 1)
        records = csv.reader(lines)
        id_index = columns.index("property_id")
        if (header := next(records, None)) != list(columns):
            raise ValueError(
                f"A delivered file has the header {header}, not {list(columns)}"
            )
        yield from (record[id_index].encode() or None for record in records)

    return read_ids
