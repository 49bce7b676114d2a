"""Parallel reader for possibly malformed CSV files of any size, using record-aligned splits.

A line break only terminates a record outside quotes, and the quote state at the start of a line
depends on all preceding bytes. The first pass therefore scans each byte range under both initial
states. A prefix scan over the per-range summaries then resolves each range's actual state, first
record offset and preceding record count. The second pass reads from each such offset to the next.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.operators.raw_files import FIELDS_PATTERN
from doorstep.session import get_shuffle_partitions
from doorstep.sources.byte_ranges import resolve_file_system
from doorstep.sources.folders import qualify_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 2**23

_RECORD = re.compile(rf"(?:\r?\n)*+(?!\Z)({FIELDS_PATTERN}(\r?\n)?)".encode())

# A first record longer than this cannot be the raw header, so it is safe to truncate.
_MAX_HEADER_BYTES = 2**12
_READ_AHEAD_BYTES = 2**14

_SCAN_RESULT_SCHEMA = "struct<first_record bigint, records bigint, ends_quoted boolean>"


def read_csv_splits(
    spark: SparkSession,
    path: str,
    piece_bytes: int = SPLIT_BYTES,
    with_offsets: bool = False,
) -> DataFrame:
    """Read CSV files as ``raw_files``-style rows, one per split of roughly ``piece_bytes``.

    Each split starts with its file's header, and ``records_before`` gives its position in the file.
    ``with_offsets`` adds ``byte_offsets``, the file offsets of the split's data records. Each task
    holds one split in memory at a time.
    """
    file_system, root = resolve_file_system(
        qualify_path(spark, re.sub(r"[^/]*[*?{\[].*", "", path) or ".")
    )
    # Object store paths include the bucket, which is the host component of the URI.
    uri_prefix_pattern = r"\A\w+:(//[^/]*)?" if root.startswith("/") else r"\A\w+://"
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(piece_bytes))
    ranges_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select(
            F.xxhash64("path").alias("file_id"),
            F.regexp_replace("path", uri_prefix_pattern, "").alias("path"),
            "length",
            F.explode(start_offsets).alias("start"),
        )
    )
    scanned_df = _map_ranges(
        ranges_df.withColumn("end", F.least(F.col("start") + piece_bytes, "length")),
        file_system,
        _scan_range,
        f"outside {_SCAN_RESULT_SCHEMA}, inside {_SCAN_RESULT_SCHEMA}",
    )
    extra_columns_ddl = (
        "csv_text string" + ", byte_offsets array<bigint>" * with_offsets
    )
    read_fn = partial(_read_split, with_offsets=with_offsets)
    return _map_ranges(
        _align_to_record_boundaries(scanned_df), file_system, read_fn, extra_columns_ddl
    ).select(
        "file_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        "records_before",
        *StructType.fromDDL(extra_columns_ddl).names,
    )


def _align_to_record_boundaries(scanned_df: DataFrame) -> DataFrame:
    """Align each range's ``start`` and ``end`` to record boundaries.

    A range either resets the quote state to a fixed value, flips it, or preserves it. The initial
    state of a range is therefore the most recent reset value, toggled once per subsequent flip.
    The window functions only process about 50 bytes per split.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    outside_ends_quoted = F.col("outside.ends_quoted")
    inside_ends_quoted = F.col("inside.ends_quoted")
    flip_count = F.zeroifnull(
        F.sum((outside_ends_quoted & ~inside_ends_quoted).cast("int")).over(
            preceding_window
        )
    )
    reset_state = F.when(
        outside_ends_quoted == inside_ends_quoted,
        outside_ends_quoted.cast("int") + F.col("flips"),
    )
    starts_quoted = (
        F.zeroifnull(F.last(reset_state, ignorenulls=True).over(preceding_window))
        + F.col("flips")
    ) % 2
    resolved_df = (
        scanned_df.withColumn("flips", flip_count)
        .withColumn(
            "reading",
            F.when(starts_quoted == 1, F.col("inside")).otherwise(F.col("outside")),
        )
        .withColumn(
            "earlier", F.zeroifnull(F.sum("reading.records").over(preceding_window))
        )
        .withColumn("header_at", F.min("reading.first_record").over(preceding_window))
    )
    # The first split starts at offset 0 and already contains the header.
    is_first = F.col("start") == 0
    split_start = F.when(is_first, 0).otherwise(F.col("reading.first_record"))
    return (
        resolved_df.where(
            is_first | (F.col("earlier") > 0) & (F.col("reading.records") > 0)
        )
        .select(
            "file_id",
            "path",
            "header_at",
            split_start.alias("begin"),
            F.coalesce(F.lead(split_start).over(file_window), "length").alias("end"),
            F.greatest(F.col("earlier") - 1, F.lit(0)).alias("records_before"),
        )
        .withColumnRenamed("begin", "start")
    )


def _map_ranges(
    ranges_df: DataFrame,
    file_system: FileSystem,
    read_fn: Callable[..., dict],
    extra_columns_ddl: str,
) -> DataFrame:
    """Repartition the ranges and append the columns returned by ``read_fn(file, row)``."""
    schema = StructType([*ranges_df.schema, *StructType.fromDDL(extra_columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(row["path"]) as file:
                yield pa.RecordBatch.from_pylist(
                    [row | read_fn(file, row)], arrow_schema
                )

    return ranges_df.repartition(
        get_shuffle_partitions(ranges_df), "file_id", "start"
    ).mapInArrow(read_partition, schema)


def _scan_range(file: pa.NativeFile, span: dict) -> dict:
    """Summarize the lines starting in a byte range under both possible initial quote states."""
    base_offset, lines = _read_lines(file, span["start"], span["end"])

    def build_scan_result(starts: list[int], ends_quoted: bool) -> tuple:
        return base_offset + starts[0] if starts else None, len(starts), ends_quoted

    outside_starts, ends_quoted = [], False
    for record in _iter_records(lines, base_offset):
        outside_starts.append(record.start(1))
        ends_quoted = not record[2]
    outside_result = build_scan_result(outside_starts, ends_quoted)
    index_by_offset = {offset: i for i, offset in enumerate(outside_starts)}

    # Prepend a quote to parse the first record as the continuation of an earlier one. The two
    # scans usually converge at the next record and are identical from there on.
    inside_starts = []
    for record in _iter_records(b'"' + lines, base_offset):
        if (offset := record.start(1) - 1) in index_by_offset:
            inside_starts += outside_starts[index_by_offset[offset] :]
            break
        inside_starts.append(offset)
    else:
        ends_quoted = not record[2]
    return {
        "outside": outside_result,
        "inside": build_scan_result(inside_starts[1:], ends_quoted),
    }


def _read_lines(file: pa.NativeFile, start: int, end: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start within ``[start, end)``."""
    data = (
        file.read_at(end - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(end, 0)
    )
    chunks = [data.partition(b"\n")[2]]
    base_offset = end - len(chunks[0])
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        chunks.append(
            b"".join(file.read_at(_READ_AHEAD_BYTES, end).partition(b"\n")[:2])
        )
        end += len(chunks[-1])
    return base_offset, b"".join(chunks)


def _read_split(file: pa.NativeFile, piece: dict, with_offsets: bool) -> dict:
    start, header = piece["start"], b""
    data = file.read_at(piece["end"] - start, start)
    if start:
        header = _RECORD.match(file.read_at(_MAX_HEADER_BYTES, piece["header_at"]))[0]
    result = {"csv_text": (header + data).decode(errors="replace")}
    if with_offsets:
        offsets = [start + record.start(1) for record in _iter_records(data, start)]
        result["byte_offsets"] = offsets if start else offsets[1:]
    return result


def _iter_records(data: bytes, offset: int) -> Iterator[re.Match]:
    """Yield a match per record in ``data``, which starts outside quotes at ``offset`` in its file."""
    position = len(BOM_UTF8) if offset == 0 and data.startswith(BOM_UTF8) else 0
    while record := _RECORD.match(data, position):
        yield record
        position = record.end()
