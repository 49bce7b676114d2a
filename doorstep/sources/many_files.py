"""List and read directories containing many small files on the executors.

Spark's built-in readers collect every file's status on the driver before reading any data. For small
files, this takes longer than the read itself and does not scale with the number of executors.
"""

import os
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from doorstep.session import get_shuffle_partitions
from doorstep.sources.byte_ranges import resolve_file_system
from doorstep.sources.folders import qualify_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTS_SCHEMA = pa.schema({"path": pa.string(), "part": pa.binary()})
_BATCH_BYTES = 2**20

Splitter = Callable[[pa.NativeFile], Iterable[bytes | None]]


def is_listable_by_pyarrow(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single directory on a file system PyArrow can access."""
    try:
        file_system, root = resolve_file_system(qualify_path(spark, path))
        return file_system.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def read_files(
    spark: SparkSession, folder: str, splitters: dict[str, Splitter]
) -> DataFrame:
    """Split each file with its matching splitter and return rows of ``path`` and binary ``part``.

    ``splitters`` is keyed by file name glob pattern. Like Spark's readers, this recurses into
    ``key=value`` partition directories and skips names starting with a dot or an underscore.
    """
    file_system, root = resolve_file_system(qualify_path(spark, folder))

    def iter_parts(path: str, is_folder: bool) -> Iterator[tuple[str, bytes | None]]:
        if is_folder:
            for entry in _list_data_entries(file_system, path):
                yield from iter_parts(*entry)
            return
        for pattern, splitter in splitters.items():
            if fnmatchcase(path.rpartition("/")[2], pattern):
                with file_system.open_input_file(path) as file:
                    yield from ((path, part) for part in splitter(file))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        return _to_record_batches(
            part for entry in entries for part in iter_parts(*entry)
        )

    entries_rdd = spark.sparkContext.parallelize([root], 1).flatMap(
        partial(_list_data_entries, file_system)
    )
    # Shuffle as an RDD, or Spark would estimate the data size from the paths and broadcast the contents.
    partitioned_rdd = entries_rdd.partitionBy(
        get_shuffle_partitions(spark.range(0)), lambda path: zlib.crc32(path.encode())
    )
    entries_df = spark.createDataFrame(
        partitioned_rdd, "path string, is_folder boolean", verifySchema=False
    )
    return entries_df.mapInArrow(read_partition, "path string, part binary")


def _list_data_entries(
    file_system: FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each data file and partition directory in ``folder``."""
    if isinstance(file_system, LocalFileSystem):
        # PyArrow would stat every entry and hold the entire listing in memory.
        entries = (
            (entry.name, entry.path, entry.is_dir()) for entry in os.scandir(folder)
        )
    else:
        file_infos = file_system.get_file_info(FileSelector(folder))
        entries = ((info.base_name, info.path, not info.is_file) for info in file_infos)
    for name, path, is_folder in entries:
        if not name.startswith((".", "_")) and ("=" in name or not is_folder):
            yield path, is_folder


def _to_record_batches(
    parts: Iterable[tuple[str, bytes | None]],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, part in parts:
        rows.append((path, part))
        buffered_bytes += len(path) + len(part or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_PARTS_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PARTS_SCHEMA)
