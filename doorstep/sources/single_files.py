"""Write files with custom names, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.sources.byte_ranges import resolve_file_system
from doorstep.sources.folders import qualify_path
from doorstep.workspace import materialize


def write_files(df: DataFrame, folder: str, rows_per_file: int | None = None) -> None:
    """Stream the ``text`` of consecutive rows with the same ``path`` to that file under ``folder``.

    Each file is written to a temporary path and renamed on completion, so failed or retried tasks
    never publish a partial file. Existing files are skipped, and rows beyond ``rows_per_file`` are
    dropped as duplicates.
    """
    file_system, root = resolve_file_system(qualify_path(df.sparkSession, folder))
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        files_written = 0
        ensure_dir = lru_cache(maxsize=4096)(file_system.create_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"])
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            if file_system.get_file_info(f"{root}/{path}").is_file:
                continue
            parent = f"{root}/{path}".rpartition("/")[0]
            ensure_dir(parent)
            # Cross-directory renames would make all tasks contend for a single file system lock.
            temp_path = f"{parent}/{temp_name}"
            with file_system.open_output_stream(
                temp_path, None, buffer_size=2**16
            ) as file:
                for _, text in islice(file_rows, rows_per_file):
                    file.write(text.as_buffer())
            file_system.move(temp_path, f"{root}/{path}")
            files_written += 1
        yield pa.record_batch({"saved": [files_written]})

    counts_df = df.select("path", "text").mapInArrow(write_partition, "saved long")
    counts_df.write.format("noop").mode("append").save()


def write_one_file(df: DataFrame, order: Sequence[str], folder: str, name: str) -> None:
    """Write the ``text`` of all rows, sorted by ``order``, to a single new file ``<folder>/<name>``.

    On a mounted file system, tasks write in parallel, each at its own offset. Other file systems
    only support sequential writes, so a single task streams the whole file.
    """
    file_system, root = resolve_file_system(qualify_path(df.sparkSession, folder))
    if not isinstance(file_system, LocalFileSystem):
        single_partition_df = (
            df.repartition(1)
            .sortWithinPartitions(*order)
            .withColumn("path", F.lit(name))
        )
        write_files(single_partition_df, folder)
        return

    sorted_df = materialize(
        df.orderBy(*order).select(F.spark_partition_id().alias("slice"), "text")
    )
    partition_sizes = dict(
        sorted(sorted_df.groupBy("slice").agg(F.sum(F.octet_length("text"))).collect())
    )
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    temp_path = f"{root}/.{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["slice"][0].as_py()
        ):
            with open(temp_path, "r+b") as file:
                file.seek(partition_offsets[partition_id])
                file.writelines(
                    text.as_buffer()
                    for batch in partition_batches
                    for text in batch["text"]
                )
            yield pa.record_batch({"saved": [partition_id]})

    file_system.create_dir(root)
    file_system.open_output_stream(temp_path).close()
    sorted_df.mapInArrow(write_partition, "saved long").write.format("noop").mode(
        "append"
    ).save()
    file_system.move(temp_path, f"{root}/{name}")
