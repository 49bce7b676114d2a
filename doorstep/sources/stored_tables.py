"""Parquet tables that support concurrent reads while a job writes to them.

Each write goes to a new numbered folder and is committed by Spark's ``_SUCCESS`` marker, so a
partial write is invisible to readers and safe to retry. A table supports one writer at a time.
Superseded folders are no longer read and are left for the storage retention policy to delete;
``current_folders`` lists the folders that must be retained.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.session import get_shuffle_partitions
from doorstep.sources.folders import (
    matching,
    next_numbered_folder,
    read_json,
    write_json,
)

_BUCKET_COLUMN = "key_bucket"


class StoredTable:
    """A table that supports appends, full overwrites and per-bucket overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def current_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, oldest first."""
        active_folders, replaced_buckets = [], set()
        for folder in reversed(self._finished()):
            if folder.endswith("-buckets"):
                manifest = self._manifest(folder)
                bucket_paths = matching(self.spark, f"{folder}/{_BUCKET_COLUMN}=*")
                active_folders += [
                    path
                    for path in bucket_paths
                    if _parse_bucket_id(path) not in replaced_buckets
                ]
                replaced_buckets.update(manifest["buckets"])
                if len(replaced_buckets) == manifest["of"]:
                    break
            elif not replaced_buckets:
                active_folders.append(folder)
                if folder.endswith("-whole"):
                    break
        return active_folders[::-1]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the result."""
        return self._read(self.current_folders())

    def append(self, rows: DataFrame) -> None:
        """Append the rows atomically."""
        self._write(rows, "part")

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is already committed, and return its stored rows."""
        label = f"batch-{batch_id}"
        if not self._finished(label):
            self._write(rows, label)
        return self._read(self._finished(label))

    def replace(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, "whole", partition_by)

    def revise(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the buckets containing ``keys`` by applying ``transform`` to their rows.

        Rows are bucketed by a hash of the columns of ``keys``, and other buckets are neither read
        nor written. The first call creates one bucket per shuffle partition of the session.
        Rows appended since the last rewrite are also transformed, so ``keys`` must cover them.
        Return the new contents of the rewritten buckets.
        """
        bucket_commits = self._finished("buckets")
        num_buckets = (
            self._manifest(bucket_commits[-1])["of"]
            if bucket_commits
            else get_shuffle_partitions(keys)
        )
        bucket_expr = F.pmod(F.hash(*keys.columns), F.lit(num_buckets))
        affected_buckets = (
            _collect_bucket_ids(bucket_expr, keys)
            if bucket_commits
            else set(range(num_buckets))
        )
        if not affected_buckets:
            return self._read([])
        buckets_to_read = {None, *affected_buckets}

        def read_affected_buckets() -> DataFrame:
            folders = self.current_folders()
            return self._read(
                [path for path in folders if _parse_bucket_id(path) in buckets_to_read]
            )

        updated_df = transform(read_affected_buckets())
        manifest = {
            "buckets": sorted(affected_buckets),
            "of": num_buckets,
            "schema": updated_df.schema.toDDL(),
        }
        bucketed_df = updated_df.withColumn(_BUCKET_COLUMN, bucket_expr).hint(
            "rebalance", _BUCKET_COLUMN
        )
        self._write(bucketed_df, "buckets", [_BUCKET_COLUMN], manifest)
        return read_affected_buckets()

    def _finished(self, label: str = "*") -> list[str]:
        success_markers = matching(self.spark, f"{self.path}/*-{label}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]

    def _manifest(self, folder: str) -> dict:
        return read_json(self.spark, f"{folder}/_buckets.json")

    def _write(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        manifest: dict | None = None,
    ) -> None:
        self.schema = rows.drop(_BUCKET_COLUMN).schema
        folder = next_numbered_folder(self.spark, self.path, label)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if manifest:
            write_json(self.spark, f"{folder}/_buckets.json", manifest)
            writer = writer.mode("append")
        writer.parquet(folder, partitionBy=list(partition_by))

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders)
        if self.schema is None and not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = self.schema or self._manifest(self._finished()[-1])["schema"]
        return self.spark.createDataFrame([], schema).limit(0)


class MergedTable(StoredTable):
    """A merge-on-read table with one row per distinct value of ``keys``.

    ``combine`` must reduce rows with the table's schema to one per key, regardless of row order.
    Most merges only append their batch, and batches are combined at read time. Once more than
    ``compact_every`` batches are pending, compaction rewrites the buckets they affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.combine = combine
        self.compact_every = compact_every

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must contain one row per key.

        Pass ``batch_id`` if ``combine`` would double-count a replayed batch, as a sum does.
        """
        if batch_id is None:
            self.append(rows)
        else:
            self.append_batch(rows, batch_id)
        if len(self._batches()) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Rewrite the buckets affected by pending batches so that each key is stored once."""
        if batches := self._batches():
            self.revise(self._read(batches).select(*self.keys), self.combine)

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        folders = self.current_folders()
        df = self._read(folders)
        has_batches = len(folders) > 1 and _parse_bucket_id(folders[-1]) is None
        return self.combine(df) if has_batches else df

    def _batches(self) -> list[str]:
        return [
            path for path in self.current_folders() if _parse_bucket_id(path) is None
        ]


def _parse_bucket_id(folder: str) -> int | None:
    column_name, _, bucket_id = folder.rpartition("/")[2].partition("=")
    return int(bucket_id) if column_name == _BUCKET_COLUMN else None


def _collect_bucket_ids(bucket_expr: Column, keys: DataFrame) -> set[int]:
    return {bucket_id for (bucket_id,) in keys.select(bucket_expr).distinct().collect()}
