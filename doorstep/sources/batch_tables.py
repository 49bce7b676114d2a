"""Append-only streaming tables whose per-batch maintenance cost does not grow over time.

Each batch writes one new segment. Compaction is tiered: every fourth batch merges the previous
three segments into its own, every sixteenth also merges the three larger ones before those, and so
on. The few active segments can therefore be derived from the batch id, without listing the others.
Superseded segments are no longer read and are left to the storage retention policy; ``segments``
returns the folders that must be retained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.sources.folders import matching, next_numbered_folder, write_json
from doorstep.sources.key_index import lookup_rows, write_indexed
from doorstep.workspace import stage

_FAN_IN = 4

# A segment of this many batches is not compacted again, so no row is rewritten more than six times.
_MAX_SEGMENT_BATCHES = _FAN_IN**6

_COMMIT_MARKER = "_finished"


@dataclass(frozen=True)
class BatchTable:
    """A table of rows appended by batches 0, 1, 2 and so on, readable as of any batch.

    ``combine`` is an order-independent reduction that preserves the schema, applied whenever
    segments are merged. ``indexed_by`` enables key lookups; its first column must be a bigint.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    indexed_by: Sequence[str] = ()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically appends a batch's pre-combined rows. Replaying a committed batch is a no-op."""
        if self._segment(batch_id):
            return
        first_batch = batch_id + 1 - _segment_length(batch_id)
        segments_to_compact = [
            self._required(end)
            for end in _segment_end_batches(batch_id - 1)
            if end >= first_batch
        ]
        rows = rows.select(self._columns.names)
        if segments_to_compact:
            rows = self._combined(self._read(segments_to_compact).union(rows))
        folder = next_numbered_folder(
            self.spark, f"{self.path}/{batch_id:010d}", "attempt"
        )
        if self.indexed_by:
            write_indexed(rows, self.indexed_by, folder)
        else:
            rows.write.parquet(f"{folder}/rows")
        write_json(
            self.spark, f"{folder}/{_COMMIT_MARKER}", {"first_batch": first_batch}
        )

    def find(self, rows: DataFrame, before: int) -> DataFrame:
        """Returns stored rows matching the keys in ``rows``, from batches earlier than ``before``."""
        if not (folders := self.segments(before - 1)):
            return self._read([])
        matched_rows = lookup_rows(
            rows.select(*self.indexed_by), folders, self._columns
        )
        return stage(self._combined(matched_rows))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Reads a snapshot as of a batch (the latest by default), excluding later batches."""
        folders = self.segments(as_of)
        return (
            self._combined(self._read(folders))
            if len(folders) > 1
            else self._read(folders)
        )

    def segments(self, as_of: int | None = None) -> list[str]:
        """Returns the active segment folders as of a batch (the latest by default)."""
        end_batches = _segment_end_batches(
            self.newest_batch() if as_of is None else as_of
        )
        return [self._required(end) for end in end_batches]

    def newest_batch(self) -> int:
        """Returns the id of the latest committed batch, or -1 if there is none."""
        folders = reversed(matching(self.spark, f"{self.path}/{'[0-9]' * 10}"))
        return next(
            filter(self._segment, (int(folder[-10:]) for folder in folders)), -1
        )

    @property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _segment(self, end_batch: int) -> str | None:
        commit_markers = matching(
            self.spark, f"{self.path}/{end_batch:010d}/*/{_COMMIT_MARKER}"
        )
        return commit_markers[0].rpartition("/")[0] if commit_markers else None

    def _required(self, end_batch: int) -> str:
        if folder := self._segment(end_batch):
            return folder
        raise FileNotFoundError(f"Batch {end_batch} is missing from {self.path}")

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).select(rows.columns) if self.combine else rows

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{folder}/rows" for folder in folders)
        )


def _segment_length(end_batch: int) -> int:
    """Returns the number of batches in the segment that ends at ``end_batch``."""
    length = 1
    while length < _MAX_SEGMENT_BATCHES and (end_batch + 1) % (length * _FAN_IN) == 0:
        length *= _FAN_IN
    return length


def _segment_end_batches(as_of: int) -> list[int]:
    """Returns the last batch id of each active segment, in descending order."""
    end_batches = []
    while as_of >= 0:
        end_batches.append(as_of)
        as_of -= _segment_length(as_of)
    return end_batches
