"""Store saved pages in ZIP archives with an index of their byte ranges.

This avoids the cost of listing one file per page. ``archives`` contains a few large, standard ZIP
files, and ``index`` is a Parquet table sorted by ``page_kind`` and ``fetch_id``. The index is the
source of truth, so orphaned archives from failed tasks are never read.
"""

import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from doorstep.operators.latest import first_per_key
from doorstep.sources.byte_ranges import resolve_file_system, read_ranges
from doorstep.sources.folders import qualify_path
from doorstep.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY_COLUMNS = ["page_kind", "fetch_id"]
_METADATA_FIELDS = {
    "page_kind": pa.string(),
    "fetch_id": pa.int64(),
    "run_id": pa.int64(),
    "file_name": pa.string(),
}
_PAGE_SCHEMA = pa.schema(_METADATA_FIELDS | {"content": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"archive": pa.string()}
    | dict.fromkeys(["start", "end", "crc32"], pa.int64())
)

# Cap the entry count because the ZIP central directory stays in memory until the archive is closed.
_PAGES_PER_ARCHIVE = 2**16 - 1

# Index row group size. Each read task handles one row group, and a point lookup reads only one.
_PAGES_PER_TASK = 2**11
_BATCH_BYTES = 2**22


def pack_pages(pages: DataFrame, folder: str, archive_bytes: int = 2**28) -> None:
    """Archive each row's binary ``content`` as ``file_name``, without shuffling the content.

    ``page_kind``, ``fetch_id`` and ``run_id`` are stored in the index. Rows with the same
    ``page_kind`` and ``fetch_id`` must be duplicates, and are indexed once.
    """
    file_system, root = resolve_file_system(qualify_path(pages.sparkSession, folder))
    file_system.create_dir(f"{root}/archives")

    def archive_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            entries = _write_archive(
                file_system, root, chain([first_row], rows), archive_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    entries_df = pages.select(_PAGE_SCHEMA.names).mapInArrow(
        archive_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_df = materialize(
        first_per_key(entries_df, _KEY_COLUMNS, ["archive"])
    ).orderBy(*_KEY_COLUMNS)
    index_df.write.option("parquet.block.row.count.limit", _PAGES_PER_TASK).parquet(
        f"{folder}/index"
    )


def read_pages(
    spark: SparkSession, folder: str, **wanted: int | str | None
) -> DataFrame:
    """Read archived pages. ``content`` is null for corrupt pages.

    ``wanted`` specifies equality filters on the metadata columns. They are pushed down to the
    index, so only the byte ranges of matching pages are read.
    """
    spark.dataSource.register(_PageArchives)
    options = {name: value for name, value in wanted.items() if value is not None}
    reader = spark.read.format(_PageArchives.name()).schema(
        from_arrow_schema(_PAGE_SCHEMA)
    )
    return reader.options(**options).load(qualify_path(spark, folder))


def read_page(
    spark: SparkSession, folder: str, page_kind: str, fetch_id: int
) -> bytes | None:
    """Read one page without running a Spark job. Return None if it is missing or corrupt."""
    reader = _PageArchiveReader(
        {
            "path": qualify_path(spark, folder),
            "page_kind": page_kind,
            "fetch_id": fetch_id,
        }
    )
    batches = chain.from_iterable(map(reader.read, reader.partitions()))
    return next((batch["content"][0].as_py() for batch in batches), None)


class _PageArchives(DataSource):
    @classmethod
    def name(cls) -> str:
        return "page_archives"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageArchiveReader(self.options)


class _PageArchiveReader(DataSourceReader):
    """Reader that plans one partition per candidate index row group, using only Parquet footers."""

    def __init__(self, options: dict):
        self._file_system, self._root = resolve_file_system(options["path"])
        self._wanted = ds.scalar(True)
        for name in options.keys() - {"path"}:
            self._wanted &= ds.field(name) == pa.scalar(options[name]).cast(
                _METADATA_FIELDS[name]
            )

    def partitions(self) -> list[InputPartition]:
        index = ds.dataset(
            f"{self._root}/index", _INDEX_SCHEMA, filesystem=self._file_system
        )
        return [
            InputPartition(row_group)
            for fragment in index.get_fragments()
            for row_group in fragment.split_by_row_group(self._wanted)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        entries = partition.value.to_table(filter=self._wanted).to_pylist()
        pages, buffered_bytes = [], 0
        for page in self._unpacked(sorted(entries, key=itemgetter("archive", "start"))):
            pages.append(page)
            if (
                buffered_bytes := buffered_bytes + len(page["content"] or b"")
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        if pages:
            yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)

    def _unpacked(self, entries: list[dict]) -> Iterator[dict]:
        for archive, (*archive_entries,) in groupby(entries, itemgetter("archive")):
            path = f"{self._root}/archives/{archive}"
            byte_ranges = map(itemgetter("start", "end"), archive_entries)
            for entry, compressed in zip(
                archive_entries,
                read_ranges(self._file_system, path, byte_ranges),
                strict=True,
            ):
                yield entry | {"content": _inflate(compressed, entry["crc32"])}


def _write_archive(
    file_system: FileSystem, root: str, pages: Iterator[dict], size: int
) -> list[dict]:
    """Consume ``pages`` into a new archive until it is full, and return their index entries."""
    archive_name = f"{uuid.uuid4().hex}.zip"
    entries = {}
    with (
        file_system.open_output_stream(
            f"{root}/archives/{archive_name}", buffer_size=2**20
        ) as file,
        ZipFile(file, "w", ZIP_DEFLATED) as archive,
    ):
        for page in (page for page in pages if page["file_name"] not in entries):
            with archive.open(page["file_name"], "w") as member:
                start = file.tell()
                member.write(page.pop("content"))
            zip_info = archive.filelist[-1]
            member_metadata = {
                "start": start,
                "end": start + zip_info.compress_size,
                "crc32": zip_info.CRC,
            }
            entries[page["file_name"]] = (
                page | member_metadata | {"archive": archive_name}
            )
            if file.tell() >= size or len(entries) == _PAGES_PER_ARCHIVE:
                break
    return list(entries.values())


def _inflate(compressed: bytes, crc32: int) -> bytes | None:
    try:
        content = zlib.decompress(compressed, -zlib.MAX_WBITS)
    except zlib.error:
        return None
    return content if zlib.crc32(content) == crc32 else None
