"""Indexed Parquet datasets whose lookup cost scales with the number of requested keys.

``rows`` is sorted by the first key column (the scope, an integer such as the run ID) and then by a
hash of the full key. ``index`` stores the min/max bounds of each small row group, and ``filters``
stores its Bloom filter. A lookup reads one filter word per key and only reads a row group on a
match. A late-arriving row therefore costs one row group read, and a run that is much larger than
the batch is not rescanned.
"""

import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.session import get_shuffle_partitions
from doorstep.sources.byte_ranges import resolve_file_system, read_ranges
from doorstep.sources.folders import qualify_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_COLUMN = "key_hash"
_WRITE_OPTIONS = {"parquet.block.row.count.limit": 2**11, "maxRecordsPerFile": 2**18}

# Each key sets 8 bits in one 64-bit word, at 2 keys per word. False positive rate: about 1 in 3,000.
_BITS_PER_KEY, _KEYS_PER_WORD = 8, 2

_SORT_KEY_DTYPE = np.dtype([("scope", "<i8"), ("hash", "<i8")])
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["row_group", "first_word", "words"], pa.int64()),
        **dict.fromkeys(
            ["least_scope", "least_hash", "greatest_scope", "greatest_hash"], pa.int64()
        ),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "row_group": pa.int64(), "hashes": pa.list_(pa.int64())}
)


def write_indexed(df: DataFrame, key_columns: Sequence[str], folder: str) -> None:
    """Write ``rows``, ``filters`` and finally ``index``. Keys may repeat but must not be null."""
    spark = df.sparkSession
    sort_columns = [key_columns[0], _HASH_COLUMN]
    partitioned_df = df.withColumn(
        _HASH_COLUMN, F.xxhash64(*key_columns)
    ).repartitionByRange(*sort_columns)
    partitioned_df.sortWithinPartitions(*sort_columns).write.options(
        **_WRITE_OPTIONS
    ).parquet(f"{folder}/rows")
    file_system, root = resolve_file_system(qualify_path(spark, folder))
    file_system.create_dir(f"{root}/filters")

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                _index_file(file_system, root, name, key_columns[0]), _INDEX_SCHEMA
            )

    files_df = spark.read.format("binaryFile").load(f"{folder}/rows")
    file_names_df = files_df.select(F.substring_index("path", "/", -1))
    file_names_df.mapInArrow(
        index_files, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def lookup_rows(
    keys_df: DataFrame, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the rows in the indexed ``folders`` that match ``keys_df``, each exactly once."""
    resolved_folders = [
        resolve_file_system(qualify_path(keys_df.sparkSession, folder))
        for folder in folders
    ]
    file_system = resolved_folders[0][0]
    arrow_schema = to_arrow_schema(schema)

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for _, root in resolved_folders:
                candidates = list(
                    find_candidate_row_groups(
                        file_system, root, _to_sort_keys(*batch.columns)
                    )
                )
                yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)

    def read_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (candidate for batch in batches for candidate in batch.to_pylist())
        for table in read_row_groups(file_system, candidates):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    sort_columns = [keys_df.columns[0], _HASH_COLUMN]
    row_group_columns = ["path", "row_group"]
    sort_keys_df = (
        keys_df.withColumn(_HASH_COLUMN, F.xxhash64(*keys_df.columns))
        .select(*sort_columns)
        .distinct()
    )
    candidate_rows_df = (
        sort_keys_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(probe_index, from_arrow_schema(_CANDIDATE_SCHEMA))
        .repartition(get_shuffle_partitions(keys_df), *row_group_columns)
        .sortWithinPartitions(*row_group_columns)
        .mapInArrow(read_candidates, schema)
    )
    return candidate_rows_df.join(keys_df, keys_df.columns, "left_semi").select(
        schema.names
    )


def find_candidate_row_groups(
    file_system: FileSystem, root: str, sort_keys: np.ndarray
) -> Iterator[dict]:
    """Yield row groups whose bounds and Bloom filter match any of the sorted (scope, hash) keys."""
    index = _read_index_range(file_system, root, *sort_keys["scope"][[0, -1]].tolist())
    starts = np.searchsorted(
        sort_keys, _to_sort_keys(index["least_scope"], index["least_hash"])
    )
    upper_bounds = _to_sort_keys(index["greatest_scope"], index["greatest_hash"])
    ends = np.searchsorted(sort_keys, upper_bounds, side="right")
    overlapping = np.flatnonzero(starts < ends)
    for entry, start, end in zip(
        index.take(overlapping).to_pylist(), starts[overlapping], ends[overlapping]
    ):
        hashes = sort_keys["hash"][start:end]
        word_indices, masks = _bits(hashes, entry["words"])
        unique_word_indices, inverse_indices = np.unique(
            word_indices + entry["first_word"], return_inverse=True
        )
        byte_ranges = (
            (8 * word_index, 8 * word_index + 8)
            for word_index in unique_word_indices.tolist()
        )
        filter_bytes = b"".join(
            read_ranges(
                file_system, f"{root}/filters/{entry['file']}.bloom", byte_ranges
            )
        )
        if (
            might_contain := np.frombuffer(filter_bytes, "<u8")[inverse_indices] & masks
            == masks
        ).any():
            path = f"{root}/rows/{entry['file']}"
            yield {
                "path": path,
                "row_group": entry["row_group"],
                "hashes": hashes[might_contain],
            }


def read_row_groups(
    file_system: FileSystem, candidates: Iterator[dict]
) -> Iterator[pa.Table]:
    """Yield each row group from ``find_candidate_row_groups``, filtered to the requested hashes."""
    for path, file_candidates in groupby(candidates, itemgetter("path")):
        with file_system.open_input_file(path) as file:
            parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for candidate in file_candidates:
                table = parquet_file.read_row_group(
                    candidate["row_group"], use_threads=False
                )
                yield table.filter(
                    pc.is_in(table[_HASH_COLUMN], pa.array(candidate["hashes"]))
                )


def _index_file(
    file_system: FileSystem, root: str, name: str, scope_column: str
) -> list[dict]:
    """Write the Bloom filters for one Parquet file and return an index entry per row group."""
    entries = []
    filter_bytes = bytearray()
    temp_path = f"{root}/filters/.{uuid.uuid4().hex}"
    with file_system.open_input_file(f"{root}/rows/{name}") as file:
        parquet_file = pq.ParquetFile(file)
        for row_group in range(parquet_file.num_row_groups):
            sort_keys = _to_sort_keys(
                *parquet_file.read_row_group(
                    row_group, [scope_column, _HASH_COLUMN], use_threads=False
                )
            )
            words = np.zeros(len(sort_keys) // _KEYS_PER_WORD | 1, "<u8")
            np.bitwise_or.at(words, *_bits(sort_keys["hash"], len(words)))
            bounds = *sort_keys[0].tolist(), *sort_keys[-1].tolist()
            entry_values = name, row_group, len(filter_bytes) // 8, len(words), *bounds
            entries.append(dict(zip(_INDEX_SCHEMA.names, entry_values)))
            filter_bytes += words.tobytes()
    with file_system.open_output_stream(temp_path) as file:
        file.write(filter_bytes)
    file_system.move(temp_path, f"{root}/filters/{name}.bloom")
    return entries


def _read_index_range(
    file_system: FileSystem, root: str, min_scope: int, max_scope: int
) -> pa.Table:
    overlap_filters = [
        ("greatest_scope", ">=", min_scope),
        ("least_scope", "<=", max_scope),
    ]
    tables = [_INDEX_SCHEMA.empty_table()]
    for file_info in file_system.get_file_info(FileSelector(f"{root}/index")):
        if file_info.extension == "parquet":
            with file_system.open_input_file(file_info.path) as file:
                tables.append(
                    pq.read_table(file, schema=_INDEX_SCHEMA, filters=overlap_filters)
                )
    return pa.concat_tables(tables)


def _to_sort_keys(scopes: pa.Array, hashes: pa.Array) -> np.ndarray:
    """Build a NumPy record array of (scope, hash) pairs that compare in Spark's sort order."""
    return np.rec.fromarrays(
        [scopes.to_numpy(), hashes.to_numpy()], dtype=_SORT_KEY_DTYPE
    )


def _bits(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bitmask for each hash. ``num_words`` must be odd."""
    unsigned_hashes = hashes.astype(np.uint64)
    bits = (
        np.uint64(1) << (unsigned_hashes >> 6 * i & 63) for i in range(_BITS_PER_KEY)
    )
    return hashes % num_words, reduce(np.bitwise_or, bits)
