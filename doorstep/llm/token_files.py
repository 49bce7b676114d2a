"""Store a corpus as a single token id stream, in blocks of separately compressed byte planes.

The high bytes of token ids vary far less than the low bytes, so grouping bytes by their position
within the id improves compression. A token store is a directory containing two tables:

``chunks``
    One row per block: its ``shard``, its ``offset`` within the shard, ``n_ids``, the ``documents``
    it overlaps, and ``planes`` (one zstandard frame per byte position, least significant first).
    Parquet serves only as a container that provides atomic writes on any file system.
``index``
    One row per block: ``start`` (its global offset in the stream), ``shard``, ``offset``,
    ``n_ids``, ``stored_bytes`` and ``file``. It is written last and acts as the completion marker.

Each task writes one shard. Blocks hold a fixed number of ids, except for the last in each shard.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.llm import pre_tokens
from doorstep.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    chunk_rows,
    sanitise_text,
    to_bytes,
)
from doorstep.llm.vocabulary import Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = """offset long, n_ids long, stored_bytes long, planes array<binary>,
    documents array<struct<doc_id long, offset long, n_tokens long>>"""
_FRAGMENT_SCHEMA = "doc_id long, start long, n_tokens long, offset long, ids binary"

# Each distinct pre-token is tokenized once per text batch, so larger batches reduce repeated work.
_PIECE_BYTES = 8 * 2**20


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_ids: int = 2**16,
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write the token ids to a new folder in doc_id order.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Every
    row is written: null doc_ids sort first, and rows with the same doc_id are adjacent. Extra
    columns are ignored, and empty input creates an empty store. Each text is encoded in full by a
    single task, regardless of length, using about 20 times its size in memory. Its token ids may
    span any number of blocks.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut_into_chunks(_encode_shard(batches, vocabulary, end_id), block_ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    chunks = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    chunks = chunks.mapInArrow(encode_partition, _CHUNK_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    chunks.write.parquet(f"{folder}/chunks", compression="none")

    chunk_metadata = _read_chunks(docs.sparkSession, folder).select(
        "shard",
        "offset",
        "n_ids",
        "stored_bytes",
        F.col("_metadata.file_name").alias("file"),
    )
    # This unpartitioned window sees only one row per task, regardless of corpus size.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunk_metadata.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shards = shards.select(
        "shard", F.zeroifnull(F.sum("size").over(preceding)).alias("start")
    )
    index = chunk_metadata.join(F.broadcast(shards), "shard")
    index.withColumn("start", F.col("start") + F.col("offset")).write.parquet(
        f"{folder}/index"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    Only documents that cross a block boundary are shuffled, to reassemble their fragments.
    """
    shards = _read_index(spark, folder).where("offset = 0").select("shard", "start")
    chunks = _read_chunks(spark, folder).join(F.broadcast(shards), "shard")
    whole_docs = chunks.mapInArrow(
        lambda batches: _extract_fragments(batches, whole=True), _FRAGMENT_SCHEMA
    )
    fragments = chunks.mapInArrow(
        lambda batches: _extract_fragments(batches, whole=False), _FRAGMENT_SCHEMA
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    merged_ids = F.aggregate(
        sorted_fragments, F.lit(b""), lambda ids, fragment: F.concat(ids, fragment.ids)
    )
    reassembled_docs = fragments.groupBy("doc_id", "start", "n_tokens").agg(
        merged_ids.alias("ids")
    )
    return whole_docs.drop("offset").unionByName(reassembled_docs)


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one (start, ids) row per block."""

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(batch.to_struct_array() for batch in batches):
            block_start = chunk["start"].as_py()
            ids = _decompress_byte_planes(chunk["planes"].as_py())[
                max(start - block_start, 0) : stop - block_start
            ]
            yield pa.record_batch(
                {"start": [max(start, block_start)], "ids": [ids.tobytes()]}
            )

    block_end = F.col("start") + F.col("n_ids")
    overlaps = F.greatest("start", F.lit(start)) < F.least(block_end, F.lit(stop))
    index_entries = _read_index(spark, folder).where(overlaps)
    files = [row.file for row in index_entries.select("file").distinct().collect()]
    chunks = _read_chunks(spark, folder).where(F.col("_metadata.file_name").isin(files))
    blocks = chunks.join(index_entries, ["shard", "offset"]).select("start", "planes")
    return blocks.mapInArrow(slice_blocks, "start long, ids binary")


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_CHUNK_SCHEMA}, shard int").parquet(f"{folder}/chunks")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def _compress_byte_planes(ids: np.ndarray) -> list[bytes]:
    planes = ids.view(np.uint8).reshape(-1, _TOKEN_ID_DTYPE.itemsize).T
    return [zstandard.compress(plane.tobytes()) for plane in planes]


def _decompress_byte_planes(planes: list[bytes]) -> np.ndarray:
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.column_stack(columns).view(_TOKEN_ID_DTYPE).ravel()


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Tokenize a shard in batches, yielding the token ids and document metadata of each batch."""
    tokenize = vocabulary.library_tokenizer()
    shard_offset = 0
    get_id = attrgetter("id")
    token_lengths = np.array(
        [len(token_bytes) for token_bytes in vocabulary.spellings()]
    )
    for batch in chunk_rows(batches, _PIECE_BYTES):
        pre_tokenized = pre_tokens.split(batch["text"], vocabulary.specials)
        tokens = np.fromiter(
            map(get_id, chain.from_iterable(tokenize(pre_tokenized.distinct))),
            np.uint32,
        )
        pre_token_offsets = sizes_to_offsets(token_lengths[tokens]).searchsorted(
            to_bytes(pre_tokenized.distinct)[1]
        )
        encoded_docs = pre_tokenized.spell_with(
            to_list_array(tokens, pre_token_offsets)
        )
        offsets = encoded_docs.offsets.to_numpy()
        ids = np.insert(encoded_docs.values.to_numpy(), offsets[1:], end_id)
        starts = shard_offset + np.arange(len(offsets)) + offsets
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], starts[:-1], np.diff(starts)],
            ["doc_id", "offset", "n_tokens"],
        )
        yield ids.astype(_TOKEN_ID_DTYPE, copy=False), documents
        shard_offset += len(ids)


def _cut_into_chunks(
    pieces: Iterable[tuple[np.ndarray, pa.StructArray]], block_ids: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    buffer = np.empty(0, _TOKEN_ID_DTYPE)
    pending_docs = []
    for ids, new_docs in pieces:
        buffer = np.append(buffer, ids)
        documents = pa.concat_arrays([*pending_docs, new_docs])
        while len(buffer) >= block_ids:
            yield _build_chunk(offset, buffer[:block_ids], documents)
            offset = offset + block_ids
            buffer = buffer[block_ids:]
        pending_docs = [
            _filter_overlapping_documents(documents, offset, offset + len(buffer))
        ]
    if len(buffer):
        yield _build_chunk(offset, buffer, *pending_docs)


def _build_chunk(
    offset: int, ids: np.ndarray, documents: pa.StructArray
) -> pa.RecordBatch:
    planes = _compress_byte_planes(ids)
    block_docs = _filter_overlapping_documents(documents, offset, offset + len(ids))
    return pa.record_batch(
        {
            "offset": [offset],
            "n_ids": [len(ids)],
            "stored_bytes": [sum(map(len, planes))],
            "planes": [planes],
            "documents": to_list_array(block_docs, np.array([0, len(block_docs)])),
        }
    )


def _filter_overlapping_documents(
    documents: pa.StructArray, first: int, end: int
) -> pa.StructArray:
    starts = documents.field("offset").to_numpy()
    lengths = documents.field("n_tokens").to_numpy()
    return documents.filter((starts < end) & (starts + lengths > first))


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's complete documents if ``whole`` is true, otherwise its partial ones."""
    for chunk in chain.from_iterable(batch.to_struct_array() for batch in batches):
        ids, offset = (
            _decompress_byte_planes(chunk["planes"].as_py()),
            chunk["offset"].as_py(),
        )
        documents = chunk["documents"].values
        starts = documents.field("offset").to_numpy() - offset
        ends = starts + documents.field("n_tokens").to_numpy()
        mask = ((starts >= 0) & (ends <= len(ids))) == whole
        doc_ids, offsets, lengths = documents.filter(mask).flatten()
        spans = zip(starts[mask].clip(0), ends[mask])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": pc.add(offsets, chunk["start"]),
                "n_tokens": lengths,
                "offset": np.full(len(doc_ids), offset),
                "ids": pa.array(
                    [ids[start:end].tobytes() for start, end in spans], pa.binary()
                ),
            }
        )
