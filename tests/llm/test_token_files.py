import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from doorstep.llm import jobs, token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)
from tests.support import options

BLOCK = 1000
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, generate_text(n)) for n in range(90, 20, -1)),
]
ROWS += [(30, generate_text(30)), (None, "no id"), (-4, "negative id")]


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens") / "store")
    multi_shard_small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with options(spark, multi_shard_small_batch_conf):
        token_files.write_tokens(
            documents(spark, ROWS), store_dir, vocabulary, 70_000, BLOCK
        )
    return store_dir


@pytest.fixture(scope="module")
def expected(library):
    rows, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array([*reference_token_ids(library, text), 70_000], "<u4")
        rows.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return rows


def test_all_rows_round_trip_in_id_order(spark, store, expected):
    assert (
        token_files.read_documents(spark, store).orderBy("start").collect() == expected
    )


def test_files_are_readable_without_spark(store, expected):
    chunks = {
        (c["shard"], c["offset"]): c
        for c in pq.read_table(f"{store}/chunks").to_pylist()
    }
    index = pq.read_table(f"{store}/index").sort_by("start").to_pylist()
    stream = bytearray()
    for entry in index:
        assert entry["start"] * 4 == len(stream)
        planes = map(
            zstandard.decompress, chunks[entry["shard"], entry["offset"]]["planes"]
        )
        stream += b"".join(map(bytes, zip(*planes)))
    assert stream == b"".join(row[3] for row in expected)
    partial_blocks = Counter(
        entry["shard"] for entry in index if entry["n_ids"] != BLOCK
    )
    assert len(partial_blocks) > 1 and set(partial_blocks.values()) == {1}
    assert sum(entry["stored_bytes"] for entry in index) < len(stream) / 2


def test_read_span_returns_requested_token_range(spark, store, expected):
    stream = b"".join(row[3] for row in expected)
    start = len(stream) // 4 - 5_500
    parts = sorted(token_files.read_span(spark, store, start, start + 4_321).collect())
    assert parts[0].start == start
    assert (
        b"".join(part.ids for part in parts) == stream[4 * start : 4 * (start + 4_321)]
    )


def test_failed_task_attempts_leave_no_output(
    spark, vocabulary, expected, tmp_path, monkeypatch
):
    original_cut_into_chunks = token_files._cut_into_chunks

    def fail_on_first_attempt(*args):
        yield from original_cut_into_chunks(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    monkeypatch.setattr(token_files, "_cut_into_chunks", fail_on_first_attempt)
    token_files.write_tokens(
        documents(spark, ROWS), str(tmp_path), vocabulary, 70_000, BLOCK
    )
    assert (
        token_files.read_documents(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )


def test_writing_to_existing_store_raises(spark, store, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(documents(spark, [(1, "new")]), store, vocabulary, 0)


def test_checksums_match_reference_on_sample_data(spark, sample_dir, library):
    rows, start = [], 0
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(library, doc["text"]), 0], "<u4")
        rows.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.stored_tokens(spark, sample_dir).collect()) == rows
