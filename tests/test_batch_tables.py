"""Tests that streaming batch tables stay correct and lookups stay cheap as batches accumulate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.sources import batch_tables, key_index
from doorstep.sources.batch_tables import BatchTable
from doorstep.streaming.runner import deduplicate_across_batches
from tests.support import (
    LARGE_DATA_CONF,
    CountingFileSystem,
    assert_same_rows,
    options,
    collect_rows,
)

KEYS = ["run_id", "property_id"]
SCHEMA = "run_id bigint, property_id string"
BATCH_ROWS = 4000


def make_hot_run_batch(spark, batch_id):
    """Build a batch of one run's new IDs, a few duplicates, and a late row from an earlier run."""
    new_df = spark.range(
        batch_id * BATCH_ROWS, (batch_id + 1) * BATCH_ROWS, numPartitions=1
    )
    duplicates_df = spark.range(
        0, batch_id * BATCH_ROWS, batch_id * BATCH_ROWS // 3 + 1, numPartitions=1
    )
    hot_run_df = new_df.union(duplicates_df).selectExpr(
        "1000L run_id", "string(xxhash64(id)) property_id"
    )
    return hot_run_df.union(spark.sql(f"SELECT {batch_id % 7}L, 'late'"))


def measure_lookup_cost(batch_df, segments):
    """Replay the reads of a lookup's tasks in this process to measure their I/O."""
    fs = CountingFileSystem()
    pairs = sorted(batch_df.select("run_id", F.xxhash64(*KEYS)).collect())
    index_keys = np.array(list(map(tuple, pairs)), [("scope", "<i8"), ("hash", "<i8")])
    for segment in segments:
        row_groups = key_index.find_candidate_row_groups(
            fs, segment.removeprefix("file:"), index_keys
        )
        list(key_index.read_row_groups(fs, row_groups))
    return fs


def test_deduplication_cost_plateaus_over_fifty_hot_run_batches(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    original_matching = batch_tables.matching
    patterns = []
    list_call_counts = []
    bytes_per_segment = []
    monkeypatch.setattr(
        batch_tables,
        "matching",
        lambda *args: patterns.append(args[1]) or original_matching(*args),
    )
    with options(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch_id in range(50):
            batch_df, segments = make_hot_run_batch(spark, batch_id), table.segments(
                batch_id - 1
            )
            patterns.clear()
            deduplicate_across_batches(batch_df, batch_id, str(tmp_path), KEYS)
            assert all(pattern.endswith("/*/_finished") for pattern in patterns)
            cost = measure_lookup_cost(batch_df, segments)
            list_call_counts.append(len(patterns) + cost.folders_listed)
            bytes_per_segment.append(cost.bytes_read / max(len(segments), 1))

    stored_df = table.read()
    assert stored_df.count() == stored_df.distinct().count() == 50 * BATCH_ROWS + 7
    assert max(list_call_counts) <= 24
    # The run is twice as large in the later batches, so a full rescan would double the bytes read.
    assert np.mean(bytes_per_segment[34:]) < 1.1 * np.mean(bytes_per_segment[13:29])


def test_find_returns_all_rows_for_key_spanning_row_groups(spark, tmp_path):
    schema = f"{SCHEMA}, seen struct<at timestamp, good boolean>"
    table = BatchTable(spark, str(tmp_path / "a table"), schema, indexed_by=KEYS)
    df = spark.range(30_000).selectExpr(
        "id % 3 - 1 run_id",
        "if(id % 3 = 0, 'hot', string(id)) property_id",
        "if(id % 5 > 0, struct(timestamp_micros(id * 98765432101) at, true good), null) seen",
    )
    keys = [(-1, "hot"), (-1, "hot"), (0, "4"), (1, "4"), (1, "5"), (7, "hot")]
    keys_df = spark.createDataFrame(keys, SCHEMA)
    with options(spark, LARGE_DATA_CONF):
        table.add(df, 0)
        table.add(df.limit(0), 1)
        table.add(df.limit(9), 2)
        matched_df = table.find(keys_df, before=2)
    assert_same_rows(matched_df, collect_rows(df.join(keys_df, KEYS, "left_semi")))


def test_batches_apply_exactly_once_and_older_snapshots_stay_readable(spark, tmp_path):
    def sum_ids(df):
        return df.select(F.sum("id").alias("id"))

    table = BatchTable(spark, str(tmp_path), "id bigint", sum_ids)
    assert table.read().collect() == []
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.add(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    with pytest.raises(Exception, match="disk full"):
        table.add(spark.range(1).where(F.raise_error("disk full").isNull()), 5)
    assert (table.newest_batch(), len(table.segments())) == (4, 2)
    table.add(spark.range(5, 6), 5)
    assert [table.read(batch_id).first().id for batch_id in (2, 3, None)] == [
        111,
        1111,
        11116,
    ]


def test_missing_batch_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Batch 2"):
        deduplicate_across_batches(make_hot_run_batch(spark, 3), 3, str(tmp_path), KEYS)
