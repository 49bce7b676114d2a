"""Test that incrementally updated tables match a full rebuild."""

import random

import pytest
from pyspark.sql import functions as F

from doorstep.jobs import all_jobs
from doorstep.plans.cleaning import clean_rejects, reclean_with_run_settings
from doorstep.plans.pages import triage_responses
from doorstep.plans.publishing import publish_typed_listings
from doorstep.plans.sql import load_statements
from doorstep.schemas import RAW_COLUMNS
from doorstep.sources.derived_tables import overwrite_by_key
from doorstep.sources.stored_tables import MergedTable, StoredTable
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    listing,
    run_sql,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("upsert_listing_table", "raw_listings"),
        ("geocode_cache", "geocode_responses"),
    ],
)
def test_late_and_duplicate_loads_match_full_rebuild(
    spark, odd_dir, tmp_path, name, table
):
    rows = read_table_rows(odd_dir, table)
    random.Random(5).shuffle(rows)
    split_index = len(rows) // 5
    for batch_no, batch in enumerate(
        [rows[split_index:], rows[:split_index], rows[:split_index]]
    ):
        result = all_jobs()[name](
            spark,
            append_rows(tmp_path / str(batch_no), **{table: batch}),
            f"{tmp_path}/out",
        )
    assert_same_rows(result, run_sql(load_statements()[name], odd_dir))


def test_append_is_atomic_and_retryable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(3))
    failing_df = spark.range(3, 9).where(
        F.assert_true(F.col("id") < 8, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df)
    assert table.read().count() == 3
    table.append(spark.range(3, 9))
    assert table.read().count() == 9


def test_merges_are_compacted_without_affecting_earlier_snapshots(spark, tmp_path):
    def get_max_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = MergedTable(spark, str(tmp_path), ["id"], get_max_per_id, compact_every=2)
    table.merge(spark.range(2).withColumn("value", F.lit(5)))
    snapshot_df = table.read()
    table.merge(spark.range(1, 3).withColumn("value", F.lit(7)))
    table.merge(spark.range(4).withColumn("value", F.lit(6)))
    assert spark.read.parquet(*table.current_folders()).count() == 4
    assert dict(table.read().collect()) == {0: 6, 1: 7, 2: 7, 3: 6}
    assert dict(snapshot_df.collect()) == {0: 5, 1: 5}


def test_overwrite_by_key_can_empty_a_bucket_or_the_whole_table(spark, tmp_path):
    ids_df = spark.range(5)
    overwrite_by_key(str(tmp_path), ids_df, ids_df)
    overwrite_by_key(str(tmp_path), spark.range(1, 5), ids_df.limit(0))
    assert StoredTable(spark, str(tmp_path)).read().collect() == [(0,)]
    overwrite_by_key(str(tmp_path), spark.range(1), ids_df.limit(0))
    assert StoredTable(spark, str(tmp_path)).read().select("id").collect() == []


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("upsert_listing_table", "listings"),
        ("geocode_cache", "geocode_cache"),
        ("geocode_cache", "geocode_cache_facts"),
        ("reclean_with_run_settings", "clean"),
    ],
)
def test_updating_one_key_writes_one_bucket(spark, tmp_path, name, table):
    for batch_no, keys in enumerate([range(40), [7]]):
        raw = [listing(str(key), run_id=key) for key in keys]
        responses = [
            {
                "response_id": 100 * batch_no + key,
                "address_query": str(key),
                "requested_at": at(batch_no),
            }
            for key in keys
        ]
        tables = {"raw_listings": raw, "geocode_responses": responses, "crawl_runs": []}
        all_jobs()[name](
            spark, append_rows(tmp_path / str(batch_no), **tables), f"{tmp_path}/out"
        )
    versions = sorted(tmp_path.glob(f"out/{table}/*-buckets"))
    assert [len(list(version.glob("key_bucket=*"))) for version in versions] == [8, 1]
    stored_df = StoredTable(spark, f"{tmp_path}/out/{table}").read()
    assert stored_df.count() == (41 if table.endswith("_facts") else 40)


def test_reclean_overwrites_only_reprocessed_runs(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    raw = [listing("1", run_id=1), listing("2", run_id=2), listing("3x", run_id=3)]
    reclean_with_run_settings(
        spark,
        append_rows(tmp_path / "first", raw_listings=raw, crawl_runs=[]),
        output_dir,
    )
    runs_with_xor_key = [
        {"run_id": run_id, "started_at": at(0), "test_mode": False, "xor_key": 4}
        for run_id in (2, 3)
    ]
    rerun_dir = append_rows(
        tmp_path / "again", raw_listings=raw[1:], crawl_runs=runs_with_xor_key
    )
    result = reclean_with_run_settings(spark, rerun_dir, output_dir)
    assert [row.property_id for row in result.collect()] == ["6"]

    clean_df, failed_df = (
        StoredTable(spark, f"{output_dir}/{name}").read()
        for name in ("clean", "failed_runs")
    )
    assert dict(clean_df.select("run_id", "property_id").collect()) == {1: "1", 2: "6"}
    assert dict(failed_df.collect()) == {3: "3x"}


def test_publishing_overwrites_table_and_partitions_by_postal_area(spark, tmp_path):
    versions = [
        [listing("1", postal_code_raw="AB1 1AA")],
        [listing("2"), listing("3", postal_code_raw=" ")],
    ]
    for version, rows in enumerate(versions):
        result = publish_typed_listings(
            spark,
            append_rows(tmp_path / str(version), raw_listings=rows),
            f"{tmp_path}/out",
        )
    assert dict(result.select("property_id", "postal_area").collect()) == {
        "2": "QX",
        "3": "none",
    }
    (version_dir,) = StoredTable(
        spark, f"{tmp_path}/out/typed_listings"
    ).current_folders()
    assert spark.read.parquet(f"{version_dir}/postal_area=QX").count() == 1


def test_responses_are_partitioned_by_good_flag(spark, odd_dir, tmp_path):
    result = triage_responses(spark, odd_dir, str(tmp_path))
    (version_dir,) = StoredTable(spark, f"{tmp_path}/responses").current_folders()
    for is_good, count in result.groupBy("good").count().collect():
        partition_df = spark.read.parquet(f"{version_dir}/good={str(is_good).lower()}")
        assert (
            partition_df.select("page_kind", "fetch_id", "html").distinct().count()
            == count
        )


def test_dropped_rows_are_quarantined_with_all_raw_columns(spark, odd_dir, tmp_path):
    result = clean_rejects(spark, odd_dir, str(tmp_path))
    quarantined_df = StoredTable(spark, f"{tmp_path}/dropped_rows").read()
    assert quarantined_df.select(*RAW_COLUMNS, "reasons").count() == result.count()
