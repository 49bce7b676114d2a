"""Test that streaming results match batch results despite out-of-order input and restarts."""

import random
from pathlib import Path

import pytest

from doorstep.jobs import all_jobs
from doorstep.plans.sql import load_statements
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.stored_tables import StoredTable
from doorstep.streaming import listings, monitors, pages
from tests.support import (
    append_rows,
    assert_same_rows,
    only,
    collect_rows,
    run_sql,
    read_table_rows,
)

SOURCES = {
    "stream_first_seen_ids": ["search_pages"],
    "stream_clean_listings": ["raw_listings"],
    "stream_postcode_lookup": ["raw_listings"],
    "stream_run_progress": ["detail_pages"],
    "stream_blocked_share": ["detail_pages", "search_pages"],
    "stream_price_watch": ["raw_listings"],
    "stream_fetch_lag": ["detail_pages", "search_pages"],
}


@pytest.fixture(scope="module")
def followed(spark, odd_dir, tmp_path_factory):
    """Return a runner that streams three shuffled batches, crashing after a write in the second."""
    results = {}

    def run_stream(name: str):
        if name in results:
            return results[name]
        job = all_jobs()[name]
        base_dir = tmp_path_factory.mktemp(name)
        static_tables = {
            table: read_table_rows(odd_dir, table)
            for table in ("crawl_runs", "geocode_responses")
        }
        input_dir = append_rows(base_dir / "in", **static_tables)
        output_dir = str(base_dir / "out")
        for batch_no in range(3):
            for table in SOURCES[name]:
                rows = read_table_rows(odd_dir, table)
                random.Random(3).shuffle(rows)
                append_rows(input_dir, **{table: rows[batch_no::3]})
            if batch_no == 1:
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    Exception, match="power cut"
                ):
                    patch.setattr(StoredTable, "_write", stop_after(StoredTable._write))
                    patch.setattr(BatchTable, "add", stop_after(BatchTable.add))
                    job(spark, input_dir, output_dir)
            else:
                stream_dir = f"{output_dir}/{name.removeprefix('stream_')}"
                results[name] = job(spark, input_dir, output_dir), stream_dir
        return results[name]

    return run_stream


def stop_after(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise RuntimeError("power cut")

    return write_then_fail


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_after_late_rows_and_restart(followed, odd_dir, name):
    result, _ = followed(name)
    assert_same_rows(result, run_sql(load_statements()[name], odd_dir))


def test_each_id_is_added_to_work_list_exactly_once(spark, followed):
    result, stream_dir = followed("stream_first_seen_ids")
    work_list_df = pages.read_work_list(spark, str(Path(stream_dir).parent))
    assert_same_rows(
        work_list_df, only(collect_rows(result), ["run_id", "property_id"])
    )


def test_each_batch_reports_input_and_output_row_counts(spark, followed, odd_dir):
    result, stream_dir = followed("stream_clean_listings")
    batches = collect_rows(StoredTable(spark, f"{stream_dir}/funnel").read())
    assert sorted(batch["batch_id"] for batch in batches) == [0, 1, 2]
    assert sum(batch["raw_rows"] for batch in batches) == len(
        read_table_rows(odd_dir, "raw_listings")
    )
    assert sum(batch["after_image"] for batch in batches) == result.count()


def test_addresses_without_a_geocode_request_are_queued(spark, followed, odd_dir):
    _, stream_dir = followed("stream_postcode_lookup")
    expected = run_sql(load_statements()["addresses_to_geocode"], odd_dir)
    pending_df = listings.read_pending_addresses(spark, str(Path(stream_dir).parent))
    assert_same_rows(pending_df, only(expected, ["address_key"]))


@pytest.mark.parametrize("name", SOURCES)
def test_streams_are_stateless(followed, name):
    _, stream_dir = followed(name)
    checkpoint_entries = {
        path.name for path in Path(stream_dir, "checkpoint").iterdir()
    }
    assert "commits" in checkpoint_entries
    assert "state" not in checkpoint_entries


@pytest.mark.parametrize(
    ("name", "reader"),
    [
        ("stream_first_seen_ids", pages.read_first_seen_ids),
        ("stream_fetch_lag", pages.read_fetch_lag),
        ("stream_run_progress", monitors.read_run_progress),
        ("stream_blocked_share", monitors.read_blocked_share),
        ("stream_price_watch", listings.read_price_watch),
    ],
)
def test_merged_table_can_be_read_without_running_its_stream(
    spark, followed, name, reader
):
    result, stream_dir = followed(name)
    assert_same_rows(reader(spark, str(Path(stream_dir).parent)), collect_rows(result))
