"""Tests for long-running streams: new file ingestion, per-batch reports and concurrent reads."""

import logging
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from queue import Empty, Queue

import pytest

from doorstep.plans.runs import full_run
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.stored_tables import StoredTable
from doorstep.streaming.crawl import LiveCrawl, live_crawl
from doorstep.streaming.pages import stream_extract_raw
from doorstep.streaming.runner import batch_counts_table
from tests.odd_crawl import SEARCH_URL
from tests.odd_pages import VALID_BLOCKS
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    only,
    collect_rows,
    read_table_rows,
)
from tests.test_runs import expected_saved_rows, work_list
from tests.test_streams import stop_after

PAGE = VALID_BLOCKS[0] + "<h1>Flat <address>1 Mill Lane QX3 2JR</address></h1>"
OVERSIZED_ID = "9" * 20


def make_response(
    fetch_id: int, property_id: str = "", html: str = PAGE, status: int = 200
) -> dict:
    """Build a synthetic response for run 1. Lower fetch IDs get earlier timestamps."""
    request = {"run_id": 1, "url": SEARCH_URL, "property_id": property_id}
    return request | {
        "fetch_id": fetch_id,
        "fetched_at": at(fetch_id),
        "status": status,
        "html": html,
    }


@contextmanager
def running(job, spark, folder):
    """Run a job in a thread and yield a function that adds an input file and returns its batch counts."""
    run = {
        "run_id": 1,
        "started_at": at(0),
        "test_mode": False,
        "search_url": SEARCH_URL,
        "xor_key": 1,
    }
    data_dir = append_rows(folder / "in", crawl_runs=[run], geocode_responses=[])
    reports = Queue()
    for table in ("search_pages", "detail_pages"):
        (folder / "in" / f"{table}.parquet").mkdir()

    def ingest(table: str, *rows: dict) -> tuple[int, int]:
        append_rows(folder / "unfinished", **{table: list(rows)})
        (file,) = (folder / "unfinished").glob("*/*.parquet")
        file.rename(folder / "in" / file.parent.name / file.name)
        while not future.done():
            try:
                report = reports.get(timeout=1)
            except Empty:
                continue
            return report["saved"], report["failed"]
        raise AssertionError(f"The job ended by itself with {future.result()}")

    with ThreadPoolExecutor(1) as pool:
        job_kwargs = {"stop_file": f"{folder}/stop", "on_batch": reports.put}
        future = pool.submit(job, spark, data_dir, f"{folder}/out", **job_kwargs)
        try:
            yield ingest
        finally:
            (folder / "stop").touch()
        future.result()


def test_extraction_keeps_running_and_counts_each_response_once(spark, tmp_path):
    raw_table = StoredTable(spark, f"{tmp_path}/out/extract_raw/raw")
    first_batch = [make_response(1, "7"), make_response(2, "8", "<h1>Gone</h1>")]
    with running(stream_extract_raw, spark, tmp_path) as ingest:
        assert ingest("detail_pages", *first_batch) == (1, 1)
        assert raw_table.read().count() == 1
        assert ingest(
            "detail_pages",
            *first_batch,
            *[make_response(0, "7"), make_response(3, "9")] * 2,
        ) == (2, 0)
    assert sorted(row.fetch_id for row in raw_table.read().collect()) == [0, 1, 3]
    counts_df = batch_counts_table(spark, f"{tmp_path}/out/extract_raw").read()
    assert sorted(counts_df.collect()) == [(0, 1, 1), (1, 2, 0)]
    assert not spark.streams.active


def test_late_responses_update_and_retract_rows_during_crawl(spark, tmp_path, caplog):
    def read_states():
        rows = LiveCrawl(spark, f"{tmp_path}/out").states().collect()
        return {row.original_property_id: (row.state, row.listing_name) for row in rows}

    links = "".join(
        f"/details/{property_id}/ " for property_id in ("6", "7", "8", OVERSIZED_ID)
    )
    with running(live_crawl, spark, tmp_path) as ingest, caplog.at_level(
        logging.WARNING
    ):
        early_responses = (
            make_response(11, "6"),
            make_response(12, "7", status=403),
            make_response(13, OVERSIZED_ID),
        )
        assert ingest("detail_pages", *early_responses) == (0, 0)

        assert ingest("search_pages", make_response(1, html=links)) == (2, 1)
        assert [state for _, (state, _) in sorted(read_states().items())] == [
            "dropped",
            "failed",
            "waiting",
            "dropped",
        ]
        snapshot = LiveCrawl(spark, f"{tmp_path}/out")
        assert OVERSIZED_ID in caplog.text

        late_responses = make_response(
            2, "6", PAGE.replace("Flat", "House")
        ), make_response(3, OVERSIZED_ID, "Gone")
        assert ingest(
            "detail_pages",
            *late_responses,
            make_response(14, "7"),
            make_response(15, "8", ""),
        ) == (0, 1)
        assert read_states() == {
            "6": ("clean", "House"),
            "7": ("clean", "Flat"),
            "8": ("failed", None),
            OVERSIZED_ID: ("failed", None),
        }
        assert snapshot.failed_runs().collect() == [(1, OVERSIZED_ID)]


def test_live_crawl_matches_full_run_after_out_of_order_input_and_crash(
    spark, data_dir, tmp_path
):
    static_tables = {
        table: read_table_rows(data_dir, table)
        for table in ("crawl_runs", "geocode_responses")
    }
    input_dir = append_rows(tmp_path / "in", **static_tables)
    output_dir = f"{tmp_path}/out"
    for batch_index in range(2):
        for table in ("search_pages", "detail_pages"):
            rows = read_table_rows(data_dir, table)
            random.Random(3).shuffle(rows)
            append_rows(input_dir, **{table: rows[batch_index::2] + rows[:20]})
        if batch_index == 0:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(BatchTable, "add", stop_after(BatchTable.add))
                live_crawl(spark, input_dir, output_dir)
    result = collect_rows(live_crawl(spark, input_dir, output_dir))

    clean_by_key = {
        (r["run_id"], r["original_property_id"]): r
        for r in collect_rows(full_run(spark, data_dir))
    }
    fetched_keys = {
        (row["run_id"], row["property_id"])
        for row in read_table_rows(data_dir, "detail_pages")
    }
    listing_keys = [entry[:2] for entry in work_list(data_dir, "search")]
    saved_by_key = expected_saved_rows(data_dir)
    keys_by_state = {
        "clean": clean_by_key,
        "dropped": saved_by_key,
        "failed": fetched_keys,
        "waiting": listing_keys,
    }
    assert_same_rows(
        result,
        [
            dict.fromkeys(CLEAN_COLUMNS)
            | {"run_id": key[0], "original_property_id": key[1]}
            | {
                "state": next(
                    state for state, keys in keys_by_state.items() if key in keys
                )
            }
            | clean_by_key.get(key, {})
            for key in listing_keys
        ],
    )

    crawl = LiveCrawl(spark, output_dir)
    state_counts = Counter(row["state"] for row in result)
    expected_raw = [saved_by_key[key] for key in listing_keys if key in saved_by_key]
    assert_same_rows(crawl.raw(), only(expected_raw, ["run_id", *RAW_COLUMNS]))
    assert_same_rows(crawl.clean(), list(clean_by_key.values()))
    for counts_df in (
        crawl.progress(),
        batch_counts_table(spark, f"{output_dir}/live_crawl").read(),
    ):
        assert counts_df.groupBy().sum("saved", "failed").first() == (
            len(expected_raw),
            state_counts["failed"],
        )
