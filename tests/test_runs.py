"""Test extraction and end-to-end runs against Python and SQL reference implementations."""

import csv
import io
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from doorstep.operators.joins import bloom_semi_join
from doorstep.plans import accounting, collection, extraction, pages, publishing, runs
from doorstep.plans.sql import load_statements
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from doorstep.sources.id_files import read_id_lists, write_id_lists
from doorstep.sources.run_files import build_delivery_manifest
from doorstep.sources.stored_tables import StoredTable
from doorstep.streaming.pages import stream_extract_raw
from tests import brute_force
from tests.odd_crawl import SEARCH_URL
from tests.odd_pages import VALID_BLOCKS
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    only,
    options,
    read_csv_files,
    read_report,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tests.test_files import expected_valid_rows


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    return run_sql(load_statements()[name], data_dir)


@cache
def extracted_responses(data_dir: str) -> list[dict]:
    """Return every good response with its raw columns, in fetch order."""
    locations = {
        run["run_id"]: run["location_name"]
        for run in read_table_rows(data_dir, "crawl_runs")
    }
    postcodes = {
        row["address_key"]: row["postcode"]
        for row in run_reference_sql("geocode_cache", data_dir)
    }

    def lookup_postcode(response: dict) -> str:
        key = re.sub(
            r"(?i)[a-z]{1,2}\d[a-z\d]?\Z", "", response["property_address"]
        ).strip()
        location = (locations.get(response["run_id"]) or "").lower()
        if location and key.lower().endswith(location):
            key = key[: -len(location)].rstrip().removesuffix(",").strip()
        return postcodes.get(key, "") if key else ""

    return [
        response
        | {
            "source_url": f"https://www.homes.example/for-sale/details/{response['property_id']}/",
            "scrape_timestamp": f"{response['fetched_at']:%Y-%m-%dT%H:%M:%S.%f}",
            "postal_code_raw": response["postal_code_raw"] or lookup_postcode(response),
        }
        for response in brute_force.detail_responses(data_dir)
        if response["good"]
    ]


def first_good(data_dir: str) -> dict[tuple, dict]:
    return {
        (row["run_id"], row["property_id"]): row
        for row in reversed(extracted_responses(data_dir))
    }


def expected_saved_rows(data_dir: str) -> dict[tuple, dict]:
    return {key: row for key, row in first_good(data_dir).items() if not row["reason"]}


def work_list(data_dir: str, action: str) -> list[tuple]:
    """Return (run_id, property_id, position) for each entry processed by runs with this action."""
    run_ids = {
        run["run_id"]
        for run in run_reference_sql("validate_run_requests", data_dir)
        if run["action"] == action
    }
    query_name, position_col = (
        ("read_id_files", "line_no")
        if action == "resume"
        else ("collect_listing_ids", "position")
    )
    return [
        (entry["run_id"], entry["property_id"], entry[position_col])
        for entry in run_reference_sql(query_name, data_dir)
        if entry["run_id"] in run_ids
        and (action != "test" or entry[position_col] <= 50)
    ]


def test_extraction_saves_first_good_responses_and_reports_failures(
    spark, data_dir, tmp_path
):
    result = extraction.extract_raw_listings(spark, data_dir, str(tmp_path))
    saved = expected_saved_rows(data_dir).values()
    assert_same_rows(result, only(saved, ["run_id", *RAW_COLUMNS]))

    (output_dir,) = tmp_path.iterdir()
    failed = [row for row in first_good(data_dir).values() if row["reason"]]
    failed_df = spark.read.parquet(f"{output_dir}/listings/outcome=failed").select(
        "run_id", "property_id", "fetch_id", "reason"
    )
    assert_same_rows(failed_df, only(failed, failed_df.columns))
    assert read_report(output_dir) == {"saved": len(saved), "failed": len(failed)}


def test_restart_appends_only_missing_rows(spark, data_dir, tmp_path):
    expected = [
        row | {"written_in": 1 if row["fetched_at"] < extraction.FIRST_PASS_END else 2}
        for row in expected_saved_rows(data_dir).values()
    ]
    result = extraction.restart_extraction(spark, data_dir, str(tmp_path))
    assert {row["written_in"] for row in expected} == {1, 2}
    assert_same_rows(result, only(expected, result.columns))

    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert_same_rows(
        extraction.extract_missing(spark, data_dir, str(tmp_path)),
        only(expected, result.columns),
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_restart_after_partial_run_assigns_pass_by_fetch_time(spark, odd_dir, tmp_path):
    expected = [
        row | {"written_in": 1 if row["fetched_at"] < extraction.FIRST_PASS_END else 2}
        for row in expected_saved_rows(odd_dir).values()
    ]
    cutoff = extraction.FIRST_PASS_END
    extraction.extract_missing(spark, odd_dir, str(tmp_path), fetched_before=cutoff)
    for _ in range(2):
        result = extraction.restart_extraction(spark, odd_dir, str(tmp_path))
        assert_same_rows(result, only(expected, result.columns))


@cache
def planned_nodes(spark, job, data_dir: str) -> list:
    """Return the physical plan nodes of a job's checkpoints and writes, planned as for large tables."""
    nodes = []

    def collect_nodes(node) -> None:
        nodes.append(node)
        for index in range(node.children().size()):
            collect_nodes(node.children().apply(index))

    def capture_plan(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            collect_nodes(df._jdf.queryExecution().executedPlan())
            return action(target, *args, **kwargs)

        return wrapper

    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, options(spark, overrides):
        for cls, action in (
            (type(spark.range(0)), "checkpoint"),
            (DataFrameWriter, "parquet"),
        ):
            patch.setattr(cls, action, capture_plan(getattr(cls, action)))
        job(spark, data_dir)
    return nodes


WORK_LIST_JOBS = [
    runs.full_run,
    runs.trial_run,
    runs.resume_from_id_files,
    extraction.restart_extraction,
]


@pytest.mark.parametrize("job", WORK_LIST_JOBS)
def test_pages_are_filtered_before_parsing_and_never_shuffled(spark, odd_dir, job):
    nodes = planned_nodes(spark, job, odd_dir)
    shuffle_outputs = [
        node.output().toString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert shuffle_outputs and not any(
        "html#" in columns for columns in shuffle_outputs
    )
    udf_plans = [
        node.treeString() for node in nodes if node.nodeName() == "ArrowEvalPython"
    ]
    assert udf_plans and all(
        re.search("BroadcastHashJoin .*LeftSemi", plan) for plan in udf_plans
    )


@pytest.mark.parametrize("job", [*WORK_LIST_JOBS, extraction.extract_raw_listings])
def test_extracted_fields_are_shuffled_by_listing_or_address_but_never_by_run(
    spark, odd_dir, job
):
    shuffle_keys = [
        node.outputPartitioning().toString()
        for node in planned_nodes(spark, job, odd_dir)
        if node.nodeName() == "Exchange"
        and "property_description#" in node.output().toString()
    ]
    assert shuffle_keys and all(
        re.search("property_id#|address_key#", key) for key in shuffle_keys
    )
    extraction_count = sum("address_key#" in key for key in shuffle_keys)
    assert len(shuffle_keys) == extraction_count * (3 if job in WORK_LIST_JOBS else 2)


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(400_000), spark.range(0, 400_000, 4), ["id"]
    )
    counts = dict(
        filtered_df.selectExpr("id % 4 = 0 AS wanted")
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert counts[True] == 100_000
    assert counts.get(False, 0) < 30


def test_streaming_extraction_handles_restarts_and_duplicate_input(
    spark, data_dir, tmp_path
):
    input_dir = append_rows(
        tmp_path / "in",
        **{
            name: read_table_rows(data_dir, name)
            for name in ("crawl_runs", "geocode_responses")
        },
    )
    responses = read_table_rows(data_dir, "detail_pages")
    for batch in (responses[1::2], responses[::2] + responses[:50]):
        append_rows(input_dir, detail_pages=batch)
        result = stream_extract_raw(spark, input_dir, str(tmp_path / "out"))
    saved = [row for row in extracted_responses(data_dir) if not row["reason"]]
    assert_same_rows(result, only(saved, ["fetch_id", "run_id", *RAW_COLUMNS]))
    failed_df = StoredTable(spark, f"{tmp_path}/out/extract_raw/failed").read()
    failed = [row for row in extracted_responses(data_dir) if row["reason"]]
    assert_same_rows(failed_df, only(failed, failed_df.columns))


@pytest.mark.parametrize(
    ("job", "action"),
    [
        (runs.full_run, "search"),
        (runs.trial_run, "test"),
        (runs.resume_from_id_files, "resume"),
    ],
)
def test_run_matches_stages_applied_in_sequence(spark, data_dir, tmp_path, job, action):
    saved = expected_saved_rows(data_dir)
    raw = [
        saved[run_id, property_id] | {"row_no": position}
        for run_id, property_id, position in work_list(data_dir, action)
        if (run_id, property_id) in saved
    ]
    archive_dir = append_rows(
        tmp_path, raw_listings=raw, crawl_runs=read_table_rows(data_dir, "crawl_runs")
    )
    expected = [
        row | {"position": row["row_no"], "line_no": row["row_no"]}
        for row in run_reference_sql("reclean_with_run_settings", archive_dir)
    ]
    result = job(spark, data_dir)
    assert expected
    assert_same_rows(result, only(expected, result.columns))


def test_full_run_writes_expected_outputs_for_each_outcome(spark, tmp_path):
    listing_html = (
        VALID_BLOCKS[0] + "<h1>Flat <address>1 Mill Lane QX3 2JR</address></h1>"
    )
    oversized_id = "9" * 20
    crawls = {
        1: ({"xor_key": 7997}, ["12345", "7", "8"], ["12345", "7"]),
        2: ({}, ["7"], []),
        3: ({}, [], ["7"]),
        4: ({"min_price": 400_000}, ["7"], ["7"]),
        5: ({"xor_key": 1}, ["7", oversized_id], ["7", oversized_id]),
        6: ({"search_url": "homes.example"}, ["7"], ["7"]),
    }
    tables = defaultdict(list, geocode_responses=[])
    for run_id, (settings, listed_ids, fetched_ids) in crawls.items():
        response = {
            "run_id": run_id,
            "status": 200,
            "fetched_at": at(0),
            "fetch_id": run_id,
        }
        links = "".join(f"/details/{property_id}/ " for property_id in listed_ids)
        request = {
            "run_id": run_id,
            "started_at": at(0),
            "test_mode": False,
            "search_url": SEARCH_URL,
        }
        tables["crawl_runs"].append(request | settings)
        tables["search_pages"].append(response | {"url": SEARCH_URL, "html": links})
        tables["detail_pages"] += [
            response
            | {
                "fetch_id": 10 * run_id + index,
                "property_id": property_id,
                "html": listing_html,
            }
            for index, property_id in enumerate(fetched_ids)
        ]
    data_dir = append_rows(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    for _ in range(2):
        runs.full_run(spark, data_dir, str(output_dir))
    first_dir, second_dir = sorted(output_dir.iterdir())

    report_df = spark.read.parquet(f"{first_dir}/report").orderBy("run_id")
    assert report_df.select("outcome", "saved", "failed", "clean").collect() == [
        ("done", 2, 1, 2),
        ("nothing_saved", 0, 1, 0),
        ("no_ids", 0, 0, 0),
        ("done", 1, 0, 0),
        ("bad_id", 2, 0, 0),
        ("not_https", 0, 0, 0),
    ]

    def read_files_by_run(base_dir, output_name: str) -> dict[int, list]:
        return {
            int(path.name[7:]): read_csv_files(path)
            for path in base_dir.glob(f"{output_name}/run_id=*")
        }

    raw = read_files_by_run(first_dir, "raw")
    clean = read_files_by_run(first_dir, "clean")
    assert sorted(raw) == [1, 2, 4, 5]
    assert raw[2] == [[list(RAW_COLUMNS)]]
    assert sorted(clean) == [1, 2, 4]
    assert clean[2] == clean[4] == [[list(CLEAN_COLUMNS)]]
    assert [record[:2] for _, *records in clean[1] for record in records] == [
        ["12345", "12036"],
        ["7", "7994"],
    ]
    assert [path.read_text() for path in first_dir.glob("ids/run_id=1/part*")] == [
        "12345\n7\n8\n"
    ]
    assert not (first_dir / "ids/run_id=3").exists()
    assert (
        read_files_by_run(second_dir, "raw"),
        read_files_by_run(second_dir, "clean"),
    ) == (raw, clean)


def test_saved_id_lists_read_back_in_position_order(spark, data_dir, tmp_path):
    ids_df = collection.collect_listing_ids(spark, data_dir, str(tmp_path))
    (output_dir,) = tmp_path.iterdir()
    expected_df = ids_df.select("run_id", "position", "property_id").toDF(
        "run_id", "line_no", "line_text"
    )
    assert_same_rows(read_id_lists(spark, str(output_dir)), collect_rows(expected_df))


def test_only_large_id_lists_are_split_across_files(spark, tmp_path):
    ids_df = spark.range(1, 350_001).selectExpr(
        "explode(if(id <= 9, array(1L, 2L), array(1L))) AS run_id",
        "id AS position",
        "string(id) AS property_id",
    )
    write_id_lists(ids_df, f"{tmp_path}/ids", "position")
    large_run_parts, small_run_parts = (
        len(list(tmp_path.glob(f"ids/run_id={run_id}/part*"))) for run_id in (1, 2)
    )
    assert large_run_parts > 2
    assert small_run_parts == 1
    lines_df = read_id_lists(spark, f"{tmp_path}/ids")
    assert (
        lines_df.where("line_text = string(line_no)").count()
        == lines_df.count()
        == 350_009
    )


def test_unresolved_ids(spark, data_dir, tmp_path):
    statuses = defaultdict(list)
    for response in brute_force.detail_responses(data_dir):
        statuses[response["run_id"], response["property_id"]].append(response["status"])
    entries = run_reference_sql("collect_listing_ids", data_dir) + run_reference_sql(
        "read_id_files", data_dir
    )
    known_keys = {(entry["run_id"], entry["property_id"]) for entry in entries}
    unresolved_keys = known_keys - set(expected_saved_rows(data_dir))
    good_responses = first_good(data_dir)

    def build_expected_row(key: tuple) -> tuple:
        if key not in statuses:
            return *key, "never_requested", 0, None
        reason = "not_parsed" if key in good_responses else "no_good_response"
        return *key, reason, len(statuses[key]), statuses[key][-1]

    result = accounting.unresolved_ids(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result,
        [dict(zip(result.columns, build_expected_row(key))) for key in unresolved_keys],
    )
    (output_dir,) = tmp_path.iterdir()
    lines = (
        read_id_lists(spark, str(output_dir)).select("run_id", "line_text").collect()
    )
    assert sorted(map(tuple, lines)) == sorted(unresolved_keys)


def test_run_summary(spark, data_dir):
    def get_run_durations(table: str) -> dict[int, float]:
        fetch_times = defaultdict(list)
        for response in read_table_rows(data_dir, table):
            fetch_times[response["run_id"]].append(response["fetched_at"])
        return {
            run_id: (max(times) - min(times)).total_seconds()
            for run_id, times in fetch_times.items()
        }

    entries = [
        entry[:2]
        for action in ("search", "test", "resume")
        for entry in work_list(data_dir, action)
    ]
    saved_rows = expected_saved_rows(data_dir)
    listed_counts = Counter(run_id for run_id, _ in entries)
    saved_counts = Counter(key[0] for key in entries if key in saved_rows)
    search_seconds = get_run_durations("search_pages")
    detail_seconds = get_run_durations("detail_pages")
    started_runs = set(search_seconds) | {
        line["run_id"] for line in read_table_rows(data_dir, "id_file_lines")
    }
    actions = {
        run["run_id"]: run["action"]
        for run in run_reference_sql("validate_run_requests", data_dir)
    }
    expected = [
        {
            "run_id": run_id,
            "action": action,
            "listed": listed_counts[run_id],
            "saved": saved_counts[run_id],
            "failed": listed_counts[run_id] - saved_counts[run_id],
            "outcome": (
                "done"
                if saved_counts[run_id]
                else "nothing_saved" if listed_counts[run_id] else "no_ids"
            ),
            "search_seconds": search_seconds.get(run_id),
            "detail_seconds": detail_seconds.get(run_id),
        }
        for run_id, action in actions.items()
        if action and run_id in started_runs
    ]
    assert_same_rows(accounting.run_summary(spark, data_dir), expected)


def test_delivery_writes_one_named_file_per_run_and_output(spark, data_dir, tmp_path):
    result = runs.deliver_run_files(spark, data_dir, f"{tmp_path}/out")
    requests = {
        run["run_id"]: run
        for run in run_reference_sql("validate_run_requests", data_dir)
    }
    actions = ("search", "test", "resume")
    saved = expected_saved_rows(data_dir)
    entries = [entry for action in actions for entry in work_list(data_dir, action)]
    raw = [
        saved[entry[:2]] | {"row_no": entry[2]}
        for entry in entries
        if entry[:2] in saved
    ]
    archive_dir = append_rows(
        tmp_path, raw_listings=raw, crawl_runs=read_table_rows(data_dir, "crawl_runs")
    )
    rows_by_kind = {
        "ids": [
            dict(zip(("run_id", "property_id", "row_no"), entry)) for entry in entries
        ],
        "raw": raw,
        "clean": run_reference_sql("reclean_with_run_settings", archive_dir),
    }
    runs_with_valid_rows = {
        row["run_id"]
        for row in run_reference_sql("clean_funnel", archive_dir)
        if row["after_image"]
    }
    failed_runs = runs_with_valid_rows - {
        row["run_id"] for row in rows_by_kind["clean"]
    }
    resumed_runs = {
        run_id for run_id, request in requests.items() if request["action"] == "resume"
    }

    expected, (output_dir,) = [], (tmp_path / "out").iterdir()
    name_templates = {
        "ids": "ids_{}.txt",
        "raw": "raw_output_{}.csv",
        "clean": "cleaned_output_{}.csv",
    }
    for run_id, kind in product({entry[0] for entry in entries}, name_templates):
        if (kind == "ids" and run_id in resumed_runs) or (
            kind == "clean" and run_id in failed_runs
        ):
            continue
        run_rows = sorted(
            (row for row in rows_by_kind[kind] if row["run_id"] == run_id),
            key=itemgetter("row_no"),
        )
        ids = [row["property_id"] for row in run_rows]
        file = (
            output_dir
            / f"output/run_id={run_id}"
            / name_templates[kind].format(requests[run_id]["output_label"])
        )
        text = file.read_bytes().decode()
        if kind == "ids":
            assert text == "\n".join(ids)
        else:
            columns = list(RAW_COLUMNS if kind == "raw" else CLEAN_COLUMNS)
            records = [[row[name] or "" for name in columns] for row in run_rows]
            assert list(csv.reader(io.StringIO(text, newline=""))) == [
                columns,
                *records,
            ]
        id_bounds = (agg(filter(None, ids), default=None) for agg in (min, max))
        expected.append(
            dict(zip(result.columns, (run_id, kind, file.name, len(ids), *id_bounds)))
        )
    assert_same_rows(result, expected)
    bad_id_df = spark.read.parquet(f"{output_dir}/report").where("outcome = 'bad_id'")
    assert {row.run_id for row in bad_id_df.collect()} == failed_runs


def test_delivery_manifest_lists_and_reads_files_on_executors(spark, tmp_path):
    expected = []
    for run_id in range(40):
        (run_dir := tmp_path / f"run_id={run_id}").mkdir()
        (run_dir / "ids_a.txt").write_text(f"9\n1{run_id}\n9")
        (run_dir / "cleaned_output_a.csv").write_text(",".join(CLEAN_COLUMNS) + "\n")
        with open(
            run_dir / "raw_output_a.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, RAW_COLUMNS, lineterminator="\n")
            writer.writeheader()
            writer.writerow(
                {"property_id": "é", "property_description": 'a,"b"\n' * 1000 * run_id}
            )
            writer.writerow({"property_id": "7,\n8"})
        expected += [
            (run_id, "clean", "cleaned_output_a.csv", 0, None, None),
            (run_id, "ids", "ids_a.txt", 3, f"1{run_id}", "9"),
            (run_id, "raw", "raw_output_a.csv", 2, "7,\n8", "é"),
        ]
    manifest_df = build_delivery_manifest(spark, str(tmp_path))
    assert sorted(manifest_df.collect()) == expected
    assert manifest_df.inputFiles() == []


def test_saved_page_report_matches_extracted_fields(spark, data_dir):
    good_responses = {
        response["fetch_id"]: response for response in extracted_responses(data_dir)
    }
    fields_by_page = defaultdict(dict)
    for row in pages.saved_page_report(spark, data_dir).collect():
        fields_by_page[row.fetch_id, row.property_id, row.extracted][
            row.field_name
        ] = row.shown

    for page in filter(itemgetter("html"), brute_force.detail_responses(data_dir)):
        fields = fields_by_page.pop(
            (page["fetch_id"], page["property_id"], not page["reason"])
        )
        if page["reason"]:
            labels = {True: "FOUND", False: "NOT FOUND", None: "NOT FOUND"}
            diagnostic_fields = (
                "has_listing_block",
                "has_description",
                "heading",
                "address",
            )
            assert fields == {
                name: labels.get(page[name], page[name]) for name in diagnostic_fields
            }
        else:
            assert set(fields) == set(RAW_COLUMNS) - {"scrape_timestamp"}
            expected = good_responses.get(page["fetch_id"], {"price": page["price"]})
            for name in fields.keys() & expected.keys():
                assert fields[name] == expected[name][:120] + "..." * (
                    len(expected[name]) > 120
                )
    assert not fields_by_page


def test_consolidation_merges_all_three_sources_field_by_field(
    spark, data_dir, tmp_path
):
    sources = {
        "archive": read_table_rows(data_dir, "raw_listings"),
        "file": expected_valid_rows(data_dir),
        "page": expected_saved_rows(data_dir).values(),
    }
    rows_by_property, merged = defaultdict(list), []
    for source, rows in sources.items():
        for row in rows:
            if row["property_id"] and row["scrape_timestamp"]:
                rows_by_property[row["property_id"]].append(row | {"source": source})
    for row_no, property_rows in enumerate(rows_by_property.values()):
        times = [row["scrape_timestamp"] for row in property_rows]
        non_empty = {
            n: [(t, row[n]) for t, row in zip(times, property_rows) if row[n]]
            for n in RAW_COLUMNS
        }
        latest = {name: max(values) for name, values in non_empty.items() if values}
        merged.append(
            {name: value for name, (_, value) in latest.items()}
            | {
                "row_no": row_no,
                "first_scraped": min(times),
                "last_scraped": max(times),
                "sources": sorted({row["source"] for row in property_rows}),
                "restored_fields": sorted(
                    name for name, (t, _) in latest.items() if t < max(times)
                ),
            }
        )
    cleaned = run_reference_sql(
        "stream_clean_listings", append_rows(tmp_path, raw_listings=merged)
    )
    result = publishing.consolidate_listings(spark, data_dir)
    assert_same_rows(
        result, only((merged[row["row_no"]] | row for row in cleaned), result.columns)
    )
