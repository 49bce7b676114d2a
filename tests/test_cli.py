"""Tests for the CLI, settings files and the shared working directory."""

import csv
import json
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from doorstep import Settings
from doorstep.cli import main
from doorstep.plans.runs import resume_from_id_files
from doorstep.plans.sql import load_statements
from doorstep.schemas import RAW_COLUMNS
from doorstep.workspace import shared_folder
from tests.odd_pages import VALID_BLOCKS
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    listing,
    collect_rows,
    run_sql,
    read_table_rows,
)

PAGE = VALID_BLOCKS[0] + "<h1>Flat <address>1 Mill Lane QX3 2JR</address></h1>"


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("doorstep.cli.build_session", lambda: spark)


def test_cleans_csv_with_settings_file_and_xor_key_override(spark, tmp_path):
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, RAW_COLUMNS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows([listing("12345", price="300,000"), listing("7")])
    (tmp_path / "settings.json").write_text('{"min_price": 275000, "xor_key": 1}')
    main(
        [
            "clean_raw_files",
            str(tmp_path),
            "--csv-path",
            f"{tmp_path}/*.csv",
            "--settings",
            f"{tmp_path}/settings.json",
            "--xor-key",
            "7997",
            "--output-dir",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    (row,) = spark.read.parquet(f"{tmp_path}/result").collect()
    assert (row.original_property_id, row.property_id, row.price) == (
        "12345",
        "12036",
        "300000",
    )
    assert len(list((tmp_path / "out").rglob("*.csv"))) == 1


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "stream_fetch_lag" in capsys.readouterr().out


def test_resume_from_text_files_matches_resume_from_table(spark, odd_dir, tmp_path):
    for line in sorted(
        read_table_rows(odd_dir, "id_file_lines"), key=lambda line: line["line_no"]
    ):
        partition_dir = tmp_path / f"run_id={line['run_id']}"
        partition_dir.mkdir(exist_ok=True)
        with open(partition_dir / "ids.txt", "ab") as file:
            file.write(f"{line['line_text']}\n".encode())
    from_files_df = resume_from_id_files(spark, odd_dir, id_lists=str(tmp_path))
    from_table_df = resume_from_id_files(spark, odd_dir)
    assert_same_rows(
        from_files_df.drop("line_no"), collect_rows(from_table_df.drop("line_no"))
    )


def test_resumes_from_unpartitioned_id_file_with_any_name(spark, tmp_path):
    page = {
        "fetch_id": 1,
        "run_id": 5,
        "property_id": "7",
        "status": 200,
        "fetched_at": at(0),
    }
    run = {"run_id": 5, "started_at": at(0), "test_mode": False}
    append_rows(
        tmp_path,
        crawl_runs=[run],
        detail_pages=[page | {"html": PAGE}],
        geocode_responses=[],
    )
    (tmp_path / "my list").write_bytes(b"8\r\n\r\n 7\r\n7")
    resume_args = [
        "resume_from_id_files",
        str(tmp_path),
        "--id-lists",
        f"{tmp_path}/my list",
    ]
    main([*resume_args, "--run-id", "5", "--save", f"{tmp_path}/result"])
    rows = (
        spark.read.parquet(f"{tmp_path}/result")
        .select("line_no", "property_id")
        .collect()
    )
    assert sorted(rows) == [(3, "7"), (4, "7")]
    with pytest.raises(Exception, match="--run-id"):
        main(resume_args)


def test_saved_page_report_reads_existing_html_dir(spark, tmp_path):
    (html_dir := tmp_path / "debug").mkdir()
    (html_dir / "debug_detail_123_2025-12-24_23-00-00.html").write_text(PAGE)
    # This page is deliberately neither a listing nor valid UTF-8.
    (html_dir / "debug_detail_45_20251224.html").write_bytes(b"<h1>Gone \xff</h1>")
    (html_dir / "debug_search_2025-12-24_23-00-00.html").write_text(PAGE)
    append_rows(tmp_path, crawl_runs=[], geocode_responses=[])
    output_path = f"{tmp_path}/result"
    main(
        [
            "saved_page_report",
            str(tmp_path),
            "--html-dir",
            str(html_dir),
            "--save",
            output_path,
        ]
    )
    rows = spark.read.parquet(output_path).collect()
    field_values = {(row.property_id, row.field_name): row.shown for row in rows}
    assert len(rows) == 27 + 4
    assert field_values["123", "postal_code_raw"] == "QX3 2JR"
    assert (field_values["45", "heading"], field_values["45", "address"]) == (
        "Gone \ufffd",
        "NOT FOUND",
    )


def test_reclean_with_run_settings_works_as_first_job_in_process(
    spark, odd_dir, tmp_path
):
    # Only a process's first plan has column IDs low enough to overlap with lambda variable IDs.
    command = ["reclean_with_run_settings", odd_dir, "--save", f"{tmp_path}/result"]
    subprocess.run(
        [sys.executable, "-m", "doorstep", *command],
        cwd=Path(__file__).parents[1],
        check=True,
    )
    expected = run_sql(load_statements()["reclean_with_run_settings"], odd_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_settings_file_accepts_unknown_keys_and_empty_upper_bound(tmp_path):
    config = {"site_url": "x", "min_price": None, "price_breakpoints": [0, 5, ""]}
    (tmp_path / "settings.json").write_text(
        json.dumps(config | {"excluded_listing_types": []})
    )
    expected = Settings(price_breakpoints=(0, 5, None), excluded_listing_types=())
    assert Settings.from_json(tmp_path / "settings.json") == expected


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
