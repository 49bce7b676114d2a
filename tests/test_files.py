"""Test raw CSV handling against the standard library reader and with exact round trips."""

import csv
import io
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from doorstep.operators.raw_files import audit_files, split_records
from doorstep.plans import cleaning, files
from doorstep.plans.sql import load_statements
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from doorstep.sources.csv_files import append_csv, read_csv
from doorstep.sources.damaged_csv import read_csv_splits
from doorstep.sources.html_files import read_html_files, write_html_files
from tests.support import (
    append_rows,
    assert_same_rows,
    only,
    get_physical_plan,
    read_csv_files,
    read_report,
    collect_rows,
    run_sql,
    read_table_rows,
)


def read_text(text: str) -> tuple[str, list[list[str]], int]:
    """Parse CSV text and return its verdict, valid records and malformed record count."""
    records = []
    try:
        for record in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
            strict=True,
        ):
            records += [record] if record else []
    except csv.Error:
        records.append([])
    if not records or records[0] != list(RAW_COLUMNS):
        return "bad_header" if records else "empty", [], 0
    valid_records = [
        record for record in records[1:] if len(record) == len(RAW_COLUMNS)
    ]
    malformed_count = len(records) - 1 - len(valid_records)
    return "damaged" if malformed_count else "ok", valid_records, malformed_count


def expected_valid_rows(data_dir: str) -> list[dict]:
    return [
        {"file_id": file["file_id"]}
        | {name: value or None for name, value in zip(RAW_COLUMNS, record)}
        for file in read_table_rows(data_dir, "raw_files")
        for record in read_text(file["csv_text"])[1]
    ]


def expected_audit_rows(data_dir: str) -> list[dict]:
    rows, first_id_by_text = [], {}
    for file in sorted(
        read_table_rows(data_dir, "raw_files"), key=lambda file: file["file_id"]
    ):
        text = file.pop("csv_text")
        verdict, valid_records, malformed_count = read_text(text)
        counts = {
            "verdict": verdict,
            "good_records": len(valid_records),
            "bad_records": malformed_count,
        }
        rows.append(file | counts | {"copy_of": first_id_by_text.get(text)})
        first_id_by_text.setdefault(text, file["file_id"])
    return rows


def test_audit(spark, data_dir):
    assert_same_rows(
        files.audit_raw_files(spark, data_dir), expected_audit_rows(data_dir)
    )


def test_loads_valid_records_and_quarantines_invalid_records(spark, data_dir, tmp_path):
    assert_same_rows(
        files.read_raw_files(spark, data_dir, str(tmp_path)),
        expected_valid_rows(data_dir),
    )
    (output_dir,) = tmp_path.iterdir()
    quarantine_counts = Counter(
        row["file_id"]
        for row in collect_rows(spark.read.parquet(f"{output_dir}/quarantine"))
    )
    invalid_files = [
        file for file in expected_audit_rows(data_dir) if file["verdict"] != "ok"
    ]
    expected = {file["file_id"]: file["bad_records"] or 1 for file in invalid_files}
    assert quarantine_counts == expected


def test_cleaning_is_atomic_per_file(spark, data_dir, tmp_path):
    raw_rows = [
        row | {"run_id": row["file_id"], "source_url": row["source_url"] or ""}
        for row in expected_valid_rows(data_dir)
    ]
    clean_rows = run_sql(
        load_statements()["stream_clean_listings"],
        append_rows(tmp_path / "in", raw_listings=raw_rows),
    )

    def is_bigint(text: str) -> bool:
        return (
            bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63
        )

    failed_file_ids = {
        row["run_id"]
        for row in clean_rows
        if row["property_id"] and not is_bigint(row["property_id"])
    }
    expected = [
        row
        | {
            "file_id": row["run_id"],
            "property_id": row["property_id"] and str(int(row["property_id"]) ^ 7997),
        }
        for row in clean_rows
        if row["run_id"] not in failed_file_ids
    ]
    result = files.clean_raw_files(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(result, only(expected, ["file_id", *CLEAN_COLUMNS]))

    (output_dir,) = (tmp_path / "out").iterdir()
    verdicts = {
        file["file_id"]: file["verdict"] for file in expected_audit_rows(data_dir)
    }
    for report_row in spark.read.parquet(f"{output_dir}/report").collect():
        verdict = verdicts.pop(report_row.file_id)
        cleaning_outcome = "bad_id" if report_row.file_id in failed_file_ids else "done"
        assert report_row.outcome == (
            cleaning_outcome if verdict in ("ok", "damaged") else verdict
        )
        written = read_csv_files(output_dir / f"clean/file_id={report_row.file_id}")
        expected_records = [
            [row[name] or "" for name in CLEAN_COLUMNS]
            for row in expected
            if row["file_id"] == report_row.file_id
        ]
        assert bool(written) == (report_row.outcome == "done")
        assert sorted(
            record for _, *records in written for record in records
        ) == sorted(expected_records)
        assert report_row.clean_rows == len(expected_records)
    assert not verdicts


def test_truncation_at_any_offset_preserves_earlier_records(spark, tmp_path):
    record = '"a,""b""\r\nc",\\' + "," * (len(RAW_COLUMNS) - 3) + '"","""d\n"\n'
    full_text = ",".join(RAW_COLUMNS) + "\n" + record + "\n" + record
    truncated_files = [
        {"file_id": size, "file_name": "", "csv_text": full_text[:size]}
        for size in range(len(full_text) + 1)
    ]
    data_dir = append_rows(tmp_path, raw_files=truncated_files)
    assert_same_rows(
        files.audit_raw_files(spark, data_dir), expected_audit_rows(data_dir)
    )
    assert_same_rows(
        files.read_raw_files(spark, data_dir), expected_valid_rows(data_dir)
    )


def test_stray_quote_or_large_field_does_not_affect_other_records(spark):
    empty_fields = "," * (len(RAW_COLUMNS) - 1)
    first_fields = ['6" pipe', '"' + 'a""\n' * 200_000 + '"', "last"]
    text = "\n".join(
        [",".join(RAW_COLUMNS), *(field + empty_fields for field in first_fields)]
    )
    rows = collect_rows(
        split_records(
            spark.createDataFrame([(1, text)], "file_id bigint, csv_text string")
        )
    )
    assert [row["property_id"] for row in rows] == ['6" pipe', 'a"\n' * 200_000, "last"]


def test_split_reads_match_whole_file_reads(spark, odd_dir, tmp_path):
    (input_dir := tmp_path / "saved files").mkdir()
    for file in read_table_rows(odd_dir, "raw_files"):
        (input_dir / str(file["file_id"])).write_bytes(file["csv_text"].encode())
    splits_df = read_csv_splits(spark, str(input_dir), piece_bytes=700)
    splits_df = splits_df.withColumn("file_id", splits_df.file_name.cast("bigint"))
    files_df = spark.read.parquet(f"{odd_dir}/raw_files.parquet").where(
        "csv_text != ''"
    )
    assert splits_df.count() > 2 * files_df.count()

    def collect_records(df):
        return collect_rows(
            split_records(df).where("problem IS DISTINCT FROM 'bad_header'")
        )

    assert_same_rows(collect_records(splits_df), collect_records(files_df))
    assert_same_rows(
        *(
            collect_rows(audit_files(df).drop("file_name"))
            for df in (splits_df, files_df)
        )
    )


def test_csv_round_trip_and_append_preserve_special_characters(spark, tmp_path):
    values = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        "\t",
        "a\\",
        'a\\",',
        '"',
        '""',
        "#a",
        "\0",
        "🔑",
        "value",
    ]
    df = spark.createDataFrame(
        [(value, value) for value in values], "value string, again string"
    )
    append_csv(df, str(tmp_path))
    written = {path: path.read_bytes() for path in tmp_path.glob("*.csv")}
    append_csv(df, str(tmp_path))
    assert all(path.read_bytes() == content for path, content in written.items())
    assert_same_rows(
        read_csv(spark, str(tmp_path), ("value", "again")), collect_rows(df) * 2
    )
    stdlib_values = [
        record[0] for _, *records in read_csv_files(tmp_path) for record in records
    ]
    assert sorted(stdlib_values) == sorted(values * 2)


def test_html_round_trip_is_exact_when_every_task_is_retried(spark, tmp_path):
    def make_page(number: int) -> str:
        return f"\N{BYTE ORDER MARK}<p>{number}\r\n🔑\n"

    def generate_pages_and_fail_once(batches):
        for batch in batches:
            numbers = batch["id"].to_pylist()
            names = [f"{number}.html" for number in numbers]
            yield pa.record_batch(
                {"file_name": names, "html": list(map(make_page, numbers))}
            )
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    pages_df = spark.range(40, numPartitions=2).mapInArrow(
        generate_pages_and_fail_once, "file_name string, html string"
    )
    write_html_files(pages_df, f"{tmp_path}/saved pages")
    expected = [
        {"file_name": f"{number}.html", "html": make_page(number)}
        for number in range(40)
    ]
    assert_same_rows(read_html_files(spark, f"{tmp_path}/saved pages"), expected)


def test_distributed_html_file_listing_matches_spark_listing(spark, tmp_path):
    expected = [
        {"file_name": f"{number} é.html", "html": f"<p>{number}"}
        for number in range(60)
    ]
    write_html_files(spark.createDataFrame(expected), f"{tmp_path}/flat")
    for name, text in {
        ".a.html": "a",
        "_b.html": "b",
        "c.txt": "c",
        "empty.html": "",
    }.items():
        (tmp_path / "flat" / name).write_text(text)
    pages_df = read_html_files(spark, f"{tmp_path}/flat")
    assert pages_df.inputFiles() == []
    assert_same_rows(pages_df, expected)
    assert "Exchange" not in get_physical_plan(pages_df)
    assert_same_rows(read_html_files(spark, f"{tmp_path}/fl*"), expected)

    write_html_files(
        spark.createDataFrame(expected * 2), f"{tmp_path}/dealt", subfolders=4
    )
    assert len(list((tmp_path / "dealt").iterdir())) == 4
    assert_same_rows(read_html_files(spark, f"{tmp_path}/dealt"), expected)


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), ("a", "b")).collect()


def test_clean_listings_writes_csv_and_funnel_report(spark, odd_dir, tmp_path):
    rows = collect_rows(cleaning.clean_listings(spark, odd_dir, str(tmp_path)))
    written = read_csv_files(next(tmp_path.iterdir()) / "clean")
    assert all(header == list(CLEAN_COLUMNS) for header, *_ in written)
    records = [record for _, *records in written for record in records]
    assert sorted(records) == sorted(
        [value or "" for value in row.values()] for row in rows
    )

    funnel = list(read_report(tmp_path).values())
    assert funnel == sorted(funnel, reverse=True)
    assert (funnel[0], funnel[-1]) == (
        len(read_table_rows(odd_dir, "raw_listings")),
        len(rows),
    )


def test_writes_header_when_all_rows_are_filtered_out(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "in", raw_listings=[{"property_id": "1", "price": "POA"}]
    )
    assert cleaning.clean_listings(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert read_csv_files(next((tmp_path / "out").iterdir()) / "clean") == [
        [list(CLEAN_COLUMNS)]
    ]
