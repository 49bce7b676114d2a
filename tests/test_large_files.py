"""Test parallel reads and writes of a single CSV file against the standard library."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from doorstep.operators.raw_files import split_records
from doorstep.plans.files import index_large_raw_file
from doorstep.schemas import RAW_COLUMNS
from doorstep.sources import single_files
from doorstep.sources.damaged_csv import read_csv_splits
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    options,
    collect_rows,
    read_table_rows,
)

HEADER = ",".join(RAW_COLUMNS)
OTHER_FIELDS = "," * (len(RAW_COLUMNS) - 1)


def encode_csv_record(values) -> bytes:
    csv.writer(buffer := io.StringIO(newline="")).writerow(values)
    return buffer.getvalue().encode()


def test_single_file_archive_round_trip_is_byte_exact(spark, data_dir, tmp_path):
    rows_by_key = {
        (row["run_id"], row["row_no"]): row
        for row in read_table_rows(data_dir, "raw_listings")
    }
    content = bytearray(encode_csv_record(RAW_COLUMNS))
    expected = []
    for record_no, key in enumerate(sorted(rows_by_key), 1):
        values = {name: rows_by_key[key][name] or None for name in RAW_COLUMNS}
        expected.append({"record_no": record_no, "byte_offset": len(content)} | values)
        content += encode_csv_record(values.values())
    with options(spark, LARGE_DATA_CONF):
        result = index_large_raw_file(
            spark, data_dir, str(tmp_path), piece_bytes=20_011
        )
    assert_same_rows(result, expected)
    assert [path.read_bytes() for path in tmp_path.rglob("*.csv")] == [content]


@pytest.fixture(scope="module")
def damaged_files(tmp_path_factory):
    """Write synthetic CSV files with stray or unclosed quotes and fields that resemble records."""
    input_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        "\n",
        "\r\n",
        "\r",
        "é🔑",
        f"{OTHER_FIELDS}\r\n",
    ]
    texts = [f"{HEADER}\n" + "".join(rng.choices(tokens, k=150)) for _ in range(6)]
    texts += [f"\N{BYTE ORDER MARK}\r\n\n{texts[0]}", "\n\r\n", HEADER]
    for file_id, text in enumerate(texts):
        (input_dir / str(file_id)).write_bytes(text.encode())
    return str(input_dir), list(enumerate(texts))


@pytest.mark.parametrize("piece_bytes", [1, 13, 100])
def test_split_at_any_byte_matches_whole_file_parse(spark, damaged_files, piece_bytes):
    input_dir, texts = damaged_files
    splits_df = read_csv_splits(spark, input_dir, piece_bytes)
    splits_df = splits_df.withColumn("file_id", splits_df.file_name.cast("bigint"))
    files_df = spark.createDataFrame(texts, "file_id bigint, csv_text string")
    assert_same_rows(split_records(splits_df), collect_rows(split_records(files_df)))


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(f"{HEADER}\n" + f'"a\nb"{OTHER_FIELDS}\n' * 2000)
    splits_df = read_csv_splits(spark, f"{tmp_path}/raw.csv", piece_bytes=1000)
    partition_stats = (
        splits_df.groupBy(F.spark_partition_id())
        .agg(F.max(F.length("csv_text")))
        .collect()
    )
    assert len(partition_stats) == 8
    assert max(max_length for _, max_length in partition_stats) < 1100 + len(HEADER)


def test_malformed_records_in_existing_file_are_quarantined_with_offsets(
    spark, tmp_path
):
    records = [
        f"é{OTHER_FIELDS}\n\n",
        "too,few\n",
        f'"b\n"{OTHER_FIELDS}\r\n',
        '"cut off\n',
    ]
    content = f"\N{BYTE ORDER MARK}{HEADER}\n{''.join(records)}".encode()
    (path := tmp_path / "saved rows.txt").write_bytes(content)
    offsets = [content.index(record.encode()) for record in records]
    result = index_large_raw_file(
        spark, "", f"{tmp_path}/out", str(path), piece_bytes=7
    )
    assert sorted(row[:3] for row in result.collect()) == [
        (1, offsets[0], "é"),
        (3, offsets[2], "b\n"),
    ]
    malformed_df = spark.read.parquet(
        f"{tmp_path}/out/00000001-index/records/sound=false"
    )
    assert sorted(
        malformed_df.select("record_no", "byte_offset", "bad_text").collect()
    ) == [(2, offsets[1], "too,few"), (4, offsets[3], '"cut off\n')]


def test_rejects_file_with_header_mismatch(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        f"{HEADER.replace('tenure', 'lease')}\n1{OTHER_FIELDS}\n"
    )
    with pytest.raises(ValueError, match="28 raw column names"):
        index_large_raw_file(spark, "", csv_path=f"{tmp_path}/old.csv")


def test_output_is_identical_on_filesystem_without_offset_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(single_files, "LocalFileSystem", type(None))
    parts_df = spark.range(500).selectExpr("-id place", "concat(id, 'é') text")
    single_files.write_one_file(parts_df, ["place"], str(tmp_path), "all.txt")
    assert (tmp_path / "all.txt").read_text() == "".join(
        f"{n}é" for n in reversed(range(500))
    )
