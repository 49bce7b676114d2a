"""Tests that archived pages round-trip byte for byte, in single-page and bulk reads."""

from hashlib import sha256
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from doorstep.plans import pages
from doorstep.plans.archives import debug_page_archive
from doorstep.sources import page_archives
from doorstep.sources.byte_ranges import read_ranges
from doorstep.sources.page_archives import pack_pages, read_page, read_pages
from tests.support import (
    CountingFileSystem,
    assert_same_rows,
    only,
    collect_rows,
    read_table_rows,
)


def page(number: int) -> bytes:
    return f"\N{BYTE ORDER MARK}<h1>{number}\r\n🔑</h1>".encode() * (1 + number % 3)


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    """Pack duplicated synthetic pages into small archives, failing each packing task once."""

    def generate_pages_and_fail_once(batches):
        for batch in batches:
            fetch_ids = [row_id % 5000 for row_id in batch["id"].to_pylist()]
            yield pa.record_batch(
                {"fetch_id": fetch_ids, "content": list(map(page, fetch_ids))}
            )
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    archive_dir = tmp_path_factory.mktemp("packed") / "my pages"
    pages_df = spark.range(10_000, numPartitions=3).mapInArrow(
        generate_pages_and_fail_once, "fetch_id long, content binary"
    )
    metadata_exprs = (
        "'detail' page_kind",
        "fetch_id % 7 run_id",
        "fetch_id || '.html' file_name",
    )
    pack_pages(
        pages_df.selectExpr("*", *metadata_exprs),
        str(archive_dir),
        archive_bytes=50_000,
    )
    return archive_dir


def test_archive_diagnostics_match_table_diagnostics(spark, data_dir):
    result = debug_page_archive(spark, data_dir)
    defaults = dict.fromkeys(result.columns) | {"sample_ids": [], "detail_links": []}
    expected = []
    for kind, job in {
        "search": pages.debug_search_pages,
        "detail": pages.debug_detail_pages,
    }.items():
        rows_by_id = {
            row["fetch_id"]: row for row in read_table_rows(data_dir, f"{kind}_pages")
        }
        for diagnostics in collect_rows(job(spark, data_dir)):
            if html := (
                (row := rows_by_id[diagnostics["fetch_id"]])["html"] or ""
            ).encode():
                html_stats = {
                    "html_bytes": len(html),
                    "html_sha256": sha256(html).hexdigest(),
                }
                expected.append(
                    defaults | row | diagnostics | html_stats | {"page_kind": kind}
                )
    assert_same_rows(result, only(expected, result.columns))


def test_each_page_is_read_once_across_partitions(spark, packed):
    pages_df = read_pages(spark, str(packed))
    assert sorted(pages_df.select("fetch_id", "content").collect()) == [
        (n, page(n)) for n in range(5000)
    ]
    assert pages_df.selectExpr("spark_partition_id()").distinct().count() > 1
    run_rows = read_pages(spark, str(packed), run_id=3).collect()
    assert sorted(row.fetch_id for row in run_rows) == list(range(3, 5000, 7))
    assert read_pages(spark, str(packed), page_kind="search").collect() == []


def test_archives_are_standard_multi_page_zip_files(packed):
    names = pq.read_table(packed / "index")["archive"].unique().to_pylist()
    assert 3 < len(names) < 30
    for name in names:
        with ZipFile(packed / "archives" / name) as archive:
            assert all(
                archive.read(member) == page(int(member[:-5]))
                for member in archive.namelist()
            )


def test_read_page_reads_only_its_byte_range(spark, packed, monkeypatch):
    filesystem = CountingFileSystem()
    monkeypatch.setattr(
        page_archives, "read_ranges", lambda _, *args: read_ranges(filesystem, *args)
    )
    assert read_page(spark, str(packed), "detail", 4322) == page(4322)
    assert read_page(spark, str(packed), "search", 4322) is None
    assert 0 < filesystem.bytes_read < len(page(4322))


def test_packs_html_files_and_isolates_corrupt_page(spark, tmp_path):
    (html_dir := tmp_path / "debug").mkdir()
    # Synthetic pages. The detail page is deliberately invalid UTF-8.
    files = {
        "debug_search_2025-12-24_23-00-00.html": b'<p>31 results</p><a href="/details/7/">',
        "debug_search_segmented_2025-12-24_23-00-00.html": b"<p>1,204 results</p>",
        "debug_search_segmented_p2_2025-12-24_23-00-00.html": b'<a href="/details-8">',
        "debug_detail_7_2025-12-24_23-00-00.html": b"<h1>Gone \xff</h1>",
        "debug_search_empty.html": b"",
        "notes.html": b"<h1>No saved page</h1>",
    }
    for name, content in files.items():
        (html_dir / name).write_bytes(content)
    result = debug_page_archive(spark, "", f"{tmp_path}/out", html_dir=str(html_dir))
    columns = (
        "page_kind",
        "result_count",
        "loose_count",
        "sample_ids",
        "detail_links",
        "heading",
    )
    by_digest = {
        row.html_sha256: [row[name] for name in columns] for row in result.collect()
    }
    assert [
        by_digest.get(sha256(content).hexdigest()) for content in files.values()
    ] == [
        ["search", 31, None, ["7"], [], None],
        ["search", 0, "1,204 results", [], [], None],
        ["search", 0, None, [], ["/details-8"], None],
        ["detail", None, None, [], [], "Gone �"],
        None,
        None,
    ]

    (archive_dir,) = (tmp_path / "out").iterdir()
    entry = pq.read_table(archive_dir / "index").to_pylist()[0]
    with open(archive_dir / "archives" / entry["archive"], "r+b") as archive:
        archive.seek(entry["start"] + 3)
        archive.write(b"xx")
    sizes_df = debug_page_archive(spark, "", archive_dir=str(archive_dir)).select(
        "fetch_id", "html_bytes"
    )
    assert [fetch_id for fetch_id, size in sizes_df.collect() if not size] == [
        entry["fetch_id"]
    ]
    assert sizes_df.count() == 4
