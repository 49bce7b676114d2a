"""Packs saved pages into indexed archives and runs the debug checks on the archived pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import page_fields
from doorstep.operators import triage
from doorstep.operators.extraction import with_fields
from doorstep.session import apply_default_options, get_shuffle_partitions
from doorstep.sources.html_files import (
    DETAIL_PAGE_FILE_PATTERN,
    SEARCH_PAGE_FILE_PATTERN,
    read_html_bytes,
)
from doorstep.sources.page_archives import pack_pages, read_pages
from doorstep.sources.tables import read_tables
from doorstep.workspace import execution_folder


def debug_page_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    html_dir: str | None = None,
    archive_dir: str | None = None,
    fetch_id: int | None = None,
) -> DataFrame:
    """Archive all non-empty pages, then read them back and run diagnostics on each.

    Search pages get the ``debug_search_pages`` checks, and detail pages get the
    ``debug_detail_pages`` checks. A page that is corrupt in its archive has a null size and digest.

    Pages come from the stored responses, or from the files in ``html_dir``, whose ``fetch_id`` is
    a hash of the file name. Pass ``archive_dir`` to read the archives of an earlier execution
    instead. Pass ``fetch_id`` to look up one page in the index without reading any others.
    """
    apply_default_options(spark)
    if not archive_dir:
        pages = (
            _read_saved_files(spark, html_dir)
            if html_dir
            else _read_stored_responses(spark, data_dir)
        )
        archive_dir = execution_folder(spark, output_dir, "archive")
        pack_pages(pages.where(F.length("content") > 0), archive_dir)
    return _diagnose_pages(read_pages(spark, archive_dir, fetch_id=fetch_id))


def _read_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = triage.union_responses(
        *read_tables(spark, data_dir, "search_pages", "detail_pages")
    )
    return responses.withColumns(
        {
            "file_name": F.format_string("%s_%d.html", "page_kind", "fetch_id"),
            "content": F.col("html").cast("binary"),
        }
    )


def _read_saved_files(spark: SparkSession, html_dir: str) -> DataFrame:
    files = read_html_bytes(spark, html_dir)
    name = F.col("file_name")
    is_search = name.rlike(SEARCH_PAGE_FILE_PATTERN)
    is_detail = name.rlike(DETAIL_PAGE_FILE_PATTERN)
    page_kind = F.when(is_search, "search").when(is_detail, "detail")
    pages = files.withColumns(
        {
            "page_kind": page_kind,
            "fetch_id": F.xxhash64(name),
            "run_id": F.lit(None).cast("bigint"),
        }
    )
    # Each task starts its own archive, so coalesce to avoid writing many small archives.
    return pages.where(F.isnotnull("page_kind")).coalesce(get_shuffle_partitions(pages))


def _diagnose_pages(pages: DataFrame) -> DataFrame:
    """Run search and detail checks in one pass. Each gets null HTML for the other page kind."""
    is_search = F.col("page_kind") == "search"
    landmarks = page_fields.landmarks()
    html = F.make_valid_utf8(F.col("content").cast("string"))
    search_checked = triage.with_search_checks(
        pages.withColumn("html", F.when(is_search, html))
    )
    with_metrics = search_checked.withColumns(
        {
            "html": F.when(~is_search, html),
            "html_bytes": F.length("content").cast("bigint"),
            "html_sha256": F.sha2("content", 256),
            **{
                name: F.when(is_search, F.col(name))
                for name in ("result_count", "id_count")
            },
        }
    )
    return with_fields(with_metrics, landmarks).select(
        *(
            "page_kind",
            "fetch_id",
            "run_id",
            "html_bytes",
            "html_sha256",
            *triage.SEARCH_CHECK_COLUMNS,
        ),
        *(F.when(~is_search, F.col(name)).alias(name) for name in landmarks.fields),
    )
