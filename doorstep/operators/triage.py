"""Classify stored responses and select sample pages for debugging a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.responses import has_status, is_blocked, is_challenge
from doorstep.functions.search_results import (
    listing_ids,
    loose_count,
    loose_links,
    result_count,
)
from doorstep.functions.text import is_non_empty, null_to_empty
from doorstep.operators.latest import first_per_key, once_per
from doorstep.schemas import FETCH_ORDER

SEARCH_CHECK_COLUMNS = (
    "result_count",
    "loose_count",
    "id_count",
    "sample_ids",
    "detail_links",
)


def union_responses(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Union search and detail responses, keyed by ``page_kind`` and ``fetch_id``."""
    searches = search_pages.withColumn("page_kind", F.lit("search"))
    details = detail_pages.withColumn("page_kind", F.lit("detail"))
    return searches.unionByName(details, allowMissingColumns=True)


def flag_responses(responses: DataFrame) -> DataFrame:
    """Add the boolean columns ``blocked``, ``challenge`` and ``good``."""
    flagged = responses.withColumns(
        {"blocked": is_blocked(), "challenge": is_challenge()}
    )
    return flagged.withColumn("good", has_status(200) & ~F.col("blocked"))


def inspect_search_pages(search_pages: DataFrame) -> DataFrame:
    """Return each response's result count and ids, with loose matches where either is missing."""
    html_length = F.length(null_to_empty("html")).cast("bigint").alias("chars")
    diagnostics = with_search_checks(search_pages).select(
        "fetch_id", html_length, *SEARCH_CHECK_COLUMNS
    )
    return once_per(diagnostics, ["fetch_id"])


def with_search_checks(
    pages: DataFrame, max_ids: int = 5, max_links: int = 10
) -> DataFrame:
    """Add the ``SEARCH_CHECK_COLUMNS``, parsed from each row's ``html``."""
    parsed = pages.withColumns(
        {"result_count": result_count("html"), "ids": listing_ids("html")}
    )
    sample_links = F.slice(loose_links("html"), 1, max_links)
    return parsed.withColumns(
        {
            "loose_count": F.when(F.col("result_count") == 0, loose_count("html")),
            "id_count": F.size("ids").cast("bigint"),
            "sample_ids": F.slice("ids", 1, max_ids),
            "detail_links": F.when(F.size("ids") == 0, sample_links).otherwise(
                F.array()
            ),
        }
    ).drop("ids")


def pick_debug_pages(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Select the first non-empty page for each run and ``role``, and assign it a ``file_name``.

    The roles are the page types that a crawl depends on: the initial search, a price segment,
    a segment's second page, and a listing's detail page.
    """
    url = F.col("url")
    is_segment = url.contains("price_min=")
    has_page_number = url.contains("pn=")
    role = (
        F.when(F.col("page_kind") == "detail", "detail")
        .when(~has_page_number, F.when(is_segment, "segment").otherwise("search"))
        .when(is_segment & url.endswith("&pn=2"), "segment_page_2")
    )
    candidates = (
        union_responses(search_pages, detail_pages)
        .select("run_id", role.alias("role"), *FETCH_ORDER, "html")
        .where(F.isnotnull("role") & is_non_empty("html"))
    )
    debug_pages = first_per_key(candidates, ["run_id", "role"], FETCH_ORDER)
    return debug_pages.withColumn(
        "file_name", F.format_string("%d_%s.html", "run_id", "role")
    )


def describe_debug_files(files: DataFrame) -> DataFrame:
    """Parse the run and role from each debug file's name, and add its HTML length and id count."""
    name_pattern = r"\A(-?[0-9]+)_(.+)\.html\z"
    return files.where(F.col("file_name").rlike(name_pattern)).select(
        F.regexp_extract("file_name", name_pattern, 1)
        .try_cast("bigint")
        .alias("run_id"),
        F.regexp_extract("file_name", name_pattern, 2).alias("role"),
        "file_name",
        "html",
        F.length("html").cast("bigint").alias("chars"),
        F.size(listing_ids("html")).cast("bigint").alias("id_count"),
    )
