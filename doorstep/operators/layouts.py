"""Group responses by HTML structure to detect block pages regardless of their wording.

A page's layout is the set of its elements' tag paths. A layout is known to be genuine if one of its
pages yields a listing. A page that passes validation but yields no listing and resembles no known
layout is probably a block page that the list of blocking phrases does not cover yet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.listing_block import extract_listing_block
from doorstep.functions.responses import is_valid_page
from doorstep.functions.search_results import LISTING_LINK
from doorstep.functions.tag_paths import tag_paths
from doorstep.functions.text import null_to_empty
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.operators.set_similarity import compute_max_similarity
from doorstep.workspace import stage

SUSPECT_SIMILARITY_THRESHOLD = 0.6


def classify_layouts(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    similarity_threshold: float = SUSPECT_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return one row per response with its layout, ``likeness`` score and ``suspect`` flag.

    ``layout_id`` is the layout's minimum ``fetch_id``, and ``layout_pages`` is its page count.
    ``likeness`` is the maximum Jaccard similarity to a known layout of the same ``page_kind``.
    Pages are parsed once and never shuffled, and only distinct layouts are compared.
    """
    searches = _extract_page_outlines(
        search_pages, "search", null_to_empty("html").rlike(LISTING_LINK)
    )
    details = _extract_page_outlines(
        detail_pages, "detail", extract_listing_block(F.col("html")).isNotNull()
    )
    outlines = stage(searches.union(details))
    pages = outlines.drop("paths").distinct()
    counts = pages.groupBy("layout").agg(
        F.min("fetch_id").alias("layout_id"),
        F.count("*").alias("layout_pages"),
        F.max("proven").alias("known"),
    )
    layouts = stage(
        counts.join(once_per(outlines.select("layout", "paths"), ["layout"]), "layout")
    )
    unknown, known = (
        layouts.where(F.col("known") == is_known).select("layout", "paths")
        for is_known in (False, True)
    )
    max_similarities = compute_max_similarity(unknown, known).toDF("layout", "likeness")
    scored_layouts = layouts.drop("paths").join(max_similarities, "layout", "left")
    similarity = F.coalesce("likeness", F.col("known").cast("double"))
    return lookup_join(pages, scored_layouts, ["layout"]).select(
        "page_kind",
        "fetch_id",
        "good",
        "layout_id",
        "layout_pages",
        similarity.alias("likeness"),
        (F.col("good") & ~F.col("proven") & (similarity < similarity_threshold)).alias(
            "suspect"
        ),
    )


def _extract_page_outlines(
    pages: DataFrame, kind: str, yields_listing: Column
) -> DataFrame:
    """Extract tag paths and a layout hash. Both include ``kind``, so different kinds never match."""
    parsed = pages.select(
        "fetch_id",
        is_valid_page().alias("good"),
        yields_listing.alias("yields_listing"),
        tag_paths(F.col("html"), root=kind).alias("paths"),
    )
    return parsed.select(
        F.lit(kind).alias("page_kind"),
        "fetch_id",
        "good",
        (F.col("good") & F.col("yields_listing")).alias("proven"),
        F.md5(F.concat(F.lit(kind), F.to_json("paths"))).alias("layout"),
        "paths",
    )
