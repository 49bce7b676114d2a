"""Extracts the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The trees of all pages from a host are merged by path. A node is important if its element structure
or text varies across pages, whereas template nodes are identical on every page. Both kinds of
variation are measured as entropy, using aggregations that large hosts cannot skew. Low-importance
branches are then pruned from each page.

Entropy is uninformative for single-page sites, and user comments vary as much as articles do.
Markup hints (``article``, ``nav``, a ``comments`` class) are therefore used as a prior, which the
style tree can override. See ``pruning`` for the rules.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.batches import chunk_rows, sanitise_text
from doorstep.llm.page_tree import PageTree, digest, parse
from doorstep.llm.pruning import ScoredNode, Layout
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.workspace import stage

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"

_OUTLINE_SCHEMA = """layout long, wording long,
    nodes array<struct<path long, style long, kind long, parent int, sort int, named boolean,
        declared string>>,
    blocks array<struct<path long, text long, chars long, linked_chars long>>"""
_CONTENT_SCHEMA = "layout long, runs array<struct<node int, gap string, text string>>"


def extract(
    pages: DataFrame, min_importance: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages`` (page_id, url, html).

    The text contains the retained blocks in document order, one per line, with character references
    decoded and whitespace collapsed. It is empty if nothing is retained or the HTML is null. If
    ``trust_markup`` is false, tags and classes do not mark nodes as content or boilerplate, and
    only the style tree is used.

    A page whose URL has no host is treated as its own site. Duplicate rows are preserved, but pages
    with identical text count once in the style tree. Ties between nodes go to the first node. Pages
    are never truncated, and parsing one takes about ten times its size in memory. Extra columns are
    ignored, and empty input returns no rows.

    Pages are parsed twice to avoid storing or shuffling them between passes. Their text is shuffled
    only if the layouts table is too large for Spark to broadcast.
    """
    keep_masks = stage(
        _classify_nodes(stage(build_outlines(pages)), min_importance, trust_markup)
    )
    contents = lookup_join(
        _parse_pages(pages, ["page_id", "url"], _to_content_row, _CONTENT_SCHEMA),
        keep_masks,
        ["layout"],
    )
    # Dropped runs keep their separators. Adjacent separators collapse to one, preferring a newline.
    runs = F.transform(
        "runs",
        lambda run: F.concat_ws("", run.gap, F.when(F.col("kept")[run.node], run.text)),
    )
    text = F.regexp_replace(
        F.array_join(runs, ""), r"(?=[ \n]{2})(?: *+(\n)[ \n]*|( ) +)", "$1$2"
    )
    return contents.select("page_id", "url", F.btrim(text, F.lit(" \n")).alias("text"))


def build_outlines(pages: DataFrame) -> DataFrame:
    """Summarise each page as its nodes, style hashes and distinct block hashes, without text."""
    return _parse_pages(pages, [], _to_outline_row, _OUTLINE_SCHEMA)


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``site``, ``pages``, and ``presentation`` and ``content`` importance per ``path``.

    Presentation importance is the entropy of the node's styles across its pages. Content importance
    is one minus the mean entropy of its distinct blocks across those pages. Logarithms use base
    pages + 1, so a small page count is weak evidence of a template. ``chars`` is the node's mean
    text length per page, and ``linked`` is the fraction of its text inside links.
    """
    deduplicated = once_per(outlines, ["wording"])
    nodes = deduplicated.select(F.col("nodes")[0].path.alias("site"), F.inline("nodes"))
    page_count = F.sum("count")
    entropy = F.log(page_count) - F.sum(F.col("count") * F.log("count")) / page_count
    presentation = (
        nodes.groupBy("site", "path", "style")
        .count()
        .groupBy("path")
        .agg(
            F.first("site").alias("site"),
            page_count.alias("pages"),
            (entropy / F.log1p(page_count)).alias("presentation"),
        )
    )

    blocks = deduplicated.select(F.inline("blocks")).groupBy("path", "text", "chars")
    blocks = blocks.agg(
        F.count("*").alias("count"), F.max("linked_chars").alias("linked_chars")
    )
    text_stats = blocks.groupBy("path").agg(
        F.sum(F.col("chars") * F.col("count")).alias("all_chars"),
        (F.sum(F.col("chars") * F.log("count")) / F.sum("chars")).alias("spread"),
        (F.sum("linked_chars") / F.sum("chars")).alias("linked"),
    )
    return presentation.join(text_stats, "path", "left").select(
        "path",
        "site",
        "pages",
        # Round so that floating-point summation order cannot move a node across the threshold.
        F.round("presentation", 9).alias("presentation"),
        F.round(F.zeroifnull(1 - F.col("spread") / F.log1p("pages")), 9).alias(
            "content"
        ),
        F.zeroifnull("linked").alias("linked"),
        (F.zeroifnull("all_chars") / F.col("pages")).alias("chars"),
    )


def _classify_nodes(
    outlines: DataFrame, min_importance: float, trust_markup: bool
) -> DataFrame:
    """Return a ``kept`` mask per ``layout``, marking the nodes whose text is retained."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array, site_baselines: pa.Array) -> pa.Array:
        trees = ([ScoredNode(**node) for node in nodes.as_py()] for nodes in layouts)
        masks = [
            Layout(*args, min_importance).kept()
            for args in zip(trees, site_baselines.to_pylist())
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    tree = stage(build_style_tree(outlines))
    information = (
        F.col("pages") * F.col("chars") * F.col("content") * (1 - F.col("linked"))
    )
    sites = tree.groupBy("site").agg(
        F.round(F.sum(information) / F.max("pages"), 3).alias("usual")
    )

    layouts = once_per(outlines.select("layout", "nodes"), ["layout"])
    nodes = layouts.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    if not trust_markup:
        nodes = nodes.withColumns({"named": F.lit(False), "declared": F.lit("")})
    scored_node = F.struct("pos", F.struct(*ScoredNode._fields).alias("node"))
    sorted_nodes = F.sort_array(F.collect_list(scored_node)).node.alias("nodes")
    layouts = (
        lookup_join(nodes, tree, ["path"]).groupBy("layout", "site").agg(sorted_nodes)
    )
    keep_mask = compute_keep_masks("nodes", "usual").alias("kept")
    return lookup_join(layouts, sites, ["site"]).select("layout", keep_mask)


def _parse_pages(
    pages: DataFrame,
    passthrough_cols: list[str],
    to_row: Callable[[PageTree], tuple],
    row_ddl: str,
) -> DataFrame:
    """Parse each page and return ``passthrough_cols`` plus the columns produced by ``to_row``."""
    row_schema = StructType.fromDDL(row_ddl)
    schema = StructType([*pages.select(*passthrough_cols).schema, *row_schema])
    names = schema.names
    row_type = pa.struct(to_arrow_schema(row_schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_rows(batches):
            trees = map(parse, rows["text"].to_pylist(), rows["site"].to_pylist())
            parsed = pa.array([to_row(tree) for tree in trees], row_type)
            yield pa.record_batch(
                [*rows.select(passthrough_cols).columns, *parsed.flatten()], names
            )

    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    site = F.coalesce(host, F.xxhash64("html").cast("string")).alias("site")
    return pages.select(
        *passthrough_cols, site, sanitise_text("html").alias("text")
    ).mapInArrow(parse_batches, schema)


def _to_outline_row(tree: PageTree) -> tuple:
    nodes = [
        (
            n.path,
            digest(",".join(n.style)),
            n.kind,
            n.parent,
            n.sort,
            n.named,
            n.declared,
        )
        for n in tree.nodes
    ]
    linked_chars_by_block = {
        (tree.nodes[run.node].path, digest(run.text), len(run.text)): run.linked_chars
        for run in tree.runs
    }
    layout = tree.layout
    blocks = [
        (*block, linked_chars) for block, linked_chars in linked_chars_by_block.items()
    ]
    return layout, digest(repr(blocks), layout), nodes, blocks


def _to_content_row(tree: PageTree) -> tuple:
    return tree.layout, [(run.node, run.gap, run.text) for run in tree.runs]
