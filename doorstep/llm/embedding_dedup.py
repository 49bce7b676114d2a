"""Finds all embedding pairs that meet a cosine threshold, using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``c`` are within squared distance ``2 - 2c``. After
a random rotation, they are split into blocks of a few coordinates. In at least one block, a similar
pair must be within that block's proportional share of the distance. Each block is range-joined on
a grid, and the candidate pairs are verified on the full vectors. The result is exact.

The grid has two levels: regions partition a large label across tasks, and cells partition the work
within a task. A vector is replicated to every region within range, so a label is partitioned into
regions only when that needs less replication than plain slicing.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.llm.tiles import Forest, deal_into_tiles
from doorstep.llm.vectors import is_valid_vector, to_embedding_matrix, split_by_columns
from doorstep.operators.components import with_component
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import first_per_key, once_per
from doorstep.workspace import stage

# Added to each block's distance threshold so that rounding errors cannot drop a pair.
_TOLERANCE = 1e-9

# Number of rows a task compares against a cell, or assigns to regions, at a time.
_STRIP_ROWS = 256

# A single-region label has the same rows in every block, so one task joins all of its blocks.
_ALL_BLOCKS = -1


@dataclass(frozen=True)
class SubspaceJoin:
    """Similarity threshold and partitioning settings. Only ``min_cosine`` affects the result.

    A label gets roughly one region per ``region_rows`` vectors and one cell per ``cell_rows``.
    A region that still ends up oversized is sliced across tasks.
    """

    min_cosine: float
    block_width: int = 8
    region_rows: int = 16_384
    cell_rows: int = 256
    seed: int = 0

    def rotated(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Normalise the vectors and rotate them randomly to spread differences across blocks."""
        random_matrix = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1],) * 2
        )
        return vectors / norms[:, None] @ np.linalg.qr(random_matrix).Q

    def blocks(self, rotated: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's coordinates and its squared distance threshold."""
        dimensions = rotated.shape[1]
        sq_dist_per_dim = (2 - 2 * self.min_cosine) / dimensions
        blocks = np.split(
            rotated, range(self.block_width, dimensions, self.block_width), axis=1
        )
        return [
            (block.copy(), sq_dist_per_dim * block.shape[1] + _TOLERANCE)
            for block in blocks
        ]


def find_near_duplicates(vectors: DataFrame, join: SubspaceJoin) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for ``vectors`` (vec_id, embedding, label).

    Vectors with the same label and dimension are linked when their double-precision cosine
    similarity meets the threshold. ``component_id`` is the lowest id in the connected component.
    Identical vectors are deduplicated before the join, and tasks return link counts and spanning
    edges, never the full set of pairs.

    A vector has no links if its label is null, or if it is null, zero or non-finite. Rows with the
    same id count once. Rows with a null id and extra columns are ignored, and empty input returns
    no rows.
    """
    can_link = is_valid_vector("embedding") & F.isnotnull("label")
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    hashed = vectors.dropna(subset="vec_id").select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(can_link, digest).alias("digest"),
    )
    id_digests = stage(
        first_per_key(hashed.select("vec_id", "digest"), ["vec_id"], ["digest"])
    )
    digest_groups = id_digests.dropna().groupBy("digest")
    digest_groups = stage(
        digest_groups.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    deduplicated = hashed.withColumnRenamed("vec_id", "first_id").join(
        digest_groups, ["first_id", "digest"]
    )
    deduplicated = stage(once_per(deduplicated, ["first_id", "digest"]).drop("digest"))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, join)

    region_keys = ["label", "dimensions", "block", "region"]
    assigned = _assign_regions(deduplicated, join)
    tiles = deal_into_tiles(
        assigned, region_keys, "first_id", join.region_rows, is_guest=~F.col("home")
    )
    tiles = tiles.groupBy(*region_keys, "tile")
    edges = stage(
        tiles.applyInArrow(join_tile, "first_id long, linked_id long, links long")
    )

    link_counts = edges.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = with_component(
        digest_groups, "first_id", edges.drop("links"), "component_id"
    )
    components = components.join(link_counts, "first_id", "left")
    return lookup_join(
        id_digests, components, ["digest"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _assign_regions(vectors: DataFrame, join: SubspaceJoin) -> DataFrame:
    """Replicate each vector to every ``block`` and ``region`` where it may match a neighbour."""
    group_keys = ["label", "dimensions"]
    with_dims = vectors.withColumn("dimensions", F.size("embedding"))
    halvings = F.greatest(F.ceil(F.log2(F.count("*") / join.region_rows)), F.lit(0))
    rows = lookup_join(
        with_dims,
        stage(with_dims.groupBy(*group_keys).agg(halvings.alias("halvings"))),
        group_keys,
    )
    region_schema = StructType.fromDDL("block long, region long, home boolean")
    output_names = [*rows.columns, *region_schema.names]

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        should_use_regions = cache(partial(_regions_pay, join))
        for batch in batches:
            for (dimensions, halvings), group in split_by_columns(
                batch, "dimensions", "halvings"
            ):
                if should_use_regions(dimensions, halvings):
                    assignments = _iter_regions(
                        join.rotated(*_rescale_vectors(group)), halvings, join
                    )
                else:
                    assignments = [(np.arange(len(group)), _ALL_BLOCKS, 0, True)]
                for assignment in assignments:
                    row_indices, *columns = map(
                        np.copy, np.broadcast_arrays(*assignment)
                    )
                    yield pa.record_batch(
                        [*group.take(row_indices).columns, *columns], output_names
                    )

    return rows.mapInArrow(assign_partition, StructType([*rows.schema, *region_schema]))


def _regions_pay(join: SubspaceJoin, dimensions: int, halvings: int) -> bool:
    """Return whether ``2**halvings`` regions need less replication than the same number of slices.

    Rotated vectors have uniformly random directions, so random samples give a fair estimate. Each
    replica outside its home region counts twice, as it also requires a copy of a home vector.
    """
    samples = np.random.default_rng(join.seed).standard_normal(
        (_STRIP_ROWS, dimensions)
    )
    samples /= np.linalg.norm(samples, axis=1, keepdims=True)
    n_replicas = sum(
        (2 - is_home).sum() for *_, is_home in _iter_regions(samples, halvings, join)
    )
    return n_replicas / len(samples) < 2**halvings


def _iter_regions(
    rotated: np.ndarray, halvings: int, join: SubspaceJoin
) -> Iterator[tuple]:
    """Yield (rows, block, regions, is_home) on a grid split at a rotated unit vector's quantiles."""
    inverse_cdf = np.vectorize(
        NormalDist(0, rotated.shape[1] ** -0.5).inv_cdf, otypes=[float]
    )
    for start in range(0, len(rotated), _STRIP_ROWS):
        for block_id, block in enumerate(
            join.blocks(rotated[start : start + _STRIP_ROWS])
        ):
            row_indices, regions, is_home = _assign_grid_cells(
                *block, halvings, lambda _, probs: inverse_cdf(probs)
            )
            yield start + row_indices, block_id, regions, is_home


def _assign_grid_cells(
    block: np.ndarray,
    max_sq_dist: float,
    halvings: int,
    quantile_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, cell, is_home) for each row's home cell and the higher-numbered cells in range.

    A pair spanning two cells is therefore compared once, in the higher-numbered cell. Bisections
    are assigned to the axes round-robin, and each axis is split at the quantiles of its values
    given by ``quantile_fn``.
    """
    rows = np.arange(len(block))
    sq_dists = np.zeros(len(block))
    home_cells, cells = np.zeros((2, len(block)), np.int64)
    for axis, values in enumerate(block.T[:halvings]):
        n_bins = 2 ** len(range(axis, halvings, block.shape[1]))
        bin_edges = np.array(
            [-np.inf, *quantile_fn(values, np.arange(1, n_bins) / n_bins), np.inf]
        )
        home_cells = home_cells * n_bins + bin_edges.searchsorted(values) - 1
        deltas = values[:, None].clip(bin_edges[:-1], bin_edges[1:]) - values[:, None]
        bin_sq_dists = sq_dists[:, None] + (deltas**2)[rows]
        matches, bins = np.nonzero(bin_sq_dists <= max_sq_dist)
        rows = rows[matches]
        cells = cells[matches] * n_bins + bins
        sq_dists = bin_sq_dists[matches, bins]
        keep_mask = cells >= home_cells[rows]
        rows = rows[keep_mask]
        cells = cells[keep_mask]
        sq_dists = sq_dists[keep_mask]
    return rows, cells, cells == home_cells[rows]


def _range_join(
    block: np.ndarray, max_sq_dist: float, sides: np.ndarray, cell_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each opposite-side pair within ``max_sq_dist`` once, as (rows, columns, pair mask)."""
    halvings = max(math.ceil(math.log2(len(block) / cell_rows)), 0)
    # Regions already partition the leading axes, so cells start from the last axis.
    row_indices, cells, is_home = _assign_grid_cells(
        block[:, ::-1], max_sq_dist, halvings, np.quantile
    )
    order = np.lexsort((sides[row_indices], ~is_home, cells))
    for cell in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        cell_members = row_indices[cell]
        home_rows = row_indices[cell[is_home[cell]]]
        side_changes = np.flatnonzero(np.diff(sides[home_rows])) + 1
        boundaries = {
            *range(0, len(home_rows), _STRIP_ROWS),
            *side_changes,
            len(home_rows),
        }
        for start, end in pairwise(sorted(boundaries)):
            rows = home_rows[start:end]
            side = sides[home_rows[start]]
            columns = cell_members[start:][sides[cell_members[start:]] == -side]
            pair_mask = _in_range(block, max_sq_dist, rows, columns)
            if side == 0:
                pair_mask[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
            yield _trim_pair_matrix(rows, columns, pair_mask)


def _join_tile(tile: pa.Table, join: SubspaceJoin) -> pa.Table:
    """Return a link count and a spanning edge per linked vector, for the pairs this tile owns."""
    ids, copy_counts, is_home, sides = (
        tile[name].to_numpy() for name in ("first_id", "copies", "home", "side")
    )
    scaled, norms = _rescale_vectors(tile)
    blocks = join.blocks(join.rotated(scaled, norms))
    assigned_block = tile["block"][0].as_py()
    link_counts = np.zeros(len(tile), np.int64)
    forest = Forest(len(tile))

    for block_id in (
        range(len(blocks)) if assigned_block == _ALL_BLOCKS else [assigned_block]
    ):
        for rows, columns, pair_mask in _range_join(
            *blocks[block_id], sides, join.cell_rows
        ):
            pair_mask &= is_home[rows, None] | is_home[columns]
            cosines = (
                scaled[rows] @ scaled[columns].T / np.outer(norms[rows], norms[columns])
            )
            rows, columns, pair_mask = _trim_pair_matrix(
                rows, columns, pair_mask & (cosines >= join.min_cosine)
            )
            # A pair that matches in several blocks is counted only in the first.
            for earlier_block in blocks[:block_id]:
                pair_mask &= ~_in_range(*earlier_block, rows, columns)
            link_counts[rows] += pair_mask @ copy_counts[columns]
            link_counts[columns] += copy_counts[rows] @ pair_mask
            row_indices, column_indices = np.nonzero(pair_mask)
            forest.link(rows[row_indices], columns[column_indices])

    min_ids = ids.copy()
    np.minimum.at(min_ids, forest.roots, ids)
    edges = pa.table(
        {"first_id": ids, "linked_id": min_ids[forest.roots], "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _in_range(
    block: np.ndarray, max_sq_dist: float, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a mask of the (row, column) pairs within ``max_sq_dist`` in this block."""
    left, right = block[rows], block[columns]
    partial_scores = 2 * left @ right.T - (right**2).sum(axis=1)
    return partial_scores >= (left**2).sum(axis=1, keepdims=True) - max_sq_dist


def _trim_pair_matrix(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no matching pair."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return rows[row_mask], columns[column_mask], pair_mask[row_mask][:, column_mask]


def _rescale_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two so squaring cannot overflow; return vectors and norms."""
    vectors = to_embedding_matrix(rows)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)
