"""Approximate nearest neighbours by multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each row is hashed once and sharded by id. This spreads skewed buckets across tasks and stores each
vector once, regardless of the number of tables. Query probes are joined, without their vectors, to
a bucket-to-shard lookup table, and each query vector is then routed only to the matching shards.
When buckets separate the rows well, the cost is O(rows + queries). Uniformly distributed vectors
have candidates in every shard, which makes it O(rows * queries).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.llm.batches import to_list_array, sizes_to_offsets
from doorstep.llm.vectors import is_valid_vector, to_embedding_matrix, split_by_columns
from doorstep.operators.latest import first_per_key
from doorstep.session import get_shuffle_partitions
from doorstep.workspace import stage

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HASH_BATCH_SIZE = 256
_BANK_SHARDS = 64
_CALIBRATION_TRIALS = 4096

# Recall is too low beyond this multiple of the radius the tables were fitted for.
_TRUSTED_RADIUS_FACTOR = 1.1


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH functions, each with ``projections`` Gaussian projections binned by ``width``.

    A query checks ``probes`` buckets per table.
    """

    tables: int = 32
    projections: int = 14
    probes: int = 48
    width: float = 1.0
    seed: int = 0

    def fitted(self, radius: float, recall: float) -> Self:
        """Return a copy with the smallest bucket width that achieves ``recall`` at ``radius``.

        Collision probability depends only on the distance-to-width ratio, so it can be simulated.
        """
        rng = np.random.default_rng(self.seed)
        queries = rng.random((_CALIBRATION_TRIALS, self.projections))
        displacements = rng.standard_normal(queries.shape)
        probe_buckets = self.probe_sequences(queries)
        for ratio in np.geomspace(0.5, 500, 700):
            hit_rate = (
                (
                    probe_buckets
                    == self.buckets(queries + displacements / ratio)[:, None]
                )
                .any(axis=1)
                .mean()
            )
            if 1 - (1 - hit_rate) ** self.tables >= recall:
                break
        return replace(self, width=float(ratio * radius))

    def buckets(self, positions: np.ndarray) -> np.ndarray:
        """Quantise positions, given in bucket widths, and combine their slots into a bucket id."""
        return (
            np.floor(positions.clip(-(2**62), 2**62)).astype(np.int64) @ self._strides()
        )

    def probe_sequences(self, positions: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to contain a neighbour of each position, best first.

        A perturbation shifts each slot by at most one, and its cost is the sum of squared distances
        to the boundaries it crosses. Costs are additive, so candidates can be pruned after each
        projection.
        """
        buckets, costs = self.buckets(positions)[:, None], np.zeros((len(positions), 1))
        for stride, slot_offset in zip(self._strides(), (positions % 1).T[:, :, None]):
            costs = np.hstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            buckets = np.hstack([buckets, buckets - stride, buckets + stride])
            best_indices = costs.argsort(axis=1, kind="stable")[:, : self.probes]
            costs, buckets = (
                np.take_along_axis(values, best_indices, 1)
                for values in (costs, buckets)
            )
        return buckets

    def homes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket id in every table, salted to keep ids distinct across tables."""
        positions, salts = self._project(rows)
        return self.buckets(positions) + salts

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe for each query, concatenated in table order."""
        positions, salts = self._project(queries)
        sequences = self.probe_sequences(positions.reshape(-1, self.projections))
        by_table = sequences.reshape(len(queries), self.tables, -1) + salts[:, None]
        return by_table.reshape(len(queries), -1)

    def _project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors' positions by table and projection, and a random salt per table."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        directions = rng.standard_normal(
            (self.tables, vectors.shape[1], self.projections)
        )
        shifts = rng.random((self.tables, 1, self.projections))
        positions = (vectors @ (directions / self.width) + shifts).swapaxes(0, 1)
        return positions, rng.integers(2**63, size=self.tables)

    def _strides(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(2**63, size=self.projections) | 1
        )


@dataclass(frozen=True)
class SearchConfig:
    """Search and sharding parameters.

    The bucket width is fitted on a sample of ``pilot_rows`` rows, selected by id hash. It targets
    ``recall`` at the 90th percentile of the distances to their ``k``-th neighbours.
    """

    k: int = 10
    recall: float = 0.97
    pilot_rows: int = 64
    hashing: HashTables = HashTables()
    shard_rows: int = 16_384


@dataclass(frozen=True)
class Index:
    """Valid vectors partitioned into ``shards``, with their ``buckets`` if ``tables`` is set."""

    rows: DataFrame
    shards: int
    tables: HashTables | None = None

    @classmethod
    def of(cls, vectors: DataFrame, shard_rows: int) -> Self:
        rows = _filter_valid_vectors(vectors)
        num_shards = math.ceil(rows.count() / shard_rows) or 1
        return cls(
            rows.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(num_shards))),
            num_shards,
        )

    def hashed(self, tables: HashTables) -> Self:
        return replace(
            self, rows=stage(_with_buckets(self.rows, tables.homes)), tables=tables
        )

    def visits(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        """Route each query to every ``shard`` that contains candidates for it.

        The lookup table has one row per bucket and bank (group of shards), with a shard bitmask.
        Merge hints are needed because Spark estimates the probes to be no larger than their queries
        and would otherwise broadcast them.
        """
        bucket = F.explode("buckets").alias("bucket")
        shard_mask = F.bit_or("holders").alias("holders")
        entries = self.rows.select(
            bucket,
            F.floor(F.col("shard") / _BANK_SHARDS).cast("int").alias("bank"),
            F.expr(f"shiftleft(1L, shard % {_BANK_SHARDS})").alias("holders"),
        )
        shard_lookup = entries.groupBy("bucket", "bank").agg(shard_mask)
        probes = _with_buckets(queries, tables.probed).select("vec_id", bucket)
        hits = probes.join(shard_lookup.hint("merge"), "bucket")
        routes = hits.groupBy("vec_id", "bank").agg(shard_mask)
        bit_positions = F.sequence(F.lit(0), F.lit(_BANK_SHARDS - 1))
        shard_offset = F.explode(
            F.filter(bit_positions, lambda bit: F.bit_get("holders", bit) == 1)
        )
        shard = F.col("bank") * _BANK_SHARDS + F.col("place")
        routed = queries.join(routes.hint("merge"), "vec_id").withColumn(
            "place", shard_offset
        )
        return routed.select(*queries.columns, shard.alias("shard"))

    def scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search, comparing each query with all rows."""
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        return self.rerank(queries.withColumn("shard", all_shards), k)

    def rerank(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest candidates for each query across the shards it was routed to.

        Each task loads one shard at a time and streams that shard's queries against it. Probes are
        recomputed in the task because they are many times larger than the query vector.
        """
        sort_cols = ("shard", "dimensions", "is_visit")
        tables = self.tables

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in split_by_columns(batch, *sort_cols)
            )
            for _, shard_chunks in groupby(chunks, lambda chunk: chunk[0][:-1]):
                index_batches, shard = [], None
                for (*_, is_query), rows in shard_chunks:
                    if not is_query:
                        index_batches.append(rows)
                    elif index_batches:
                        shard = shard or _Shard(pa.Table.from_batches(index_batches))
                        yield shard.nearest(rows, k, tables)

        combined = self.rows.withColumn("is_visit", F.lit(0)).unionByName(
            routed_queries.withColumn("is_visit", F.lit(1)), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            min(self.shards, get_shuffle_partitions(combined)), "shard"
        )
        candidates = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
            search_shards, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(f"rank <= {k}")


def nearest(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact Euclidean distance, and
    ties go to the smaller id. A query never matches its own id or vectors of a different dimension.
    Queries with too few candidates within the trusted radius fall back to a brute-force search and
    are flagged as ``full_scan``.

    Null, zero and non-finite vectors are excluded. Rows are deduplicated by id, and null ids are
    dropped. Extra columns are ignored, and empty input returns no rows.
    """
    queries = _filter_valid_vectors(queries)
    index = Index.of(vectors, config.shard_rows)
    pilot_sample = stage(
        index.rows.orderBy(F.xxhash64("vec_id")).limit(config.pilot_rows)
    )
    kth_distances = (
        index.scan(pilot_sample, config.k).groupBy("query_id").agg(F.max("score"))
    )
    distances = [
        distance for _, distance in kth_distances.collect() if 0 < distance < math.inf
    ]
    radius = float(np.quantile(distances or [1.0], 0.9))

    tables = config.hashing.fitted(radius, config.recall)
    lsh_index = index.hashed(tables)
    neighbours = stage(lsh_index.rerank(lsh_index.visits(queries, tables), config.k))
    has_k_within_radius = (F.col("rank") == config.k) & (
        F.col("score") <= _TRUSTED_RADIUS_FACTOR * radius
    )
    resolved_ids = neighbours.where(has_k_within_radius).select("query_id")
    neighbours = neighbours.join(resolved_ids, "query_id", "left_semi").withColumn(
        "full_scan", F.lit(False)
    )
    fallback_queries = stage(
        queries.join(resolved_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return neighbours
    return neighbours.unionByName(
        index.scan(fallback_queries, config.k).withColumn("full_scan", F.lit(True))
    )


def exact_nearest(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return exact nearest neighbours, as ground truth for measuring the recall of ``nearest``."""
    return Index.of(vectors, config.shard_rows).scan(
        _filter_valid_vectors(queries), config.k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.where(is_valid_vector("embedding")).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    rows = first_per_key(rows.dropna(), ["vec_id"], ["embedding"])
    return stage(rows.withColumn("dimensions", F.size("embedding")))


def _with_buckets(
    vectors: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, same_dim_rows in (
            chunk
            for batch in batches
            for chunk in split_by_columns(batch, "dimensions")
        ):
            for start in range(0, len(same_dim_rows), _HASH_BATCH_SIZE):
                rows = same_dim_rows[start : start + _HASH_BATCH_SIZE]
                buckets = hash_fn(to_embedding_matrix(rows))
                offsets = np.arange(len(rows) + 1) * buckets.shape[1]
                yield rows.append_column(
                    "buckets", to_list_array(buckets.ravel(), offsets)
                )

    buckets_schema = StructType.fromDDL("buckets array<long>")
    return vectors.mapInArrow(
        add_buckets, StructType([*vectors.schema, *buckets_schema])
    )


class _Shard:
    """An in-memory index over one shard's vectors of a single dimension."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by("vec_id")
        self.ids, self.vectors = self.rows["vec_id"].to_numpy(), to_embedding_matrix(
            self.rows
        )

    def nearest(
        self, queries: pa.RecordBatch, k: int, tables: HashTables | None
    ) -> pa.RecordBatch:
        """Find each query's nearest rows in its probed buckets, or in all rows if no ``tables``."""
        results = []
        query_vectors = to_embedding_matrix(queries)
        chunks = np.split(
            query_vectors, range(_HASH_BATCH_SIZE, len(query_vectors), _HASH_BATCH_SIZE)
        )
        probes = (
            probe_buckets for chunk in chunks for probe_buckets in tables.probed(chunk)
        )
        for query_id, query_vector in zip(queries["vec_id"].to_numpy(), query_vectors):
            is_candidate = self.ids != query_id
            if tables:
                is_candidate &= self._is_in_any(next(probes))
            candidate_indices = np.flatnonzero(is_candidate)
            diffs = self.vectors.take(candidate_indices, axis=0)
            diffs -= query_vector
            scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = _smallest_k_indices(scores, k)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    self.ids[candidate_indices[top_k]],
                    scores[top_k],
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), schema=_NEIGHBOUR_SCHEMA
        )

    def _is_in_any(self, probe_buckets: np.ndarray) -> np.ndarray:
        buckets, row_indices = self._tables
        starts = buckets.searchsorted(probe_buckets)
        sizes = buckets.searchsorted(probe_buckets, side="right") - starts
        offsets = sizes_to_offsets(sizes)
        mask = np.zeros(len(self.ids), bool)
        mask[
            row_indices[
                np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
            ]
        ] = True
        return mask

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted bucket ids from all tables, and the corresponding row indices."""
        buckets = pc.list_flatten(self.rows["buckets"]).to_numpy()
        order = buckets.argsort()
        return buckets[order], order // (len(buckets) // len(self.ids))


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest scores, smallest first, with ties in input order."""
    threshold = np.partition(scores, k)[k] if len(scores) > k else np.inf
    candidate_indices = np.flatnonzero(scores <= threshold)
    return candidate_indices[scores[candidate_indices].argsort(kind="stable")[:k]]
