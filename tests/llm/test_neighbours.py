from collections import defaultdict
from itertools import product

import numpy as np

from doorstep.llm import jobs, neighbours
from tests.llm.support import documents, read_table_rows
from tests.support import get_physical_plan

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id):
    query = np.array(vectors[query_id])
    candidates = (
        (n, v) for n, v in vectors.items() if n != query_id and len(v) == len(query)
    )
    return sorted((float(np.sqrt(((query - v) ** 2).sum())), n) for n, v in candidates)


def collect_neighbour_lists(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_buckets_are_probed_in_order_of_boundary_distance():
    tables = neighbours.HashTables(projections=5, probes=40)
    position = np.random.default_rng(1).uniform(-3, 3, 5)
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.select(
            [perturbations < 0, perturbations > 0], [position % 1, 1 - position % 1]
        )
        ** 2
    ).sum(axis=1)
    expected = tables.buckets(position + perturbations[costs.argsort()[:40]])
    assert tables.probe_sequences(position[None])[0].tolist() == expected.tolist()


def test_clustered_vectors_give_high_recall_with_few_candidates():
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.normal(0, 1, (200, 32)), 20, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    tables = neighbours.HashTables().fitted(radius=0.9, recall=0.97)
    buckets = tables.homes(rows)
    candidates = [
        np.flatnonzero(np.isin(buckets, probed).any(axis=1))
        for probed in tables.probed(rows[::20])
    ]
    assert (
        np.mean(
            [np.sum(ids // 20 == cluster) for cluster, ids in enumerate(candidates)]
        )
        > 19
    )
    assert np.mean([len(ids) for ids in candidates]) < 40


def test_handles_ties_outliers_and_invalid_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = dict(enumerate(rng.standard_normal((200, 8)).tolist()))
    vectors |= dict.fromkeys(range(200, 300), vectors[7])
    vectors |= {
        300: [500.0] * 8,
        301: [1.0, 2.0],
        302: [1.0, 3.0],
        303: [1.0, 1.0],
        304: [4.0],
    }
    invalid = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] * 8,
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid, 400),
        (7, vectors[7]),
        (None, vectors[7]),
    ]
    vectors_df = documents(spark, rows, SCHEMA)
    queries_df = vectors_df.where("vec_id in (7, 250, 300, 301, 304) or vec_id >= 400")

    config = neighbours.SearchConfig(shard_rows=90, pilot_rows=30)
    expected = {n: brute_force_neighbours(vectors, n)[:10] for n in (7, 250, 300, 301)}
    result_df = neighbours.nearest(queries_df, vectors_df, config)
    assert collect_neighbour_lists(result_df) == expected
    assert {row.query_id for row in result_df.collect() if row.full_scan} == {300, 301}
    assert (
        collect_neighbour_lists(
            neighbours.exact_nearest(queries_df, vectors_df, config)
        )
        == expected
    )


def test_shard_fan_out_stays_bounded_as_clustered_data_grows(spark):
    tables = neighbours.HashTables().fitted(radius=0.9, recall=0.97)
    for n_clusters in 500, 2000:
        rng = np.random.default_rng(n_clusters)
        rows = np.repeat(rng.normal(0, 1, (n_clusters, 32)), 6, axis=0)
        rows += rng.normal(0, 0.1, rows.shape)
        vectors_df = spark.createDataFrame(list(enumerate(rows.tolist())), SCHEMA)
        index = neighbours.Index.of(vectors_df, shard_rows=50).hashed(tables)
        routed_df = index.visits(
            index.rows.where("vec_id % 60 = 0").drop("shard", "buckets"), tables
        )
        assert index.shards >= 60 and routed_df.count() <= 6.5 * n_clusters / 10
        same_cluster_df = index.rerank(routed_df, k=5).where(
            "vec_id div 6 = query_id div 6"
        )
        assert same_cluster_df.count() >= 0.95 * 5 * n_clusters / 10


def test_probes_are_routed_to_matching_shards_without_broadcast(spark):
    rows = np.random.default_rng(5).standard_normal((200, 8))
    tables = neighbours.HashTables().fitted(radius=2.0, recall=0.97)
    index = neighbours.Index.of(
        spark.createDataFrame(list(enumerate(rows.tolist())), SCHEMA), 50
    )
    queries_df = index.rows.where("vec_id % 20 = 0").drop("shard")
    routed_df = index.hashed(tables).visits(queries_df, tables)
    shard_by_id = dict(index.rows.select("vec_id", "shard").collect())
    buckets = tables.homes(rows)
    assert sorted((row.vec_id, row.shard) for row in routed_df.collect()) == sorted(
        {
            (20 * query_index, shard_by_id[candidate_id])
            for query_index, probed in enumerate(tables.probed(rows[::20]))
            for candidate_id in np.flatnonzero(np.isin(buckets, probed).any(axis=1))
        }
    )
    assert "Broadcast" not in get_physical_plan(routed_df)
    assert routed_df.columns == [*queries_df.columns, "shard"]


def test_recall_on_sample_data(spark, larger_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(larger_sample_dir, "embeddings")
    }
    actual = collect_neighbour_lists(jobs.nearest_vectors(spark, larger_sample_dir))
    hits = []
    assert sorted(actual) == sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    for query_id, nearest in actual.items():
        ranked = brute_force_neighbours(vectors, query_id)
        assert len(nearest) == 10 and nearest == [
            pair for pair in ranked if pair in nearest
        ]
        hits += [pair in nearest for pair in ranked[:10]]
    assert np.mean(hits) >= 0.95
