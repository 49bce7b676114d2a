from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm import embedding_dedup, jobs
from doorstep.llm.embedding_dedup import SubspaceJoin
from tests.llm.support import documents, reference_components, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]


def make_rows():
    """Generate clusters with cosine similarities above and below the threshold, plus edge cases."""
    rng, rows = np.random.default_rng(3), []
    small_clusters = [(64, 8, n % 2) for n in range(20)]
    for dimensions, size, label in [(64, 150, 1), *small_clusters, (13, 40, 1)]:
        centroid = rng.standard_normal(dimensions)
        cluster = centroid + 0.29 * centroid.std() * rng.standard_normal(
            (size, dimensions)
        )
        rows += [
            (vector.tolist(), label)
            for vector in cluster * rng.uniform(0.1, 9, (size, 1))
        ]
    rows += [rows[0]] * 30 + [(rows[0][0], 0), (rows[0][0], None), (rows[0][0], None)]
    rows += [([2.0], 1), ([0.5], 1), ([-1.0], 1), ([1.0, 0.0], 1), ([1.0, -0.0], 1)]
    rows += [(vector, 1) for vector in INVALID_EMBEDDINGS * 2]
    return [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def brute_force_dedup(rows):
    valid_rows = [
        row
        for row in rows
        if row[2] is not None and not any(row[1] is u for u in INVALID_EMBEDDINGS)
    ]
    normalized = [
        (n, np.divide(v, np.linalg.norm(v)), (label, len(v)))
        for n, v, label in valid_rows
    ]
    pairs = combinations(normalized, 2)
    edges = [(a[0], b[0]) for a, b in pairs if a[2] == b[2] and a[1] @ b[1] >= 0.93]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root) for vec_id, root in components.items()
    )


FINE_GRAINED_JOIN = SubspaceJoin(
    0.93, block_width=4, region_rows=30, cell_rows=16, seed=5
)


@pytest.mark.parametrize(
    ("join", "in_regions"),
    [
        (SubspaceJoin(0.93), False),
        (SubspaceJoin(0.93, cell_rows=4), False),
        (FINE_GRAINED_JOIN, False),
        (FINE_GRAINED_JOIN, True),
    ],
    ids=["one region", "fine cells", "many slices", "many sliced regions"],
)
def test_degrees_and_components_match_brute_force(spark, monkeypatch, join, in_regions):
    if in_regions:
        monkeypatch.setattr(embedding_dedup, "_regions_pay", lambda *args: args[-1] > 0)
    rows = make_rows()
    expected = brute_force_dedup(rows)
    df = documents(spark, [*rows, *rows[:5], (None, rows[0][1], 1)], SCHEMA)
    assert sorted(embedding_dedup.find_near_duplicates(df, join).collect()) == expected
    assert len({degree for _, degree, _ in expected}) > 30


@pytest.mark.parametrize(("threshold", "links"), [(0.5, 1), (np.nextafter(0.5, 1), 0)])
def test_cosine_threshold_is_inclusive(spark, threshold, links):
    df = documents(spark, [(1, [2.0, 0.0, 0.0, 0.0], 1), (2, [3.0] * 4, 1)], SCHEMA)
    result = embedding_dedup.find_near_duplicates(df, SubspaceJoin(float(threshold)))
    assert sorted(result.collect()) == [(1, links, 1), (2, links, 2 - links)]


def test_fine_grid_prunes_candidates_without_missing_pairs_in_range():
    block = np.random.default_rng(0).normal(0, 1 / 8, (1500, 4))
    max_sq_distance = 0.14 / 16
    rows, cells, is_primary = embedding_dedup._assign_grid_cells(
        block, max_sq_distance, 12, np.quantile
    )
    pair_counts = np.zeros((1500, 1500), int)
    for cell in np.unique(cells):
        cell_rows = rows[cells == cell]
        primary_mask = is_primary[cells == cell]
        pair_counts[np.ix_(cell_rows, cell_rows)] += (
            primary_mask[:, None] | primary_mask
        )
    in_range = ((block[:, None] - block) ** 2).sum(axis=2) <= max_sq_distance
    assert (pair_counts[in_range] == 1).all() and pair_counts.mean() < 0.05


@pytest.mark.parametrize(
    ("min_cosine", "dimensions", "halvings", "pay"),
    [
        (0.93, 64, 0, False),
        (0.93, 64, 6, False),
        (0.93, 64, 14, True),
        (0.999, 16, 4, True),
    ],
)
def test_partitions_by_region_for_large_labels_or_high_thresholds(
    min_cosine, dimensions, halvings, pay
):
    assert (
        embedding_dedup._regions_pay(SubspaceJoin(min_cosine), dimensions, halvings)
        == pay
    )


def test_flags_duplicates_injected_into_sample(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir, "embeddings")
    rows += [
        row
        | {
            "vec_id": 10**6 + n,
            "embedding": [0.0] * (n % 16) + row["embedding"][n % 16 :],
        }
        for n, row in enumerate(rows[:100])
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    expected = brute_force_dedup(
        [(row["vec_id"], row["embedding"], row["label"]) for row in rows]
    )
    result = sorted(jobs.embedding_groups(spark, str(tmp_path)).collect())
    assert result == [(*row, row[0] == row[2]) for row in expected]
    assert 20 < sum(not row.kept for row in result) < 100
