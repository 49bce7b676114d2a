"""Test that large-group operators return exact results and distribute hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doorstep.operators.collection import limit_first_occurrences, get_first_occurrences
from doorstep.operators.components import with_component
from doorstep.operators.entities import shared_photos
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordering import OrderedGroups
from doorstep.operators.quantiles import exact_quantiles
from doorstep.operators.valuation import best_value, comparables
from doorstep.sources.tables import read_table
from tests.brute_force import connected_components
from tests.support import LARGE_DATA_CONF, assert_same_rows, options, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with options(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 301)
    return spark.range(20_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("order"), "id"
    )


def test_ordered_groups_match_native_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["order"])
    result = groups.with_neighbours("id").with_running_total("total", F.col("id")).rows
    window = Window.partitionBy("key").orderBy("order")
    expected = skewed.withColumns(
        {
            "previous": F.lag(F.struct("id")).over(window),
            "next": F.lead(F.struct("id")).over(window),
            "total": F.sum("id").over(window),
        }
    )
    columns = "id", "previous", "next", "total"
    assert sorted(result.select(*columns).collect()) == sorted(
        expected.select(*columns).collect()
    )


def test_hot_key_is_split_into_multiple_slices(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["order"]).sliced
    assert (
        max(
            row["count"] for row in sliced_df.groupBy("key", "_slice").count().collect()
        )
        < 4_000
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with options(spark, skew_join_conf):
        min_order_df = skewed.groupBy("key").agg(F.min("order").alias("least"))
        above_min_counts_df = (
            lookup_join(skewed, min_order_df, ["key"])
            .groupBy("key")
            .agg(F.count_if(F.col("order") > F.col("least")))
        )
        assert dict(above_min_counts_df.collect())[0] >= 9_999
        assert "skew=true" in get_physical_plan(above_min_counts_df)


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [7.0],
        "two in a bin": [1e9, 1e9 + 1],
        "zeros": [0.0] * 5 + [1e-9, 2e-9] * 3,
        "dense": [1e6 + rng.random() * 900 for _ in range(3_000)],
        "tied": [rng.choice([5e5, 5e5 + 1, 5e5 + 2, 9e5]) for _ in range(1_001)],
        "wide": [10 ** (18 * rng.random()) for _ in range(500)],
    }
    groups |= {
        str(size): [1e6 + rng.randrange(400) for _ in range(size)]
        for size in range(2, 40)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    probabilities = {
        "least": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.9,
        "greatest": 1.0,
    }
    expected = [
        {"key": key, "size": len(values)}
        | {name: float(np.quantile(values, q)) for name, q in probabilities.items()}
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "v", probabilities, size="size"), expected
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(300, 500), 200)
    edges = [
        *((node, node + 1) for node in range(299)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((799, node) for node in range(500, 800)),
        *((rng.randrange(800, 1_000), rng.randrange(800, 1_000)) for _ in range(110)),
    ]
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    result = with_component(spark.range(1_000), "id", edges_df, "least", "size")
    components = connected_components(range(1_000), edges)
    assert_same_rows(
        result,
        [
            {"id": node, "least": min(c), "size": len(c)}
            for node, c in components.items()
        ],
    )


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (
            lambda pages_df: limit_first_occurrences(get_first_occurrences(pages_df)),
            "search_pages",
        ),
        (best_value, "raw_listings"),
        (comparables, "raw_listings"),
        (shared_photos, "raw_listings"),
    ],
)
def test_top_n_per_group_limit_is_applied_before_shuffle(
    spark, sample_dir, operator, table
):
    lines = get_physical_plan(
        operator(read_table(spark, sample_dir, table))
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)
