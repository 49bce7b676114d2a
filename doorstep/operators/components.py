"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Long chains converge in a logarithmic number of iterations, and the edges of a high-degree node are
aggregated to its minimum neighbour before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.workspace import materialize


def with_component(
    nodes: DataFrame,
    node_col: str,
    input_edges: DataFrame,
    component_col: str,
    size: str | None = None,
) -> DataFrame:
    """Label each node with the minimum node id in its component and, optionally, its size."""
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    joined = nodes.join(edges.toDF(node_col, component_col), node_col, "left")
    labelled = joined.withColumn(component_col, F.coalesce(component_col, node_col))
    if size is None:
        return labelled
    leaf_counts = edges.groupBy("low").count().toDF(component_col, size)
    with_counts = lookup_join(labelled, leaf_counts, [component_col], "left")
    return with_counts.withColumn(size, F.coalesce(size, F.lit(0)) + 1)


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    not_converged = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
