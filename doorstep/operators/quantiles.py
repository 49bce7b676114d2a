"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module first
builds a fine-grained histogram to find the bins containing the target ranks, and expands only
those. Every other bin is collapsed to one weighted value, which preserves the target ranks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join

# Values in a bin are within 0.01% of each other, and a group of 64-bit numbers has fewer than
# 450,000 bins.
_BINS_PER_LOG_UNIT = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    size: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, with one column per entry in ``probabilities``.

    If given, ``size`` names an additional column holding the group's row count.

    Quantiles are interpolated linearly. Keys must be non-null, and values must be non-null and
    non-negative. ``df`` is read twice.
    """
    binned_df = df.select(
        *keys, value_col, F.floor(F.log1p(value_col) * _BINS_PER_LOG_UNIT).alias("bin")
    )
    histogram_df = binned_df.groupBy(*keys, "bin").agg(
        F.count("*").alias("weight"),
        F.min(value_col).alias(value_col),
        F.max(value_col).alias("greatest"),
    )

    bin_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("weight").over(bin_window)
    max_rank = F.sum("weight").over(group_window) - 1
    has_target_rank = reduce(
        or_,
        (
            (max_rank * probability).between(
                cumulative_count - F.col("weight") - 1, cumulative_count
            )
            for probability in probabilities.values()
        ),
    )
    histogram_df = histogram_df.withColumn(
        "look_inside", has_target_rank & (F.col("greatest") > F.col(value_col))
    )

    collapsed_df = histogram_df.where(~F.col("look_inside")).select(
        *keys, value_col, "weight"
    )
    expanded_df = lookup_join(
        binned_df, histogram_df.where("look_inside"), [*keys, "bin"], "left_semi"
    )
    quantiles_df = (
        collapsed_df.union(expanded_df.select(*keys, value_col, F.lit(1)))
        .groupBy(*keys)
        .agg(
            F.percentile(
                value_col, list(probabilities.values()), F.col("weight")
            ).alias("quantiles"),
            F.sum("weight").alias("size"),
        )
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return quantiles_df.select(
        *keys, *quantile_cols, *([F.col("size").alias(size)] if size else [])
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Compute each group's median, averaging the two middle values for even-sized groups."""
    return exact_quantiles(df, keys, value_col, {output_col: 0.5}, size)


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add the group median to every row."""
    return lookup_join(df, exact_median(df, keys, value_col, output_col, size), keys)
