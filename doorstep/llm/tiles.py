"""Shared similarity join utilities: bounded-size tiling and union-find for edge reduction."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.workspace import stage


def deal_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    slice_rows: int,
    is_guest: Column | bool = False,
) -> DataFrame:
    """Add ``tile`` and ``side`` columns so that no task needs more than two slices of a bucket.

    Buckets with more than ``slice_rows`` rows are hash-partitioned into slices on ``id_col``, and
    each pair of slices forms a tile. Any two rows in a bucket are paired exactly once: both on side
    0 of a single-slice tile, or on sides -1 and 1 of a two-slice tile. Rows matching ``is_guest``
    are probe-only and need not be compared with each other, so they get separate slices that are
    paired only with the non-guest (host) slices.
    """
    is_guest = F.lit(is_guest)
    host_slices = F.col("host_slices")
    guest_slices = F.col("guest_slices")
    counts = df.groupBy(*bucket_cols).agg(
        F.ceil(F.count_if(~is_guest) / slice_rows).alias("host_slices"),
        F.ceil(F.count_if(is_guest) / slice_rows).alias("guest_slices"),
        (F.count("*") > slice_rows).alias("crowded"),
    )
    with_counts = lookup_join(
        df, stage(counts.where("crowded").drop("crowded")), bucket_cols, "left"
    )
    with_counts = with_counts.fillna({"host_slices": 1, "guest_slices": 0}).where(
        host_slices > 0
    )

    id_hash = F.xxhash64(id_col)
    other_slice = F.col("other")
    row_slice = F.when(
        is_guest & (guest_slices > 0), host_slices + F.pmod(id_hash, guest_slices)
    )
    row_slice = row_slice.otherwise(F.pmod(id_hash, host_slices))
    n_replicas = F.when(is_guest, host_slices).otherwise(host_slices + guest_slices)
    replicated = with_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    tile = F.least(row_slice, other_slice) * (host_slices + guest_slices) + F.greatest(
        row_slice, other_slice
    )
    side = F.signum(row_slice - other_slice).cast("byte")
    return replicated.select(*df.columns, tile.alias("tile"), side.alias("side"))


class Forest:
    """Union-find over ``range(size)``. ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
