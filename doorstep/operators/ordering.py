"""Skew-resistant window functions for groups of any size.

A standard window processes each group in a single task. This module range-partitions rows by
group key and sort order into similarly sized partitions, so a large group spans many of them.
Windows run within a partition, and state from neighbouring partitions is propagated through one
summary row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doorstep.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must have no ties.

    Only the first and last group in a partition can cross its boundaries. ``edge_keys`` holds
    their keys, so it and the carry-over values derived from it have at most two rows per shuffle
    partition. That bound makes them safe to broadcast.
    """

    sliced: DataFrame
    edge_keys: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        num_partitions: int | None = None,
    ) -> OrderedGroups:
        """Range-partition the rows. By default, the partition count depends on the data size.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        repartitioned_df = df.repartitionByRange(
            *([num_partitions] if num_partitions else []), *keys, *order_cols
        )
        checkpointed_df = materialize(
            repartitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        key = F.struct(*keys)
        boundaries_df = checkpointed_df.groupBy(_SLICE_COLUMN).agg(
            F.array(F.min(key), F.max(key)).alias("keys")
        )
        return cls(
            checkpointed_df,
            boundaries_df.select(F.inline("keys")),
            list(keys),
            list(order_cols),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal partition ID."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.with_running_total(output_col, F.lit(1))

    def with_running_total(self, output_col: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry_df = self._carry(
            [F.sum(amount).alias("total")],
            [F.sum("total").over(preceding_window).alias("_carry")],
        )
        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, 0
        )
        total = F.sum(amount).over(cumulative_window) + F.coalesce("_carry", F.lit(0))
        return replace(
            self, sliced=with_carry_df.withColumn(output_col, total).drop("_carry")
        )

    def with_neighbours(self, *columns: str) -> OrderedGroups:
        """Add the lag and lead of ``columns`` as structs ``previous`` and ``next``, or null."""
        value = F.struct(*columns)
        sort_key = F.struct(*self.order)
        summary_window = self._across_slices()
        local_window = self._within_slice()
        with_carry_df = self._carry(
            [
                F.min_by(value, sort_key).alias("head"),
                F.max_by(value, sort_key).alias("tail"),
            ],
            [
                F.lag("tail").over(summary_window).alias("previous"),
                F.lead("head").over(summary_window).alias("next"),
            ],
        )
        neighbours = {
            "previous": F.coalesce(F.lag(value).over(local_window), "previous"),
            "next": F.coalesce(F.lead(value).over(local_window), "next"),
        }
        return replace(self, sliced=with_carry_df.withColumns(neighbours))

    def _carry(self, agg_exprs: list[Column], carry_exprs: list[Column]) -> DataFrame:
        """Join carry-over values from a group's other partitions onto its rows.

        ``agg_exprs`` summarise each boundary group per partition, and ``carry_exprs`` are window
        expressions over those summaries.
        """
        join_keys = [*self.keys, _SLICE_COLUMN]
        boundary_groups_df = self.sliced.join(
            F.broadcast(self.edge_keys), self.keys, "left_semi"
        )
        carry_df = (
            boundary_groups_df.groupBy(*join_keys)
            .agg(*agg_exprs)
            .select(*join_keys, *carry_exprs)
        )
        return self.sliced.join(F.broadcast(carry_df), join_keys, "left")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
