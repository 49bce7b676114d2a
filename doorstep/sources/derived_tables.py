"""Incremental updates for derived tables where a late-arriving fact can change any row for its key.

These tables cannot be updated from their own rows, so the source facts are stored alongside them.
Both are bucketed by key, and an update reads and writes only the affected buckets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.sources.stored_tables import StoredTable
from doorstep.workspace import stage


def update_derived_table(
    path: str,
    facts_df: DataFrame,
    identity: list[str],
    keys: list[str],
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge in ``facts_df`` and return the table, equivalent to a full recompute with ``derive``.

    Facts are deduplicated on ``identity``. ``derive`` must process each key independently. It runs
    only for the keys in ``facts_df``, even if their facts are already stored, so an update that
    failed after storing its facts can be completed by retrying it.
    """
    affected_keys_df = stage(facts_df.select(*keys).distinct())
    facts_table = StoredTable(facts_df.sparkSession, f"{path}_facts", facts_df.schema)
    merged_facts_df = facts_table.revise(
        affected_keys_df,
        lambda existing_df: once_per(existing_df.unionByName(facts_df), identity),
    )
    return overwrite_by_key(
        path,
        affected_keys_df,
        derive(lookup_join(merged_facts_df, affected_keys_df, keys, "left_semi")),
    )


def overwrite_by_key(path: str, keys: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Replace all rows for the distinct ``keys`` with ``updates_df`` and return the updated table.

    Only the buckets containing those keys are rewritten.
    """
    table = StoredTable(updates_df.sparkSession, path, updates_df.schema)
    table.revise(
        keys,
        lambda existing_df: updates_df.unionByName(
            lookup_join(existing_df, keys, keys.columns, "left_anti")
        ),
    )
    return table.read()
