"""Builds a trie of shared conversation prefixes to measure the savings from prefix caching.

Turns are hashed to 128-bit digests before the shuffle. Conversations are then sorted by their
digests into equal-sized range partitions, so a common prefix or many duplicates are spread across
tasks. Each task builds its forest (see ``trie_forest``) and contracts it to the few nodes that may
cross a partition boundary. Adjacent partitions are then merged in the same way, up to the root.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.functions.numbers import floor_div
from doorstep.functions.text import null_to_empty
from doorstep.llm.trie_forest import TURN_BYTES, TrieForest, Subtree
from doorstep.operators.joins import lookup_join
from doorstep.session import get_shuffle_partitions
from doorstep.workspace import stage

_WORD = r"[^\x20\x09-\x0D]+"
_ROW_BATCH_SIZE = 10_000

_SUBTREE_FIELDS = {
    "path": pa.binary(),
    "words": pa.list_(pa.int32()),
    **dict.fromkeys(
        ["conv_id", "n_convs", "n_children", "n_leaves", "saved_below"], pa.int64()
    ),
    "was_open": pa.bool_(),
}
_FOREST_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **_SUBTREE_FIELDS,
        **dict.fromkeys(["slice", "place", "depth", "owner"], pa.int64()),
        "owner_key": pa.binary(),
        **dict.fromkeys(["saved", "ended"], pa.list_(pa.int64())),
    }
)


class Trie(NamedTuple):
    """A prefix trie with nodes keyed by minimum ``conv_id`` and ``depth``; the root has depth 0.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree totals
    ``n_leaves`` and ``saved_tokens``. Each node saves the word count of its last turn for all but
    one of its conversations. ``ends`` lists the conversations that have ``ended`` at each node,
    in sorted, non-overlapping arrays of bounded length.
    """

    nodes: DataFrame
    ends: DataFrame


def build(
    turns: DataFrame,
    empty_convs: DataFrame | None = None,
    slices: int | None = None,
    fan_in: int = 256,
) -> Trie:
    """Build the trie from ``turns`` (conv_id, turn, role, text) and ``empty_convs`` (conv_id).

    A null role or text is treated as empty, and a null turn sorts first. Duplicate rows count as
    separate turns, and ties on turn number are broken by digest. Rows with a null ``conv_id`` and
    extra columns are ignored. Texts may have any length, as only digests are kept: 20 bytes per
    turn, in one row per conversation. Empty input produces no nodes, not even a root.

    ``slices`` is the number of sort partitions and ``fan_in`` is how many are merged at once.
    Neither affects the result.
    """
    slices = slices or get_shuffle_partitions(turns)
    sorted_paths = (
        _paths(turns, empty_convs)
        .repartitionByRange(slices, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumns({"slice": F.spark_partition_id(), "ended": F.array("conv_id")})
    )
    forest_rows = level_rows = _contract(sorted_paths, is_last=slices == 1)
    while slices > 1:
        slices = -(-slices // fan_in)
        open_subtrees = (
            level_rows.where("kind = 'open'")
            .select(*_SUBTREE_FIELDS, F.struct("slice", "place").alias("order"))
            .withColumn("slice", floor_div(F.col("order.slice"), fan_in))
            .repartition("slice")
            .sortWithinPartitions("slice", "order")
        )
        level_rows = _contract(open_subtrees.drop("order"), is_last=slices == 1)
        forest_rows = forest_rows.union(level_rows)
    ends = _with_owners(forest_rows, "ends").select(
        F.col("owner").alias("conv_id"), "depth", "ended"
    )
    return Trie(_expand_branches(_with_owners(forest_rows, "branch")), ends)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

    SHA-256 has no partial aggregation, so one task streams a node's ids, an array at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), node_rows in groupby(
            rows, itemgetter("conv_id", "depth")
        ):
            digest = sha256()
            for index, row in enumerate(node_rows):
                digest.update(
                    ("," * bool(index) + ",".join(map(str, row["ended"]))).encode()
                )
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = compute_digests(batches)
        while batch_rows := list(islice(rows, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    node_keys = ["conv_id", "depth"]
    sorted_ends = trie.ends.repartition(*node_keys).sortWithinPartitions(
        *node_keys, F.get("ended", 0)
    )
    digests = sorted_ends.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_keys, "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def _paths(turns: DataFrame, empty_convs: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated digests (``path``) and word counts (``words``)."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    step = F.struct(
        "turn",
        F.substring(digest, 1, TURN_BYTES).alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if empty_convs is not None:
        steps = steps.unionByName(
            empty_convs.select("conv_id"), allowMissingColumns=True
        )
    path = F.unhex(F.array_join(F.transform("steps.digest", F.hex), ""))
    return (
        steps.where(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", path.alias("path"), F.col("steps.words").alias("words"))
    )


def _contract(subtrees: DataFrame, is_last: bool) -> DataFrame:
    """Contract each ``slice`` of sorted subtrees into finalised rows and ``open`` subtrees.

    A task holds one batch of conversations in memory, plus the open subtrees of earlier batches.
    """

    def contract_slice(
        slice_id: int, slice_subtrees: Iterator[Subtree]
    ) -> Iterator[list[dict]]:
        open_subtrees = []
        while batch := list(islice(slice_subtrees, _ROW_BATCH_SIZE)):
            forest = TrieForest()
            open_subtrees = forest.contract(open_subtrees + batch)
            yield forest.rows
        if is_last:
            forest = TrieForest()
            forest.finish(open_subtrees)
            yield forest.rows
        else:
            yield [
                {name: getattr(subtree, name) for name in _SUBTREE_FIELDS}
                | {"kind": "open", "slice": slice_id, "place": index}
                for index, subtree in enumerate(open_subtrees)
            ]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for slice_id, slice_rows in groupby(rows, lambda row: row.pop("slice")):
            for output_rows in contract_slice(
                slice_id, (Subtree(**row) for row in slice_rows)
            ):
                yield pa.RecordBatch.from_pylist(output_rows, _FOREST_SCHEMA)

    return stage(
        subtrees.mapInArrow(contract_partition, from_arrow_schema(_FOREST_SCHEMA))
    )


def _with_owners(forest_rows: DataFrame, kind: str) -> DataFrame:
    """Return rows of one kind with ``owner`` resolved. Only those below open nodes need a join."""
    rows = forest_rows.where(F.col("kind") == kind)
    has_owner = F.isnull("owner_key")
    owner_lookup = forest_rows.where("kind = 'name'").select("owner_key", "owner")
    resolved_rows = lookup_join(
        rows.where(~has_owner).drop("owner"), owner_lookup, ["owner_key"]
    )
    return rows.where(has_owner).unionByName(resolved_rows)


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Explode each branch into one row per node, starting from the deepest."""
    step = F.col("step")
    is_top = step == F.col("length") - 1
    return (
        branches.withColumn("length", F.size("saved"))
        .select("*", F.posexplode("saved").alias("step", "saved_tokens"))
        .select(
            "conv_id",
            (F.col("depth") - step).alias("depth"),
            F.when(is_top, F.col("owner"))
            .otherwise(F.col("conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            F.when(step == 0, F.col("n_children")).otherwise(1).alias("n_children"),
            "n_leaves",
            "saved_tokens",
        )
    )
