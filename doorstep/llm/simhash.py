"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring (Qin and Xiao, 2018).

The 64 bits are split into a ring of ``d + 1`` segments. If two fingerprints are within Hamming
distance ``d``, there is a starting segment from which every chain of consecutive segments stays
within its proportional share of ``d``. A prefix of that chain forms the join key, and the remaining
segments prune candidate pairs before the full distance is computed. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, islice, pairwise, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorstep.functions.text import ColumnOrName, null_to_empty
from doorstep.llm.tiles import Forest, deal_into_tiles
from doorstep.operators.components import with_component
from doorstep.operators.joins import bloom_anti_join, lookup_join, bloom_semi_join
from doorstep.operators.latest import first_per_key
from doorstep.workspace import stage

_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**15

# Expected random key collisions per fingerprint above which a longer join key is worthwhile.
_EXPECTED_COLLISIONS = 16


@dataclass(frozen=True)
class Ring:
    """Pigeonring segment layout for finding fingerprints at most ``distance`` bits apart."""

    distance: int

    @property
    def size(self) -> int:
        return self.distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the maximum number of differing bits allowed in ``chain_length`` segments."""
        return chain_length * self.distance // self.size

    def halves(self, start: int) -> list[int]:
        """Return the bitmask of each half-segment, in ring order from segment ``start``."""
        bounds = [64 * half // (2 * self.size) for half in range(2 * self.size + 1)]
        masks = [2**high - 2**low for low, high in pairwise(bounds)]
        return masks[2 * start :] + masks[: 2 * start]

    def chains(self, start: int) -> list[int]:
        """Return the bitmasks of the chains beginning at ``start``, by increasing length."""
        return list(accumulate(self.halves(start), or_))[1::2]

    def key_masks(self, start: int, chain_length: int) -> list[int]:
        """Return join key masks such that any chain within its budgets matches on at least one."""
        half_masks = self.halves(start)[: 2 * chain_length]
        return [
            sum(half_masks) - sum(half_masks[half] for half in excluded)
            for excluded in combinations(
                range(2 * chain_length), self.budget(chain_length)
            )
            if all(
                n_diffs <= self.budget(half // 2 + 1)
                for n_diffs, half in enumerate(excluded, 1)
            )
        ]

    def key_links(self, n_fingerprints: int) -> int:
        """Return the minimum chain length with keys selective enough for ``n_fingerprints``."""
        for length in range(2, self.size):
            if (
                n_fingerprints
                <= _EXPECTED_COLLISIONS * 2 ** self.key_masks(0, length)[0].bit_count()
            ):
                return length
        return self.size


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: the bits set in over half the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text and text with no words hash to zero.
    """

    def compute_simhash(raw: bytes) -> int:
        words = raw.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
        return np.packbits(bit_votes > 0).view(np.int64).item()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array([compute_simhash(raw.as_py()) for raw in texts], pa.int64())

    return simhash_udf(null_to_empty(text).cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for ``docs`` (doc_id, text).

    Documents match when their fingerprints are within Hamming distance ``max_distance``, so all
    texts with no words match each other. ``component_id`` is the minimum id in the connected
    component. Duplicate ids are reduced to their minimum fingerprint. Null ids and extra columns
    are ignored, and empty input returns no rows. Each text is loaded in full by a single task,
    regardless of length, and only its fingerprint is shuffled.
    """
    hashed = docs.dropna(subset="doc_id").select(
        "doc_id", fingerprint("text", shingle_words)
    )
    hashed = hashed.toDF("doc_id", "fingerprint").groupBy("doc_id")
    return cluster_fingerprints(
        hashed.agg(F.min("fingerprint").alias("fingerprint")), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    slice_rows: int = 1024,
    key_segments: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to ``fingerprints`` (doc_id, fingerprint), which must have unique ids.

    Fingerprints are deduplicated before the join. Hot keys are split into slices of ``slice_rows``
    rows. Join keys span ``key_segments`` segments, derived from the distinct fingerprint count by
    default. Neither setting affects the result.
    """
    ring = Ring(max_distance)
    fingerprints = stage(fingerprints)
    first_id = F.min("doc_id").cast("long").alias("first_id")
    distinct = stage(fingerprints.groupBy("fingerprint").agg(first_id))
    chain_length = key_segments or ring.key_links(distinct.count())
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for start in range(ring.size)
        for mask in ring.key_masks(start, chain_length)
    ]
    bucket = F.xxhash64("start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    keyed = (
        distinct.select("*", F.inline(F.array(*keys)))
        .withColumn("bucket", bucket)
        .drop("mask")
    )
    tiles = deal_into_tiles(keyed, ["bucket"], "first_id", slice_rows)
    tiles = tiles.withColumn("tile", F.xxhash64("bucket", "tile")).drop("bucket")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch, ring) for batch in _rebatch_by_tile(batches))

    edges = tiles.mapInArrow(find_spanning_edges, "first_id long, linked_id long")
    components = with_component(distinct, "first_id", edges, "component_id")
    return lookup_join(
        fingerprints, components.drop("first_id"), ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicates`` cluster, preserving all columns.

    Only candidates for removal are shuffled. All other rows stay in their input partitions.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row")).where(
        F.isnotnull("doc_id")
    )
    id_counts = rows.groupBy("doc_id").count().join(clusters, "doc_id", "left")
    flagged = id_counts.withColumn(
        "goes", ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    affected = stage(flagged.where("goes OR count > 1").select("doc_id", "goes"))
    retained = lookup_join(
        bloom_semi_join(rows, affected, ["doc_id"]),
        affected.where("goes"),
        ["doc_id"],
        "left_anti",
    )
    deduplicated = first_per_key(retained, ["doc_id"], [F.xxhash64("row.text")])
    return (
        bloom_anti_join(rows, affected, ["doc_id"]).union(deduplicated).select("row.*")
    )


def _to_signed_int64(mask: int) -> int:
    return mask - 2**64 * (mask >> 63)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = tiles.searchsorted(tiles[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _spanning_edges(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Return a spanning forest of the matches within tiles, with at most one edge per document."""
    tiles, sides, starts = (
        batch[name].to_numpy() for name in ("tile", "side", "start")
    )
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    ids, nodes = np.unique(batch["first_id"].to_numpy(), return_inverse=True)
    chain_masks = np.array(
        [ring.chains(start) for start in range(ring.size)], np.uint64
    )
    forest = Forest(len(ids))

    # Each iteration compares every row with the row `step` positions later in the same tile.
    n_following = tiles.searchsorted(tiles, side="right") - np.arange(1, len(tiles) + 1)
    active = np.arange(len(tiles))
    for step in range(1, n_following.max(initial=0) + 1):
        active = active[n_following[active] >= step]
        candidates = active[sides[active] + sides[active + step] == 0]
        diff_bits = fingerprints[candidates] ^ fingerprints[candidates + step]
        for length in range(1, ring.size):
            distances = np.bitwise_count(
                diff_bits & chain_masks[starts[candidates], length - 1]
            )
            within_budget = distances <= ring.budget(length)
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.distance]
        forest.link(nodes[candidates], nodes[candidates + step])

    non_root = forest.roots != np.arange(len(ids))
    return pa.record_batch(
        {"first_id": ids[non_root], "linked_id": ids[forest.roots[non_root]]}
    )
