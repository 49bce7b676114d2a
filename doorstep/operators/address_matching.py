"""Fuzzy matching of unresolved addresses to all resolved addresses within an edit distance of two.

Each known address is split into six segments. Two edits affect at most two of them, so for some
pair of segments the remaining text also appears in the other address, shifted by at most one
position per edit. Addresses are joined on a hash of that remaining text, the blocking key
``context``, so there are no false negatives.

Many addresses can share a blocking key, for example when they start with the same long building
name. Such oversized blocks are not joined directly. The two differing segments are split again
until the block is small enough or at most two characters remain to compare.
"""

import json
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.geocoding import waiting_rows
from doorstep.operators.joins import lookup_join
from doorstep.session import get_shuffle_partitions
from doorstep.settings import DEFAULTS, Settings
from doorstep.workspace import materialize, stage

_MAX_EDITS = 2
_NUM_SEGMENTS = 6

# A case holds the indices of two edited segments and the change in length of each. Adjacent
# segments have no text between them to shift, so only their total change in length matters.
_CASES_TYPE = (
    "array<struct<first: int, second: int, first_growth: int, second_growth: int>>"
)
_UNEDITED_CASES = [
    (first, second, 0, 0) for first, second in combinations(range(_NUM_SEGMENTS), 2)
]
_EDITED_CASES = sorted(
    {
        (
            first,
            second,
            *((0, delta1 + delta2) if second == first + 1 else (delta1, delta2)),
        )
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for delta1, delta2 in product((-1, 0, 1), repeat=2)
    }
)


def suggest_postcodes(
    raw: DataFrame, runs: DataFrame, postcodes: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Match each address key that still has no postcode to similar resolved keys."""
    resolved = materialize(postcodes).where(F.col("postcode") != "")
    pending_keys = waiting_rows(raw, runs, defaults).select("address_key").distinct()
    unresolved = materialize(
        lookup_join(pending_keys, resolved, ["address_key"], "left_anti")
    )
    known = resolved.select(F.col("address_key").alias("known_key"), "postcode")
    pairs = fuzzy_join(unresolved, "address_key", known, "known_key")
    return pairs.select("address_key", "known_key", "distance", "postcode")


def fuzzy_join(
    probes: DataFrame, probe_col: str, known: DataFrame, known_col: str
) -> DataFrame:
    """Join rows within a case-insensitive Levenshtein distance of two, and add ``distance``."""
    distance = F.levenshtein(F.lower(probe_col), F.lower(known_col), _MAX_EDITS)
    candidates = find_candidate_pairs(probes, probe_col, known, known_col).withColumn(
        "distance", distance
    )
    return candidates.where(F.col("distance") >= 0).distinct()


def find_candidate_pairs(
    probes: DataFrame,
    probe_col: str,
    known: DataFrame,
    known_col: str,
    max_block_size: int = 32,
) -> DataFrame:
    """Return pairs that share a blocking key. Only hashes are shuffled until the pairs are known."""
    probes = probes.withColumn("probe_hash", F.xxhash64(probe_col))
    known = known.withColumn("known_hash", F.xxhash64(known_col))
    pairs = _join_on_context(
        probes.select(
            "probe_hash", F.lit(0).alias("context"), F.lower(probe_col).alias("text")
        ),
        known.select(
            "known_hash", F.lit(0).alias("context"), F.lower(known_col).alias("text")
        ),
        max_block_size,
    )
    with_texts = lookup_join(
        lookup_join(pairs.distinct(), probes, ["probe_hash"]), known, ["known_hash"]
    )
    return with_texts.drop("probe_hash", "known_hash")


def _join_on_context(
    probes: DataFrame, known: DataFrame, max_block_size: int
) -> DataFrame:
    """Join on ``context``, first splitting blocks with more than ``max_block_size`` known rows."""
    pair_dfs = []
    while True:
        probes, known = _refine_contexts(probes, _EDITED_CASES), _refine_contexts(
            known, _UNEDITED_CASES
        )
        block_sizes = (
            known.where(F.length("text") > _MAX_EDITS).groupBy("context").count()
        )
        oversized_blocks = stage(block_sizes.where(F.col("count") > max_block_size))
        joinable = lookup_join(known, oversized_blocks, ["context"], "left_anti")
        # Force a sort-merge join: Spark underestimates exploded data and might try to broadcast it.
        pair_dfs.append(
            probes.join(joinable.hint("merge"), "context").drop("context", "text")
        )
        if oversized_blocks.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        probes, known = (
            materialize(
                lookup_join(side, oversized_blocks, ["context"], "left_semi").distinct()
            )
            for side in (probes, known)
        )


def _refine_contexts(
    df: DataFrame, cases: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each case, keep the edited segments as ``text`` and hash the rest into ``context``."""
    field_names = ("first", "second", "first_growth", "second_growth")
    first, second, first_delta, second_delta = map(F.col, field_names)
    total_delta = first_delta + second_delta
    unedited_length = F.col("length") - total_delta

    def get_segment_start(index: Column) -> Column:
        return F.floor(index * unedited_length / _NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + first_delta,
        get_segment_start(second) + first_delta,
        get_segment_start(second + 1) + total_delta,
        F.col("length"),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substring("text", start + 1, end - start)
        for start, end in zip(offsets, offsets[1:])
    )
    combined = F.substring("text", offsets[1] + 1, offsets[4] - offsets[1])
    case_array = F.from_json(
        F.lit(json.dumps([dict(zip(field_names, c)) for c in cases])), _CASES_TYPE
    )
    return (
        df.repartition(get_shuffle_partitions(df), F.xxhash64("context", "text"))
        .withColumn("length", F.length("text"))
        .select("*", F.inline(case_array))
        .withColumns(
            {
                "context": F.xxhash64(
                    "context", unedited_length, first, second, prefix, middle, suffix
                ),
                "text": F.when(second == first + 1, combined).otherwise(
                    F.concat(first_segment, second_segment)
                ),
            }
        )
        .select(df.columns)
    )
