"""Compute exact Jaccard similarity between sets without an all-pairs comparison.

Each input DataFrame has two columns: a unique id and an array of distinct members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import lookup_join
from doorstep.session import get_shuffle_partitions
from doorstep.workspace import stage


def compute_max_similarity(
    probes: DataFrame, targets: DataFrame, max_rare_frequency: int = 32
) -> DataFrame:
    """Return the ``id`` and maximum ``similarity`` of each probe that overlaps any target.

    A member is rare if it occurs in at most ``max_rare_frequency`` targets; the remaining members
    form a set's core. Probes are joined to individual targets only on rare members. Among the other
    targets with the same core, the smallest is the most similar, so comparing distinct cores is
    sufficient. Sets generated from a few templates have few cores, regardless of the number of
    sets. The threshold shifts work between the two strategies and does not affect the result.
    """
    probes, targets = probes.toDF("id", "members"), targets.toDF("id", "members")
    is_rare = (F.count("*") <= max_rare_frequency).alias("is_rare")
    rarity = (
        targets.select(F.explode("members").alias("member"))
        .groupBy("member")
        .agg(is_rare)
    )
    probes, targets = stage(_split_by_rarity(probes, rarity)), stage(
        _split_by_rarity(targets, rarity)
    )
    targets = targets.toDF(*(f"target_{name}" for name in targets.columns))
    overlaps = _match_on_rare_members(probes, targets).union(
        _match_on_core_members(probes, targets)
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("target_size") - F.col("shared")
    )
    return overlaps.groupBy("id").agg(F.max(similarity).alias("similarity"))


def _split_by_rarity(sets: DataFrame, rarity: DataFrame) -> DataFrame:
    """Split sets into ``core`` and ``rare`` members. Members in no target count only in ``size``."""

    def collect_members(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("member"))))

    exploded = sets.select(
        "id", F.size("members").alias("size"), F.explode("members").alias("member")
    )
    return (
        lookup_join(exploded, rarity, ["member"])
        .groupBy("id", "size")
        .agg(
            collect_members(~F.col("is_rare")).alias("core"),
            collect_members(F.col("is_rare")).alias("rare"),
        )
    )


def _match_on_rare_members(probes: DataFrame, targets: DataFrame) -> DataFrame:
    pairs = _explode_members(probes, "rare").join(
        _explode_members(targets, "target_rare"), "member"
    )
    core_overlap = F.size(F.array_intersect("core", "target_core"))
    total_overlap = (F.count("*") + F.first(core_overlap)).alias("shared")
    return (
        pairs.groupBy("id", "size", "target_size", "target_id")
        .agg(total_overlap)
        .drop("target_id")
    )


def _match_on_core_members(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum target size for each probe and number of ``shared`` core members.

    Some members occur in every core, so target cores are salted across partitions to avoid skew.
    """
    num_partitions = get_shuffle_partitions(probes)
    target_cores = targets.groupBy("target_core").agg(
        F.min("target_size").alias("target_size")
    )
    target_members = _explode_members(
        target_cores.withColumn("target", F.xxhash64("target_core")), "target_core"
    )
    target_members = target_members.withColumn(
        "salt", F.pmod("target", F.lit(num_partitions)).cast("int")
    )
    keyed_probes = probes.withColumn("key", F.md5(F.to_json("core")))
    probe_members = _explode_members(
        keyed_probes.select("key", "core").distinct(), "core"
    )
    probe_members = probe_members.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    overlaps = (
        probe_members.repartition(num_partitions, "member", "salt")
        .join(target_members, ["member", "salt"])
        .groupBy("key", "target", "target_size")
        .agg(F.count("*").alias("shared"))
        .groupBy("key", "shared")
        .agg(F.min("target_size").alias("target_size"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("target_size", "shared")).alias("overlaps"))
    )
    return lookup_join(keyed_probes, overlaps, ["key"]).select(
        "id", "size", F.inline("overlaps")
    )


def _explode_members(sets: DataFrame, array_column: str) -> DataFrame:
    return sets.withColumn("member", F.explode(array_column)).drop(array_column)
