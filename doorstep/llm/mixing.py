"""Mixes sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document, plus a
sample for the remaining 0.4. Pareto sampling fixes the document count rather than the word count,
so sampling is stratified by length to preserve each source's length distribution. The relative
error in word count shrinks with the square root of the number of documents.

A document's rank depends only on its id and size, so a sample is fully defined by its last rank.
Documents are compared with that cut-off map-side, which avoids a join on id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import bloom_anti_join, lookup_join, bloom_semi_join
from doorstep.operators.latest import first_per_key
from doorstep.operators.ordering import OrderedGroups
from doorstep.workspace import stage

# JVM regexes recognise only the six ASCII whitespace characters.
_WORD = r"\S+"
_STRATUM_COLUMNS = ["source", "size_class"]

# Lengths within a size class differ by up to 41%, regardless of source size.
_CLASSES_PER_DOUBLING = 2

# A rate this close below an integer is rounded up to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mix:
    """A weighted mix sampled from ``docs``.

    ``sizes`` has one narrow row per id. ``strata`` has one row per source and size class, with the
    number of full copies (``whole``) and the sample's ``cut_off``.
    """

    docs: DataFrame
    sizes: DataFrame
    strata: DataFrame
    seed: int

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

        Sizes and targets are word counts.
        """
        with_copies = self._with_copies(self.sizes)
        return with_copies.select(
            "doc_id", "source.source", "size", "source_size", "target", "copies"
        )

    def rows(self) -> DataFrame:
        """Return the rows of ``docs`` with all columns, each repeated as specified by the plan.

        Only rows with potentially duplicate ids are shuffled, unless the strata table is too large
        for Spark to broadcast.
        """
        rows = _with_sizes(self.docs, F.struct("*").alias("row"))
        duplicates = self.sizes.where("is_repeated")
        deduplicated = first_per_key(
            bloom_semi_join(rows, duplicates, ["doc_id"]), ["doc_id"], ["variant"]
        )
        with_copies = self._with_copies(
            bloom_anti_join(rows, duplicates, ["doc_id"]).union(deduplicated)
        )
        return with_copies.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )

    def _with_copies(self, sized_docs: DataFrame) -> DataFrame:
        is_sampled = _sampling_order(self.seed) <= F.col("cut_off")
        copies = F.col("whole") + F.zeroifnull(is_sampled.cast("long"))
        return lookup_join(sized_docs, self.strata, _STRATUM_COLUMNS).withColumn(
            "copies", copies
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sources = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
    ranked = (
        OrderedGroups.of(sources, ["all"], ["unnamed", "source"])
        .with_position("place")
        .rows
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("place") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Compute copy counts for ``docs`` (doc_id, source, text), deterministically for a given seed.

    The word budget is ``share`` of the total word count, split across sources by ``weights``
    (source, weight). Each target is capped at ``max_copies`` times the source's size, and any
    excess is redistributed to the other sources.

    Null is treated as a regular source, and sources without a weight contribute nothing. Texts that
    are null or have no words are never sampled. Rows are deduplicated by id, null ids are dropped,
    and ties go to the smaller id. Words are counted in the JVM without truncation, and only the
    counts are shuffled. Extra columns are ignored, and empty input returns no rows.
    """
    per_id = (
        _with_sizes(docs)
        .groupBy("doc_id")
        .agg(
            F.min_by(F.struct(*_STRATUM_COLUMNS, "size"), "variant").alias("first"),
            (F.count("*") > 1).alias("is_repeated"),
        )
    )
    sizes = stage(per_id.select("doc_id", "first.*", "is_repeated"))

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = stage(totals.join(weights, "source", "left").fillna({"weight": 0}))
    strata = stage(_sample_sizes(sizes, _with_targets(sources, share, max_copies)))

    candidates = lookup_join(sizes, strata.where("sample_size > 0"), _STRATUM_COLUMNS)
    ranked = candidates.select(
        *_STRATUM_COLUMNS, "sample_size", _sampling_order(seed).alias("cut_off")
    )
    numbered = (
        OrderedGroups.of(ranked, _STRATUM_COLUMNS, ["cut_off"])
        .with_position("place")
        .rows
    )
    cut_offs = numbered.where("place = sample_size").select(
        *_STRATUM_COLUMNS, "cut_off"
    )
    return Mix(
        docs, sizes, stage(strata.join(cut_offs, _STRATUM_COLUMNS, "left")), seed
    )


def _with_sizes(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Compute each row's stratum and ``size``. Deduplication later keeps the lowest ``variant``."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("size")
    variant = F.xxhash64("source", "text").alias("variant")
    sized_docs = docs.where(F.isnotnull("doc_id")).select(
        "doc_id", _null_safe_source_key(), size, variant, *passthrough_cols
    )
    size_class = F.floor(F.log2("size") * _CLASSES_PER_DOUBLING)
    return sized_docs.withColumn("size_class", F.coalesce(size_class, F.lit(-1)))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in joins."""
    return F.struct("source").alias("source")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Assign targets by water-filling: equal words per unit of weight, up to each source's cap.

    Sources reach their caps in order of size per unit of weight. Each split point in that order
    gives a candidate fill level, assuming sources on one side are capped and the rest are not. An
    incorrect split can only underestimate the level, so the maximum is the true level.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    weighted = sources.where(weight > 0).withColumns(
        {"all": F.lit(0), "order": -cap / weight}
    )
    by_capacity_desc = OrderedGroups.of(weighted, ["all"], ["order", "source"])
    running_totals = by_capacity_desc.with_running_total(
        "room", cap
    ).with_running_total("claims", weight)
    spare_capacity = sources.select(
        F.sum(F.when(weight > 0, cap)) - F.sum("source_size") * share
    )
    fill_level = running_totals.rows.select(
        F.max((F.col("room") - spare_capacity.scalar()) / F.col("claims"))
    )
    return sources.withColumn(
        "target", F.least(weight * F.zeroifnull(fill_level.scalar()), cap)
    )


def _sample_sizes(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the number of full copies (``whole``) and the sample size for each stratum.

    Size classes are processed from longest to shortest, carrying the word-count rounding error over
    to the next class. A source has at most about sixty classes.
    """
    squared_size = F.col("size").cast("decimal(18, 0)") * F.col("size").cast(
        "decimal(18, 0)"
    )
    mean = F.sum("size") / F.count("*")
    strata = sizes.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("members"),
        mean.alias("mean_size"),
        (F.try_divide(F.sum(squared_size).cast("double"), F.sum("size")) - mean).alias(
            "tilt"
        ),
    )
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    integer_rate = F.floor(rate + _ROUNDING_TOLERANCE)
    fraction = rate - integer_rate

    def allocate_samples(acc: Column, stratum: Column) -> Column:
        target_words = acc.owed + fraction * stratum.members * stratum.mean_size
        # Sampling slightly favours longer texts, so the expected size exceeds the stratum mean.
        expected_size = stratum.mean_size + (1 - fraction) * F.zeroifnull(stratum.tilt)
        rounded_count = F.round(
            F.zeroifnull(F.try_divide(target_words, expected_size))
        ).cast("long")
        count = F.greatest(F.least(rounded_count, stratum.members), F.lit(0))
        remainder = (target_words - count * expected_size).alias("owed")
        return F.struct(remainder, F.array_append(acc.counts, count).alias("counts"))

    stratum_stats = F.struct("size_class", "members", "mean_size", "tilt")
    longest_first = F.sort_array(F.collect_list(stratum_stats), asc=False)
    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("counts")
    )
    counts = F.aggregate("stratum", initial_state, allocate_samples).counts.alias(
        "sample_size"
    )
    per_source = (
        strata.groupBy("source")
        .agg(longest_first.alias("stratum"))
        .join(targets, "source")
    )
    source_cols = "source", "source_size", "target"
    allocations = per_source.select(
        *source_cols, F.inline(F.arrays_zip("stratum", counts))
    )
    full_copies = F.when(F.col("stratum.mean_size") > 0, integer_rate).otherwise(0)
    return allocations.select(
        *source_cols, "stratum.*", "sample_size", full_copies.alias("whole")
    )


def _sampling_order(seed: int) -> Column:
    return F.struct(_pareto_rank(seed).alias("rank"), "doc_id")


def _pareto_rank(seed: int) -> Column:
    """Return a document's random odds divided by its inclusion odds. The lowest ranks are sampled.

    Inclusion probability is proportional to size at low sampling rates, and becomes uniform as the
    sample approaches the full stratum. The probabilities in a stratum sum to its sample size.
    """
    sampling_rate = F.col("sample_size") / F.col("members")
    inclusion_prob = sampling_rate * (
        1 + (1 - sampling_rate) * (F.try_divide("size", "mean_size") - 1)
    )
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    return F.zeroifnull(
        F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    )
