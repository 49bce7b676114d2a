"""Deduplicates lines shared by many documents, using Spark built-in functions only.

Each long line is reduced to a 128-bit hash. The hashes are range-partitioned and sorted by document
and position, so a single pass sees each key's first occurrence before its duplicates. The result is
one run-length encoded keep bitmap per document, computed without shuffling any text.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.text import let, null_to_empty
from doorstep.operators.joins import bloom_anti_join, lookup_join, bloom_semi_join
from doorstep.session import get_shuffle_partitions
from doorstep.workspace import materialize, stage

_WHITESPACE = " \t\n\v\f\r"
_KEY_COLUMNS = ["high_hash", "low_hash"]

# Fraction of documents sampled to detect skewed keys. Does not affect the result.
_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class DedupRule:
    """Thresholds and retention policy for line deduplication.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is common if it
    has at least ``min_chars`` code points and appears in at least ``min_documents`` documents. A
    common key is kept only in the document with the highest id: at every position if
    ``keep_repeats`` is set, otherwise only at the first.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_repeats: bool = True


def build_keep_bitmaps(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines`` and ``keep`` per distinct (id, text) in ``docs``.

    ``keep`` is the bitmap of retained lines, encoded as zero-based (start, length) runs.

    Null or empty text counts as one empty line. Rows with the same id count as one document, as do
    all rows with a null id, which rank lowest. Each text is loaded in full by one task, however
    long, using about three times its size in memory. Extra columns are ignored, and empty input
    returns no rows.
    """
    hashed = stage(hash_lines(docs, rule.min_chars))
    duplicate_lines = _find_duplicate_lines(sorted_occurrences(hashed), rule)
    combined = hashed.drop("hashes").unionByName(
        duplicate_lines, allowMissingColumns=True
    )
    per_text = combined.groupBy("doc_id", "text_hash").agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_set("position")).alias("keep"),
    )
    return per_text.withColumn("keep", _runs_between(F.col("keep"), F.col("n_lines")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Existing columns with those names are overwritten, and all others are preserved. Null text
    becomes empty. Only rows that may lose a line are joined to their bitmaps; the rest pass through
    without a shuffle.
    """
    join_key = F.struct("doc_id", "text_hash").alias("key")
    changes = stage(
        bitmaps.where(_count_set_bits("keep") < F.col("n_lines")).select(
            join_key, "keep"
        )
    )
    keyed_docs = docs.select(
        F.struct("doc_id", _text_hash()).alias("key"), F.struct("*").alias("doc")
    )
    joined = lookup_join(
        bloom_semi_join(keyed_docs, changes, ["key"]), changes, ["key"], "left"
    )
    all_docs = joined.unionByName(
        bloom_anti_join(keyed_docs, changes, ["key"]), allowMissingColumns=True
    )

    def filter_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform("keep", lambda run: F.slice(lines, run.start + 1, run.length))
        )

    text = null_to_empty("doc.text")
    is_unchanged = F.isnull("keep")
    filtered_text = F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    n_dropped = F.when(is_unchanged, 0).otherwise(n_lines - _count_set_bits("keep"))
    result = (
        F.col("doc")
        .withField("text", F.when(is_unchanged, text).otherwise(filtered_text))
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_dropped", n_dropped.cast("long"))
    )
    return all_docs.select(result.alias("doc")).select("doc.*")


def sorted_occurrences(hashed: DataFrame) -> DataFrame:
    """Return each long line with the ``first`` occurrence and ``documents`` count per key and ``band``.

    A skewed key that would overload a partition is salted by document id into ``bands`` buckets.
    All other keys use a single band.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("bands", F.lit(1)))
    partition_keys = [*_KEY_COLUMNS, "band"]
    sort_keys = [F.desc("doc_id"), "position"]
    sorted_lines = (
        hashed.select("doc_id", "text_hash", F.inline("hashes"))
        .join(F.broadcast(_find_skewed_keys(hashed)), _KEY_COLUMNS, "left")
        .withColumn("band", salt)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, *sort_keys)
    )
    window = Window.partitionBy(*partition_keys)
    ranked = sorted_lines.withColumns(
        {
            "first": F.first(F.struct("doc_id", "position")).over(
                window.orderBy(*sort_keys)
            ),
            "documents": F.dense_rank().over(window.orderBy(sort_keys[0])),
        }
    )
    return ranked.withColumn("documents", F.max("documents").over(window))


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Count each text's lines, and record the position and hash of keys at least ``min_chars`` long."""

    def hash_line(key: Column, position: Column) -> Column:
        hash_fields = (
            F.xxhash64(F.lit(seed), key).alias(name)
            for seed, name in enumerate(_KEY_COLUMNS)
        )
        return F.when(
            F.length(key) >= min_chars,
            F.struct(position.alias("position"), *hash_fields),
        )

    lines = F.split(null_to_empty("text"), "\n")
    stripped = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    hashes = F.transform(F.transform(stripped, _lower_ascii), hash_line)
    return docs.select("doc_id", _text_hash(), hashes.alias("hashes")).withColumns(
        {"n_lines": F.size("hashes"), "hashes": F.array_compact("hashes")}
    )


def _find_skewed_keys(hashed: DataFrame) -> DataFrame:
    """Return keys exceeding one partition's share of a sample (always fewer than the partitions)."""
    sample = hashed.sample(_SAMPLE_FRACTION, seed=0).select(F.inline("hashes"))
    key_counts = materialize(sample.groupBy(*_KEY_COLUMNS).count())
    key_fraction = F.col("count") / key_counts.select(F.sum("count")).scalar()
    n_bands = F.ceil(key_fraction * get_shuffle_partitions(hashed)).alias("bands")
    # A range partition can exceed its target size by one band, so limit bands to half that size.
    return (
        key_counts.select(*_KEY_COLUMNS, n_bands)
        .where("bands > 1")
        .withColumn("bands", 2 * F.col("bands"))
    )


def _find_duplicate_lines(occurrences: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the lines to drop, after aggregating each skewed key across its bands."""
    is_common = F.col("documents") >= rule.min_documents
    is_skewed = F.isnotnull("bands")
    candidates = materialize(occurrences.where(is_common | is_skewed))
    band_stats = (
        candidates.where(is_skewed)
        .select(*_KEY_COLUMNS, "band", "first", "documents")
        .distinct()
    )
    key_totals = band_stats.groupBy(*_KEY_COLUMNS).agg(
        F.max("first").alias("first_of_all"), F.sum("documents").alias("all_documents")
    )
    with_totals = candidates.join(
        F.broadcast(key_totals), _KEY_COLUMNS, "left"
    ).withColumns(
        {
            "first": F.coalesce("first_of_all", "first"),
            "documents": F.coalesce("all_documents", "documents"),
        }
    )
    should_keep = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    if not rule.keep_repeats:
        should_keep &= F.col("position") == F.col("first.position")
    return with_totals.where(is_common & ~should_keep).select(
        "doc_id", "text_hash", "position"
    )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the (start, length) runs of lines left after removing the sorted ``dropped_positions``."""

    def build_run(before: Column, after: Column) -> Column:
        return F.struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        )

    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run.length > 0)


def _count_set_bits(bitmap_col: str) -> Column:
    return F.aggregate(bitmap_col, F.lit(0), lambda total, run: total + run.length)


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but also changes non-ASCII."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text")).alias("text_hash")
