"""Count tokens per document without materializing token id sequences.

Each distinct pre-token in the corpus is tokenized once, and only its subword piece count is kept. A
document's token count is the sum of those counts, weighted by pre-token frequency in the document.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm import pre_tokens
from doorstep.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    chunk_rows,
    sanitise_text,
)
from doorstep.llm.vocabulary import Vocabulary
from doorstep.workspace import stage

_FREQUENCIES_SCHEMA = """doc_id long, variant int, n_bytes long, common_pieces long,
    rare array<struct<pre_token binary, times long>>"""

# Longer pre-tokens are never broadcast, which also bounds the lookup table's size in bytes.
_MAX_COMMON_PRE_TOKEN_LENGTH = 32


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_common: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for ``docs`` (doc_id, text).

    The most frequent pre-tokens would be hot keys, so up to ``max_common`` of them are broadcast
    and joined map-side. The rest use a shuffle join. This limit does not affect the counts.

    Null text is treated as empty, and each special token counts as one. Duplicate rows produce one
    row, while different texts with the same id (including null) produce one row each. Extra columns
    are ignored, and empty input returns no rows. Each text is loaded in full by a single task,
    regardless of length, using about 20 times its size in memory.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    piece_counts = stage(count_pre_token_pieces(texts, vocabulary))
    frequencies = _compute_pre_token_frequencies(
        texts, _collect_common_pre_tokens(piece_counts, max_common), vocabulary.specials
    )

    # Attach document-level totals to the first exploded row only.
    is_first = F.coalesce("place", F.lit(0)) == 0
    # Salt the join key of documents with no rare pre-tokens to avoid skew. No pre-token starts
    # with 0xFF, so these keys never match.
    salted_key = F.concat(F.lit(b"\xff"), F.col("doc_id").cast("string").cast("binary"))
    exploded = frequencies.select(
        "*", F.posexplode_outer("rare").alias("place", "use")
    ).select(
        "doc_id",
        "variant",
        F.when(is_first, F.struct("n_bytes", "common_pieces")).alias("own"),
        "use.times",
        F.coalesce("use.pre_token", salted_key).alias("pre_token"),
    )
    joined = exploded.join(
        piece_counts.select("pre_token", "pieces"), "pre_token", "left"
    )
    n_tokens = F.zeroifnull("own.common_pieces") + F.zeroifnull(
        F.col("times") * F.col("pieces")
    )
    doc_counts = joined.groupBy("doc_id", "variant").agg(
        F.max("own.n_bytes").alias("n_bytes"),
        (F.sum(n_tokens) / F.count("own")).cast("long").alias("n_tokens"),
    )
    return doc_counts.drop("variant")


def count_pre_token_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token``, its frequency ``times`` and token count ``pieces``."""
    special_tokens = vocabulary.specials

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            pre_tokenized = pre_tokens.split(batch["text"], special_tokens)
            distinct = pre_tokenized.distinct.cast(pa.binary())
            yield pa.record_batch(
                {"pre_token": distinct, "times": np.bincount(pre_tokenized.numbers)}
            )

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = vocabulary.library_tokenizer()
        for batch in batches:
            yield pa.array(map(len, tokenize(batch)), pa.int32())

    texts = docs.select(sanitise_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_occurrences, "pre_token binary, times long")
    totals = partial_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))
    return totals.withColumn("pieces", count_pieces("pre_token"))


def _collect_common_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short pre-tokens that occur more than once.

    The frequency threshold is the smallest power of two that selects at most ``limit`` rows.
    """
    piece_counts = piece_counts.where(
        F.length("pre_token") <= _MAX_COMMON_PRE_TOKEN_LENGTH
    )
    log2_bin = F.floor(F.log2("times"))
    min_bin, cumulative_count = 1, 0
    for bin_index, count in sorted(
        piece_counts.groupBy(log2_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            min_bin = bin_index + 1
            break
    return (
        piece_counts.where(log2_bin >= min_bin)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _compute_pre_token_frequencies(
    texts: DataFrame, common: pa.Table, special_tokens: Collection[bytes]
) -> DataFrame:
    """Sum each document's pieces for ``common`` pre-tokens and list the frequencies of the rest."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            pre_tokenized = pre_tokens.split(batch["text"], special_tokens)
            width = len(pre_tokenized.distinct) + 1
            positions = pc.index_in(
                common["pre_token"], pre_tokenized.distinct.cast(pa.binary())
            )
            piece_counts = np.zeros(width, np.int64)
            piece_counts[positions.fill_null(width - 1).to_numpy()] = common[
                "pieces"
            ].to_numpy()

            pair_keys = (
                offsets_to_parent_indices(pre_tokenized.offsets) * width
                + pre_tokenized.numbers
            )
            pair_keys, frequencies = np.unique(pair_keys, return_counts=True)
            doc_indices, codes = np.divmod(pair_keys, width)
            common_pieces = np.bincount(
                doc_indices, frequencies * piece_counts[codes], len(batch)
            ).astype(np.int64)
            rare = np.flatnonzero(piece_counts[codes] == 0)
            rare_counts = pa.StructArray.from_arrays(
                [
                    pre_tokenized.distinct.take(codes[rare]).cast(pa.binary()),
                    frequencies[rare],
                ],
                ["pre_token", "times"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "variant": batch["variant"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_pieces": common_pieces,
                    "rare": to_list_array(
                        rare_counts,
                        doc_indices[rare].searchsorted(np.arange(len(batch) + 1)),
                    ),
                }
            )

    return texts.withColumn("variant", F.hash("text")).mapInArrow(
        count_frequencies, _FREQUENCIES_SCHEMA
    )
