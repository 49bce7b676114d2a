"""A text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Training runs in parallel on shards of the examples,
and the optimiser states are averaged after each epoch (McDonald et al., 2010).
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName
from doorstep.llm.batches import chunk_rows, sanitise_text, chunk_texts
from doorstep.workspace import materialize

# A word's shape keeps its case and punctuation: "Hello," becomes "Aa,".
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "9"))

# Odd multiplier (2^64 divided by the golden ratio) for combining word hashes into an n-gram hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Features use many times the memory of the source text, and larger chunks bring no benefit.
_CHUNK_BYTES = 2**20

# Number of values from each shard's state that one task averages.
_SEGMENT_LENGTH = 2**15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Each task trains on
    about ``shard_examples`` of them. Every example is processed once in each of the ``epochs``.
    """

    max_examples: int = 50_000
    shard_examples: int = 4_000
    epochs: int = 3
    hash_bits: int = 18
    longest_ngram: int = 2
    learning_rate: float = 0.5
    smoothing: float = 0.5
    l1: float = 0.01
    l2: float = 0.1


class _SparseRows(NamedTuple):
    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class Classifier:
    """A trained model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null or empty text has no n-grams, so its score depends only on the intercept. Text of any
        length is processed in 1 MB chunks, which does not affect the score.
        """
        weights, config = self.weights, self.training

        @F.arrow_udf("double")
        def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chunk_texts(batches, _CHUNK_BYTES):
                features = _extract_features(texts, config)
                products = weights[features.buckets] * features.values
                yield pa.array(
                    _logistic(np.add.reduceat(products, features.offsets[:-1]))
                )

        return probabilities(sanitise_text(text))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    Labels other than 0 and 1, labels without a matching document and extra columns are ignored.
    Rows are deduplicated. With no training examples, such as on empty input, every text scores 0.5.
    """
    label = F.col("label")
    valid_labels = (
        labels.where(label.isin(0, 1)).select("doc_id", label.cast("int")).distinct()
    )
    # Pre-filter to the smallest hashes in each task, so that few rows reach the global limit.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    candidates = valid_labels.where(sample_key < 2 * config.max_examples)
    sampled_labels = candidates.orderBy(sample_key, "doc_id", "label").limit(
        config.max_examples
    )
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    examples = materialize(texts.join(F.broadcast(sampled_labels), "doc_id").distinct())
    state = np.zeros((2, 2**config.hash_bits + 1))
    if n_examples := examples.count():
        n_shards = math.ceil(n_examples / config.shard_examples)
        sharded = examples.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
        )
        shuffled = sharded.repartitionByRange(n_shards, "shard").sortWithinPartitions(
            "shard", F.xxhash64("doc_id", "text", "label")
        )
        shuffled = materialize(shuffled)
        for _ in range(config.epochs):
            state = _run_epoch(shuffled, state, config)
    return Classifier(_compute_weights(state, config), config)


def _run_epoch(
    examples: DataFrame, initial_state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch from ``initial_state`` and return the mean state.

    Tasks average the states segment by segment, so the driver collects only one state regardless
    of the number of shards.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (shard.as_py(), rows.filter(pc.equal(rows["shard"], shard)))
            for rows in chunk_rows(batches, _CHUNK_BYTES)
            for shard in rows["shard"].unique()
        )
        for shard, shard_chunks in groupby(chunks, itemgetter(0)):
            state = initial_state.copy()
            for _, rows in shard_chunks:
                features = _extract_features(rows["text"], config)
                _apply_ftrl_updates(state, features, rows["label"].to_pylist(), config)
            split_points = range(_SEGMENT_LENGTH, state.size, _SEGMENT_LENGTH)
            for segment, values in enumerate(
                np.split(state.astype(np.float32).ravel(), split_points)
            ):
                yield pa.record_batch(
                    {"segment": [segment], "shard": [shard], "values": [values]}
                )

    def average_states(states: pa.Table) -> pa.Table:
        # Sort by shard so that floating-point rounding does not depend on row order.
        values = np.stack(states.sort_by("shard")["values"].to_numpy())
        mean = values.mean(axis=0, dtype=np.float64)
        return pa.table({"segment": states["segment"][:1], "values": [mean]})

    shard_states = examples.mapInArrow(
        train_partition, "segment long, shard long, values array<float>"
    )
    means = shard_states.groupBy("segment").applyInArrow(
        average_states, "segment long, values array<double>"
    )
    segments = means.toArrow().sort_by("segment")["values"]
    return np.concatenate(segments.to_numpy()).reshape(initial_state.shape)


def _apply_ftrl_updates(
    state: np.ndarray, features: _SparseRows, labels: list[int], config: TrainingConfig
) -> None:
    """Update each bucket's adjusted and squared gradient sums in place, one example at a time."""
    for (start, end), label in zip(pairwise(features.offsets.tolist()), labels):
        buckets = features.buckets[start:end]
        values = features.values[start:end]
        grad_sums, sq_grad_sums = active_state = state[:, buckets]
        weights = _compute_weights(active_state, config)
        gradient = (_logistic(weights @ values) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        sigma = (
            np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)
        ) / config.learning_rate
        state[:, buckets] = grad_sums + gradient - sigma * weights, new_sq_grad_sums


def _compute_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the FTRL weights, which minimise the regularised cumulative linearised loss."""
    grad_sums, sq_grad_sums = state
    denominator = (
        config.smoothing + np.sqrt(sq_grad_sums)
    ) / config.learning_rate + config.l2
    return (np.clip(grad_sums, -config.l1, config.l1) - grad_sums) / denominator


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _extract_features(
    texts: pa.Array, config: TrainingConfig, window_bytes: int = _CHUNK_BYTES
) -> _SparseRows:
    """Return a sparse row per text: the square root of each bucket's frequency, plus the intercept."""
    n_features = 2**config.hash_bits + 1
    is_long = pc.greater(pc.binary_length(texts), window_bytes)
    words, text_indices = _tokenize(pc.if_else(is_long, "", texts))
    intercepts = np.arange(1, len(texts) + 1) * n_features - 1
    flat_indices = np.concatenate(
        [intercepts, *_ngram_cells(words, text_indices, config)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    for row in np.flatnonzero(is_long):
        bucket_counts, word_counts[row] = _count_in_windows(
            texts[row], config, window_bytes
        )
        nonzero = np.flatnonzero(bucket_counts)
        insert_at = flat_indices.searchsorted(row * n_features)
        flat_indices = np.insert(flat_indices, insert_at, row * n_features + nonzero)
        counts = np.insert(counts, insert_at, bucket_counts[nonzero])

    rows, buckets = np.divmod(flat_indices, n_features)
    values = np.sqrt(counts / np.where(buckets == n_features - 1, 1, word_counts[rows]))
    return _SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)), buckets, values
    )


def _count_in_windows(
    text: pa.Scalar, config: TrainingConfig, window_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the n-gram count per bucket and the word count, processing ``text`` in windows.

    The last words of the previous window are prepended to capture n-grams that span the boundary.
    N-grams within that overlap are subtracted to avoid double counting.
    """
    bucket_counts, word_count = np.zeros(2**config.hash_bits, np.int64), 0

    def count_ngrams(words: pa.Array) -> np.ndarray:
        bucket_arrays = _ngram_cells(words, np.zeros(len(words), np.int64), config)
        return sum(
            np.bincount(buckets, minlength=len(bucket_counts))
            for buckets in bucket_arrays
        )

    overlap = pa.array([], pa.string())
    for window in re.finditer(rb"(?s).{1,%d}\S*" % window_bytes, text.as_buffer()):
        window_words, _ = _tokenize(pa.array([window[0]], pa.string()))
        words = pa.concat_arrays([overlap, window_words])
        bucket_counts += count_ngrams(words) - count_ngrams(overlap)
        overlap = words[-config.longest_ngram :]
        word_count = word_count + len(window_words)
    return bucket_counts, word_count


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and return all words with the index of each word's source text."""
    tokens = pc.utf8_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_nonempty),
        pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy(),
    )


def _ngram_cells(
    words: pa.Array, text_indices: np.ndarray, config: TrainingConfig
) -> Iterator[np.ndarray]:
    """Yield arrays of flat indices into the (text, bucket) feature matrix, one index per n-gram."""
    n_features = 2**config.hash_bits + 1
    for hashes in _readings(words.dictionary_encode(), text_indices):
        ngrams = np.zeros_like(hashes)
        for offset in range(min(config.longest_ngram, len(hashes))):
            ngrams = (
                ngrams[: len(hashes) - offset] + hashes[offset:]
            ) * _HASH_MULTIPLIER
            buckets = (ngrams >> np.uint64(64 - config.hash_bits)).view(np.int64)
            in_same_text = text_indices[: len(ngrams)] == text_indices[offset:]
            yield (text_indices[offset:] * n_features + buckets)[in_same_text]


def _readings(
    words: pa.DictionaryArray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two hashes per word: its lowercase form, and its shape with a consecutive-repeat flag.

    Shape features let the model detect all caps, symbols and repetition in unseen words.
    """
    shapes = words.dictionary
    word_ids = words.indices.to_numpy()
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    return (
        _hash_strings(pc.utf8_lower(words.dictionary))[word_ids],
        ~_hash_strings(shapes)[word_ids] + is_repeat,
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
