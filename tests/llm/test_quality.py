import math
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh3_64_intdigest

from doorstep.llm import jobs, quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def junk(seed):
    words = generate_text(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join([f"only{seed}"] * 60),
    ][seed % 3]


def example(seed):
    return (seed, junk(seed), 0) if seed % 4 == 0 else (seed, generate_text(seed), 1)


def test_sharded_training_generalises_to_unseen_texts(spark):
    train_examples = [example(seed) for seed in range(240)]
    edge_case_labels = [(900, None), (901, 7), (None, 1), (999, 0), (1, 1)]
    docs = documents(
        spark,
        [row[:2] for row in train_examples * 2]
        + [(900, "x"), (901, None), (None, "y")],
    )
    labels = documents(
        spark,
        [row[::2] for row in train_examples] + edge_case_labels,
        "doc_id long, label int",
    )
    config = quality.TrainingConfig(max_examples=200, shard_examples=70)
    classifier = quality.train(docs, labels, config)

    unseen = [example(seed) for seed in range(1000, 1060)]
    trailing_junk = (
        2000,
        generate_text(1, 50) + " " + " ".join(map(junk, range(0, 900, 3))),
        0,
    )
    rows = [row[:2] for row in [*unseen, trailing_junk]] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    scores = dict(
        documents(spark, rows).select("doc_id", classifier.score("text")).collect()
    )

    assert all(
        round(scores[doc_id]) == label for doc_id, _, label in [*unseen, trailing_junk]
    )
    assert all(0 <= score <= 1 for score in scores.values())
    intercept_only = 1 / (1 + math.exp(-classifier.weights[-1]))
    assert [scores[n] for n in range(4)] == pytest.approx([intercept_only] * 4)


def test_ftrl_updates_match_published_algorithm():
    config = quality.TrainingConfig(hash_bits=6)
    texts, labels = zip(*(example(seed)[1:] for seed in range(12)))
    features = quality._extract_features(pa.array(texts), config)
    state = np.zeros((2, 65))
    quality._apply_ftrl_updates(state, features, labels, config)

    z, n = [0.0] * 65, [0.0] * 65
    for row_index, label in enumerate(labels):
        row_slice = slice(*features.offsets[row_index : row_index + 2])
        x = dict(zip(features.buckets[row_slice], features.values[row_slice]))
        w = dict.fromkeys(x, 0.0)
        for i in (i for i in x if abs(z[i]) > config.l1):
            denominator = (
                config.smoothing + n[i] ** 0.5
            ) / config.learning_rate + config.l2
            w[i] = -(z[i] - math.copysign(config.l1, z[i])) / denominator
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += (
                g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / config.learning_rate * w[i]
            )
            n[i] += g * g
    assert state == pytest.approx(np.array([z, n]))


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["echo", "echo echo", "", "echo", generate_text(1)]
    batched = quality._extract_features(pa.array(texts), quality.TrainingConfig())
    per_text = [
        quality._extract_features(pa.array([text]), quality.TrainingConfig())
        for text in texts
    ]
    assert batched.buckets.tolist() == [
        bucket for features in per_text for bucket in features.buckets
    ]
    assert batched.values.tolist() == [
        value for features in per_text for value in features.values
    ]


def reference_features(text):
    def word_shape(word):
        symbols = (
            "A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c
            for c in word
        )
        return "".join(
            symbol if symbol in "Aa9" else "".join(run)
            for symbol, run in groupby(symbols)
        )

    words = text.split()
    counts = Counter()
    multiplier = 0x9E3779B97F4A7C15
    word_hashes = [xxh3_64_intdigest(word.lower().encode()) for word in words]
    shape_hashes = [
        ~xxh3_64_intdigest(word_shape(b).encode()) + (a == b)
        for a, b in pairwise([None, *words])
    ]
    for hashes in word_hashes, shape_hashes:
        ngrams = [
            *hashes,
            *(left * multiplier + right for left, right in pairwise(hashes)),
        ]
        counts.update((ngram * multiplier % 2**64) >> 46 for ngram in ngrams)
    return {bucket: math.sqrt(n / len(words)) for bucket, n in counts.items()} | {
        2**18: 1.0
    }


@pytest.mark.parametrize("window", [1, 50, 2**20])
def test_features_match_reference_for_any_window_size(window):
    texts = [
        "",
        "so so so SO  so, 42nd Ünï\xa0中文 --- " * 2,
        " " * 60,
        generate_text(1, 30),
        "end",
    ]
    features = quality._extract_features(
        pa.array(texts), quality.TrainingConfig(), window
    )
    for text, (start, end) in zip(texts, pairwise(features.offsets), strict=True):
        assert dict(
            zip(features.buckets[start:end], features.values[start:end])
        ) == reference_features(text)


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = read_table_rows(sample_dir, "labels")
    flipped = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scored = sorted(jobs.quality_scores(spark, sample_dir).collect())
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == scored


def test_scores_are_one_half_without_training_examples(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    classifier = quality.train(
        docs, spark.createDataFrame([], "doc_id long, label int")
    )
    assert [row[0] for row in docs.select(classifier.score("text")).collect()] == [
        0.5,
        0.5,
    ]


def test_held_out_recall_meets_threshold_for_both_classes(spark, larger_sample_dir):
    scored = {
        row.doc_id: row
        for row in jobs.quality_scores(spark, larger_sample_dir).collect()
    }
    labels = [
        row
        for row in read_table_rows(larger_sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    assert len(scored) == len(read_table_rows(larger_sample_dir, "documents"))
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        predicted = [
            scored[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        assert predicted.count(label) / len(predicted) >= min_recall
