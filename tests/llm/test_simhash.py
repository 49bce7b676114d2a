import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from doorstep.llm import jobs, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    generate_text,
    read_table_rows,
)
from tests.support import options


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints):
    pairs = combinations(fingerprints, 2)
    edges = (
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4
    )
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_key_and_chain_filters_have_no_false_negatives(distance):
    ring = simhash.Ring(distance)
    rng = random.Random(distance)
    flipped_bits = (rng.sample(range(64), distance) for _ in range(20_000))
    differences = np.array(
        [sum(2**bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    for links in range(1, ring.size + 1):
        found = np.zeros(len(differences), bool)
        for start in range(ring.size):
            key_matches = [
                differences & mask == 0 for mask in ring.key_masks(start, links)
            ]
            chains = enumerate(ring.chains(start), 1)
            viable = [
                np.bitwise_count(differences & mask) <= ring.budget(n)
                for n, mask in chains
            ]
            found |= np.any(key_matches, axis=0) & np.all(viable, axis=0)
        assert found.all()


def test_key_width_grows_with_corpus_size():
    assert [simhash.Ring(4).key_links(10**power) for power in (0, 6, 8, 10, 12)] == [
        2,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(("slice_rows", "key_links"), [(16, 2), (1024, 4)])
def test_groups_match_brute_force_with_transitive_matches_and_skewed_keys(
    spark, slice_rows, key_links
):
    rng, fingerprints = random.Random(7), []

    def flip_bits(value, n_bits):
        return value ^ sum(2**bit for bit in rng.sample(range(64), n_bits))

    for _ in range(20):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            fingerprints.append(
                flip_bits(fingerprints[-1], rng.choice([0, 3, 4, 4, 4, 5]))
            )
    fingerprints += [flip_bits(fingerprints[0], rng.randint(2, 6)) for _ in range(300)]
    fingerprints = dict(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))

    rows = [
        (doc_id, value - 2**64 * (value >> 63))
        for doc_id, value in fingerprints.items()
    ]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        groups = simhash.cluster_fingerprints(df, 4, slice_rows, key_links).collect()
    assert {row.doc_id: row.component_id for row in groups} == reference_groups(
        fingerprints
    )


def test_handles_edge_case_rows_and_duplicates(spark):
    long_text = generate_text(1, 3000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text.upper(),
                f"{long_text} more",
                "a b c d e",
                "É é",
            ]
        )
    )
    docs = documents(spark, [*texts.items(), (4, "word"), (None, "no id")])
    groups_df = simhash.near_duplicates(docs)

    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_groups(fingerprints)
    actual = sorted(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups_df.collect()
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in texts
    ]
    assert [components[doc_id] for doc_id in (3, 12, 13)] == [0, 11, 11]

    deduplicated_df = simhash.keep_first_of_groups(docs, groups_df)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(components.values())
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        d["doc_id"]: reference_fingerprint(d["text"])
        for d in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_groups(fingerprints).items()
    ]
    assert sorted(jobs.simhash_groups(spark, sample_dir).collect()) == sorted(expected)
