"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs, prefix_trie
from doorstep.llm.trie_forest import TURN_BYTES, TrieForest, Subtree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    reference_trie,
)
from tests.support import LARGE_DATA_CONF, options

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_trie_nodes(turns_df, *args, **kwargs):
    trie = prefix_trie.build(turns_df, *args, **kwargs)
    return sorted(prefix_trie.with_end_digests(trie).collect())


def make_branching_conversations():
    rng = random.Random(2)
    messages = [
        ("user", "hi there"),
        ("bot", "hi there"),
        ("user", None),
        (None, ""),
        ("", None),
    ]
    conversations = {
        n * 7 - 50: rng.choices(messages, k=rng.randrange(7)) for n in range(900)
    }
    conversations |= {
        10_000 + n: [("user", "the same"), ("bot", "again and again")]
        for n in range(500)
    }
    conversations |= {20_000 + n: [("user", "on")] * (n * 37 % 300) for n in range(30)}
    conversations |= {
        30_000 + n: [("user", text), ("bot", str(n))]
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    return conversations | {-1000: [("a:", "b")], -1001: [("a", ":b")]}


@pytest.mark.parametrize(("slices", "fan_in"), [(1, 2), (7, 2), (40, 256)])
def test_trie_matches_reference_for_any_partitioning(spark, slices, fan_in):
    conversations = make_branching_conversations()
    rows = [
        (n, turn_index, *turn)
        for n, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(3).shuffle(rows)
    turns = documents(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["path", "step"], F.lit(1))
    )
    conv_ids = documents(spark, [(n,) for n in conversations], "conv_id long")
    with options(spark, LARGE_DATA_CONF):
        assert collect_trie_nodes(
            turns, conv_ids, slices=slices, fan_in=fan_in
        ) == reference_trie(conversations)


def test_null_turns_sort_first_and_tied_or_duplicate_turns_are_kept(spark):
    rows = [
        (1, 0, "u", "b"),
        (1, None, "u", "a"),
        (2, 4, "u", "a"),
        *[(2, 5, "u", "b")] * 2,
    ]
    rows += [(3, 1, "u", "x"), (3, 1, "u", "y"), (4, 2, "u", "y"), (4, 2, "u", "x")]
    texts = {1: "ab", 2: "abb", 3: "xy", 4: "xy"}
    expected = reference_trie(
        {n: [("u", text) for text in turn_texts] for n, turn_texts in texts.items()}
    )
    assert (
        collect_trie_nodes(documents(spark, [*rows, (None, 0, "u", "a")], TURNS_SCHEMA))
        == expected
    )


def test_large_duplicate_group_is_split_across_rows(spark):
    duplicates_df = spark.range(45_000).selectExpr(
        "id conv_id", "0 turn", "'u' role", "'a b' text"
    )
    trie = prefix_trie.build(duplicates_df, slices=2)
    assert trie.ends.select(F.max(F.size("ended"))).first()[0] <= 10_000
    expected = reference_trie(dict.fromkeys(range(45_000), [("u", "a b")]))
    assert sorted(prefix_trie.with_end_digests(trie).collect()) == expected


def test_sorted_range_contracts_to_its_two_boundary_paths():
    rng = random.Random(4)
    paths = sorted(
        b"".join(bytes([rng.randrange(5)]) * TURN_BYTES for _ in range(6))
        for _ in range(5000)
    )
    remaining = TrieForest().contract(
        [Subtree(path, [1] * 6, n) for n, path in enumerate(paths)]
    )
    assert len(remaining) <= 13
    assert sum(subtree.n_convs for subtree in remaining) == 5000


def test_empty_table_gives_no_nodes(spark):
    assert collect_trie_nodes(documents(spark, [], TURNS_SCHEMA)) == []


def test_trie_matches_reference_on_sample_data(spark, sample_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert sorted(
        jobs.conversation_trie(spark, sample_dir).collect()
    ) == reference_trie(conversations)
