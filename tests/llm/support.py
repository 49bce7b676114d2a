"""Synthetic data and pure-Python reference implementations shared across test modules."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "It's they're we'VE 'll ''s  two  blanks \n\n and no-break spaces\u0085 ",
    "one<|endoftext|>two <|endoftext|> <|endoftext|><|endoftext| three",
    "Ünïcödé İstanbul ΑΒΓ привет 中文字符 ٣٤٥ 😀👍🏽 é \x00\x1c�",
    "a" * 30_001,
    "-" * 700 + "0" * 700,
    " ".join(f"w{n % 977}x{n % 13}" for n in range(60_000)),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row variant size copies rank place shard score fingerprint component_id first_id bucket tile "
    "side pieces ids start offset layout kept usable block cell site weight target label".split()
)


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit(f"own {name}")
        for name in _CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame coalesced to two partitions, with extra columns to test name conflicts."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_text(seed, num_words=80):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wy".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 8]) for start in range(0, num_words, 8))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def reference_targets(sizes):
    """Return each source's target word count under weights 5, 2, 1, capped at 3x its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def reference_trie(conversations):
    """Return sorted trie rows for ``{conv_id: [(role, text), ...]}`` by enumerating all prefixes."""
    members = defaultdict(list)
    children = defaultdict(set)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        terminal_ids[turns].append(str(conv_id))
        members[()].append(conv_id)
        for depth in range(1, len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[: depth - 1]].add(turns[:depth])
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        num_words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in children[node])
            + (len(members[node]) - 1) * num_words
        )
        rows.append(
            (
                members[node][0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(members[node]),
                len(children[node]),
                leaf_counts[node],
                words_saved[node],
                sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
            )
        )
    return sorted(rows)
