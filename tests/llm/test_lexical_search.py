import math
import re
from collections import Counter

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.dual_tree import (
    DocumentTree,
    TopKSearch,
    SparseVectors,
    build_item_tree,
)
from doorstep.llm.lexical_search import Bm25, rank_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def reference_bm25(items, docs, k=10, k1=8, b=75):
    """Yield the top-k BM25 matches for each item by scoring every item-document pair."""
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_length = sum(terms.total() for _, terms in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }

    def score(query_terms, terms):
        norm = 100 - b + b * terms.total() * len(docs) // total_length
        return sum(
            query_terms[term]
            * idf[term]
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * norm))
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, text in set(items):
        query_terms = count_terms(text)
        scores = sorted(
            (-score(query_terms, terms), n) for n, terms in docs if n is not None
        )
        for rank, (neg_score, doc_id) in enumerate(scores[:k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def collect_rankings(spark, items, docs, **kwargs):
    items = documents(spark, items, "item_id long, text string")
    docs = documents(spark, docs)
    return Counter(map(tuple, rank_documents(items, docs, **kwargs).collect()))


DOCS = [
    *((n, generate_text(n, 5 + n % 60)) for n in range(600)),
    *((n, generate_text(3, 8)) for n in range(1000, 1400)),
    *enumerate(EDGE_CASE_TEXTS, -20),
    *[(2000, "ÜNÏCÖDÉ snake_case 42 a@b[c`d{e/f:g\x7fh")] * 2,
    (None, generate_text(4, 9)),
]
ITEMS = [
    *((n, generate_text(n, 8)) for n in range(30)),
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(200, "Snake SNAKE case h"), (200, "42"), (None, "ünïcödé word")] * 2,
]


def test_edge_cases_and_ties_match_reference(spark):
    assert collect_rankings(spark, ITEMS, DOCS) == Counter(reference_bm25(ITEMS, DOCS))


def test_multiple_item_blocks_with_custom_parameters_match_reference(spark):
    result = collect_rankings(
        spark, ITEMS[:30], DOCS, k=3, bm25=Bm25(12, 100), block_bytes=700
    )
    assert result == Counter(reference_bm25(ITEMS[:30], DOCS, 3, 12, 100))


@pytest.mark.parametrize(
    ("items", "docs"), [([], DOCS), (ITEMS[:2], []), ([(1, "?")], DOCS[:9])]
)
def test_returns_no_rows_when_nothing_matches(spark, items, docs):
    assert not collect_rankings(spark, items, docs)


def make_topic_vectors(rng, count, num_terms):
    """Return 400-term vectors, each in one of eight topics, as a matrix and ``SparseVectors``."""
    matrix = np.zeros((count, 400), np.int64)
    for row in matrix:
        row[rng.choice(50, num_terms) + 50 * rng.integers(8)] = rng.integers(
            1, 9, num_terms
        )
    return matrix, SparseVectors(count, *np.nonzero(matrix), matrix[matrix > 0])


def test_bounds_prune_most_pairs_and_preserve_top_k():
    rng = np.random.default_rng(5)
    items, sparse_items = make_topic_vectors(rng, 101, 6)
    search = TopKSearch(build_item_tree(sparse_items), np.ones(101, np.int64), 5)
    matrices = []
    for count in (1, 3, 700, 2049, 4096):
        matrix, vectors = make_topic_vectors(rng, count, 9)
        search.add(
            DocumentTree(np.arange(count) + sum(map(len, matrices)), vectors, 400)
        )
        matrices.append(matrix)
    scores = items @ np.concatenate(matrices).T
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert search.scored_pairs < 0.1 * scores.size


def test_single_bound_prunes_entire_item_batch(monkeypatch):
    rng = np.random.default_rng(6)
    calls = []
    bounds = DocumentTree.bounds
    monkeypatch.setattr(
        DocumentTree, "bounds", lambda *args: calls.append(1) or bounds(*args)
    )
    search = TopKSearch(
        build_item_tree(make_topic_vectors(rng, 64, 6)[1]),
        np.full(64, 400 * 8 * 8 + 1),
        5,
    )
    search.add(DocumentTree(np.arange(500), make_topic_vectors(rng, 500, 9)[1], 400))
    assert len(calls) == 1


def test_sample_matches_reference(spark, sample_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert sorted(jobs.ranked_documents(spark, sample_dir).collect()) == sorted(
        reference_bm25(items, docs)
    )
