"""Ranks all documents against each query item, using BM25 in integer arithmetic.

Items are processed in blocks of bounded size. For each block, one corpus scan builds sparse vectors
over the block's vocabulary, which also provide the corpus statistics. Each task then searches its
own partition with ``dual_tree``, so only the top-k hits per item are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import floor_div
from doorstep.llm.batches import (
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    chunk_rows,
    sanitise_text,
    to_bytes,
)
from doorstep.llm.dual_tree import (
    DocumentTree,
    TopKSearch,
    SparseVectors,
    build_item_tree,
)
from doorstep.operators.ordering import OrderedGroups
from doorstep.session import run_concurrently
from doorstep.workspace import materialize, stage

# Maps each byte to lowercase, and non-alphanumeric ASCII to 0.
_CASE_FOLD_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()

# Maximum number of documents and of leaf values in one tree.
_MAX_TREE_DOCUMENTS = 4096
_MAX_TREE_CELLS = 2**24

# A 1-in-N sample of documents is searched first, so every task then starts with high score thresholds.
_SAMPLE_INTERVAL = 16

_HIT_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as scaled integers: k1 in tenths and b in hundredths."""

    k1: int = 8
    b: int = 75


@dataclass(frozen=True)
class _Bm25Scorer:
    """BM25 scorer. ``documents`` counts documents with any term; ``terms`` is their total length."""

    parameters: Bm25
    documents: int
    terms: int

    def weight(self, doc_freq: int) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * doc_freq + 1)))

    def impacts(self, batch: pa.RecordBatch) -> SparseVectors:
        """Return each document term's score contribution per unit of term weight."""
        k1, b = self.parameters.k1, self.parameters.b
        lengths = batch["n_terms"].to_pylist()
        length_norms = np.array(
            [100 - b + b * length * self.documents // self.terms for length in lengths]
        )
        doc_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
        term_freqs = pc.list_flatten(batch["counts"]).to_numpy().astype(np.int64)
        values = (
            10**9 * term_freqs // (1000 * term_freqs + k1 * length_norms[doc_indices])
        )
        return SparseVectors(
            len(batch), doc_indices, pc.list_flatten(batch["terms"]).to_numpy(), values
        )


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated
    terms in an item count each time. Only positive scores are returned, so null or empty text never
    matches, as either an item or a document. Ties are broken by lowest ``doc_id``.

    Every row of ``docs`` (doc_id, text) is a document, including duplicates. Rows with a null id
    count towards the statistics but are not returned. Each distinct row of ``items`` (item_id, text)
    gets a ranking, even if its id is null. Extra columns are ignored, and empty input returns no
    rows. Each text is loaded in full, however long, using about ten times its size in memory.

    The driver and each task hold up to ``block_bytes`` of items at a time, plus one item.
    """
    blocks = _assign_item_offsets(items, block_bytes)
    corpus = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    block_ids = [
        block_id for (block_id,) in blocks.select("block").distinct().collect()
    ]
    hits = [
        _rank_block(blocks.where(F.col("block") == block_id), corpus, k, bm25)
        for block_id in block_ids
    ]
    empty_hits = docs.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank int")
    ranked = reduce(DataFrame.union, hits, empty_hits.limit(0))
    return ranked.join(blocks, "item").select("item_id", "rank", "doc_id", "score")


def build_term_vectors(corpus: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length ``n_terms`` and the ``counts`` of its in-vocabulary ``terms``."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            terms, lengths = _tokenize(batch["text"])
            term_freqs = _count_terms(terms, lengths, vocabulary)
            offsets = np.searchsorted(term_freqs.owners, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_terms": lengths,
                    "terms": to_list_array(term_freqs.terms.astype(np.int32), offsets),
                    "counts": to_list_array(
                        term_freqs.values.astype(np.int32), offsets
                    ),
                }
            )

    return corpus.mapInArrow(
        vectorize, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


def _assign_item_offsets(items: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and assign each its ending byte offset (``item``) and its ``block``."""
    deduplicated = items.select(
        "item_id", sanitise_text("text").alias("text")
    ).distinct()
    ordered = OrderedGroups.of(
        deduplicated.withColumn("all", F.lit(0)), ["all"], ["item_id", "text"]
    )
    with_offsets = ordered.with_running_total("item", F.octet_length("text") + 8).rows
    return materialize(
        with_offsets.withColumn("block", floor_div(F.col("item"), block_bytes))
    )


def _rank_block(block: DataFrame, corpus: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    items = block.select("item", "text").toArrow()
    item_keys, (terms, lengths) = items["item"].to_numpy(), _tokenize(
        items["text"].combine_chunks()
    )
    vocabulary = terms.unique()
    doc_vectors = stage(build_term_vectors(corpus, vocabulary).where("n_terms > 0"))
    corpus_stats, doc_freqs = run_concurrently(
        corpus.sparkSession,
        doc_vectors.select(F.count("*"), F.sum("n_terms")).first,
        doc_vectors.select(F.explode("terms")).groupBy("col").count().collect,
    )
    scorer = _Bm25Scorer(bm25, *corpus_stats)
    idf = np.zeros(len(vocabulary), np.int64)
    for term, doc_freq in doc_freqs:
        idf[term] = scorer.weight(doc_freq)
    queries = _count_terms(terms, lengths, vocabulary)
    item_tree = build_item_tree(
        queries._replace(values=queries.values * idf[queries.terms])
    )

    def search(documents: DataFrame, min_score_by_item: dict[int, int]) -> DataFrame:
        min_scores = np.array(
            [min_score_by_item.get(item_key, 1) for item_key in item_keys]
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = TopKSearch(item_tree, min_scores, k)
            for batch in _chunk_for_trees(batches):
                doc_ids = batch["doc_id"].to_numpy()
                searcher.add(DocumentTree(doc_ids, scorer.impacts(batch), len(idf)))
            item_indices, doc_ids, scores = searcher.found()
            yield pa.record_batch(
                {"item": item_keys[item_indices], "doc_id": doc_ids, "score": scores}
            )

        return documents.mapInArrow(search_partition, _HIT_SCHEMA)

    candidates = doc_vectors.where(F.isnotnull("doc_id") & (F.size("terms") > 0))
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_INTERVAL)) == 0
    sample_hits = materialize(_top_k(search(candidates.where(is_sampled), {}), k))
    min_score_by_item = dict(
        sample_hits.where(F.col("rank") == k).select("item", "score").collect()
    )
    remaining_hits = search(candidates.where(~is_sampled), min_score_by_item)
    return materialize(_top_k(sample_hits.drop("rank").union(remaining_hits), k))


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _chunk_for_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits the tree size limits or has a single row."""
    for batch in filter(len, batches):
        n_cells = len(batch) * len(batch["terms"].flatten().unique())
        if len(batch) == 1 or (
            len(batch) <= _MAX_TREE_DOCUMENTS and n_cells <= _MAX_TREE_CELLS
        ):
            yield batch
        else:
            yield from _chunk_for_trees(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the number of terms in each text."""
    data, offsets = to_bytes(texts)
    case_folded = data.tobytes().translate(_CASE_FOLD_TABLE)
    in_term = np.frombuffer(case_folded, np.uint8) != 0
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    term_bytes = np.frombuffer(case_folded.translate(None, b"\0"), np.uint8)
    terms = from_bytes(term_bytes, sizes_to_offsets(ends - starts + 1))
    return terms, np.diff(np.searchsorted(starts, offsets))


def _count_terms(
    terms: pa.Array, lengths: np.ndarray, vocabulary: pa.Array
) -> SparseVectors:
    """Return each text's term frequencies over the vocabulary."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    vocab_size = len(vocabulary) or 1
    flat_indices = np.repeat(np.arange(len(lengths)) * vocab_size, lengths) + term_ids
    flat_indices, counts = np.unique(flat_indices[term_ids >= 0], return_counts=True)
    return SparseVectors(len(lengths), *np.divmod(flat_indices, vocab_size), counts)
