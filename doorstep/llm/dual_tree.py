"""Exact top-k maximum inner product search over sparse, non-negative integer vectors.

Items and documents are each indexed in a tree whose nodes store the element-wise maximum of their
subtree. The dot product of two nodes is then an upper bound for every item-document pair under
them, so the node pair is pruned when all of its items already have k better scores.
The dual-tree traversal follows Ram and Gray (2012), with coordinate maxima instead of ball bounds.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_SKETCH_WIDTH = 32


class SparseVectors(NamedTuple):
    """``count`` sparse vectors in COO format: ``owners`` are row indices, ``terms`` are columns."""

    count: int
    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class ItemNode(NamedTuple):
    """A tree node holding item indices (``members``) and their maximum weight for each term."""

    members: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: tuple[ItemNode, ...] = ()


def build_item_tree(items: SparseVectors) -> ItemNode:
    """Build the item tree and return its root. Entries must be sorted by ``owners``."""
    split_indices = np.searchsorted(items.owners, np.arange(1, items.count))
    terms = np.split(items.terms, split_indices)
    weights = np.split(items.values, split_indices)
    nodes = [
        ItemNode(np.array([item]), terms[item], weights[item])
        for item in _order_by_similarity(items)
    ]
    while len(nodes) > 1:
        nodes = [
            _build_parent_node(nodes[i : i + _FAN_OUT])
            for i in range(0, len(nodes), _FAN_OUT)
        ]
    return nodes[0]


class DocumentTree:
    """A document index: ``levels[h][row, node]`` is a term's maximum in a node at height ``h``.

    Only terms present in the documents get their own row. All others map to the all-zero row 0.
    """

    def __init__(self, ids: np.ndarray, documents: SparseVectors, n_terms: int) -> None:
        order = _order_by_similarity(documents)
        is_present = np.bincount(documents.terms, minlength=n_terms) > 0
        self.ids = ids[order]
        self.rows = np.cumsum(is_present) * is_present
        level = np.zeros((is_present.sum() + 1, documents.count), np.int32)
        level[self.rows[documents.terms], np.argsort(order)[documents.owners]] = (
            documents.values
        )
        self.levels = [level]
        while level.shape[1] > 1:
            if padding := -level.shape[1] % _FAN_OUT:
                level = np.pad(level, [(0, 0), (0, padding)])
            level = reduce(
                np.maximum, (level[:, child::_FAN_OUT] for child in range(_FAN_OUT))
            )
            self.levels.append(level)

    def bounds(
        self, item_node: ItemNode, height: int, doc_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the item node's score upper bound for each document node; exact for two leaves."""
        maxima = self.levels[height][self.rows[item_node.terms]].take(doc_nodes, axis=1)
        return np.einsum("t,tn->n", item_node.weights, maxima)

    def children(self, height: int, doc_nodes: np.ndarray) -> np.ndarray:
        child_nodes = (doc_nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        return child_nodes[child_nodes < self.levels[height - 1].shape[1]]


class TopKSearch:
    """Tracks each item's top ``k`` documents across the trees added, breaking ties by lowest id.

    ``floors`` holds a positive minimum score per item, which is raised to its kth best score.
    """

    def __init__(self, items: ItemNode, min_scores: np.ndarray, k: int) -> None:
        self.items = items
        self.floors = min_scores.copy()
        self.k = k
        self.scores, self.ids = np.zeros((2, len(min_scores), k), np.int64)
        self.scored_pairs = 0

    def add(self, tree: DocumentTree) -> None:
        self._visit(tree, self.items, len(tree.levels) - 1, np.array([0]))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, document id and score of every hit."""
        is_hit = self.scores > 0
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]

    def _visit(
        self,
        tree: DocumentTree,
        item_node: ItemNode,
        height: int,
        doc_nodes: np.ndarray,
    ) -> None:
        """Prune document nodes against one item node, then recurse into the larger side."""
        bounds = tree.bounds(item_node, height, doc_nodes)
        if not (height or item_node.children):
            self.scored_pairs += len(doc_nodes)
        is_candidate = bounds >= self.floors[item_node.members].min()
        if not is_candidate.any():
            return
        doc_nodes = doc_nodes[is_candidate]
        if item_node.children and len(item_node.members) >= _FAN_OUT**height:
            for child in item_node.children:
                self._visit(tree, child, height, doc_nodes)
        elif height:
            self._visit(tree, item_node, height - 1, tree.children(height, doc_nodes))
        else:
            self._offer(item_node.members[0], tree.ids[doc_nodes], bounds[is_candidate])

    def _offer(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.append(self.ids[item], ids)
        scores = np.append(self.scores[item], scores)
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids[item], self.scores[item] = ids[top_indices], scores[top_indices]
        self.floors[item] = max(self.floors[item], self.scores[item, -1])


def _build_parent_node(children: list[ItemNode]) -> ItemNode:
    members, terms, weights = (
        np.concatenate(arrays) for arrays in list(zip(*children))[:3]
    )
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    maxima = np.zeros(len(unique_terms), np.int64)
    np.maximum.at(maxima, inverse, weights)
    return ItemNode(members, unique_terms, maxima, tuple(children))


def _order_by_similarity(vectors: SparseVectors) -> np.ndarray:
    """Return an ordering that clusters vectors with similar terms, to tighten the bounds.

    Each vector is reduced to a low-dimensional sketch by feature hashing. The set is then bisected
    repeatedly, each partition along its first principal component. Indices from ``count`` onwards
    are padding and always sort last.
    """
    padded_size = 1 << (vectors.count - 1).bit_length()
    n_terms = vectors.terms.max(initial=0) + 1
    term_hashes = np.random.default_rng(0).integers(2 * _SKETCH_WIDTH, size=n_terms)
    sign_bits, buckets = np.divmod(term_hashes, _SKETCH_WIDTH)
    flat_indices = vectors.owners * _SKETCH_WIDTH + buckets[vectors.terms]
    sketches = np.bincount(
        flat_indices, (2.0 * sign_bits - 1)[vectors.terms], padded_size * _SKETCH_WIDTH
    )
    sketches = sketches.reshape(padded_size, _SKETCH_WIDTH)
    order = np.arange(padded_size).reshape(1, padded_size)
    while order.shape[1] > _FAN_OUT:
        is_valid = order < vectors.count
        partitions = sketches[order]
        means = partitions.sum(axis=1) / np.maximum(
            is_valid.sum(axis=1, keepdims=True), 1
        )
        partitions = (partitions - means[:, None]) * is_valid[..., None]
        projections = partitions.sum(axis=2, keepdims=True)
        for _ in range(3):
            projections = partitions @ (partitions.transpose(0, 2, 1) @ projections)
        sort_indices = np.argsort(
            np.where(is_valid, projections[..., 0], np.inf), axis=1
        )
        order = np.take_along_axis(order, sort_indices, axis=1).reshape(
            2 * len(order), -1
        )
    return order.ravel()[: vectors.count]
