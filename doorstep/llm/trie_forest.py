"""Build a partial prefix trie from a contiguous range of sorted conversations.

Adjacent conversations share an edge whose depth is the length of their longest common prefix. A
union-find processes edges deepest first, and each merge either creates the branching node at that
depth or adds a child to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate, pairwise

# Digest size per turn. A path is the concatenation of a conversation's turn digests.
TURN_BYTES = 16


@dataclass(slots=True)
class Subtree:
    """A trie node with aggregates over its known descendants, initially a single conversation.

    ``was_open`` marks a node left unfinalized by an earlier range, so rows may reference it by key.
    """

    path: bytes
    words: list[int]
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    was_open: bool = False
    ended: list[int] = field(default_factory=list)
    branches: list[dict] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.words)

    @property
    def key(self) -> bytes:
        return blake2b(self.path, digest_size=16).digest()

    def absorb(self, other: Subtree) -> None:
        """Merge in a later partial aggregate of the same node."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_below += other.saved_below
        self.was_open |= other.was_open
        self.ended += other.ended
        self.branches += other.branches


class TrieForest:
    """Trie builder that merges sorted ranges of subtrees and collects final output in ``rows``.

    - A ``branch`` row is a non-branching chain of nodes and references its parent as ``owner``.
    - An ``ends`` row lists the ascending ids of conversations that end at its ``owner``.
    - Both use ``owner_key`` instead while the owner's minimum conversation id is unknown. A later
      ``name`` row resolves that key to its ``owner``.
    """

    def __init__(self) -> None:
        self.rows: list[dict] = []

    def contract(self, subtrees: list[Subtree]) -> list[Subtree]:
        """Apply every merge that cannot be affected by conversations outside this range.

        Return at most one subtree per turn of the first and last inputs, plus one.
        """
        edge_depths = _common_prefix_depths(subtrees)
        left_boundary = _find_running_minima(enumerate(edge_depths), subtrees[0].depth)
        right_boundary = _find_running_minima(
            reversed(list(enumerate(edge_depths))), subtrees[-1].depth
        )
        remaining = self._unite(
            subtrees, edge_depths, uncut=left_boundary | right_boundary
        )
        for subtree in remaining:
            self._hand_over(subtree, owner_key=subtree.key)
            subtree.was_open = True
        return remaining

    def finish(self, subtrees: list[Subtree]) -> None:
        """Merge and finalize a range that has no adjacent ranges, up to and including the root."""
        (merged,) = self._unite(subtrees, _common_prefix_depths(subtrees), uncut=set())
        self.rows.append(self._close(self._lift(merged, 0), top_depth=0))

    def _unite(
        self, subtrees: list[Subtree], edge_depths: list[int], uncut: set[int]
    ) -> list[Subtree]:
        parents = list(range(len(subtrees)))
        components = dict(enumerate(subtrees))

        def find(index: int) -> int:
            while parents[index] != index:
                parents[index] = index = parents[parents[index]]
            return index

        for edge in sorted(
            range(len(edge_depths)), key=edge_depths.__getitem__, reverse=True
        ):
            if edge not in uncut:
                left, right = find(edge), find(edge + 1)
                components[left] = self._lift(components[left], edge_depths[edge])
                components[left].absorb(
                    self._lift(components.pop(right), edge_depths[edge])
                )
                parents[right] = left
        return list(components.values())

    def _lift(self, subtree: Subtree, depth: int) -> Subtree:
        """Return the subtree's ancestor at ``depth``.

        All deeper edges have been processed, so the nodes below that ancestor can be finalized.
        """
        if subtree.depth == depth:
            return subtree
        branch = self._close(subtree, top_depth=depth + 1)
        return Subtree(
            subtree.path[: depth * TURN_BYTES],
            subtree.words[:depth],
            subtree.conv_id,
            subtree.n_convs,
            n_children=1,
            n_leaves=branch["n_leaves"],
            saved_below=branch["saved"][-1],
            branches=[branch],
        )

    def _close(self, subtree: Subtree, top_depth: int) -> dict:
        """Finalize a node and return its branch up to ``top_depth``, with tokens saved per node."""
        self._hand_over(subtree, owner=subtree.conv_id)
        if subtree.was_open:
            self.rows.append(
                {"kind": "name", "owner": subtree.conv_id, "owner_key": subtree.key}
            )
        word_counts = subtree.words[top_depth - 1 :] if top_depth else [0]
        n_repeats = subtree.n_convs - 1
        return {
            "kind": "branch",
            "conv_id": subtree.conv_id,
            "depth": subtree.depth,
            "n_convs": subtree.n_convs,
            "n_children": subtree.n_children,
            "n_leaves": subtree.n_leaves or 1,
            "saved": [
                subtree.saved_below + n_repeats * n
                for n in accumulate(reversed(word_counts))
            ],
        }

    def _hand_over(self, subtree: Subtree, **owner: int | bytes) -> None:
        self.rows += (branch | owner for branch in subtree.branches)
        if subtree.ended:
            ends_row = {"kind": "ends", "depth": subtree.depth, "ended": subtree.ended}
            self.rows.append(ends_row | owner)
        subtree.branches, subtree.ended = [], []


def _common_prefix_depths(subtrees: list[Subtree]) -> list[int]:
    return [
        _common_prefix_depth(left.path, right.path)
        for left, right in pairwise(subtrees)
    ]


def _common_prefix_depth(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    suffix_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return (8 * size - suffix_bits) // (8 * TURN_BYTES)


def _find_running_minima(edges, depth: int) -> set[int]:
    """Return the indices of edges shallower than both ``depth`` and every preceding edge."""
    minima = set()
    for edge, edge_depth in edges:
        if edge_depth < depth:
            minima.add(edge)
            depth = edge_depth
    return minima
