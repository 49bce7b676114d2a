"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts with one state that
loops on every byte. Each merge ``u v`` adds an arc ``uv`` alongside every path ``u, v``, and
redirects ``u`` to a new copy of its target state that has no arc ``v``. The state that was copied
is the new state's parent.

Nearly every state has an arc for nearly every token, and arcs with the same label share a target.
The transition table therefore stores one target per token, plus each state's missing arcs as ranges.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.batches import to_list_array, to_bytes
from doorstep.llm.vocabulary import Vocabulary

_START_STATE = 0

# Words up to this many bytes use the vectorised traversal. Longer ones are processed individually.
_LOCKSTEP_BYTES = 64


@dataclass(frozen=True, eq=False)
class _SuffixTrie:
    """Trie for finding the tokens that end at a given position in a word, longest first.

    Nodes 0 to 255 are the single bytes. Edge ``node * 256 + byte`` prepends a byte, and the edge
    at index ``i`` of the sorted ``edges`` leads to node ``256 + i``.
    """

    edges: np.ndarray
    longest_token: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def of(cls, tokens: dict[bytes, int], vocab_size: int) -> Self:
        suffixes = {token[start:] for token in tokens for start in range(len(token))}
        nodes, edges, longest = {}, [], []
        next_shorter = np.full(vocab_size, -1, np.int32)
        for suffix in sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1])):
            parent_longest = -1
            if parent := suffix[1:]:
                edges.append(nodes[parent] * 256 + suffix[0])
                parent_longest = longest[nodes[parent]]
            if suffix in tokens:
                next_shorter[tokens[suffix]] = parent_longest
            nodes[suffix] = len(nodes)
            longest.append(tokens.get(suffix, parent_longest))
        sentinel = len(nodes) * 256
        return cls(
            np.array([*edges, sentinel]), np.array(longest, np.int32), next_shorter
        )

    def longest_at(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte, without crossing word boundaries."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        nodes = data.astype(np.int64)
        active = np.arange(len(data))
        depth = 0
        while len(active := active[~is_word_start[active - depth]]):
            depth += 1
            edge_keys = nodes[active] * 256 + data[active - depth]
            edge_indices = self.edges.searchsorted(edge_keys)
            found = self.edges[edge_indices] == edge_keys
            active = active[found]
            nodes[active] = 256 + edge_indices[found]
        return self.longest_token[nodes]


@dataclass(frozen=True, eq=False)
class Automaton:
    """Lookup tables indexed by token ID, plus ``gaps``: sorted bounds of cell ranges with no arc.

    The arc for a given state and token is cell ``state * len(labels) + columns[token]``.
    """

    labels: pa.Array
    lengths: np.ndarray
    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    suffixes: _SuffixTrie
    specials: dict[bytes, int]

    @classmethod
    def compile(cls, vocabulary: Vocabulary) -> Self:
        """Build the DFA by applying the merges in order. Its size depends only on the vocabulary."""
        ids = vocabulary.ids
        labels = vocabulary.spellings()
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        alphabet = [
            token for token_bytes, token in ids.items() if len(token_bytes) == 1
        ]
        columns, removed = _lay_out_columns(alphabet, merges, len(labels))

        targets = [_START_STATE] * len(labels)
        copied_from = [_START_STATE]
        for left, right, merged in merges:
            targets[merged] = targets[right]
            copied_from.append(targets[left])
            targets[left] = len(copied_from) - 1

        # A merge never applies if earlier merges have removed every path for its token pair.
        parents = np.array(copied_from)
        reachable = set(alphabet)
        for (left, right, merged), has_path in zip(merges, _had_arcs(parents, removed)):
            if has_path and left in reachable and right in reachable:
                reachable.add(merged)

        return cls(
            labels=pa.array(labels, pa.large_binary()),
            lengths=np.array([len(label) for label in labels]),
            targets=np.array(targets),
            columns=columns,
            gaps=_inherit_gaps(np.unique(targets), parents, removed, len(labels)),
            suffixes=_SuffixTrie.of(
                {labels[token]: token for token in reachable}, len(labels)
            ),
            specials=vocabulary.specials,
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token as the token IDs on its unique path from the start state.

        Every prefix of a word also has a unique path. Scanning left to right, its last arc is the
        only token ending at that position for which the preceding state has an arc.
        """
        data, offsets = to_bytes(words)
        arcs = self.suffixes.longest_at(data, offsets)
        on_path = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]

        special_indices = pc.index_in(words, pa.array(list(self.specials), words.type))
        is_ordinary = special_indices.is_null().to_numpy(zero_copy_only=False)
        special_ids = np.array(list(self.specials.values()), np.int32)
        arcs[ends[~is_ordinary] - 1] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        on_path[ends[~is_ordinary] - 1] = True

        is_short = ends - starts <= _LOCKSTEP_BYTES
        self._walk_together(
            arcs, on_path, starts[is_ordinary & is_short], ends[is_ordinary & is_short]
        )
        for start, end in zip(
            starts[is_ordinary & ~is_short], ends[is_ordinary & ~is_short]
        ):
            self._walk_alone(arcs[start:end].data, on_path[start:end].data)
        positions = np.flatnonzero(on_path)
        return to_list_array(arcs[positions], positions.searchsorted(offsets))

    def _walk_together(
        self,
        arcs: np.ndarray,
        on_path: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Traverse many words at once, advancing one byte per vectorised step.

        Replaces the longest token at each byte in ``arcs`` with the last arc of that prefix, then
        backtracks to mark each word's path in ``on_path``.
        """
        positions, limits, prefix_len = starts, ends, 1
        while len(positions):
            pending = positions
            while len(pending := pending[self.lengths[arcs[pending]] < prefix_len]):
                tokens = arcs[pending]
                states = self.targets[arcs[pending - self.lengths[tokens]]]
                cells = states * len(self.labels) + self.columns[tokens]
                pending = pending[~_is_outside_ranges(self.gaps, cells)]
                arcs[pending] = self.suffixes.next_shorter[arcs[pending]]
            has_next = positions + 1 < limits
            positions = positions[has_next] + 1
            limits = limits[has_next]
            prefix_len = prefix_len + 1

        positions = ends - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[arcs[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

    def _walk_alone(self, arcs: memoryview, on_path: memoryview) -> None:
        """Traverse one long word with a scalar loop, which is cheaper than per-byte array calls."""
        lengths = self.lengths.data
        targets = self.targets.data
        columns = self.columns.data
        gaps = self.gaps.data
        next_shorter = self.suffixes.next_shorter.data
        width = len(self.labels)
        for pos, token in enumerate(arcs):
            while (prev_pos := pos - lengths[token]) >= 0:
                if (
                    bisect_right(gaps, targets[arcs[prev_pos]] * width + columns[token])
                    % 2
                    == 0
                ):
                    break
                token = next_shorter[token]
            arcs[pos] = token
        pos = len(arcs) - 1
        while pos >= 0:
            on_path[pos] = True
            pos -= lengths[arcs[pos]]


def _lay_out_columns(
    alphabet: list[int], merges: list[tuple[int, int, int]], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's column, and the column range each state removes relative to its parent.

    A state without an arc ``v`` never gains arcs for later merges that extend ``v``. Placing each
    token's extensions directly after it, latest first, makes those columns one contiguous range.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    starts, ends, next_column = {}, {}, 0
    for token in alphabet:
        starts[token], ends[token] = next_column, next_column + subtree_sizes[token]
        next_column = ends[token]

    removed = [(0, 0)]
    for left, right, merged in merges:
        if merged in starts or left not in starts or right not in starts:
            raise ValueError(
                "Each token must be made by one merge, before any merge uses it"
            )
        removed.append((starts[right], ends[right]))
        starts[merged], ends[merged] = ends[left] - subtree_sizes[merged], ends[left]
        ends[left] = starts[merged]
    return np.array([starts.get(token, 0) for token in range(vocab_size)]), np.array(
        removed
    )


def _iter_ancestors(
    states: np.ndarray, parents: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``states`` with those states, then with each level of their ancestors.

    The start state is excluded.
    """
    indices = np.arange(len(states))
    while (has_parent := states != _START_STATE).any():
        indices = indices[has_parent]
        states = states[has_parent]
        yield indices, states
        states = parents[states]


def _had_arcs(parents: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """For each merge, check whether the parent state still had the arc that the merge removes."""
    had_arc = np.ones(len(parents) - 1, bool)
    columns = removed[1:, 0]
    for indices, states in _iter_ancestors(parents[1:], parents):
        starts, ends = removed[states].T
        had_arc[indices] &= (columns[indices] < starts) | (columns[indices] >= ends)
    return had_arc


def _inherit_gaps(
    states: np.ndarray, parents: np.ndarray, removed: np.ndarray, width: int
) -> np.ndarray:
    """Return the bounds of the merged cell ranges removed from ``states`` or their ancestors."""
    ranges = np.concatenate(
        [
            removed[:1],
            *(
                states[indices, None] * width + removed[ancestors]
                for indices, ancestors in _iter_ancestors(states, parents)
            ),
        ]
    )
    ranges.sort(axis=0)
    starts, ends = ranges.T
    is_disjoint = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    ).ravel()


def _is_outside_ranges(bounds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return bounds.searchsorted(cells, side="right") % 2 == 0
