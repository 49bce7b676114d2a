r"""Splits texts into pre-tokens for byte-level BPE. Merges never cross pre-token boundaries.

The boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole batch at once, using vectorised comparisons of adjacent bytes.
"""

import re
from collections.abc import Collection
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from doorstep.llm.batches import from_bytes, to_list_array, to_bytes

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per class: letter, number, symbol. A character that groups with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    For text ``i``, ``numbers[offsets[i]:offsets[i + 1]]`` holds the indices into ``distinct``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def spell_with(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct pre-token."""
        encoded = token_ids.take(self.numbers)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[self.offsets])


def split(texts: pa.Array, special_tokens: Collection[bytes]) -> PreTokens:
    """Split UTF-8 texts into pre-tokens, keeping each special token as a single pre-token."""
    data, offsets = to_bytes(texts)
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[special_spans.ravel()] = True

    boundaries = _find_class_boundaries(data, hard_boundaries)
    _join_contractions(boundaries, data, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False

    starts = np.flatnonzero(boundaries)
    encoded = from_bytes(data, starts).dictionary_encode()
    return PreTokens(
        encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            spans += (match.span() for match in pattern.finditer(data.data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_class_boundaries(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Split at class changes, except after a space, and before a whitespace run's last character."""
    classes = _byte_classes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    boundaries[last_whitespace] = True
    return boundaries


def _join_contractions(
    boundaries: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_table = _character_classes(range(128)).tobytes().ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    char_classes = _character_classes(distinct.tolist())[
        distinct.searchsorted(code_points)
    ]
    classes[non_ascii_indices] = np.repeat(
        char_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _character_classes(code_points: Collection[int]) -> np.ndarray:
    """Classify code points with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        for class_id, example in enumerate(_CLASS_EXAMPLES):
            if len(pre_tokenize(example + chr(code_point))) == 1:
                return class_id
        return _WHITESPACE_CLASS

    return np.fromiter(map(classify, code_points), np.uint8, len(code_points))
