"""A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` JSON file."""

import codecs
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import pyarrow as pa
from tokenizers import Token, models

from doorstep.llm.batches import to_bytes

# Vocabulary files map these bytes to the same code points, and all others to U+0100 onwards.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_OTHER_BYTES = sorted(set(range(256)) - _VISIBLE_BYTES)
_BYTE_TO_CHAR = "".join(
    chr(byte if byte in _VISIBLE_BYTES else 0x100 + _OTHER_BYTES.index(byte))
    for byte in range(256)
)
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A token-to-id mapping, BPE merges in rank order, and special token ids."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a tokenizer file, needed only on the driver. Truncation and padding are disabled."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(model["vocab"], merges, special_tokens)

    def spellings(self) -> list[bytes]:
        """Return each token's bytes, indexed by token id. Unused ids map to empty bytes."""
        id_to_bytes = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in self.ids.items()
        }
        id_to_bytes |= {
            token_id: special for special, token_id in self.specials.items()
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def library_tokenizer(self) -> Callable[[pa.Array], Iterator[list[Token]]]:
        """Return a function that tokenizes each pre-token with the ``tokenizers`` BPE model."""
        # Pre-tokens are already deduplicated, so the library's cache would only add overhead.
        model = models.BPE(self.ids, self.merges, cache_capacity=0)
        special_tokens = {
            _bytes_to_token_string(raw): [Token(token_id, "", (0, 0))]
            for raw, token_id in self.specials.items()
        }

        def tokenize(pre_tokens: pa.Array) -> Iterator[list[Token]]:
            data, offsets = to_bytes(pre_tokens)
            text = _bytes_to_token_string(data.data)
            words = (text[start:end] for start, end in pairwise(offsets.tolist()))
            return (special_tokens.get(word) or model.tokenize(word) for word in words)

        return tokenize


def _bytes_to_token_string(raw: bytes | memoryview) -> str:
    return codecs.charmap_decode(raw, "strict", _BYTE_TO_CHAR)[0]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and all(character in model["vocab"] for character in _BYTE_TO_CHAR)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in special_tokens
            for option in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
        )
    )
