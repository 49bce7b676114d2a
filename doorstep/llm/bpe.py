"""Encode text to BPE token IDs and decode it again using a compiled ``Automaton``.

All operations are column expressions, so they need no shuffle and process each row independently,
including duplicates. Each distinct pre-token is encoded once per megabyte chunk of text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName
from doorstep.llm import pre_tokens
from doorstep.llm.automaton import Automaton
from doorstep.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    runs,
    sanitise_text,
    chunk_texts,
    to_bytes,
)

# Keep chunks small, because a worker retains the memory allocated for its largest chunk.
_CHUNK_BYTES = 2**20
_CHUNK_IDS = 2**18


def encode(text: ColumnOrName, automaton: Automaton) -> Column:
    """Encode the full text as token IDs, mapping each special token to its own ID.

    Null or empty text gives an empty array. A text of any length is encoded by a single task, using
    about 20 times its size in memory. Rows are encoded independently, so duplicates are preserved
    and an empty table stays empty.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _encode_texts(texts, automaton)
            for texts in chunk_texts(batches, _CHUNK_BYTES)
        )

    return token_ids(sanitise_text(text))


def decode(ids: ColumnOrName, automaton: Automaton) -> Column:
    """Decode token IDs to text by concatenating their labels. A null array gives ``''``.

    Null and unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    labels = automaton.labels

    @F.arrow_udf("string")
    def decoded_text(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(id_lists, labels)

    return decoded_text(ids)


def round_trip(text: ColumnOrName, automaton: Automaton) -> Column:
    """Run ``encode`` and ``decode`` in one Python worker to avoid sending the IDs back to it.

    Returns a struct of the ``ids``, the same IDs ``packed`` as little-endian unsigned 32-bit
    integers, and the ``decoded`` text. All three are empty for null or empty text.
    """

    @F.arrow_udf("struct<ids: array<int>, packed: binary, decoded: string>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(batches, _CHUNK_BYTES):
            ids = _encode_texts(texts, automaton)
            fields = ids, _pack_ids(ids), _decode_ids(ids, automaton.labels)
            yield pa.StructArray.from_arrays(fields, ["ids", "packed", "decoded"])

    return token_ids(sanitise_text(text))


def _encode_texts(texts: pa.Array, automaton: Automaton) -> pa.ListArray:
    words = pre_tokens.split(texts, automaton.specials)
    return words.spell_with(automaton.encode(words.distinct))


def _decode_ids(id_lists: pa.Array, labels: pa.Array) -> pa.Array:
    texts = []
    for values, offsets in _chunk_ids(id_lists):
        valid_ids = pa.array(values, mask=(values < 0) | (values >= len(labels)))
        data, byte_offsets = to_bytes(labels.take(valid_ids))
        spans = pairwise(byte_offsets[offsets].tolist())
        texts += (str(data[start:end], "utf-8", "replace") for start, end in spans)
    return pa.array(texts, pa.string())


def _pack_ids(id_lists: pa.Array) -> pa.Array:
    values = id_lists.flatten().to_numpy().astype("<u4")
    return from_bytes(
        values.view(np.uint8), 4 * sizes_to_offsets(_lengths(id_lists))
    ).cast(pa.binary())


def _chunk_ids(id_lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened token IDs and their list offsets in chunks of about ``_CHUNK_IDS`` IDs."""
    lengths = _lengths(id_lists)
    for chunk in runs(lengths, _CHUNK_IDS):
        yield id_lists[chunk].flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
            lengths[chunk]
        )


def _lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()
