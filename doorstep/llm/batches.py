"""Convert texts and lists between Spark, Arrow and NumPy in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, null_to_empty

# Intermediate arrays use about 20 times as much memory as the input text.
_CHUNK_BYTES = 4 * 2**20


def sanitise_text(text: ColumnOrName) -> Column:
    """Replace null with ``''`` and invalid UTF-8 bytes with U+FFFD."""
    return null_to_empty(F.make_valid_utf8(text))


def runs(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices totalling about ``chunk_size``. Rows are never split."""
    chunk_indices = sizes_to_offsets(sizes)[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def chunk_texts(
    batches: Iterable[pa.Array], chunk_size: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split batches of texts into chunks of about ``chunk_size`` bytes. Texts must not be null."""
    return (
        texts[chunk] for texts in batches for chunk in _chunk_slices(texts, chunk_size)
    )


def chunk_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_size`` bytes in the ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch["text"], chunk_size)
    )


def _chunk_slices(texts: pa.Array, chunk_size: int) -> Iterator[slice]:
    return runs(pc.binary_length(texts).to_numpy(), chunk_size)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
