"""Utilities for working with embeddings as Spark columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Return false if the vector is null, empty, all zeros, or has a null or non-finite element."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty batch of equal-length embeddings to a float64 matrix."""
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def split_by_columns(
    batch: pa.RecordBatch, *key_cols: str
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Group a batch by the given integer columns, yielding each distinct key and its rows."""
    keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
    for key in np.unique(keys, axis=0):
        yield key.tolist(), batch.filter((keys == key).all(axis=1))
