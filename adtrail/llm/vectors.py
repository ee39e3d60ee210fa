"""Validate embeddings and convert them to double-precision unit vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.arrays import list_lengths


def is_valid_embedding(embedding_col: str = "embedding") -> Column:
    """Return a predicate that is false for vectors that are null, all zeros, or contain a null or non-finite value."""
    all_finite = F.forall(
        embedding_col, lambda component: F.abs(component) < float("inf")
    )
    return F.coalesce(
        all_finite & F.exists(embedding_col, lambda component: component != 0),
        F.lit(False),
    )


def count_and_dimensions(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` dimension."""
    return tuple(
        vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
        ).first()
    )


def to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert non-zero embeddings to a matrix of L2-normalized rows. Shorter vectors are zero-padded."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < list_lengths(embeddings)[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return normalize_rows(matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
