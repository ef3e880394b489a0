"""Helpers for converting embeddings between Spark columns, Arrow arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector``, dropping rows with a null id or null/non-finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length (at least 1)."""
    return tuple(
        vectors.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    )


def sample_matrix(vectors: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Collect up to ``n_rows`` vectors into a matrix, sampling by a hash of ``vec_id``."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_rows)
    return to_matrix(sample.select("vector").toArrow()["vector"], width)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding each row to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
