"""Helpers for casting and validating embedding columns in Spark and converting them to NumPy on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_max, array_min, greatest, size

from ballast.llm.tables import column


def float_vector(embeddings: DataFrame, column_name: str) -> Column:
    """Cast vectors to ``array<double>`` unless they are ``array<float>``, which halves shuffle size and upcasts losslessly."""
    is_float32 = dict(embeddings.dtypes).get(column_name) == "array<float>"
    return column(column_name).cast("array<float>" if is_float32 else "array<double>")


def is_valid_vector(vector: Column) -> Column:
    """Check that all components are non-null and finite, and that at least one is non-zero."""
    # Spark orders NaN above every number, so any NaN component becomes the maximum.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each equal-length vector by a power of two so squaring cannot overflow. Return the matrix and exponents."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    exponents = np.frexp(np.abs(matrix).max(axis=1))[1]
    return np.ldexp(matrix, -exponents[:, None]), exponents
