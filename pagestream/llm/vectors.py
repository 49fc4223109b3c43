"""Reading columns of vectors, in Spark and inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have both.

    Rows whose vector is null, empty, or holds a null, infinite or not-a-number
    entry are left out.  Shorter vectors are filled up with zeros to the length
    of the longest.
    """
    finite = F.forall(vector_column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    rows = table.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest == longest:
        return rows
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(zero, F.lit(longest) - F.size("vector"))))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))
