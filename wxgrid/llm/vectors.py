"""What the vector searches share: which vectors take part, copies, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def least_copies(vectors: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` smallest vec_id of each distinct vector; others can't be among a query's first k."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of vectors as rows of one matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1).astype(kind)
    out = np.zeros((len(sizes), max(sizes, default=0)), kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def widen(rows: np.ndarray, width: int) -> np.ndarray:
    """The rows with zeros added up to ``width`` columns."""
    return rows if rows.shape[1] >= width else np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def ranked(found: DataFrame, best: Column, k: int) -> DataFrame:
    """The first k of each query, ties to the smaller vec_id: query_id, rank, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
