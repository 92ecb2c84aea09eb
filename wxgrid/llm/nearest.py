"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them, and orders the cells of a
grid so that neighbours on the curve are neighbours in space. The keys are cut into ranges of about
equal size; a query looks through its own range and those beside it on every curve, and all that it
meets is ranked by its true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.vectors import is_finite, least_copies, matrix, ranked, widen
from wxgrid.session import materialize

CURVES = 16
DIRECTIONS = 8
BITS = 7
RANGES = 64
RANGE_ROWS = 64
REACH = 2
SAMPLE = 20_000
SLICE = 4096
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (one row each), after Skilling's transposition."""
    axes = cells.T.astype(np.int64).copy()
    for low in (1 << np.arange(bits - 1, 0, -1)) - 1:
        for axis in axes:
            turned = (axis & (low + 1)) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for low in (1 << np.arange(bits - 1, 0, -1)) - 1:
        flips ^= np.where((axes[-1] & (low + 1)) != 0, low, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


class Curves:
    """Directions, shifts, scale and key ranges, fitted on a bounded sample of the vectors."""

    def __init__(self, sample: np.ndarray, curves: int = CURVES, ranges: int = RANGES, seed: int = 0):
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        self.directions = random.normal(size=(curves, width, min(DIRECTIONS, width)))
        self.directions = np.linalg.qr(self.directions)[0]
        self.shifts = random.uniform(0, 1, (curves, 1, self.directions.shape[2]))
        self.middle = sample.mean(axis=0)
        self.scale = max(np.sqrt(((sample - self.middle) ** 2).sum(axis=1).mean() / width), 1e-300)
        keys = self.keys(sample)
        self.bounds = np.quantile(keys, np.arange(1, ranges) / ranges, axis=1, method="nearest").T

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Keys of the vectors on every curve, one row a curve."""
        spread = (widen(vectors, len(self.middle))[:, : len(self.middle)] - self.middle) @ self.directions / self.scale
        cells = np.clip((spread + 4 + self.shifts) / 9 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(one, BITS) for one in cells])

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the key range of each vector on every curve, one row a curve."""
        return np.stack([np.searchsorted(bounds, keys, "right") for bounds, keys in zip(self.bounds, self.keys(vectors), strict=True)])


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Query, vector and Euclidean distance of each query's nearest k, its own id left out."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = widen(queries, width), widen(vectors, width)
    rough = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * queries @ vectors.T
    rough[query_ids[:, None] == ids] = np.inf
    # Rounding may shift near ties, so some more are measured than are kept.
    some = min(3 * k, len(ids))
    near = np.argpartition(rough, some - 1, axis=1)[:, :some]
    exact = np.sqrt(((vectors[near] - queries[:, None]) ** 2).sum(axis=2))
    exact[ids[near] == query_ids[:, None]] = np.inf
    first = np.lexsort((ids[near], exact))[:, :k]
    rows = np.arange(len(queries))[:, None]
    found = np.repeat(query_ids, first.shape[1]), ids[near][rows, first].ravel(), exact[rows, first].ravel()
    return [column[np.isfinite(found[2])] for column in found]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query by Euclidean distance, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (an array of numbers); other columns are ignored. Vectors
    that are null, all zero, or hold a null or non-finite component take no part; an exact repeat of a
    row counts once. A query's own vec_id is not among its results. Returns query_id, rank (from 1),
    vec_id and score, the distance in double precision.

    Every row is indexed; only directions, scale and range bounds come from a sample of SAMPLE rows.
    The five of 64 ranges searched on each of 16 curves find over nine tenths of the true neighbours even
    where vectors have no structure at all; clustered vectors need fewer curves. Smaller tables have fewer ranges, of
    RANGE_ROWS vectors at least, and are searched whole when a query would look through all of them anyway. Large
    ranges are cut into slices that are searched apart, so no task holds a whole range.
    """
    usable = lambda table: (
        table.where("vec_id is not null").where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        .select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector")).distinct()
    )
    queries, vectors = materialize(usable(queries), "queries"), materialize(least_copies(usable(vectors), k), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_vectors = vectors.count()
    ranges = min(RANGES, n_vectors // RANGE_ROWS)
    n_curves, ranges = (CURVES, ranges) if ranges > 2 * REACH + 1 else (1, 1)
    curves = Curves(matrix(sample.column("vector"), np.float64), n_curves, ranges)
    slices, parts = (1 + n // (SLICE * ranges) for n in (n_vectors, queries.count()))

    def place(batches):
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.slice(at, SLICE)
                places = pa.FixedSizeListArray.from_arrays(pa.array(curves.ranges(matrix(rows.column("vector"), np.float64)).T.ravel()), n_curves)
                yield pa.RecordBatch.from_arrays([*rows.columns, places.cast(pa.list_(pa.int64()))], [*rows.schema.names, "places"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(asked) and len(held):
            sides = [(t.column("vec_id").to_numpy(), matrix(t.column("vector"), np.float64)) for t in (asked, held)]
            step = max(1, (1 << 22) // len(held))
            pieces = [closest(sides[0][0][at : at + step], sides[0][1][at : at + step], *sides[1], k) for at in range(0, len(asked), step)]
            found = [np.concatenate(column) for column in zip(*pieces, strict=True)]
        return pa.table(found, ["query_id", "vec_id", "score"])

    placed = lambda table: table.mapInArrow(place, "vec_id long, vector array<double>, places array<long>").select("vec_id", "vector", F.posexplode("places").alias("curve", "place"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    beside = F.explode(F.sequence(F.greatest(F.col("place") - REACH, F.lit(0)), F.least(F.col("place") + REACH, F.lit(ranges - 1))))
    keys = ["curve", "place", "slice", "part"]
    held = placed(vectors).withColumn("slice", own(slices)).withColumn("part", every(parts))
    asked = placed(queries).withColumn("place", beside).withColumn("part", own(parts)).withColumn("slice", every(slices))
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)
    return ranked(found.distinct(), F.asc("score"), k)
