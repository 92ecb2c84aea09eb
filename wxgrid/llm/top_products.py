"""Exact search for the largest inner products in an impact-ordered index, a score level at a time.

A posting is one non-zero component of a vector. Each index block keeps its postings in segments by
quantised impact: all components from 2**k up to 2**(k + 1) in size. A search adds up segments from the
highest impact down. What the segments to come can still add is bounded by the norms of the query and of
the vector's rest, and a query is done as soon as these bounds prove that few vectors can be among its
first k. Those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.vectors import is_finite, least_copies, matrix, ranked, widen
from wxgrid.session import materialize

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
SEGMENT = "array<struct<rows binary, dims binary, values binary, rest binary>>"
INDEX = f"block long, ids binary, width int, segments {SEGMENT}"
FOUND = "query_id long, vec_id long, score long"


def build_block(table: pa.Table) -> pa.Table:
    """The index of one block of vectors."""
    table = table.sort_by("vec_id")
    vectors = matrix(table.column("vector"), np.int64)
    level = np.frexp(np.abs(vectors).astype(float))[1]
    rest, segments = (vectors.astype(float) ** 2).sum(axis=1), []
    for impact in np.unique(level[vectors != 0])[::-1]:
        dims, rows = np.nonzero((level == impact).T & (vectors != 0).T)
        values = vectors[rows, dims]
        rest = np.maximum(0, rest - np.bincount(rows, values.astype(float) ** 2, len(vectors)))
        segments.append({"rows": rows.astype(np.int32).tobytes(), "dims": dims.astype(np.int32).tobytes(), "values": values.tobytes(), "rest": np.sqrt(rest).tobytes()})
    row = {"block": table.column("block")[0].as_py(), "ids": table.column("vec_id").to_numpy().tobytes(), "width": vectors.shape[1], "segments": segments}
    part = pa.struct([(name, pa.binary()) for name in ("rows", "dims", "values", "rest")])
    return pa.Table.from_pylist([row], pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("width", pa.int32()), ("segments", pa.list_(part))]))


def search_block(query_ids: np.ndarray, queries: np.ndarray, index: dict, k: int) -> list[tuple[np.ndarray, ...]]:
    """For each query, the ids and scores of its first k in the block, its own id left out."""
    ids, width = np.frombuffer(index["ids"], np.int64), max(index["width"], queries.shape[1])
    queries = widen(queries, width)
    whole = np.zeros((len(ids), width), np.int64)
    scores = np.zeros((len(queries), len(ids)))
    scores[query_ids[:, None] == ids] = -np.inf
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    largest = norms * np.sqrt(max((float(np.frombuffer(s["values"], np.int64).astype(float) @ np.frombuffer(s["values"], np.int64)) for s in index["segments"]), default=0))
    active, members = np.arange(len(queries)), [np.arange(len(ids))] * len(queries)
    for segment in index["segments"]:
        rows, dims, values = (np.frombuffer(segment[name], kind) for name, kind in (("rows", np.int32), ("dims", np.int32), ("values", np.int64)))
        panel = np.zeros((len(ids), width))
        panel[rows, dims] = values
        whole[rows, dims] = values
        if not len(active):
            continue
        scores[active] += queries[active].astype(float) @ panel.T
        slack = norms[active, None] * np.frombuffer(segment["rest"]) + 1e-9 * largest[active, None]
        if len(ids) > 4 * k:
            proven = np.partition(scores[active] - slack, -k, axis=1)[:, -k]
            possible = scores[active] + slack >= proven[:, None]
            few = possible.sum(axis=1) <= 4 * k
            for at in np.flatnonzero(few | (segment is index["segments"][-1])):
                members[active[at]] = np.flatnonzero(possible[at])
            active = active[~few]
    out = []
    for at, own in enumerate(members):
        own = own[ids[own] != query_ids[at]]
        exact = whole[own] @ queries[at]
        first = np.lexsort((ids[own], -exact))[:k]
        out.append((np.full(len(first), query_ids[at]), ids[own][first], exact[first]))
    return out


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (array<long>); other columns are ignored. Rows with a
    null id or vector, or a null component, take no part; an exact repeat of a row counts once. Shorter
    vectors count as filled up with zeros. A query's own vec_id is not among its results. Returns
    query_id, rank (from 1), vec_id and score; fewer than k rows where there are fewer candidates.

    Each task searches one block of the index for one block of queries, so memory doesn't grow.
    """
    usable = lambda table: table.where("vec_id is not null").where(is_finite(F.col("vector"))).select("vec_id", "vector").distinct()
    queries, vectors = materialize(usable(queries), "queries"), materialize(least_copies(usable(vectors), k), "vectors")
    blocks, parts = (1 + table.count() // size for table, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    index = materialize(vectors.withColumn("block", block(blocks)).groupBy("block").applyInArrow(build_block, INDEX), "index")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = index.withColumn("part", spread(parts))
    queries = queries.withColumn("part", block(parts)).withColumn("block", spread(blocks))

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(indexed):
            found += search_block(asked.column("vec_id").to_numpy(), matrix(asked.column("vector"), np.int64), indexed.to_pylist()[0], k)
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    found = queries.groupBy("part", "block").cogroup(index.groupBy("part", "block")).applyInArrow(search, FOUND)
    return ranked(found, F.desc("score"), k)
