"""Removing every byte that belongs to a long string which occurs elsewhere too, by sorting suffixes.

A suffix array over a whole corpus would have a row for each byte. Two things keep it small without missing a
repeat. All strings of the wanted length are grouped in stretches: neighbours whose least gram (by hash) is the
same one. Equal strings have equal least grams, so only stretches whose gram occurs elsewhere can have repeats, and
of stretches that are equal as a whole one stands for all. Only the suffixes of what is left are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.words import mix, slices, texts
from wxgrid.session import materialize

LENGTH = 200
PIECE = 1 << 20
BUCKET_ROWS = 2_000_000
_U = np.uint64
_BASE = 0xC2B2AE3D27D4EB4F  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_FOUND = "gram long, stretch long, one long, two long, at int, strings int"
_SUFFIX = "lead long, print long, one long, two long, at int"


@lru_cache
def _powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse; sizes are powers of two, so that few are ever asked for."""
    factors = np.repeat(np.array([[_BASE], [_INVERSE]], _U), size, axis=1)
    factors[:, 0] = 1
    return np.multiply.accumulate(factors, axis=1)


class Prints:
    """Fingerprints of any run of bytes of ``data``, in a few array operations."""

    def __init__(self, data: np.ndarray):
        shift, self.unshift = _powers(1 << len(data).bit_length())
        self.total = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTE[data] * shift[: len(data)], out=self.total[1:])

    def of(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Fingerprints of ``length`` bytes from each position in ``first``."""
        return mix((self.total[first + length] - self.total[first]) * self.unshift[first] + np.asarray(length).astype(_U))


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same least gram, none across a text's end.

    Returns the first position of each, how many strings it has, and the fingerprints of its gram and of all it spans.
    """
    gram = max(1, length // 2)
    reach = length - gram + 1
    starts = np.arange(max(0, len(data) - length + 1))
    starts = starts[starts + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(starts)]]
    if not len(starts):
        return starts, starts, starts.astype(_U), starts.astype(_U)
    prints = Prints(data)
    n = len(data) - gram + 1
    least = prints.of(np.arange(n), gram) >> _U(32) << _U(32) | np.arange(n, dtype=_U)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    at = (np.minimum(least[starts], least[starts + reach - width]) & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    return starts[first], count, prints.of(at[first], gram), prints.of(starts[first], count + length - 1)


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A batch's texts, some at a time: first row, byte of that row, bytes and offsets. A very long text comes in
    overlapping pieces, cut at the same bytes wherever it occurs."""
    data, offsets = texts(batch.column("text"))
    for row, to in slices(offsets, PIECE):
        begin, end = int(offsets[row]), int(offsets[to])
        if to > row + 1 or end - begin <= PIECE:
            yield row, 0, data[begin:end], offsets[row : to + 1] - begin
            continue
        for at in range(0, end - begin - length + 1, PIECE):
            piece = data[begin + at : min(begin + at + PIECE + length - 1, end)]
            yield row, at, piece, np.array([0, len(piece)])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == _U else values, pa.int64())


def _grams(batches: Iterator[pa.RecordBatch], length: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """The grams of all stretches, or the stretches themselves with the row that they come from."""
    for batch in batches:
        for row, at, data, offsets in _pieces(batch, length):
            first, count, gram, stretch = stretches(data, offsets, length)
            if not whole:
                yield pa.RecordBatch.from_arrays([_long(gram)], ["gram"])
                continue
            own = np.searchsorted(offsets, first, "right") - 1
            ids = [batch.column(name).to_numpy()[row:][own] for name in ("one", "two")]
            place = [pa.array((first - offsets[own] + at).astype(np.int32)), pa.array(count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([_long(gram), _long(stretch), *map(_long, ids), *place], ["gram", "stretch", "one", "two", "at", "strings"])


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffixes at every string of the stretches in ``tests``: leading eight bytes, and a print of ``length`` bytes."""
    last = None
    for batch in batches:
        data, offsets = texts(batch.column("text"))
        ids = zip(batch.column("one").to_pylist(), batch.column("two").to_pylist(), strict=True)
        for row, (own_id, tests) in enumerate(zip(ids, batch.column("tests"), strict=True)):
            if own_id == last:
                continue  # A repeated row follows its first copy, which stands for it.
            last, tests = own_id, tests.as_py()
            own = data[offsets[row] : offsets[row + 1]]
            for test in range(0, len(tests), 4096):
                out = [[], [], []]
                for stretch in tests[test : test + 4096]:
                    begin, count = stretch["at"], stretch["strings"]
                    spanned, at = own[begin : begin + count + length - 1], np.arange(count)
                    lead = np.zeros(count, _U)
                    for k in range(8):
                        lead = lead << _U(8) | (spanned[at + k].astype(_U) if length > k else _U(0))
                    for values, value in zip(out, (lead ^ _U(1 << 63), Prints(spanned).of(at, length), begin + at), strict=True):
                        values.append(value)
                lead, prints, at = map(np.concatenate, out)
                ids = [pa.array(np.full(len(at), part), pa.int64()) for part in own_id]
                yield pa.RecordBatch.from_arrays([_long(lead), _long(prints), *ids, pa.array(at.astype(np.int32))], ["lead", "print", "one", "two", "at"])


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by the first key; only rows that tie in all keys so far are sorted by the next."""
    order = np.argsort(keys[0])
    new = np.ones(len(order), bool)
    new[1:] = keys[0][order][1:] != keys[0][order][:-1]
    for key in keys[1:]:
        group = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], group[tied]))]
        new[1:] |= key[order][1:] != key[order][:-1]
    return order


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket's suffixes that equal a neighbour in sorted order, and the first and the last of the bucket."""
    held = list(batches)
    table = pa.Table.from_batches(held) if held else None
    if table is None or not len(table):
        return
    lead, prints = (table.column(name).to_numpy() for name in ("lead", "print"))
    order = multikey_quicksort([lead, prints])
    same = (lead[order][1:] == lead[order][:-1]) & (prints[order][1:] == prints[order][:-1])
    repeated = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    kept = np.flatnonzero(repeated | edge)
    out = table.take(pa.array(order[kept])).append_column("repeated", pa.array(repeated[kept]))
    bucket = np.where(edge[kept], TaskContext.get().partitionId(), -1)
    yield from out.append_column("bucket", pa.array(bucket, pa.int64())).combine_chunks().to_batches()


def _repeated_suffixes(suffixes: DataFrame, rows: int) -> DataFrame:
    """The suffixes whose leading ``LENGTH`` bytes another suffix has too.

    Spark samples splitters and deals the suffixes to ranges by their leading bytes. Equal suffixes can lie in
    several buckets, since their places are part of the range: a string that a third of all texts share is no hot key.
    """
    spark = suffixes.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // BUCKET_ROWS + 1)
    dealt = suffixes.repartitionByRange(buckets, "lead", "print", "one", "two", "at")
    found = materialize(dealt.mapInArrow(_neighbours, _SUFFIX + ", repeated boolean, bucket long"), "suffixes")
    edges = found.where("bucket >= 0")
    across = edges.groupBy("lead", "print").agg(F.min("bucket").alias("x"), F.max("bucket").alias("y")).where("x < y")
    across = edges.where("not repeated").join(across, ["lead", "print"], "left_semi")
    return found.where("repeated").unionByName(across).select("one", "two", "at")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the strings that begin in ``marks``, and the spans taken out."""
    for batch in batches:
        data, offsets = texts(batch.column("text"))
        kept, spans = [], []
        for row, marks in enumerate(batch.column("marks")):
            own = data[offsets[row] : offsets[row + 1]]
            if not marks.is_valid:
                kept.append(own.tobytes())
                spans.append([])
                continue
            first, count = (marks.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + count + length - 1, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept.append(own[~covered].tobytes())
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            spans.append([{"first_byte": int(a), "n_bytes": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        span = pa.list_(pa.struct([("first_byte", pa.int64()), ("n_bytes", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "spans"])


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes that a string of ``length`` bytes covers which also begins anywhere else.

    Reads doc_id (long) and text; other columns are ignored. Returns one row for each input row: doc_id, kept (the
    bytes left, which can end in the middle of a character, hence binary) and spans (first_byte and n_bytes of each
    run taken out, in order). Strings lie within one text's UTF-8 bytes, may overlap, and are judged on the texts as
    given, so all copies go, the first too. A null text is empty; texts shorter than ``length`` stay whole. Repeated
    rows and texts with the same id are texts of their own and repeat each other.

    Strings are compared by their first eight bytes and a 64-bit fingerprint of all their bytes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumns({"one": F.xxhash64("doc_id", "text"), "two": F.xxhash64("text", "doc_id", F.lit(length))})
    grams = rows.select("text").mapInArrow(partial(_grams, length=length, whole=False), "gram long")
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    # Written out, so that the join deals the stretches anew and can split those of a very common gram.
    found = rows.select("one", "two", "text").mapInArrow(partial(_grams, length=length, whole=True), _FOUND)
    found = materialize(found.join(materialize(shared, "grams"), "gram", "left_semi"), "stretches")
    same = found.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("one", "two", "at", "strings")).alias("s"))
    same = materialize(same, "distinct-stretches")
    # Stretches that share a gram without being equal can have some strings in common: those are sorted.
    unlike = same.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1")
    tests = materialize(same.join(unlike, "gram", "left_semi").select("s.*"), "tests")
    n_suffixes = tests.agg(F.sum("strings")).first()[0] or 0
    tests = tests.groupBy("one", "two").agg(F.collect_list(F.struct("at", "strings")).alias("tests"))
    suffixes = rows.select("one", "two", "text").join(tests, ["one", "two"]).mapInArrow(partial(_suffixes, length=length), _SUFFIX)
    marks = found.join(same.where("n > 1"), ["gram", "stretch"], "left_semi").select("one", "two", "at", "strings")
    marks = marks.unionByName(_repeated_suffixes(suffixes, n_suffixes).withColumn("strings", F.lit(1)))
    marks = marks.groupBy("one", "two", "at").agg(F.max("strings").alias("strings"))
    marks = marks.groupBy("one", "two").agg(F.collect_list(F.struct("at", "strings")).alias("marks"))
    cut = partial(_cut, length=length)
    return rows.join(marks, ["one", "two"], "left").select("doc_id", "text", "marks").mapInArrow(cut, "doc_id long, kept binary, spans array<struct<first_byte: long, n_bytes: long>>")
