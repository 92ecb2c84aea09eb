"""Near-duplicate passages that several documents share, by compact windows of min-hashes.

A hash function orders the five-word shingles of a text in a Cartesian tree: each node is the least of the
stretch that it spans, so all passages within the stretch and over the node have the same min-hash. Nodes
that span at least one passage length (compact windows) are the minima of all runs of that length, about
one in 25 words. Passages that agree under a hash function meet in such a node, and are joined on its words
and a few words before or after them. Each meeting is then verified on the texts, shingle by shingle. Documents
that meet the first one with a common line, but share no passage with it, meet again in longer runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.llm.columns import unused
from wxgrid.llm.words import Words, mix, texts, word_slices, words
from wxgrid.session import materialize

WIDTH = 5
LEAST_WORDS = 50
SIMILARITY = 0.8
FUNCTIONS = 3
RUN = WIDTH + 5
LONGER_RUN = 27
DRIFT = 3
_U = np.uint64


def compact_windows(found: Words, least_words: int) -> np.ndarray:
    """First words of the shingles that are least in a run of passages' length, under any hash function."""
    run, n = least_words - WIDTH + 1, len(found.hash)
    begins = np.arange(n - least_words + 1)
    begins = begins[begins + least_words <= found.bounds[1:][found.text[begins]]] if len(begins) else begins
    if not len(begins):
        return begins
    shingles = found.hash.copy()
    for k in range(1, WIDTH):
        shingles[:-k] = mix(shingles[:-k] + found.hash[k:] + _U(k))
    nodes = []
    for function in range(FUNCTIONS):
        least = mix(shingles + _U(function + 1)) >> _U(32) << _U(32) | np.arange(n, dtype=_U)
        width = 1
        while 2 * width <= run:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        nodes.append(np.minimum(least[begins], least[begins + run - width]) & _U(0xFFFFFFFF))
    return np.unique(np.concatenate(nodes)).astype(np.int64)


def _meetings(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Each node's shingle with the words after it and with those before it, so that one changed word leaves one of both.

    Texts that come with ``crowded`` runs give these instead, with more words after and before them.
    """
    for batch in batches:
        crowded = "crowded" in batch.schema.names
        short, long = (RUN, LONGER_RUN) if crowded else (WIDTH, RUN)
        for at, to, found in word_slices(batch.column("text")):
            total = np.zeros(len(found.hash) + 1, _U)
            if crowded:
                runs = batch.column("crowded").slice(at, to - at)
                nodes = runs.flatten().to_numpy(zero_copy_only=False) + np.repeat(found.bounds[:-1], runs.value_lengths().to_numpy(zero_copy_only=False))
            else:
                nodes = compact_windows(found, least_words)
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[at:]
            text = found.text[nodes]
            # Sums of hashes that depend on the next word tell orders of words apart.
            paired = mix(found.hash[:-1] * _U(3) + found.hash[1:]) if len(found.hash) else found.hash
            np.cumsum(paired, out=total[1 : len(paired) + 1])
            for side, first in ((0, nodes), (1, nodes + short - long)):
                inside = (first >= found.bounds[text]) & (first + long <= found.bounds[text + 1])
                first, own = first[inside], text[inside]
                key = mix(total[first + long - 1] - total[first] + found.hash[first])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc_ids[own].astype(np.int64)), pa.array(first.astype(np.int32) - found.bounds[own].astype(np.int32))], ["key", "doc_id", "at"])


def shared_spans(one: np.ndarray, other: np.ndarray, shifts: list[int], least_words: int) -> list[tuple[int, int]]:
    """Spans of words of ``one`` whose every passage resembles one of ``other`` that begins ``shift`` words earlier.

    Spans begin and end with shingles that both have.
    """
    run = least_words - WIDTH + 1
    need = int(np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * run - 1e-9))
    covered, shared = np.zeros(len(one) + 1, np.int64), np.zeros(len(one), bool)
    for shift in shifts:
        same = np.zeros(len(one), bool)
        for drift in range(shift - DRIFT, shift + DRIFT + 1):
            a, b = max(0, drift), min(len(one), len(other) + drift)
            if b - a >= WIDTH:
                equal = np.cumsum(np.concatenate([[0], one[a:b] == other[a - drift : b - drift]]))
                same[a : b - WIDTH + 1] |= equal[WIDTH:] - equal[:-WIDTH] == WIDTH
        count = np.cumsum(np.concatenate([[0], same[: len(one) - WIDTH + 1]]))
        good = np.flatnonzero(count[run:] - count[:-run] >= need)
        np.add.at(covered, good, 1)
        np.add.at(covered, good + least_words, -1)
        shared |= same
    edges = np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(int))
    spans = []
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        inside = np.flatnonzero(shared[a : b - WIDTH + 1])
        spans.append((int(a + inside[0]), int(a + inside[-1]) + WIDTH))
    return spans


FOUND = "doc_id long, source_id long, first long, last long, open boolean"


def _verify(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The spans that two documents share, and as ``open`` the crowded runs that they met in without sharing a span there."""
    for batch in batches:
        rows = []
        for at in range(len(batch)):
            one, other = (words(*texts(batch.column(c).slice(at, 1))).hash for c in ("text", "source_text"))
            doc_id, source_id, shifts, crowded = (batch.column(c)[at].as_py() for c in ("doc_id", "source_id", "shifts", "crowded"))
            spans = shared_spans(one, other, shifts, least_words)
            rows += [(doc_id, source_id, a, b, False) for a, b in spans]
            rows += [(doc_id, source_id, run, run + RUN, True) for run in crowded if not any(a <= run and run + RUN <= b for a, b in spans)]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.int64()] * 4 + [pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FOUND.split(", ")])


def _first_meetings(docs: DataFrame, least_words: int) -> DataFrame:
    """Each document with the first ones that have a run of its words: doc_id, source_id, how far their runs lie apart
    (``shifts``) and those runs that other documents have too (``crowded``)."""
    met = lambda: docs.mapInArrow(partial(_meetings, least_words=least_words), "key long, doc_id long, at int")
    first = met().groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("s"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    # Written out, so that the join deals both sides anew and can split the rows of a very common passage.
    first = first.where("last > s.doc_id").select("key", F.col("s.doc_id").alias("source_id"), F.col("s.at").alias("from"), (F.col("n") > 2).alias("many"))
    pairs = met().join(materialize(first, "first"), "key").where("doc_id > source_id").groupBy("doc_id", "source_id")
    return pairs.agg(F.collect_set(F.col("at") - F.col("from")).alias("shifts"), F.collect_set(F.when(F.col("many"), F.col("at"))).alias("crowded"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least_words`` words or more that a document with a smaller doc_id has too, exactly or with a
    Jaccard similarity of their five-word shingles of at least 0.8.

    Reads doc_id (long) and text; other columns are ignored. Returns doc_id, first_word (from 0), n_words,
    source_id, the smallest doc_id found with any of the passage, and text_hash, which names the text that the words
    are counted in; overlapping passages are one. Null ids, null and shorter texts take no part. Rows with the same
    doc_id are the same document, which doesn't repeat itself; if their texts differ, one of them stands for it.

    Documents that meet in a run of words are each compared with the first one that has it, never with one
    another, so a passage in a third of all documents costs one comparison a document. If several have the run but
    share no passage with the first, they are compared once more, with the first one that has a longer run around it:
    a common line doesn't keep those apart that share more than the line.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    pairs = materialize(_first_meetings(docs, least_words), "meetings")
    ids = pairs.select("doc_id").union(pairs.select("source_id")).distinct()
    held = materialize(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumn("text_hash", F.xxhash64("text")), "texts")
    sources = held.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text"))

    def verified(pairs: DataFrame) -> DataFrame:
        return pairs.join(held.drop("text_hash"), "doc_id").join(sources, "source_id").mapInArrow(partial(_verify, least_words=least_words), FOUND)

    found = materialize(verified(pairs), "spans")
    spans = found.where("not open").drop("open")
    inside = (F.col("o.doc_id") == F.col("s.doc_id")) & (F.col("o.first") >= F.col("s.first")) & (F.col("o.last") <= F.col("s.last"))
    crowded = found.where("open").alias("o").join(spans.alias("s"), inside, "left_anti").groupBy("doc_id").agg(F.collect_set("first").alias("crowded"))
    again = _first_meetings(held.join(crowded, "doc_id").select("doc_id", "text", "crowded"), least_words)
    again = again.join(pairs.select("doc_id", "source_id"), ["doc_id", "source_id"], "left_anti")
    spans = spans.unionByName(verified(again).where("not open").drop("open"))
    order = Window.partitionBy("doc_id").orderBy("first", "last", "source_id")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("passage", F.sum("new").over(order))
    merged = spans.groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), F.max("last").alias("end"), F.min("source_id").alias("source_id"))
    merged = merged.join(held.select("doc_id", "text_hash"), "doc_id")
    return merged.select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "source_id", "text_hash")


def _cut(batches: Iterator[pa.RecordBatch], spans_in: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text"), batch.column(spans_in).to_pylist(), strict=True):
            text = text.as_py()
            if spans and text:
                found, data = words(*texts(pa.array([text]))), text.encode()
                edges = [0, *(x for s in sorted(spans, key=lambda s: s["first_word"]) for x in (found.start[s["first_word"]], found.end[s["first_word"] + s["n_words"] - 1])), len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            kept.append(text)
        columns = [pa.array(kept, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names if name != spans_in]
        yield pa.RecordBatch.from_arrays(columns, [name for name in batch.schema.names if name != spans_in])


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages taken out of the texts that they were found in; documents of which no word is left go."""
    own, spans = (unused(docs.columns, name) for name in ("_text", "_spans"))
    found = passages.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first_word", "n_words")).alias(spans))
    found = found.withColumnsRenamed({"doc_id": own + "_id", "text_hash": own})
    joined = docs.join(found, (F.col("doc_id") == F.col(own + "_id")) & (F.xxhash64("text") == F.col(own)), "left").drop(own, own + "_id")
    whole = joined.where(F.col(spans).isNull()).drop(spans)
    cut = joined.where(F.col(spans).isNotNull()).mapInArrow(partial(_cut, spans_in=spans), docs.schema)
    return whole.unionByName(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
