"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and components.

SuperMinHash (Ertl, 2017) lets each element of a set visit the signature's slots in an order of its
own, with the value ``visit + random`` for the slot it is at, and keeps the least value of a slot.
Values of a later visit can't be less than those of an earlier one, so a set stops as soon as all its
slots are filled: one visit suffices for most documents, and estimates vary less than MinHash's.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.components import components
from wxgrid.llm.words import Words, mix, word_slices
from wxgrid.session import materialize

SLOTS = 96
BAND_ROWS = (4, 16)
MISS = 1e-5
_U = np.uint64
_FRACTION = 25


def band_count(similarity: float, rows: int, miss: float = MISS) -> int:
    """Bands after which a pair of exactly this similarity is missed with a chance of ``miss`` at most."""
    return max(1, math.ceil(math.log(miss) / math.log1p(-min(similarity, 0.999) ** rows)))


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row a set; ``owner`` numbers the set of each element."""
    least = np.full(sets * slots, np.iinfo(np.uint32).max, np.uint32)
    order = None
    for visit in range(slots):
        draw = mix(elements + _U((visit + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        pick = visit + ((draw >> _U(32)) % _U(slots - visit)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, visit]
        value = (_U(visit << _FRACTION) | (draw & _U((1 << _FRACTION) - 1))).astype(np.uint32)
        np.minimum.at(least, owner * slots + slot, value)
        busy = (least.reshape(sets, slots).max(axis=1) >= (visit + 1) << _FRACTION)[owner]
        if not busy.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(busy.sum()), 1))
            order[np.arange(len(order)), slot[busy]] = 0
        elif not busy.all():
            order = order[busy]
        elements, owner = elements[busy], owner[busy]
    return least.reshape(sets, slots)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, their text, and each text's bounds."""
    shingles, text, _ = words.shingles(width)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, text, np.searchsorted(text, np.arange(len(words.bounds)))


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_slices(batch.column("text")):
                shingles, text, bounds = shingle_sets(words, width)
                n, sizes = to - at, np.diff(bounds)
                total = np.zeros(len(shingles) + 1, _U)
                np.cumsum(mix(shingles ^ _U(0xA5A5A5A5)), out=total[1:])
                node = mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(_U)).view(np.int64)
                signed = signatures(shingles, text, n, SLOTS)
                flat = pa.array(signed.view(np.int32).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SLOTS), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), batch.column("text_hash").slice(at, n), pa.array(sizes), pa.array(node, mask=sizes == 0), lists],
                    ["doc_id", "text_hash", "n_shingles", "node", "signature"],
                )

    return sketch


def _sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text of a column, in ascending order."""
    sets = []
    for _, _, words in word_slices(column):
        shingles, _, bounds = shingle_sets(words, width)
        sets += np.split(shingles, bounds[1:-1])
    return sets


def _verify(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(_sets(batch.column("text_a"), width), _sets(batch.column("text_b"), width), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


DIFFERENCES = "a long, node long, root long, shingle long, rest int, differ int, size int, far boolean, early boolean"


def _differences(width: int, percent: int):
    """The first shingles that tell a text from its leader's: those that it adds, then those that it lacks.

    Texts that are linked share at least half of what their differences exceed the allowed ones by, so two of them
    have a common shingle among the first ones. ``rest`` counts the differences from a shingle on, its own included;
    ``far`` texts aren't linked with the leader, and ``early`` shingles suffice to meet a far text.
    """

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for leader, own in zip(_sets(batch.column("text_a"), width), _sets(batch.column("text"), width), strict=True):
                added = np.setdiff1d(own, leader, assume_unique=True)
                lacking = np.setdiff1d(leader, own, assume_unique=True)
                differ, both = len(added) + len(lacking), len(own) - len(added)
                far = 100 * both < percent * (len(leader) + len(added))
                # The least number of differences shared with any linked text, and with one that is far.
                least = max(1, differ - (100 - percent) * len(own) // percent)
                half = ((100 + percent) * differ + (100 - percent) * (len(leader) - len(own))) // (2 * (100 + percent))
                early = differ - max(least, half + 1) + 1
                n = differ - least + 1 if far else early
                found.append((np.concatenate([added, lacking])[: max(n, 0)], differ, len(own), far, early))
            counts = np.array([len(f[0]) for f in found], np.int64)
            if not counts.sum():
                continue
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            differ, size, far, early = (np.repeat([f[k] for f in found], counts) for k in range(1, 5))
            keys = [batch.column(c).take(pa.array(np.repeat(np.arange(len(found)), counts))) for c in ("a", "node", "root")]
            shingle = np.concatenate([f[0] for f in found]).view(np.int64)
            numbers = [pa.array(x.astype(np.int32)) for x in (differ - at, differ, size)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(shingle), *numbers, pa.array(far), pa.array(at < early)], [c.split()[0] for c in DIFFERENCES.split(", ")])

    return differences


def close_pairs(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of texts in a leader's group that may be linked, judged by how both differ from the leader.

    Reads a (the leader), node, root, text and text_a (the leader's text). No link between different roots is left
    out, unless the leader is linked with both. Near copies of one original that aren't linked differ from it in
    other places, so hardly any of them meet.
    """
    told = materialize(groups.mapInArrow(_differences(width, percent), DIFFERENCES), "differences")
    one, other = told.where("far").alias("x"), told.where("early").alias("y")
    met = (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
    once = ~F.col("y.far") | (F.col("x.node") < F.col("y.node"))
    # The differences from the first shared one on must suffice for a link.
    enough = F.expr(f"{2 * (100 + percent)} * least(x.rest, y.rest) >= {100 + percent} * (x.differ + y.differ) - {100 - percent} * (x.size + y.size)")
    return one.join(other, met & once & enough).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more.

    Reads doc_id (long) and text; other columns are ignored. Returns one row for each input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links, its own included)
    and kept (whether that is the row's own doc_id). Null or wordless texts have no shingles and no
    links. Rows with equal sets are one node from the start, so repeated rows, repeated ids and large
    groups of copies cost one comparison and all point to their smallest id; a null doc_id is never a
    component's id unless the component has no other, and is then kept.

    In every band bucket, all members are first compared with one leader, the member that meets most others.
    Nodes whose buckets still hold several components are banded again with four times as many slots
    a band, where close copies of a missing original meet. Members of first buckets that are split even then
    are joined on the shingles in which they differ from their leader, in an order that lets linked texts share
    one of the first. A group with a common original thus costs one comparison a document, linked or not. A pair
    at the very threshold goes unseen with a chance of about 1e-5; found pairs are verified on their full sets.
    """
    schema = "doc_id long, text_hash long, n_shingles long, node long, signature array<int>"
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = materialize(read.mapInArrow(_sketch(width), schema), "sketches")
    nodes = materialize(
        sketches.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "signature")).alias("s")).select("node", "s.*"), "nodes"
    )
    links = _links(read, nodes, width, percent)
    roots = nodes.select("node", "doc_id").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = roots.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = sketches.drop("signature").join(named, "node", "left").withColumn("component_id", own)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _bands(slots: int, rows: int, similarity: float) -> list[list[int]]:
    """Signature slots of each band: random orders of all slots, cut into runs of ``rows``."""
    order, bands = random.Random(rows), []
    while len(bands) < band_count(similarity, rows):
        mixed = order.sample(range(slots), slots)
        bands += [mixed[at : at + rows] for at in range(0, slots - rows + 1, rows)]
    return bands


def _links(read: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links (a, b) that join all nodes of each component."""
    similarity, texts, found = percent / 100, None, None
    slots = SLOTS
    # An estimate so far below the threshold has a chance under one in a million.
    least = int(slots * (similarity - 5 * math.sqrt(similarity * (1 - similarity) / slots)))
    alike = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda x: x))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are links, by their signatures first and their full sets after."""
        signed, text = texts.select("node", "signature"), texts.select("node", "text")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b").where(alike >= least).select("a", "b")
        pairs = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
        return materialize(pairs.mapInArrow(_verify(width, percent), "a long, b long"), "verified")

    rest = None
    open_nodes = nodes.select("node", "signature", F.col("node").alias("root"))
    for rows in BAND_ROWS:
        bands = F.lit(_bands(slots, rows, similarity))
        keys = F.transform(bands, lambda band, k: F.xxhash64(k, F.transform(band, lambda at: F.get("signature", at))))
        members = open_nodes.select("node", "root", F.explode(keys).alias("bucket"))
        shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("bucket", "n")
        members = materialize(members.join(shared, "bucket"), "buckets")
        if texts is None:
            wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
            same = read["text_hash"].eqNullSafe(wanted["text_hash"]) & read["doc_id"].eqNullSafe(wanted["doc_id"])
            texts = materialize(read.join(wanted, same).select("node", "text", "signature").dropDuplicates(["node"]), "texts")
        # The original of many near copies meets most of them, in most buckets: it leads them all.
        met = members.groupBy("node").agg(F.sum("n").alias("met"))
        leading = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node", "root")).alias("a")).select("bucket", F.col("a.node").alias("a"), F.col("a.root").alias("root_a"))
        new = verified(members.withColumnRenamed("node", "b").join(leading, "bucket").where("root <> root_a"))
        found = new if found is None else found.unionByName(new)
        if rest is None:
            # Leaders have been compared with all others of their bucket, so pairs are left among three or more.
            rest = members.where("n > 2").join(leading, "bucket").where("node <> a").select("bucket", "a", "node")
            placed = members.select("node", "bucket").join(components(found), "node", "left").withColumn("root", F.coalesce("root", "node"))
            split = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("bucket")
            open_nodes = placed.join(split, "bucket", "left_semi").select("node", "root").distinct().join(texts.select("node", "signature"), "node")
    placed = rest.join(components(found), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("bucket")
    groups = placed.join(split, "bucket", "left_semi").select("a", "node", "root").distinct()
    text = texts.select("node", "text")
    groups = groups.join(text, "node").join(text.toDF("a", "text_a"), "a")
    return found.unionByName(verified(close_pairs(groups, width, percent)))
