"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and the first 4 to 6 bytes of longer words. Only terms that mark toxic examples count,
for a text's other words would drown them; an example or text without such terms has no neighbours. The
examples' postings are cut into blocks that know the highest weight of each term in them, so a search
takes blocks by what they could reach at best and stops when none can enter the nearest K any more.
Neighbours vote with their cosine, and a logistic curve fitted on the examples themselves, each without
its own vote, turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.words import Words, mix, word_slices

EXAMPLES = 20_000
TERMS = 5_000
LIFT = 3.0
SURE = 2.5
NEIGHBOURS = 8
BLOCK = 64
PREFIXES = (4, 5, 6)
_U = np.uint64
EVIDENCE = "array<struct<doc_id:long,cosine:double,toxic:int>>"


def term_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the text of each."""
    hashes, owners = [words.hash], [words.text]
    length, running = words.end - words.start, np.zeros(len(words.hash), _U)
    for k in range(max(PREFIXES)):
        byte = words.data[np.minimum(words.start + k, len(words.data) - 1)] if len(length) else words.data[:0]
        running = running * _U(257) + (byte + ((byte >= 65) & (byte < 91)) * np.uint8(32)).astype(_U)
        if k + 1 in PREFIXES:
            longer = length > k + 1
            hashes.append(mix(running[longer] + _U((k + 1) << 56)))
            owners.append(words.text[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of each batch hold each term."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for at, to, words in word_slices(batch.column("text")):
            hashes, text = term_hashes(words)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            terms, which = np.unique(hashes[new], return_inverse=True)
            marked = toxic[at:to][text[new]] == 1
            counts = [np.bincount(which[side], minlength=len(terms)) for side in (marked, ~marked)]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "other"])


@dataclass
class Examples:
    """The labelled examples' index and the curve that turns votes into scores."""

    terms: np.ndarray
    rarity: np.ndarray
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    highest: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    slope: float = 0.0
    base: float = -30.0

    def vectors(self, words: Words, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and normed TF-IDF weights of each text."""
        hashes, text = term_hashes(words)
        maybe = np.zeros(1 << 16, bool)
        maybe[(self.terms >> _U(48)).astype(np.int64)] = True
        some = maybe[(hashes >> _U(48)).astype(np.int64)]
        hashes, text = hashes[some], text[some]
        at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        there = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        pairs, counts = np.unique(text[there] * len(self.terms) + at[there], return_counts=True)
        text, term = np.divmod(pairs, max(1, len(self.terms)))
        weight = (1 + np.log(counts)) * self.rarity[term]
        weight /= np.sqrt(np.bincount(text, weight**2, texts))[text]
        cuts = np.searchsorted(text, np.arange(1, texts))
        return list(zip(np.split(term, cuts), np.split(weight, cuts), strict=True))

    def index(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Takes in the examples, those with the same first term side by side."""
        order = sorted((int(term[np.argmax(weight)]), int(ids[n]), n) for n, (term, weight) in enumerate(vectors) if len(term))
        order = [n for *_, n in order]
        self.ids, self.toxic = ids[order], toxic[order]
        blocks = -(-len(order) // BLOCK)
        row = np.repeat(np.arange(len(order)), [len(vectors[n][0]) for n in order]) if order else np.zeros(0, int)
        term, weight = (np.concatenate([vectors[n][k] for n in order]) if order else np.zeros(0, kind) for k, kind in ((0, int), (1, float)))
        self.highest = np.zeros((len(self.terms), blocks))
        np.maximum.at(self.highest, (term, row // BLOCK), weight)
        sort = np.lexsort((row, term))
        cuts = np.searchsorted(term[sort], np.arange(1, len(self.terms)))
        split = zip(np.split(row[sort], cuts), np.split(weight[sort], cuts), strict=True)
        self.postings = [(rows, weights, np.searchsorted(rows, np.arange(blocks + 1) * BLOCK)) for rows, weights in split]

    def neighbours(self, term: np.ndarray, weight: np.ndarray, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a term, ``own`` left out."""
        places, cosines = np.zeros(0, int), np.zeros(0)
        if not len(term) or not len(self.ids):
            return places, cosines
        reach = weight @ self.highest[term]
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= (cosines[-1] if len(cosines) == NEIGHBOURS else 0):
                break
            found = np.zeros(BLOCK)
            for t, w in zip(term, weight, strict=True):
                rows, weights, starts = self.postings[t]
                a, b = starts[block], starts[block + 1]
                found[rows[a:b] - block * BLOCK] += w * weights[a:b]
            new = np.flatnonzero(found)
            new = new[self.ids[new + block * BLOCK] != own] if own is not None else new
            places, cosines = np.concatenate([places, new + block * BLOCK]), np.concatenate([cosines, found[new]])
            first = np.lexsort((self.ids[places], -cosines))[:NEIGHBOURS]
            places, cosines = places[first], cosines[first]
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """From -1, all near and not toxic, over 0, no neighbours, to 1."""
        return float((cosines * (2 * self.toxic[places] - 1)).sum()) / NEIGHBOURS

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the logistic curve by Newton's method, with a weak pull towards a flat one."""
        inputs, curve = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-inputs @ curve))
            pull = np.array([1e-2, 1e-4])
            curve += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(pull), inputs.T @ (toxic - p) - pull * curve)
        self.slope, self.base = curve

    def score(self, vote: float) -> float:
        """The probability that a text with this vote is toxic."""
        return float(1 / (1 + np.exp(-(self.slope * vote + self.base))))


def fit_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Learns from at most ``examples`` labelled documents, drawn by a hash of their ids.

    Reads doc_id and text of ``docs`` and doc_id and toxic of ``labels``; null or other labels than 0 and 1
    are left out. What is broadcast is bounded by ``examples`` and TERMS. Without labels, all scores are 0.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    terms = texts.mapInArrow(_documents_with, "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("a"), F.count("*").alias("n")).first()
    share = lambda count, of: F.log((F.col(count) + 0.5) / (of + 1))
    terms = terms.withColumn("lift", share("a", total["a"]) - share("b", total["n"] - total["a"]))
    sure = F.col("lift") / F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    chosen = terms.withColumn("sure", sure).where((F.col("lift") >= LIFT) & (F.col("sure") >= SURE)).orderBy(F.desc("sure"), "term").limit(TERMS).toPandas()
    chosen["term"] = chosen["term"].to_numpy(np.int64).view(_U)
    chosen = chosen.sort_values("term")
    model = Examples(chosen["term"].to_numpy(_U), np.log((total["n"] + 1) / (chosen["a"] + chosen["b"]).to_numpy(float)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_slices(batch.column("text")):
                found = model.vectors(words, to - at)
                columns = [batch.column(c).slice(at, to - at) for c in ("doc_id", "toxic")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([t for t, _ in found], pa.list_(pa.int64())), pa.array([w for _, w in found], pa.list_(pa.float64()))], ["doc_id", "toxic", "term", "weight"])

    rows = texts.mapInArrow(vectors, "doc_id long, toxic int, term array<long>, weight array<double>").toPandas()
    if len(rows):
        ids, toxic = rows["doc_id"].to_numpy(np.int64), rows["toxic"].to_numpy(np.int32)
        found = list(zip(map(np.asarray, rows["term"]), map(np.asarray, rows["weight"]), strict=True))
        model.index(ids, toxic, found)
        model.calibrate(np.array([model.vote(*model.neighbours(*v, own)) for own, v in zip(ids, found, strict=True)]), toxic)
    return model


def score_toxicity(docs: DataFrame, model: Examples, names: tuple[str, str] = ("score", "evidence")) -> DataFrame:
    """``docs`` with a score (0 to 1) and the evidence (the nearest examples, nearest first), under these ``names``.

    Reads doc_id and text, and replaces columns of the new names. Null and empty texts have no evidence and
    get the score of a text without any. Only the text counts, so equal texts have equal scores.
    """
    docs = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            for at, to, words in word_slices(batch.column("text")):
                rows = batch.slice(at, to - at)
                scores, evidence = [], []
                for vector in model.vectors(words, to - at):
                    places, cosines = model.neighbours(*vector, None)
                    scores.append(model.score(model.vote(places, cosines)))
                    evidence.append([{"doc_id": int(model.ids[p]), "cosine": float(c), "toxic": int(model.toxic[p])} for p, c in zip(places, cosines, strict=True)])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64()), pa.array(evidence, kind)], [*rows.schema.names, *names])

    schema = docs.select("*", F.lit(None).cast("double").alias(names[0]), F.lit(None).cast(EVIDENCE).alias(names[1])).schema
    return docs.mapInArrow(score, schema)


def held_out(folds: int) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
