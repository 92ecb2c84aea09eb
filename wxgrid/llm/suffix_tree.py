"""Language-model scores from a probabilistic suffix tree over the bytes of a corpus.

A text is read as its lower-cased words, each followed by a space, and an end mark. The tree's states are
contexts of up to DEPTH bytes. A context met LEAST_COUNT times stays if its next bytes diverge from those after
its own suffix: their counts times the divergence have to reach LEAST_EVIDENCE. Both bounds are absolute, so a
larger corpus gives a larger tree. Distributions are smoothed towards that suffix's, more so the more different
bytes follow. Each byte is scored in the state of the longest suffix of what precedes it.

The tree is a table with one row for each distinct window (a context and its next byte) of the texts, so it
never has to fit in one machine's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.llm.words import Words, word_slices
from wxgrid.session import materialize

DEPTH = 5
LEAST_COUNT = 4
LEAST_EVIDENCE = 3.0
PULL = 2.0
FREQUENT = 5e-6
FREQUENT_WINDOW = 5e-8
STEPS = (range(2), range(2, 4), range(4, DEPTH + 1))
GROUP_WINDOWS = 1 << 19
HELD_KEYS = 1 << 21
SPACE, END = 32, 10
END_WORD = np.uint64(0x656E64)
WORD, LEARNT, OTHER = 0, 1, 2
_U = np.uint64
_SLOTS = 21


def windows(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the DEPTH bytes before it, and the text it is in.

    The byte is in the lowest place, the latest one before it in the next; places before a text are 0.
    """
    length = words.end - words.start
    number = np.repeat(np.arange(len(length)), length)
    source = np.arange(len(number)) + np.repeat(words.start - np.concatenate([[0], np.cumsum(length)[:-1]]) if len(length) else length, length)
    ends = np.concatenate([[0], np.cumsum(length)])[words.bounds[1:]] + words.bounds[1:] + np.arange(texts)
    stream = np.full(int(ends[-1]) + 1, SPACE, np.uint8)
    byte = words.data[source]
    stream[np.arange(len(number)) + number + words.text[number]] = byte + ((byte >= 65) & (byte < 91)) * np.uint8(32)
    stream[ends] = END
    codes = stream.astype(_U)
    for back in range(1, DEPTH + 1):
        codes[back:] |= stream[:-back].astype(_U) << _U(8 * back)
    begins = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - begins + 1
    for at in range(DEPTH):
        codes[begins[sizes > at] + at] &= _U((1 << 8 * (at + 1)) - 1)
    return codes, np.repeat(np.arange(texts), sizes)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of learnt words, of learnt windows and of other windows, added up over many texts before they leave the task."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], LEARNT: [], OTHER: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, which = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
        return keys, np.bincount(which, np.concatenate([n for _, n in held[kind]])).astype(np.int64)

    def rows(kind: int) -> pa.RecordBatch:
        keys, counts = merged(kind)
        held[kind] = []
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        learn = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
        for at, to, words in word_slices(batch.column("text")):
            learnt = learn[at:to]
            codes, text = windows(words, to - at)
            inside = learnt[text]
            tokens = np.concatenate([words.hash[learnt[words.text]], np.full(learnt.sum(), END_WORD)])
            for kind, keys in ((WORD, tokens), (LEARNT, codes[inside]), (OTHER, codes[~inside])):
                if not len(keys):
                    continue
                held[kind].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in held[kind]) > HELD_KEYS:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > HELD_KEYS // 2:
                        yield rows(kind)
    for kind in held:
        if held[kind]:
            yield rows(kind)


def deeper(keys: np.ndarray, counts: np.ndarray, chance: np.ndarray, depths: range) -> np.ndarray:
    """The chance of each window's byte once contexts of these lengths are known, from its ``chance`` in shorter ones.

    A window takes its context's own distribution where the context is a state, and else what its suffix says.
    """
    for depth in depths:
        codes, first, which = np.unique(keys & _U((1 << 8 * (depth + 1)) - 1), return_index=True, return_inverse=True)
        met, shorter = np.bincount(which, counts), chance[first]
        contexts, own = np.unique(codes >> _U(8), return_inverse=True)
        every, pull = np.bincount(own, met), PULL * np.bincount(own, met > 0)
        mixed = np.where(every[own] > 0, (met + pull[own] * shorter) / np.maximum(every + pull, 1)[own], shorter)
        evidence = np.bincount(own, met * np.log(mixed / shorter))
        state = (every >= LEAST_COUNT) & (evidence >= LEAST_EVIDENCE) if depth else np.ones(len(contexts), bool)
        chance = np.where(state[own], mixed, shorter)[which]
    return chance


def _chances_in(depths: range) -> Callable[[pa.Table], pa.Table]:
    def step(group: pa.Table) -> pa.Table:
        keys, counts, chance = (group.column(c).to_numpy() for c in ("key", "n", "chance"))
        chance = deeper(keys.astype(np.int64).view(_U), counts, chance.astype(float), depths)
        return pa.table({"key": group.column("key"), "met": group.column("met"), "chance": chance})

    return step


def next_byte_chances(found: DataFrame, windows_found: int) -> DataFrame:
    """The tree, as the chance of each window's byte after the bytes before it.

    ``found`` has each distinct window (key), how often the learnt texts have it (n, 0 for a window of other texts
    only) and all texts (met). Contexts grow by two bytes a step. In each, windows that share the context reached
    before are in one group, which 256 ** 3 windows bound.
    """
    chances = None
    for depths in STEPS:
        last = depths[-1] == DEPTH
        code = F.col("key") if last else F.col("key").bitwiseAND((1 << 8 * (depths[-1] + 1)) - 1)
        level = found if last else found.groupBy(code.alias("key")).agg(F.sum("n").alias("n"), F.sum("met").alias("met"))
        suffix = F.col("key").bitwiseAND((1 << 8 * depths[0]) - 1)
        if chances is None:
            level = level.withColumn("chance", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", suffix).join(chances.select(F.col("key").alias("suffix"), "chance"), "suffix")
        family = F.shiftright("key", 8).bitwiseAND((1 << 8 * depths[0]) - 1)
        groups = 1 + windows_found // GROUP_WINDOWS
        chances = level.groupBy(F.pmod(F.xxhash64(family), F.lit(groups))).applyInArrow(_chances_in(depths), "key long, met long, chance double")
    return chances


class FrequentWindows:
    """Chances of the windows that texts have most, in memory. ``keys`` begin with the least frequent one."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.met, self.found = np.zeros(1 << _SLOTS, _U), np.zeros(1 << _SLOTS, np.float32)
        slot = self._slot(keys)  # of windows with the same slot, the last and most frequent one stays
        self.met[slot], self.found[slot] = keys, logs
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], logs[order]

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return ((codes * _U(0x9E3779B97F4A7C15)) >> _U(64 - _SLOTS)).astype(np.int64)

    def log10(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm for each window, 0 for rare ones, and the places of these."""
        slot = self._slot(codes)
        out = self.found[slot]
        missed = np.flatnonzero(self.met[slot] != codes)
        at, there = _find(self.keys, codes[missed])
        out[missed] = 0
        out[missed[there]] = self.logs[at[there]]
        return out, missed[~there]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _lists(keys: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
    """The keys of each text as a list."""
    order = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[order], np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[order].view(np.int64)))


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 probabilities of every whole text, by the suffix tree and by word frequencies alone.

    Reads doc_id, text and learn (boolean: whether to learn from the row); other columns are ignored. Returns,
    for each row, doc_id, n_tokens (words and one end), n_known (tokens met in the texts learnt from),
    train_tokens (all tokens there), base_score (words scored one by one, each count raised by 0.1) and
    score. A null text counts as empty, a null learn as false. Without any texts to learn from every byte is
    equally likely.

    Counts cover all texts. At most 1 / FREQUENT words and 1 / FREQUENT_WINDOW windows are held in memory. All
    others are looked up by a join, and being rare they don't gather in one task.
    """
    docs = docs.select("doc_id", "text", "learn")
    counts = docs.select("text", "learn").mapInArrow(_count, "kind int, key long, n long")
    counts = materialize(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    sums = {row["kind"]: (row["n"], row["v"]) for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, kinds = sums.get(WORD, (0, 0))
    every = sum(sums.get(kind, (0, 0))[0] for kind in (LEARNT, OTHER))
    found = counts.where(F.col("kind") != WORD).groupBy("key")
    found = found.agg(F.sum(F.when(F.col("kind") == LEARNT, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("met"))
    distinct = sum(sums.get(kind, (0, 0))[1] for kind in (LEARNT, OTHER))
    chances = next_byte_chances(found, distinct).select("key", "met", F.log10("chance").cast("float").alias("log"))
    chances = materialize(chances, "chances")
    common = chances.where(F.col("met") >= FREQUENT_WINDOW * every).orderBy("met").select("key", "log").toArrow()
    common = common.column("key").to_numpy().astype(np.int64).view(_U), common.column("log").to_numpy().astype(np.float32)
    words_met = counts.where(F.col("kind") == WORD).select("key", "n")
    frequent = words_met.where(F.col("n") >= FREQUENT * tokens).toArrow()
    keys = frequent.column("key").to_numpy().astype(np.int64).view(_U)
    order = np.argsort(keys)
    keys, known = keys[order], frequent.column("n").to_numpy().astype(float)[order]
    whole = tokens + 0.1 * (kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FrequentWindows(*common)
        for batch in batches:
            for at, to, words in word_slices(batch.column("text")):
                n = to - at
                codes, owner = windows(words, n)
                logs, seldom = tree.log10(codes)
                scores = np.bincount(owner, logs, n)
                tokens_, text = np.concatenate([words.hash, np.full(n, END_WORD)]), np.concatenate([words.text, np.arange(n)])
                place, there = _find(keys, tokens_)
                base = np.bincount(text[there], np.log10((known[place[there]] + 0.1) / whole), n) if there.any() else np.zeros(n)
                rare = np.flatnonzero(~there)
                lists = [_lists(tokens_[rare], text[rare], n), _lists(codes[seldom], owner[seldom], n)]
                counted = [np.bincount(text, minlength=n), np.bincount(text[there], minlength=n), base, scores]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, n), batch.column("doc_id").slice(at, n), *map(pa.array, counted), *lists], ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "seldom"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>, seldom array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = materialize(numbered.mapInArrow(score, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words_met, "key", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(float(whole)))
    rare = rare.groupBy("row").agg(F.sum(log).alias("more"), F.count("n").alias("met"))
    seldom = scored.select("row", F.explode("seldom").alias("key")).join(chances.select("key", "log"), "key")
    seldom = seldom.groupBy("row").agg(F.sum(F.col("log").cast("double")).alias("rest"))
    extra = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    numbers = ["doc_id", "n_tokens", extra("n_known", "met"), F.lit(tokens).cast("long").alias("train_tokens"), extra("base_score", "more"), extra("score", "rest")]
    return scored.drop("rare", "seldom").join(rare, "row", "left").join(seldom, "row", "left").select(*numbers)
