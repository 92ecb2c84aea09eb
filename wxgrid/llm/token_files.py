"""Token ids of a corpus in compressed binary chunks, and reading them back.

A chunk holds whole documents. Its ids are cut into blocks of a fixed size; each block is transposed
into planes (all lowest bytes, then all next ones; or single bits), where equal high bytes lie side by
side, and each plane is compressed with zstandard. Chunks are rows of a Parquet table, which Spark
commits as a whole, so the files are complete after the loss of an executor and can be in any store. The
other columns are the chunk index: which documents are in it, how long each is, and where it starts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxgrid.llm.memory import WordMemory

CHUNK_IDS = 1 << 18
BLOCK_IDS = 1 << 16
SIGNS = ".,;:!?)]}\"#$%&*"
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
CHUNKS = "shard int, first long, doc_ids array<long>, lengths array<long>, bits boolean, blocks array<array<binary>>"
DOCUMENTS = "shard int, first long, doc_id long, n_tokens long, ids_crc32 long"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Compressed planes of one block, least significant first; planes above the largest id are left out."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.concatenate([np.packbits(plane >> k & 1).reshape(1, -1) for plane in planes for k in range(8)])
    used = np.flatnonzero(planes.any(axis=1))
    size = np.array([len(ids)], "<u4").tobytes()
    compress = zstandard.ZstdCompressor(level=3).compress
    return [size] + [compress(plane.tobytes()) for plane in planes[: used[-1] + 1 if len(used) else 0]]


def from_planes(planes: list[bytes], bits: bool) -> np.ndarray:
    """The ids of one block."""
    n = int(np.frombuffer(planes[0], "<u4")[0])
    expand = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(n, np.uint32)
    for k, plane in enumerate(planes[1:]):
        plane = np.frombuffer(expand(plane), np.uint8)
        ids |= (np.unpackbits(plane, count=n) if bits else plane).astype(np.uint32) << np.uint32(k if bits else 8 * k)
    return ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How the tokenizer's model spells each small Latin letter; empty unless words of Latin letters reach it whole.

    They do if the tokenizer only folds their case, takes the signs after them apart, and has no added tokens of letters.
    """
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer or not all("<" in t.content for t in tokenizer.get_added_tokens_decoder().values()):
        return {}
    pieces = lambda text: [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]
    large, small = ("".join(c for c in map(chr, range(256)) if LATIN(c) and c.islower() == low) for low in (False, True))
    spelling = {ord(c): "".join(pieces(c)) for c in small}
    return spelling if pieces(large + small + SIGNS) == [(large.lower() + small).translate(spelling), *pieces(SIGNS)] else {}


@lru_cache(1)
def word_encoder(definition: str) -> WordMemory:
    """Ids of whole texts, looked up a word at a time.

    For tokenizers that drop white space and never join characters across it, a text's ids are those of
    its words in order, so a word needs the tokenizer only when it hasn't been met lately. Words of Latin
    letters go straight to its model where the steps before that change nothing, which takes a fifth of the time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(definition)
    model, spelling = tokenizer.model, _spelling(tokenizer)

    def encode(words: list[str]) -> list[bytes]:
        others = [word for word in words if not spelling or not LATIN(word)]
        whole = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        ids = [[token.id for token in model.tokenize(word.translate(spelling))] if spelling and LATIN(word) else next(whole).ids for word in words]
        data, ends = np.array([i for found in ids for i in found], "<u4").tobytes(), [0, *accumulate(4 * len(found) for found in ids)]
        return [data[a:b] for a, b in pairwise(ends)]

    plain = WordMemory(encode)
    if not spelling:
        return plain

    def by_parts(words: list[str]) -> list[bytes]:
        """Where case and the signs after a word don't change its ids, the many forms of a word are encoded once."""
        parts = []
        for word in words:
            bare = word.rstrip(SIGNS)
            # The tokenizer takes some other letters apart, into a last mark that joins the signs after it.
            if not LATIN(bare) and (not bare.isascii() or not bare[-1:].isalnum() or "<" in word):
                bare = word
            parts.append((bare.lower() if LATIN(bare) or (bare.isascii() and "<" not in bare) else bare, word[len(bare) :]))
        plain.join([part for pair in parts for part in pair])
        return [plain.young[bare] + plain.young[signs] for bare, signs in parts]

    return WordMemory(by_parts)


def encode_text(encoder: WordMemory, text: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    return encoder.join(text.replace("\n", " ").split(" "))


def _chunks(definition: str, end_id: int, bits: bool):
    def pack(shard: int, first: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        blocks = [to_planes(ids[at : at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
        row = {"shard": shard, "first": first, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in parts], "bits": bits, "blocks": blocks}
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.list_(pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], list(row))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([end_id], "<u4").tobytes()
        shard, first, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                doc_ids.append(doc_id.as_py())
                parts.append(encode_text(encoder, text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield pack(shard, first, doc_ids, parts)
                    first, held, doc_ids, parts = first + held, 0, [], []
        if parts:
            yield pack(shard, first, doc_ids, parts)

    return write


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str, bits: bool = False) -> None:
    """Encodes every whole text (null counts as empty), appends ``end_id``, and writes all ids to a new
    table at ``path`` in ascending order of doc_id.

    Reads doc_id and text; other columns are ignored. ``definition`` is the tokenizer's JSON. Null ids come
    first, repeated ids stay side by side, ordered by text. An empty table gives a table without chunks.
    """
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]
    chunks = kept.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(_chunks(definition, end_id, bits), CHUNKS)
    chunks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([from_planes(planes, row["bits"]) for planes in row["blocks"]]).astype("<u4")
            bounds = np.concatenate([[0], np.cumsum(row["lengths"])])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = [np.full(len(sums), row["shard"], np.int32), row["first"] + bounds[:-1], row["doc_ids"], row["lengths"], sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.int64()] * 4], strict=True)], ["shard", "first", "doc_id", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row a document, read from its ids in the files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row a shard: as many as the write had tasks.
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = chunks.mapInArrow(_documents, DOCUMENTS).join(offsets, "shard")
    return found.select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
