"""SentencePiece encoding as a shortest path through a weighted transducer, and decoding.

The transducer has three layers. The normaliser puts a space before the text and writes spaces as
U+2581. The pieces layer has an arc for every vocabulary piece. Byte fallback has an arc for every
character that no piece holds, which puts out its UTF-8 bytes. Arcs weigh 0 each, and following one piece
with another weighs 0 if merging their joined characters by the model's scores gives those two pieces
again, else infinity. Byte-pair merges leave exactly one path of finite weight, so the shortest path in
the tropical semiring (sums along a path, minimum over paths) is the model's own encoding.

No piece holds a space after another character, or letters beside other characters, so paths can be cut
there, and the paths through frequent words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wxgrid.llm.memory import WordMemory

KNOWN_PAIRS = 500_000
SPACE = "▁"
# Letters, or other characters, with the spaces before them. \w also holds superscripts and fractions.
_WORD = re.compile(r" *[^\W\d_²³¹¼½¾]+| *(?:[^\w ]|[\d_²³¹¼½¾])+| +")
_INFINITE = float("inf")


class Transducer:
    """The compiled layers of one byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        plain = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.pieces = {source.id_to_piece(i): i for i in plain}
        self.score = {piece: source.get_score(i) for piece, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.characters = set("".join(self.pieces))
        bytes_ = {int(source.id_to_piece(i)[1:-1], 16): i for i in every if source.is_byte(i)}
        self.byte_ids = [bytes_[b] for b in range(256)]
        surface = [b""] * len(every)
        for piece, i in self.pieces.items():
            surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in bytes_.items():
            surface[i] = bytes([b])
        self.bytes, self.lengths = np.frombuffer(b"".join(surface), np.uint8), np.array([len(x) for x in surface])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.weights: dict[tuple[str, str], float] = {}
        if not all(_WORD.fullmatch(piece.replace(SPACE, " ")) for piece in self.pieces):
            raise ValueError("the model has pieces that hold letters beside other characters, or inner spaces")
        self.memory = WordMemory(lambda words: [np.array(self.path(word.replace(" ", SPACE)), "<i4").tobytes() for word in words])

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours, leftmost first, merge for as long as any can."""
        parts, score = list(text), self.score
        while True:
            best, at = -_INFINITE, -1
            for k in range(len(parts) - 1):
                found = score.get(parts[k] + parts[k + 1], -_INFINITE)
                if found > best:
                    best, at = found, k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def weight(self, last: str, piece: str) -> float:
        """The weight of following ``last`` (empty at the start and after bytes) with ``piece``."""
        if len(self.weights) >= KNOWN_PAIRS:
            self.weights.clear()
        found = 0.0 if self.merged(last + piece) == [x for x in (last, piece) if x] else _INFINITE
        self.weights[last, piece] = found
        return found

    def path(self, text: str) -> list[int]:
        """Ids on the shortest path through the transducer composed with ``text``.

        As arcs weigh 0 or infinity, the first path found to the end is the shortest. Long pieces are tried
        first. All paths to a place end in the same piece, so a place from which none goes on is given up.
        """
        pieces, weights, size = self.pieces, self.weights, len(text)
        at, last, taken, closed = 0, "", [], set()
        while at < size:
            if text[at] not in self.characters:
                taken.append((at, last))
                at, last = at + 1, ""
                continue
            for end in range(min(size, at + self.longest), at, -1):
                piece = text[at:end]
                if piece in pieces and end not in closed:
                    if not (weights[last, piece] if (last, piece) in weights else self.weight(last, piece)):
                        taken.append((at, last))
                        at, last = end, piece
                        break
            else:
                closed.add(at)
                at, last = taken.pop()
        ids, ends = [], [start for start, _ in taken[1:]] + [size]
        for (start, _), end in zip(taken, ends, strict=True):
            piece = text[start:end]
            ids += [pieces[piece]] if piece in pieces else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; none for an empty text."""
        if not text:
            return b""
        return self.memory.join(_WORD.findall(" " + text.replace(SPACE, " ")))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the space that the normaliser put before each."""
        flat = ids.flatten().to_numpy()
        length = self.lengths[flat]
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.bytes[np.repeat(self.starts[flat] - ends[:-1], length) + np.arange(ends[-1])].tobytes()
        bounds = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])].tolist()
        texts = [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


@lru_cache(1)
def compiled(model: bytes) -> Transducer:
    """The model's transducer, which later tasks of the same worker find with all it remembers."""
    return Transducer(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    transducer = compiled(model)
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            coded = [transducer.encode(text.as_py() or "") for text in rows.column("text")]
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in coded])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    transducer = compiled(model)
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            decoded = transducer.decode(rows.column("ids"))
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with a column ids (array<int>): the pieces of each whole text.

    ``model`` is the content of a SentencePiece byte-pair model with byte fallback and no normalisation
    rules. A null or empty text has no ids. A column ids that is there already is replaced.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(partial(_encode, model=model), docs.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column decoded: the text that its ids stand for; null where ids is null.

    The text is the encoded one, except that U+2581 comes back as a space.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(partial(_decode, model=model), encoded.withColumn("decoded", F.lit(None).cast("string")).schema)
