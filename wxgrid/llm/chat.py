"""Chat formatting of messages with typed parts, and reading the formatted text back.

A visitor renders each kind of part: text is escaped, an image, audio or document part becomes a
placeholder in its place, and its reference and the number of tokens that the placeholder expands to
are recorded beside the text. Control strings inside texts get a ``~`` after their first character
(one more if they have some), so no text can open or close a turn, and taking one away restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
CONTROL = r"([<\[])(~*)(/?s>|\|[a-z]+\|>|/?INST\]|</?SYS>>)"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
OTHERS = ("ref", "width", "height", "seconds", "pages")
PATCH, AUDIO_TOKENS, PAGE_TOKENS = 14, 25, 256
TRAINED = "assistant"
_ESCAPED = re.compile(CONTROL.replace("(~*)", "~(~*)"))


def escape(text: Column) -> Column:
    """The text with its control strings made harmless; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, "$1~$2$3")


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """What a part of each kind adds to the formatted text, and how many tokens its placeholder stands for.

    A subclass may add kinds, each a method named after it that returns both as columns.
    """

    kinds = ("text", "image", "audio", "document")

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(0).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        patches = lambda side: F.ceil(F.greatest(F.coalesce(part[side], F.lit(0)), F.lit(1)) / PATCH)
        return F.lit("<|image|>"), patches("width") * patches("height")

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(0.0)), F.lit(0.0)) * AUDIO_TOKENS)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), (F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * PAGE_TOKENS).cast("long")

    def visit(self, part: Column) -> Column:
        """The part's kind, rendered text, reference and tokens; an unknown or null kind counts as text."""
        seen = None
        for kind in self.kinds[::-1]:
            rendered, tokens = getattr(self, kind)(part)
            one = F.struct(F.lit(kind).alias("kind"), rendered.alias("rendered"), part["ref"].alias("ref"), tokens.alias("tokens"))
            seen = one if seen is None else F.when(part["kind"] == kind, one).otherwise(seen)
        text, tokens = self.text(part)
        plain = F.struct(F.lit("text").alias("kind"), text.alias("rendered"), part["ref"].alias("ref"), tokens.alias("tokens"))
        return F.when(part["kind"].isin(*self.kinds), seen).otherwise(plain)


def text_parts(text: Column) -> Column:
    """The parts of a message that has nothing but a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(name) for name in OTHERS))).cast(f"array<{PART}>")


def joined_texts(parts: Column, kinds: Sequence[str]) -> Column:
    """The parts with neighbouring texts as one, so that no control string hides in where they meet."""
    is_text = lambda part: (part["kind"] == "text") | ~F.coalesce(part["kind"].isin(*kinds), F.lit(False))
    text = lambda part: F.coalesce(part["text"], F.lit(""))

    def add(before: Column, part: Column) -> Column:
        last = F.element_at(before, -1)
        joined = F.array(last.withField("text", F.concat(text(last), text(part))))
        both = F.when(F.size(before) > 0, is_text(last) & is_text(part)).otherwise(False)
        return F.when(both, F.concat(F.slice(before, 1, F.size(before) - 1), joined)).otherwise(F.concat(before, F.array(part)))

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.filter(parts, lambda part: F.lit(False)), add)).otherwise(parts)


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One formatted piece for each turn; a conversation's text is its pieces by turn, one after another.

    Reads conv_id (long), turn, role and parts (an array of PART); other columns are ignored. A null role,
    text or part list counts as empty. Returns conv_id, turn, formatted, loss_start and loss_chars (what of
    the piece is trained on: the content of assistant turns) and attachments: kind, ref and tokens of each
    placeholder in order. Pieces keep a conversation of any length from having to fit in one row.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    seen = F.transform(joined_texts(parts, visitor.kinds), visitor.visit)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", escape(F.col("role")).alias("role"), seen.alias("seen"))
    body = F.concat_ws("", F.transform("seen", lambda part: part["rendered"]))
    head = F.concat(F.lit(TURN), "role", F.lit(BODY))
    attachments = F.transform(F.filter("seen", lambda part: part["kind"] != "text"), lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens")))
    return rows.withColumn("body", body).select(
        "conv_id", "turn", F.concat(head, "body", F.lit(END)).alias("formatted"),
        F.length(head).alias("loss_start"), F.when(F.col("role") == TRAINED, F.length("body")).otherwise(0).alias("loss_chars"), attachments.alias("attachments"),
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    row = lambda: [(conv_id,), (n_turns,), (turns.hexdigest(),), (loss_chars,), (loss.hexdigest(),), (chars,)]
    record = lambda: pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row(), kinds, strict=True)], names)
    started, conv_id = False, None
    for batch in batches:
        for own, piece, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_chars")), strict=True):
            if not started or own != conv_id:
                if started:
                    yield record()
                started, conv_id, n_turns, loss_chars, chars = True, own, 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for turn in piece.split(TURN)[1:]:
                role, _, body = turn.partition(BODY)
                turns.update(f"{unescape(role)}\n{unescape(body.removesuffix(END))}\n".encode())
                n_turns += 1
            trained = unescape(piece[start : start + length]) if length else ""
            loss.update(trained.encode())
            loss_chars += len(trained)
            chars += len(piece)
    if started:
        yield record()


def read_back(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read from its text and loss mask alone.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for every turn), loss_chars and
    loss_sha256 (of all text that is trained on) and formatted_chars. Turns with the same number follow in
    the order of their text. A conversation streams through its task a batch at a time.
    """
    pieces = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_chars")
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
