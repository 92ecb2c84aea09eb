"""Repairing conversations whose turns are missing, repeated, cut off or under the wrong role.

A whole conversation is an optional system turn and then pairs of a user's and an assistant's turn. The cheapest edits
that make one are found by weighted CYK parsing. The grammar's symbols are pairs of states, "leads from p to q", and its
rules are <p,q> -> <p,r> <r,q>, so it is in Chomsky normal form. Each span of turns has a cell with the least
(cost, edits) of every symbol. As every split of a span gives the same cell under these rules, spans are joined
bottom-up by doubling length, which takes a conversation of any length in proportion to its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
WHOLE = (START, AFTER_ASSISTANT)
# Where a turn leads, by the initial of its role.
LEADS = {"s": {START: AFTER_SYSTEM}, "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, "a": {AFTER_USER: AFTER_ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
NONE = hashlib.sha256().hexdigest()
SPACE = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(one: Cell, other: Cell) -> Cell:
    """The cell of two neighbouring spans together.

    Of equal costs the least edits win. Neither can be the beginning of the other, as each further edit that takes no
    turn costs something, so what follows never changes which one is less.
    """
    cell: Cell = {}
    for (p, r), (cost, edits) in one.items():
        for (s, q), (cost_after, edits_after) in other.items():
            if r == s:
                best = (cost + cost_after, edits + edits_after)
                if (p, q) not in cell or best < cell[p, q]:
                    cell[p, q] = best
    return cell


def _insertions() -> Cell:
    """What can be inserted between two turns: the closure of single insertions."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for role in ROLES:
        cell |= {lead: (INSERT_COST, INSERT) for lead in LEADS[role].items()}
    while (wider := join_cells(cell, cell)) != cell:
        cell = wider
    return cell


INSERTIONS = _insertions()


@lru_cache
def turn_cell(sign: str) -> Cell:
    """The cell of one turn and what may be inserted around it; see ``turn_signs`` for ``sign``."""
    cell: Cell = {(p, p): (DELETE_COST, DELETE) for p in range(4)}
    if sign != "x":
        extra = TRUNCATED_COST if sign.isupper() else 0
        for role in ROLES:
            cell |= {lead: (REROLE_COST + extra, REROLE) for lead in LEADS[role].items()}
        cell |= {lead: (extra, KEEP) for lead in LEADS.get(sign.lower(), {}).items()}
    return join_cells(join_cells(INSERTIONS, cell), INSERTIONS)


def cheapest_edits(signs: str) -> tuple[int, str]:
    """The least cost, and the edits in order, that make a whole conversation of turns with these signs."""
    spans = [turn_cell(sign) for sign in signs]
    while len(spans) > 1:
        spans = [join_cells(*spans[at : at + 2]) if at + 1 < len(spans) else spans[at] for at in range(0, len(spans), 2)]
    return min(spans[0][START, q] for q in WHOLE if (START, q) in spans[0]) if spans else (0, "")


_known_edits = lru_cache(1 << 14)(cheapest_edits)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_known_edits(signs) if len(signs) < 32 else cheapest_edits(signs) for signs in batch.column("signs").to_pylist()]
        added = {"cost": pa.array([cost for cost, _ in found], pa.int64()), "audit": pa.array([edits for _, edits in found], pa.string())}
        kept = [name for name in batch.schema.names if name != "signs"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *added.values()], [*kept, *added])


def _signed(turns: DataFrame) -> DataFrame:
    """The turns in order with their place, first fault and sign.

    A sign is the role's initial (o for others), upper-case for a truncated text, or x for a turn that has to go.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select(
        "*", F.row_number().over(order).cast("long").alias("place"), F.lag("turn").over(order).alias("_turn"), F.lag(F.left("role", F.lit(1))).over(order).alias("_initial"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("_same"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "_same").orderBy("place")) > 1
    visible = F.rtrim("text", F.lit(SPACE))
    fault = F.when(visible == "", "blank").when(seen, "duplicate").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*LEADS), initial).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))
    illegal = F.col("_initial").isNotNull() & ~F.concat("_initial", initial).isin("su", "ua", "au")
    return rows.withColumn("fault", fault).select("conv_id", "turn", "place", "role", "text", "fault", sign.alias("sign"), new.alias("new_turn"), illegal.alias("illegal"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from rows that give each conversation's edits and then its turns in order."""
    names, kinds = ["conv_id", "place", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    conv_id, state, place, edits = None, START, 0, iter("")
    out: list[tuple] = []

    def add(role: str, text: str, initial: str) -> None:
        nonlocal state, place
        state, place = LEADS[initial][state], place + 1
        out.append((conv_id, place, role, text))

    def finish() -> None:
        for _ in edits:  # only insertions are left after the last turn
            wanted = "a" if state == AFTER_USER else "u"
            add(ROLES[wanted], "", wanted)

    for batch in batches:
        for own, role, text, audit in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "audit")), strict=True):
            if audit is not None:
                finish()
                conv_id, state, place, edits = own, START, 0, iter(audit)
                continue
            for edit in edits:
                wanted = "a" if state == AFTER_USER else "u"
                if edit == INSERT:
                    add(ROLES[wanted], "", wanted)
                    continue
                if edit != DELETE:
                    add(role if edit == KEEP else ROLES[wanted], text, role[0] if edit == KEEP else wanted)
                break
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
            out.clear()
    finish()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation with the cheapest edits that mend it, and the mended turns.

    Reads conv_id, turn, role and text; other columns are ignored, null roles and texts are empty, null turns come
    first, turns with the same number follow by role and text, and rows without conv_id are left out.
    ``conversations`` (conv_id) names conversations that may have no turns; they are whole.

    The first table has a row per conversation: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated turns (the first that holds), illegal (neighbouring roles that can't follow each
    other), cost and audit (K keep, R other role, D delete, I insert; of equally cheap edits the least as text). The
    second has conv_id, place, role and text, with the turns of a conversation together and in order.

    Texts stream through tasks a batch at a time; a conversation only has to fit in one as a letter for each turn.
    """
    rows = materialize(_signed(turns), "signed-turns")
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "sign"))), lambda turn: turn["sign"]), "").alias("signs"),
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        counts = {name: 0 for name in found.columns[1:-1]}
        found = named.join(found, "conv_id", "left").fillna(counts | {"signs": ""})
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    report = materialize(found.mapInArrow(_parse, schema), "repairs")
    edits = report.select("conv_id", F.lit(0).cast("long").alias("place"), "audit")
    steps = rows.select("conv_id", "place", "role", "text").unionByName(edits, allowMissingColumns=True)
    return report, steps.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply, "conv_id long, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest, done = None, None, []
    for batch in batches:
        for own, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            if digest is None or own != conv_id:
                if digest is not None:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.int64(), pa.string()))], ["conv_id", "repaired_sha256"])
        done = []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The first table of ``repair_turns`` with a digest of each mended conversation: its lines "role:text"."""
    report, mended = repair_turns(turns, conversations)
    digests = mended.mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    return report.join(digests, "conv_id", "left").fillna({"repaired_sha256": NONE})
