"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks of words.

The sources' shares lie side by side on a line of equal slots. The van der Corput sequence visits the
slots so that every stretch of the schedule holds each source in proportion to its share. The n-th slot
of a source takes the n-th block of the source's documents, which are in shuffled order and start again
when all are used. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.llm.columns import unused
from wxgrid.llm.words import WORD
from wxgrid.session import materialize

SLOTS = 1 << 16
BINS = 1024
PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Words to take from each source: source, number (from 0), source_size, target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the size of all. No target
    exceeds PASSES times its source's size; what that cuts off is shared out again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source from here on.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double")
    sources = sources.withColumn("number", place).withColumn("weight", weight).withColumn("most", PASSES * F.col("source_size"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The words a unit of weight gets if just the sources before this one are held at their most.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level)
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return sources.select("source", "number", "source_size", target.alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """The slots in the order they are visited: number (of the source), turn (from 0 in each source), slot, block
    (its words).

    There are SLOTS slots and at most one more for each source, whatever the size of the corpus.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    block = F.greatest(F.lit(1), F.ceil(F.sum("target").over(everything) / SLOTS)).cast("long")
    sources = targets.withColumn("block", block).withColumn("n", F.ceil(F.round("target") / F.col("block")).cast("long")).where("n > 0")
    ends = F.sum("n").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0))
    bits = F.ceil(F.log2(F.greatest(F.lit(2), F.sum("n").over(everything)))).cast("int")
    sources = sources.withColumn("end", ends).withColumn("bits", bits)
    points = sources.select("number", "block", "bits", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("point"))
    # The sequence's n-th point has n's binary digits in reverse, so this is when a point is visited.
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    points = points.withColumn("slot", slot)
    turn = F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    return points.select("number", turn.cast("long").alias("turn"), "slot", "block")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The pieces of documents that a mix takes, in slots of equal size.

    Reads doc_id (long), source and text; other columns are ignored. Returns one row for each part of a
    document in a slot: row (one for each input row), doc_id, size, source, source_size, target, slot,
    pass (0 for a document's first use), first_word and n_words. A document that isn't taken, or has no
    words, has one row without a slot and with 0 words. Repeated rows count as separate documents. Each
    source's words sum up to its target, rounded to a whole word, and the result is the same on every run.

    Positions in a source are summed up in BINS bins, so a source with a third of all rows is spread out.
    """
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(sizes.withColumn("mixed", F.xxhash64("doc_id", F.lit("order"))).withColumn("bin", F.pmod("mixed", F.lit(BINS))), "sizes")
    targets = materialize(source_targets(sizes, weights), "targets")
    slots = materialize(schedule(targets), "schedule")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    bins = rows.groupBy("number", "bin").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("number", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "bin").orderBy("mixed", "doc_id", "size")
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.withColumn("row", F.xxhash64("number", "bin", F.row_number().over(inside))).withColumn("before", before)
    rows = rows.join(bins, ["number", "bin"]).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
    # Where this pass over the document begins and ends in the source's endless stream.
    begin = F.col("offset") + F.col("before") + F.col("pass") * F.col("source_size")
    rows = rows.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), F.round("target").cast("long")))
    block = F.lit(slots.agg(F.max("block")).first()[0] or 1)
    turns = F.when(F.col("end") > F.col("begin"), F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))
    rows = rows.where("pass = 0 or end > begin").withColumn("turn", F.explode_outer(turns)).join(slots, ["number", "turn"], "left")
    first = F.when(F.col("turn").isNotNull(), F.greatest("begin", F.col("turn") * block))
    n_words = F.coalesce(F.least("end", (F.col("turn") + 1) * block) - first, F.lit(0))
    return rows.select("row", "doc_id", "size", "source", "source_size", "target", "slot", "pass", (first - F.col("begin")).alias("first_word"), n_words.alias("n_words"))


def words_taken(pieces: DataFrame) -> DataFrame:
    """One row a document of a mix: doc_id, size, source, source_size, target, taken (words, repeats counted)."""
    keys = ["row", "doc_id", "size", "source", "source_size", "target"]
    return pieces.groupBy(*keys).agg(F.sum("n_words").alias("taken")).drop("row")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``: once for each pass that takes at least half of
    the document's words, in the order of the schedule, so that every stretch of the output holds the sources
    in proportion to their targets."""
    pieces = mix_sources(docs, weights)
    passes = pieces.where("n_words > 0").groupBy("row", "doc_id", "source", "size", "pass").agg(F.sum("n_words").alias("n"), F.min("slot").alias("slot")).where("2 * n >= size")
    slots = passes.groupBy("row", "doc_id", "source").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    # Repeated rows can't be told apart, so all are taken as often as the one that is taken most.
    slots = slots.groupBy("doc_id", "source").agg(F.max(F.struct(F.size("slots").alias("n"), "slots"))["slots"].alias("slots"))
    same = docs["doc_id"].eqNullSafe(slots["doc_id"]) & docs["source"].eqNullSafe(slots["source"])
    slot = unused(docs.columns, "_slot")
    taken = docs.join(slots, same).select(docs["*"], F.explode("slots").alias(slot))
    return taken.repartitionByRange(slot, "doc_id").sortWithinPartitions(slot, "doc_id").drop(slot)
