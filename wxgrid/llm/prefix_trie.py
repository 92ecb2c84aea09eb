"""The trie of all beginnings that conversations share, built as a burst trie.

Each distinct conversation is a path of turn ids. Paths are held in containers, one below each head of the trie. A
container with too many turns bursts: the turns that all its paths share become heads, and its paths go to new
containers by their next turn. What is left is sorted, and each container is swept into nodes by one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.session import materialize

CONTAINER_TURNS = 50_000
ID = 16  # bytes of a turn's id in a path
NONE = hashlib.sha256().hexdigest()
_PATHS = "path binary, sizes array<long>, n_convs long, least long, ends string"
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (the ids of its turns, by turn) and sizes (UTF-8 bytes of their texts).

    Turns with the same number follow by role and text. ``conversations`` names conversations that may have no turn.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    own = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    steps = rows.select("conv_id", F.struct(place.alias("place"), own.alias("id"), F.octet_length("text").cast("long").alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct(), allowMissingColumns=True)
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    ids = F.unhex(F.array_join(F.transform("steps", lambda step: step["id"]), ""))
    return paths.select("conv_id", ids.alias("path"), F.transform("steps", lambda step: step["size"]).alias("sizes"))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path once, from rows sorted by path and conv_id; equal ones stream by, whatever their number."""
    names = ["path", "sizes", "n_convs", "least", "ends"]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    path, done, ends = None, [], hashlib.sha256()
    for batch in batches:
        for conv_id, own, sizes in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist(), batch.column("sizes"), strict=True):
            if own == path:
                done[-1][2] += 1
                ends.update(b",")
            else:
                if done:
                    done[-1][4] = ends.hexdigest()
                path, ends = own, hashlib.sha256()
                done.append([own, sizes.as_py(), 1, conv_id, None])
            ends.update(str(conv_id).encode())
        if len(done) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*done[:-1], strict=True), kinds, strict=True)], names)
            done = done[-1:]
    if done:
        done[-1][4] = ends.hexdigest()
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*done, strict=True), kinds, strict=True)], names)


def sweep(container: list[dict]) -> list[tuple]:
    """The nodes of one container, its top first; ``container`` holds its paths in order."""
    top, above = container[0]["depth"], container[0]["above"]
    nodes, branch, last = [], [], None
    for own in container:
        path, length = own["path"], len(own["path"]) // ID
        if last is not None:
            shared = len(os.path.commonprefix([last, path])) // ID
            del branch[shared - top + 1 :]
        for depth in range(top + len(branch), length + 1):
            size = own["sizes"][depth - 1] if depth else 0
            # parent, depth, smallest member, members, children, leaves, bytes of the last text, saved bytes, ends
            nodes.append([branch[-1] if branch else None, depth, own["least"], 0, 0, 0, size, 0, NONE])
            branch.append(len(nodes) - 1)
        node = nodes[branch[-1]]
        node[2], node[3], node[8] = min(node[2], own["least"]), own["n_convs"], own["ends"]
        last = path
    for node in reversed(nodes):
        node[5] = node[5] or 1
        node[7] += (node[3] - 1) * node[6]
        if node[0] is not None:
            parent = nodes[node[0]]
            parent[2] = min(parent[2], node[2])
            parent[3] += node[3]
            parent[4] += 1
            parent[5] += node[5]
            parent[7] += node[7]
    return [(n[2], n[1], above if n[0] is None else nodes[n[0]][2], n[3], n[4], n[5], n[7], n[8], n[0] is None) for n in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers of a partition, whose paths come in order."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "top"]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.bool_()]
    record = lambda nodes: pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*nodes, strict=True), kinds, strict=True)], names)
    head, container, nodes = None, [], []
    for batch in batches:
        for own in batch.to_pylist():
            if own["path"][: own["depth"] * ID] != head or own["depth"] != container[0]["depth"]:
                nodes += sweep(container) if container else []
                head, container = own["path"][: own["depth"] * ID], []
                if len(nodes) >= CONTAINER_TURNS:
                    yield record(nodes)
                    nodes = []
            container.append(own)
    if container:
        yield record(nodes + sweep(container))


def _burst(paths: DataFrame, container_turns: int) -> tuple[DataFrame, list[DataFrame]]:
    """The paths in containers of at most about ``container_turns`` turns, and the heads above them, a table a round."""
    head = F.expr(f"substring(path, 1, {ID} * depth)")
    length = F.octet_length("path") / ID
    open_paths = paths.select("*", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("above"))
    kept, rounds = [], []
    while True:
        sizes = open_paths.groupBy("depth", head.alias("head")).agg(
            F.sum(length - F.col("depth") + 1).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"),
            F.min("least").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("above").alias("parent_conv_id"), F.min_by("sizes", "path").alias("sizes"),
        )
        same = lambda k: F.substring(F.col("low"), F.lit(1), k * ID) == F.substring(F.col("high"), F.lit(1), k * ID)
        shorter = F.least(F.octet_length("low"), F.octet_length("high")) / ID
        shared = F.size(F.filter(F.sequence(F.lit(0), shorter.cast("int")), same)) - 1
        large = sizes.where((F.col("turns") > container_turns) & (F.col("low") != F.col("high"))).withColumn("shared", shared)
        large = materialize(large.drop("low", "high", "turns"), "heads")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*kept, open_paths]), rounds
        named = open_paths.withColumn("head", head)
        kept.append(named.join(large, ["depth", "head"], "left_anti").drop("head"))
        inside = named.join(large.select("depth", "head", "shared", "conv_id"), ["depth", "head"])
        ending = inside.where(length == F.col("shared")).select("depth", "head", F.col("ends").alias("ends_sha256"))
        rounds.append(large.join(ending, ["depth", "head"], "left"))
        deeper = inside.where(length > F.col("shared")).withColumns({"depth": F.col("shared") + 1, "above": F.col("conv_id")})
        open_paths = materialize(deeper.select(open_paths.columns), "containers")


def _head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of one round's heads, of which ``below`` has the children; each head is a chain of shared turns."""
    sums = below.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("shared")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
    )
    nodes = heads.join(sums, ["conv_id", "shared"]).withColumn("first", F.col("depth")).withColumn("depth", F.explode(F.sequence("first", "shared")))
    texts = F.when(F.col("shared") > 0, F.slice("sizes", F.greatest("depth", F.lit(1)), F.col("shared") - F.greatest("depth", F.lit(1)) + 1))
    own = F.coalesce(F.aggregate(texts, F.lit(0).cast("long"), lambda total, size: total + size), F.lit(0))
    last, top = F.col("depth") == F.col("shared"), F.col("depth") == F.col("first")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.when(top, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * own).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(NONE))).otherwise(NONE).alias("ends_sha256"), top.alias("top"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one (depth 0) included.

    Reads conv_id, turn, role and text; other columns are ignored, null roles and texts are empty, null turns come
    first, turns with the same number follow by role and text, and rows without conv_id are left out.
    ``conversations`` (conv_id) names conversations that may have no turns. No conversations give no rows.

    Returns conv_id (the smallest conversation that begins so) and depth, which together name a node;
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (of its subtree), saved_tokens (bytes of text
    that the subtree holds once instead of for every conversation) and ends_sha256 (digest of the ascending, comma-joined
    conv_ids that end here).

    A conversation is held as 16 bytes and a size for each turn, so the longest one has to fit in a task in that form.
    Any number of conversations may be alike.
    """
    rows = conversation_paths(turns, conversations).repartition("path").sortWithinPartitions("path", "conv_id")
    paths, heads = _burst(materialize(rows.mapInArrow(_distinct, _PATHS), "paths"), container_turns)
    head = F.expr(f"substring(path, 1, {ID} * depth)")
    swept = paths.repartition("depth", head).sortWithinPartitions("path").mapInArrow(_sweep, _NODES + ", top boolean")
    nodes = [materialize(swept, "nodes")]
    below = nodes[0].where("top")
    for these in reversed(heads):
        nodes.append(materialize(_head_nodes(these, below), "head-nodes"))
        below = below.unionByName(nodes[-1].where("top"))
    return reduce(DataFrame.unionByName, nodes).drop("top")
