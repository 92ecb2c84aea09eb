"""The trie of shared beginnings, against sets of all beginnings. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from wxgrid.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_turns(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [own[2:] for own in sorted(turns[conv_id])] for conv_id in turns}


def all_nodes(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for own, ids in members.items():
        inside = [other for other in members if other[: len(own)] == own]
        children = [other for other in inside if len(other) == len(own) + 1]
        leaves = [other for other in inside if not any(longer[:-1] == other for longer in inside if longer)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in inside if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(own))
        parent = min(members[own[:-1]]) if own else None
        nodes.add((min(ids), len(own), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("container_turns", [1, 12, 100_000])
def test_nodes_equal_all_beginnings(spark, container_turns):
    choose = random.Random(2)
    rows = []
    for conv_id in range(90):
        shared = [("system", "be kind")] * (conv_id % 3 > 0) + [("user", "hallo é")] * (conv_id % 4)
        own = [(choose.choice(["user", "assistant", None]), choose.choice(["a", "b", "", None])) for _ in range(choose.randint(0, 4))]
        rows += [(conv_id * 7 % 90, turn, *said) for turn, said in enumerate(shared + own)]
    rows += [(200, None, "user", "no number"), (200, 3, "user", "x"), (200, 3, "user", "x"), (200, 3, None, "x"), (None, 1, "user", "no conversation")]
    rows += [(-5, turn, "user", "long") for turn in range(300)] + [(-6, turn, "user", "long" if turn < 250 else "other") for turn in range(300)]
    conversations = {conv_id: [] for conv_id in (300, 301)} | conversation_turns(rows)
    named = spark.createDataFrame([(i,) for i in [*conversations, None, 300]], "conv_id long")
    found = prefix_trie(spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS), named, container_turns).select(COLUMNS).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == all_nodes(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
