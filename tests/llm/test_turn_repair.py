"""Repaired conversations, against a search over all edits. All conversations are made up."""

import hashlib
import heapq
import itertools
import re
from collections import defaultdict

from wxgrid.llm.turn_repair import cheapest_edits, repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string, sign string, place string"


def by_search(signs):
    """The cheapest edits by trying whole sequences of edits in order of their cost and text."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        following = [(2, "I", 0, role) for role in "ua"]
        if at < len(signs):
            sign, extra = signs[at], signs[at].isupper()
            following.append((3, "D", 1, ""))
            if sign != "x":
                following += [(2 + extra, "R", 1, role) for role in "ua"] + [(int(extra), "K", 1, sign.lower())]
        for more, edit, taken, role in following:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, at + taken, roles + role))


def test_edits_equal_a_search_over_all_edits():
    for length in range(5):
        for signs in itertools.product("suaUAox", repeat=length):
            assert cheapest_edits("".join(signs)) == by_search("".join(signs)), signs
    for signs in ("suauauxaouau", "aaaaaaaa", "uuuuuuuuu", "UUxAsAuoa"):
        assert cheapest_edits(signs) == by_search(signs)


def test_a_very_long_conversation_costs_nothing_to_keep():
    assert cheapest_edits("s" + "ua" * 20_000) == (0, "K" * 40_001)


def test_faults_edits_and_mended_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hallo?"), (1, 2, "assistant", "Hallo! "),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "cut of"),
        (3, 1, "user", " \n"), (3, 2, "user", "Again."), (3, 2, "user", "Again."), (3, 3, "assistant", "Yes."),
        (4, None, None, None), (5, None, "user", "No number."), (5, 7, "tool", "Result."), (None, 1, "user", "No conversation."),
    ]
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS)
    named = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6)], "conv_id long")
    report, mended = repair_turns(turns, named)
    assert sorted(map(tuple, report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 3, 0, 0, 1, 1, 3, "KIKK"), (3, 0, 1, 1, 0, 2, 6, "DKDK"),
        (4, 0, 1, 0, 0, 0, 3, "D"), (5, 0, 0, 0, 0, 1, 2, "KR"), (6, 0, 0, 0, 0, 0, 0, ""),
    ]
    said = defaultdict(list)
    for row in sorted(mended.collect()):
        said[row.conv_id].append(f"{row.role}:{row.text}")
    assert said[2] == ["user:One.", "assistant:", "user:Two.", "assistant:cut of"]
    assert said[3] == ["user:Again.", "assistant:Yes."] and said[5] == ["user:No number.", "assistant:Result."]
    digests = {row.conv_id: row.repaired_sha256 for row in repair_report(turns, named).collect()}
    assert digests == {i: hashlib.sha256("\n".join(said[i]).encode()).hexdigest() for i in range(1, 7)}


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
