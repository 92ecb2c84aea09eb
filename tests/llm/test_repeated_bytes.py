"""Repeated strings taken out of texts, against a count of every string."""

import random
from collections import Counter

import numpy as np
import pytest

from wxgrid.llm.repeated_bytes import multikey_quicksort, without_repeated_bytes

DOCS = "doc_id long, text string, one string, tests string"


def left(texts, length):
    """What is left of each text by counting all its strings."""
    data = [(text or "").encode() for text in texts]
    count = Counter(own[i : i + length] for own in data for i in range(len(own) - length + 1))
    for own in data:
        taken = {at for i in range(len(own) - length + 1) if count[own[i : i + length]] > 1 for at in range(i, i + length)}
        yield bytes(byte for at, byte in enumerate(own) if at not in taken), len({at for at in taken if at - 1 not in taken})


@pytest.mark.parametrize(("length", "letters"), [(7, "abcdefgh é"), (20, "ab é"), (200, "ab é")])
def test_bytes_left_equal_a_count_of_all_strings(spark, length, letters):
    choose = random.Random(length)
    word = lambda longest: "".join(choose.choices(letters, k=choose.randint(1, longest)))
    pool, rows = [word(3 * length) for _ in range(12)], []
    for k in range(100):
        parts = [choose.choice(pool) if choose.random() < 0.5 else word(2 * length) for _ in range(choose.randint(0, 5))]
        rows.append((choose.choice([k, k, 3, None]), "".join(parts)))
    rows += [(7, None), (8, ""), rows[5], rows[5], (9, "a" * 3 * length), (9, "b" * length), (10, "c" * (length + 1))]
    found = without_repeated_bytes(spark.createDataFrame([(*row, "clash", "clash") for row in rows], DOCS), length).collect()
    want = Counter((doc_id, *own) for (doc_id, _), own in zip(rows, left([text for _, text in rows], length), strict=True))
    assert Counter((row.doc_id, bytes(row.kept), len(row.spans)) for row in found) == want


def test_a_passage_of_very_long_texts(spark):
    """The texts are made up, longer than one piece, and share 300 letters at different places."""
    choose = random.Random(3)
    filler = lambda n: "".join(choose.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = filler(300)
    texts = [filler(1_500_000) + "<" + passage + ">" + filler(100), "(" + passage + ")" + filler(1_200_000)]
    found = without_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(row.kept).decode() for row in sorted(found)] == [text.replace(passage, "") for text in texts]


def test_no_texts(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_multikey_quicksort_orders_by_all_keys():
    choose = np.random.default_rng(1)
    keys = [choose.integers(0, 4, 500) for _ in range(4)]
    rows = np.stack(keys, axis=1)[multikey_quicksort(keys)]
    assert rows.tolist() == sorted(np.stack(keys, axis=1).tolist())
    assert len(multikey_quicksort([np.zeros(0), np.zeros(0)])) == 0
