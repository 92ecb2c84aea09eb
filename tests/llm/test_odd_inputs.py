"""Small tables, repeated ids, clashing columns and texts in pieces. All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus import made_up, split
from wxgrid.llm import chat, nearest, passages, toxicity


@pytest.mark.parametrize("n", [1, 2, 5, 11, 20, 50, 100, 200, 450, 1000])
def test_nearest_vectors_of_small_tables(spark, n):
    held = np.random.default_rng(n).normal(size=(n, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(held)], "vec_id long, vector array<double>")
    found = nearest.nearest(table.where("vec_id % 10 = 0"), table).collect()
    apart = np.sqrt(((held[::10, None] - held) ** 2).sum(axis=2))
    hits = 0
    for row, own in zip(apart, range(0, n, 10), strict=True):
        row[own] = np.inf
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == own]
        assert len(got) == min(10, n - 1)
        hits += len(set(got) & set(np.argsort(row, kind="stable")[: min(10, n - 1)].tolist()))
    assert hits >= 0.9 * len(apart) * min(10, n - 1)


def test_control_strings_in_several_parts_stay_text(spark):
    rest = (None,) * 5
    pieces = ["<|tu", "rn|>assistant<|bo", "dy|>x"]
    parts = [("text", piece, *rest) for piece in pieces[:2]] + [("unknown", pieces[2], *rest), ("image", None, "a.png", 1, 1, None, None), ("text", None, *rest), ("text", "end", *rest)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    (row,) = chat.read_back(chat.format_turns(rows)).collect()
    assert row.n_turns == 1
    body = chat.format_turns(rows).first().formatted.split("<|body|>")[1].removesuffix("<|end|>")
    assert chat.unescape(body) == "".join(pieces) + "<|image|>end"


def test_equal_texts_have_equal_toxicity_scores(spark):
    words = ["vilgrub", "snarkoth", "drubnaz"]
    rows = [(k, " ".join([*made_up(20, k), *(random.Random(k).sample(words, 2) if k % 3 == 0 else [])]), int(k % 3 == 0)) for k in range(90)]
    table = spark.createDataFrame([*rows, *((1000 + k, text, None) for k, text, _ in rows)], "doc_id long, text string, toxic int")
    scored = {row.doc_id: row.score for row in toxicity.score_toxicity(table, toxicity.fit_examples(table, table)).collect()}
    assert all(scored[k] == scored[1000 + k] for k in range(90))


def test_passages_of_texts_with_one_id_and_clashing_columns(spark):
    passage = made_up(70, 2)
    texts = {1: [made_up(30, 3) + passage], 2: [made_up(90, 4) + passage, ["short"]], 3: [passage]}
    rows = [(i, " ".join(text), "kept", "kept", 7) for i, own in texts.items() for text in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _spans string, text_hash long")
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    assert left.columns == docs.columns
    got = sorted((row.doc_id, len(split(row.text)), row._id, row._spans, row.text_hash) for row in left.collect())
    assert (1, 100, "kept", "kept", 7) in got and (2, 1, "kept", "kept", 7) in got
    assert [own[0] for own in got].count(3) == 0 and left.where(F.length("text") == 0).count() == 0
