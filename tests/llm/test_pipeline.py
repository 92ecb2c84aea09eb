"""The whole pipeline and each stage of it, on a small made-up corpus with odd rows."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.test_corpus import made_up, split
from wxgrid.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score string, _pass string"
MARKED = ["vilgrub", "snarkoth", "drubnaz", "plonkwit"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Marked words stand for toxic ones. Documents 0-299 are single, 300-304 near copies; 310 and 311 share a passage."""
    choose, rows, labels = random.Random(9), [], []
    for k in range(300):
        words = made_up(80, 1000 + k)
        if k % 5 == 0:
            words[10:13] = choose.sample(MARKED, 3)
        rows.append((k, " ".join(words), "web" if k % 3 else "books"))
        labels.append((k, None, int(k % 5 == 0)))
    base = made_up(400, 5)
    rows += [(300 + k, " ".join([*base[:-1], f"end{k}"]), "web") for k in range(5)]
    passage = made_up(70, 6)
    rows += [(310, " ".join(made_up(50, 7) + passage), "web"), (311, " ".join(passage + made_up(50, 8)), None)]
    rows += [(320, None, "web"), (321, "", None), (322, " \n", "web"), (310, " ".join(made_up(50, 7) + passage), "web")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, text, "en", source, "own", "own") for i, text, source in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "piece encoding":
            assert docs.columns == before.columns
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = [(row.doc_id, row.text) for row in docs.collect()]
        assert {(row.score, row._pass) for row in docs.collect()} == {("own", "own")}
    ids = {name: {i for i, _ in rows} for name, rows in kept.items()}
    assert ids["toxicity"] == {k for k in range(300) if k % 5} | set(range(300, 305)) | {310, 311, 320, 321, 322}
    assert ids["toxicity"] - ids["near duplicates"] == {301, 302, 303, 304}
    assert len(kept["near duplicates"]) == len(ids["near duplicates"])
    texts = dict(kept["repeated passages"])
    assert len(split(texts[310])) == 120 and split(texts[311]) == split(" ".join(made_up(50, 8)))
    assert ids["source mixture"] <= ids["repeated passages"] - {320, 321, 322}


def test_ids_of_the_whole_run(spark, folder):
    library = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(row.ids == library.encode(row.text) for row in rows)


def test_a_run_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
