"""Prepares a corpus for training a language model, in five stages over all its documents.

Toxic documents go, one of each group of near duplicates stays, passages that an earlier document has are
taken out, the sources are mixed to their target weights, and the texts are encoded as SentencePiece ids.
Each stage's result is written under the shared checkpoint folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxgrid.llm.columns import unused
from wxgrid.llm.jobs import tokenizer_file
from wxgrid.llm.mixing import mixed_documents
from wxgrid.llm.near_duplicates import near_duplicates
from wxgrid.llm.passages import repeated_passages, without_passages
from wxgrid.llm.pieces import encode_pieces
from wxgrid.llm.toxicity import fit_examples, score_toxicity
from wxgrid.session import materialize
from wxgrid.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not.

    Null and empty texts count as clean. Equal texts stay or go together, whatever their ids and other columns.
    """
    model = fit_examples(docs, read_table(spark, folder, "labels"))
    score, evidence = unused(docs.columns, "_score"), unused(docs.columns, "_evidence")
    return score_toxicity(docs, model, (score, evidence)).where(F.col(score) < 0.5).drop(score, evidence)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group, and repeated rows once.

    Null and empty texts are alike to nothing, so each id keeps one row of them.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes passages out of all documents but the first that has them.

    A document goes if no word is left of it; null and short texts stay as they are.
    """
    return without_passages(docs, materialize(repeated_passages(docs), "passages"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks, sources interleaved.

    A null source is a source of its own. Texts without words add nothing to a mix and go.
    """
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the ids of each text; a null or empty one has none."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
