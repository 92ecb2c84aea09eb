"""One job per question asked of a text corpus. Each takes a session and the folder of the corpus's
tables and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxgrid.llm.chat import format_turns, read_back, text_parts
from wxgrid.llm.mixing import mix_sources, words_taken
from wxgrid.llm.near_duplicates import near_duplicates
from wxgrid.llm.nearest import nearest
from wxgrid.llm.top_products import top_products
from wxgrid.llm.passages import repeated_passages
from wxgrid.llm.pieces import decode_pieces, encode_pieces
from wxgrid.llm.repeated_bytes import without_repeated_bytes
from wxgrid.llm.suffix_tree import score_texts
from wxgrid.llm.token_files import read_token_files, write_token_files
from wxgrid.llm.toxicity import fit_examples, held_out, score_toxicity
from wxgrid.llm.vectors import is_finite
from wxgrid.session import work_dir
from wxgrid.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back; ``turns`` has conv_id, turn, role and text."""
    return read_back(format_turns(turns.withColumn("parts", text_parts(F.col("text")))))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(documents, model).drop("text"), model)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in binary files of the whole corpus, with a checksum of them."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), 2, path)
    return read_token_files(spark, path)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return words_taken(mix_sources(read_table(spark, folder, "documents"))).drop("source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85% of their three-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of components in 64ths."""
    embeddings = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = embeddings.select("vec_id", whole.alias("vector"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the 10 nearest others found."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by the nearest examples among four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    scored = score_toxicity(documents, fit_examples(documents, labels.where(~held_out(5))))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a model of nine tenths of the documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(documents.withColumn("learn", ~held_out(10)))
    return scored.select("doc_id", held_out(10).alias("held_out"), *scored.columns[1:])


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that occur elsewhere too, with a digest of it."""
    left = without_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n_bytes"])
    return left.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
