"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. All stages but the last return
the columns of the documents table; a stage that shortens texts keeps `n_chars` right.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.line_dedup import drop_repeated_lines
from quotelens.llm.packing import pack, token_pieces
from quotelens.llm.similar_documents import similar_classes
from quotelens.llm.storage import read_table, stored
from quotelens.llm.substring_dedup import drop_repeated_passages
from quotelens.llm.toxicity import fit_on_labels
from quotelens.llm.vocabulary import read_tokenizer, tokenizer_path


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Rejects documents whose score reaches their language's threshold; the model is trained on the labels table."""
    model = fit_on_labels(docs, read_table(spark, tables, "labels"))
    return docs.where(~model.rejects(model.score("text"), F.col("lang")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps repeated lines only in the first document; a text may become empty."""
    return _with_length(drop_repeated_lines(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each similarity class; texts without words are one class."""
    copies = similar_classes(docs).where("doc_id != class_id").select("doc_id")
    empty = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("doc_id")
    first = empty.agg(F.min("doc_id").alias("first"))  # one row
    copies = copies.union(empty.join(F.broadcast(first), F.col("doc_id") > F.col("first")).select("doc_id"))
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Removes passages of 50 or more words that an earlier document has."""
    return _with_length(drop_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places the remaining texts in sequences of up to 4096 tokens."""
    return pack(token_pieces(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json"))))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table. Each result is written as Parquet before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
