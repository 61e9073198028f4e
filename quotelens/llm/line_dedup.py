"""Removes lines that repeat across documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table, stored
from .text import by_bytes

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and with A-Z in lower case; none for short lines."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _document_lines(min_chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            ids, keys = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                own = {_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("id").type), pa.array(keys, pa.binary())], ["id", "key"])

    return run


def _without(min_chars: int):
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(keys or ())
            rest = [x for x in lines if _key(x, min_chars) not in gone] if gone else lines
            kept.append(None if text is None else b"\n".join(rest).decode("utf-8", "replace"))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(rest))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stats_col: str | None = None, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` without the lines that at least `min_documents` documents have, but for the one with the smallest id.

    Lines are compared without outer ASCII white space and with A-Z in lower case. Those of fewer than
    `min_chars` characters always stay. All copies stay in the document with the smallest id; the other
    lines keep their order. Line hashes are counted per document, so a line in a third of all documents
    is combined in every task before the shuffle.

    Defined cases: a null text stays null and counts as one empty line; a text may become empty, its
    row stays; rows with a null id keep their text and don't count as documents; rows with the same id
    count as one document. `stats_col` names a struct column to add (n_lines, n_dropped); a column of
    that name in `docs` is replaced. Other columns pass unchanged.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("rest"))
    id_type = rows.schema["id"].dataType.simpleString()
    lines = rows.select("id", "text").where("id IS NOT NULL").mapInArrow(_document_lines(min_chars), f"id {id_type}, key binary")
    # Stored, so that both sides of the join are shuffled for it and Spark can split the task of a very common line.
    repeated = stored(lines.groupBy("key").agg(F.min("id").alias("owner"), F.count_distinct("id").alias("n_documents")).where(F.col("n_documents") >= min_documents).select("key", "owner"))
    dropped = lines.join(repeated, "key").where("id > owner").groupBy("id").agg(F.collect_set("key").alias("dropped"))
    cleaned = F.arrow_udf(_without(min_chars), "text string, n_lines long, n_dropped long")
    out = rows.join(dropped, "id", "left").select("rest", cleaned("text", "dropped").alias("cleaned"))
    columns = [F.col("cleaned.text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns if c != stats_col]
    return out.select(*columns, *([F.struct("cleaned.n_lines", "cleaned.n_dropped").alias(stats_col)] if stats_col else []))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the documents table: lines, dropped lines and the SHA-256 of the remaining text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    out = drop_repeated_lines(docs, stats_col="lines")
    return out.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
