"""Removes long passages that repeat across documents, through a compacted De Bruijn graph of word runs.

The edges of the graph are all runs of 50 consecutive words. There is one for almost every word of the
corpus, so they are never written out one by one. Neighbouring edges that share their smallest 15-word run
(their anchor) form a path, and a path is one row: its anchor, a hash of all its words and its document.

- An anchor found in one document only has no repeated edges.
- If all paths of an anchor have the same words, the path doesn't branch: one row stands for all its edges,
  and the copies are compacted by aggregation before any shuffle.
- If they differ, the graph branches there, as at the ends of a copied passage. Only these paths are split
  into single edges, which are compared one by one.

Every edge lies on exactly one path and equal edges have equal anchors, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table, stored
from .text import Rolling, WordHasher, by_bytes, byte_slices, text_bytes

EDGE_WORDS = 50
ANCHOR_WORDS = 15


class Paths(NamedTuple):
    """Paths of some texts: anchor and content hashes, first and end edge, and the text of each path."""

    anchors: np.ndarray
    contents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


class Graph:
    """Finds the edges and paths of texts. An edge is named by the place of its first word."""

    def __init__(self, edge_words: int, anchor_words: int) -> None:
        self.edge_words, self.anchor_words = edge_words, anchor_words
        self.hasher, self.rolling, self.anchor_rolling = WordHasher(), Rolling(0xD1342543DE82EF95), Rolling(0xAF251AF3B0F025B5)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Paths:
        self.words = words = self.hasher.words(data, offsets)
        n, text = len(words.hashes), words.text_of_word
        if n < self.edge_words:
            none = np.zeros(0, dtype=np.int64)
            return Paths(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
        at = np.arange(n - self.anchor_words + 1)
        least = self.anchor_rolling.ranges(words.hashes, at, at + self.anchor_words)
        span, done = self.edge_words - self.anchor_words + 1, 1
        while done < span:  # the minimum over `span` neighbours, doubling what is covered
            step = min(done, span - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        edges = np.flatnonzero(text[: len(least)] == text[self.edge_words - 1 :])
        anchors = least[edges]
        new = np.ones(len(edges), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (edges[1:] != edges[:-1] + 1)
        first = np.flatnonzero(new)
        starts, ends = edges[first], edges[np.append(first[1:], len(edges)) - 1] + 1 if len(edges) else edges
        return Paths(anchors[first], self.rolling.ranges(words.hashes, starts, ends + self.edge_words - 1), starts, ends, text[starts])

    def edges(self, paths: Paths, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The single edges of the chosen paths: path, first word and content hash."""
        counts = (paths.ends - paths.starts)[chosen]
        path = np.repeat(chosen, counts)
        starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + paths.starts[path]
        return path, starts, self.rolling.ranges(self.words.hashes, starts, starts + self.edge_words)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every element of a column of long lists, as unsigned numbers."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _keys(rows: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Records that compare as a whole, for membership tests."""
    return np.rec.fromarrays([rows.astype(np.int64), *values])


def _among(items: np.recarray, found: np.recarray) -> np.ndarray:
    """Whether each item is among those found."""
    if not len(items) or not len(found):
        return np.zeros(len(items), dtype=bool)
    _, numbers = np.unique(np.concatenate([found, items]), return_inverse=True)
    return np.isin(numbers[len(found) :], numbers[: len(found)])


def _all_paths(graph: Graph):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            paths = graph.read(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(paths.texts)), _signed(paths.anchors), _signed(paths.contents)], ["id", "anchor", "content"])

    return run


def _branching_edges(graph: Graph):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            paths = graph.read(*text_bytes(batch.column("text")))
            branching = _among(_keys(paths.texts, paths.anchors), _keys(*_listed(batch.column("branching"))))
            path, _, contents = graph.edges(paths, np.flatnonzero(branching))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(paths.texts[path])), _signed(paths.anchors[path]), _signed(contents)], ["id", "anchor", "content"])

    return run


def _without_repeats(graph: Graph):
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            kept, n_words, n_removed = [], [], []
            for at, n in byte_slices(columns[0]):
                texts, whole, single = (c.slice(at, n) for c in columns)
                data, offsets = text_bytes(texts)
                paths = graph.read(data, offsets)
                first = graph.words.first
                repeated = np.zeros(len(graph.words.hashes) + 1, dtype=np.int64)  # +1 where a repeated run starts, -1 after it
                own = _among(_keys(paths.texts, paths.anchors), _keys(*_listed(whole)))
                np.add.at(repeated, paths.starts[own], 1)
                np.add.at(repeated, paths.ends[own] + graph.edge_words - 1, -1)
                if single.null_count < n:
                    rows, contents = _listed(single)
                    path, starts, found = graph.edges(paths, np.flatnonzero(np.isin(paths.texts, rows)))
                    starts = starts[_among(_keys(paths.texts[path], found), _keys(rows, contents))]
                    np.add.at(repeated, starts, 1)
                    np.add.at(repeated, starts + graph.edge_words, -1)
                gone = np.cumsum(repeated)[:-1] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[first]
                for text, a, b, cut in zip(texts.cast(pa.binary()).to_pylist(), first[:-1], first[1:], np.diff(removed)):
                    if cut:
                        words = np.array(text.split(), dtype=object)
                        text = b" ".join(words[~gone[a:b]].tolist())
                    kept.append(text)
                    n_words.append(b - a)
                    n_removed.append(cut)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return run


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows (id, anchor, content) whose anchor and content a document with a smaller id has too."""
    # Stored, so that both sides of the join are shuffled for it and Spark can split the task of a very common passage.
    owners = stored(rows.groupBy("anchor", "content").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last"))
    return rows.join(owners, ["anchor", "content"]).where("id > owner")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stats_col: str | None = None, edge_words: int = EDGE_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """`docs` without the words of every run of `edge_words` words that a document with a smaller id also has.

    Runs are judged on the texts as given. A text that loses words keeps the others joined by single
    spaces; any other text stays as it is. Words are compared exactly, through 64-bit hashes of a run
    within those of its anchor.

    Defined cases: a null text stays null; a text may become empty, its row stays; rows with a null id
    keep their text and aren't compared; rows with the same id count as one document. `stats_col` names a
    struct column to add (n_words, n_removed); a column of that name in `docs` is replaced. Other columns
    pass unchanged.
    """
    graph = Graph(edge_words, anchor_words)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("rest"))
    texts = rows.select("id", "text").where("id IS NOT NULL")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, anchor long, content long"
    paths = texts.mapInArrow(_all_paths(graph), schema)
    anchors = paths.groupBy("anchor").agg(*(f(c).alias(f"{n}_{c}") for c in ("id", "content") for n, f in (("min", F.min), ("max", F.max))))
    anchors = stored(anchors.where("min_id < max_id").select("anchor", F.col("min_id").alias("owner"), (F.col("min_content") < F.col("max_content")).alias("branches")))
    shared = stored(paths.select("id", "anchor").join(anchors, "anchor").where("branches OR id > owner").groupBy("id").agg(
        F.collect_set(F.when(~F.col("branches"), F.col("anchor"))).alias("whole"), F.collect_set(F.when(F.col("branches"), F.col("anchor"))).alias("branching")))
    branching = texts.join(shared.where(F.size("branching") > 0).select("id", "branching"), "id").select("id", "text", "branching")
    edges = stored(branching.mapInArrow(_branching_edges(graph), schema))
    single = _repeated(edges).groupBy("id").agg(F.collect_set("content").alias("single"))
    lists = shared.select("id", "whole").join(single, "id", "left")
    cleaned = F.arrow_udf(_without_repeats(graph), "text string, n_words long, n_removed long")
    out = rows.join(lists, "id", "left").select("rest", cleaned("text", "whole", "single").alias("cleaned"))
    columns = [F.col("cleaned.text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns if c != stats_col]
    return out.select(*columns, *([F.struct("cleaned.n_words", "cleaned.n_removed").alias(stats_col)] if stats_col else []))


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the remaining ones joined by single spaces."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    out = drop_repeated_passages(docs, stats_col="words")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "words.n_words", "words.n_removed", F.sha2(words, 256).alias("kept_sha256"))
