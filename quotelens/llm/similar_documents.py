"""Joins documents whose sets of five-word runs are similar, by MinHash banding and exact verification.

Documents with equal sets form one class and are compared once. Classes that share a band hash are
candidates; connected candidates are verified together, each set being sent once for every block that it is
compared with. Inside a block all intersections come from one product of 0/1 matrices over the runs that
occur in more than one text, so no pair is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import read_table, stored
from .text import Rolling, WordHasher, by_bytes, grams, mixed, text_bytes

GRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
BAND_ROWS = 5
#: Limits of a block of texts that one task compares with another block; larger groups get more blocks.
BLOCK_TEXTS, BLOCK_GRAMS = 1024, 2_000_000
COLUMNS = 4096


def bands_for(threshold: float, recall: float, rows: int = BAND_ROWS) -> int:
    """The least number of bands of `rows` hashes that find a pair at the threshold with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


class GramSets:
    """The distinct word runs of texts. A text with fewer words than a run has one run of all its words."""

    def __init__(self, size: int) -> None:
        self.size, self.hasher, self.rolling = size, WordHasher(), Rolling(0x9FB21C651E98DF25)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes sorted within each text, and where each text starts."""
        words = self.hasher.words(*text_bytes(column))
        hashes, texts = grams(words, self.size, self.rolling)
        short = np.flatnonzero((words.counts > 0) & (words.counts < self.size))
        hashes = np.concatenate([hashes, self.rolling.ranges(words.hashes, words.first[short], words.first[short + 1])])
        texts = np.concatenate([texts, short])
        order = np.lexsort((hashes, texts))
        hashes, texts = hashes[order], texts[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        return hashes[new], np.searchsorted(texts[new], np.arange(len(column) + 1))


def _content(hashes: np.ndarray) -> int:
    """A hash of a set that doesn't depend on order."""
    return int(mixed(hashes).sum(dtype=np.uint64).view(np.int64))


def _signatures(sets: GramSets, bands: int, rows: int):
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            hashes, first = sets(batch.column("text"))
            filled = np.flatnonzero(np.diff(first))
            starts = first[filled]
            found = np.zeros((len(filled), bands), dtype=np.uint64)
            for k, factor in enumerate(factors if len(filled) else ()):
                least = np.minimum.reduceat(mixed(hashes * factor), starts)
                found[:, k // rows] = mixed(found[:, k // rows] + least + np.uint64(k))
            content = np.add.reduceat(mixed(hashes), starts) if len(filled) else np.zeros(0, dtype=np.uint64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands), pa.array(found.ravel().view(np.int64)))
            columns = [batch.column("id").take(pa.array(filled)), pa.array(content.view(np.int64)), pa.array(np.diff(first)[filled]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "content", "n_grams", "bands"])

    return run


def _with_sets(sets: GramSets):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            hashes, first = sets(batch.column("text"))
            lists = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            others = [c for c in batch.schema.names if c != "text"]
            # Where an id has several texts, only the one that stands for it goes on.
            own = [_content(hashes[a:b]) == c for a, b, c in zip(first[:-1], first[1:], batch.column("content").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(lists, pa.binary())], [*others, "grams"]).filter(pa.array(own, pa.bool_()))

    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of every two sets, from products of their 0/1 rows over the shared elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1 if len(column) else column
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        rows = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) + 1 - low)), dtype=np.float32)
        rows[owner[a:b], column[a:b] - low] = 1
        common += rows @ rows.T
    return common


def _verified(threshold: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("id").to_numpy(), return_index=True)[1])
        ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("grams").to_pylist()]
        sizes, common = np.array([len(s) for s in sets]), _intersections(sets)
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
        if key[1].as_py() != key[2].as_py():
            linked &= block[:, None] != block  # pairs inside a block belong to another task
        np.fill_diagonal(linked, False)
        links = linked @ table.column("n_docs").to_numpy().astype(np.float64)
        least = ids.copy()
        while True:  # the least id that can be reached inside the block
            reached = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
            if (reached == least).all():
                break
            least = reached
        return pa.table({"id": ids, "links": links.astype(np.int64), "least": least})

    return run


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, recall: float = RECALL, gram_words: int = GRAM_WORDS) -> DataFrame:
    """For every document its class and its number of links: (id, class_id, n_links).

    Two documents are linked if the Jaccard similarity of their sets of `gram_words`-word runs is at least
    `threshold`. A class holds everything that links connect and is named by its smallest id. Banding finds
    a pair at the threshold with probability `recall`, more similar ones with a higher one; no found pair is
    left unverified.

    Defined cases: ids are integers; rows with a null id are left out; rows with the same id count as one
    document, the one whose set has the least hash. Texts without words have no links. Texts with fewer
    words than a run are linked only to those with the same words. Other columns are left out.
    """
    sets, bands = GramSets(gram_words), bands_for(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    found = texts.mapInArrow(_signatures(sets, bands, BAND_ROWS), "id long, content long, n_grams long, bands array<long>")
    signatures = stored(found.groupBy("id").agg(F.min(F.struct("content", "n_grams", "bands")).alias("own")).select("id", "own.*"))
    classes = stored(signatures.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("n_docs"), F.min(F.struct("n_grams", "bands")).alias("own")).select("content", "first", "n_docs", "own.*"))
    rows = classes.select("first", F.explode("bands").alias("band"))
    buckets = stored(rows.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most").drop("most"))
    groups = connected_components(rows.join(buckets, "band").where("first > least").select("first", "least")).toDF("first", "group")
    candidates = stored(groups.join(classes.select("first", "n_docs", "n_grams", "content"), "first"))
    blocks = candidates.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = candidates.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    # A block meets every block of its group once; the pair of blocks is a task's key.
    chosen = placed.select(F.col("first").alias("id"), "group", "n_docs", "content", "block", "blocks").join(texts.hint("merge"), "id")  # by shuffling at every size
    with_sets = chosen.mapInArrow(_with_sets(sets), "id long, group long, n_docs long, content long, block int, blocks int, grams binary")
    meetings = with_sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = meetings.select("id", "n_docs", "block", "grams", "group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    links = stored(meetings.groupBy("group", "a", "b").applyInArrow(_verified(threshold), "id long, links long, least long"))
    merged = connected_components(links.where("id > least").select("id", "least")).toDF("first", "class_id")
    counted = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    named = stored(classes.select("content", "first", "n_docs").join(merged, "first", "left").join(counted, "first", "left"))
    found = signatures.select("id", "content").join(named, "content").select("id", F.coalesce("class_id", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    everyone = texts.select("id").distinct().join(found, "id", "left")
    return everyone.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The similarity class and the number of links of every document."""
    return similar_classes(read_table(spark, tables, "documents"))
