"""A convolutional text classifier for toxic documents.

Words become vectors through hashed tables; filters over one, two and three words are max-pooled over the
whole document, so one insult in a long text is enough. The network is trained in numpy on a bounded
sample of labelled documents, and decision thresholds are calibrated for each language on all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text import Rolling, WordHasher, byte_slices, text_bytes

#: Rows of each embedding table. A word has a row in two of them, so two words rarely share both; the third is for beginnings.
BUCKETS = 1 << 17
DIMENSIONS = 4
PREFIX_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 2000
#: Toxic documents that a language needs for its own threshold, and how finely scores are counted for it.
LEAST_TOXIC, STEPS_PER_LOG_ODDS = 20, 16
#: Zero vectors after each document, so that filters don't reach into the next and an empty one has a position.
PADDING = max(WIDTHS) - 1
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


class Encoded(NamedTuple):
    """Rows of the embedding tables for each position, and where each document starts; padding has row BUCKETS."""

    rows: np.ndarray
    first: np.ndarray


class WordRows:
    """Turns texts into table rows. Words are runs of letters and digits without regard to A-Z case."""

    def __init__(self) -> None:
        self.hasher = WordHasher(ignore_case=True, separators=PUNCTUATION)
        self.rolling = Rolling(0x8CB92BA72F3D8DD7)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        starts, ends = self.hasher.spans(data, offsets)
        values = self.hasher.values[data]
        words = self.hasher.rolling.ranges(values, starts, ends)
        prefixes = self.rolling.ranges(values, starts, np.minimum(ends, starts + PREFIX_BYTES))
        counts = np.diff(np.searchsorted(starts, offsets))
        first = np.zeros(len(counts) + 1, dtype=np.int64)
        np.cumsum(counts + PADDING, out=first[1:])
        rows = np.full((first[-1], 3), BUCKETS, dtype=np.int32)
        at = np.arange(len(words)) + PADDING * np.repeat(np.arange(len(counts)), counts)
        for k, hashes in enumerate((words, words >> np.uint64(32), prefixes)):
            rows[at, k] = hashes % np.uint64(BUCKETS)
        return Encoded(rows, first)


class Network:
    """Embedding tables, filters of several widths, max pooling and a logistic output."""

    def __init__(self, evidence: np.ndarray, seed: int = 7) -> None:
        """`evidence` (3 tables of BUCKETS values) is the first dimension to start from."""
        random = np.random.default_rng(seed)
        self.tables = (random.normal(0, 0.05, (3, BUCKETS + 1, DIMENSIONS))).astype(np.float32)
        self.tables[:, :BUCKETS, 0] = evidence / 3
        self.tables[:, BUCKETS] = 0
        self.filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] += 1 / len(f)
        self.out = np.full(FILTERS * len(WIDTHS), 1 / FILTERS / len(WIDTHS), dtype=np.float32)
        self.bias = np.float32(-2)

    def pooled(self, texts: Encoded) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        vectors = self.tables[0][texts.rows[:, 0]] + self.tables[1][texts.rows[:, 1]] + self.tables[2][texts.rows[:, 2]]
        maps = []
        for width, f in zip(WIDTHS, self.filters):
            values = vectors @ f[0]
            for k in range(1, width):
                values[:-k] += vectors[k:] @ f[k]
            maps.append(values)
        return np.hstack([np.maximum.reduceat(m, texts.first[:-1], axis=0) for m in maps]), vectors, maps

    def scores(self, texts: Encoded) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(self.pooled(texts)[0], 0) @ self.out + self.bias).astype(np.float64)))

    def train_on(self, texts: Encoded, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of gradient descent; the gradient reaches the words that won the pooling."""
        best, vectors, maps = self.pooled(texts)
        active = np.maximum(best, 0)
        scores = 1 / (1 + np.exp(-(active @ self.out + self.bias)))
        error = (weights * (scores - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.out * (best > 0)
        self.out -= rate * (active.T @ error)
        self.bias -= np.float32(rate) * error.sum()
        sizes, positions = np.diff(texts.first), np.arange(len(vectors))
        for n, (width, f, values) in enumerate(zip(WIDTHS, self.filters, maps)):
            own = slice(n * FILTERS, (n + 1) * FILTERS)
            won = np.where(values == np.repeat(best[:, own], sizes, axis=0), positions[:, None], len(vectors))
            won = np.minimum.reduceat(won, texts.first[:-1], axis=0)
            for k in range(width):
                at = np.minimum(won + k, len(vectors) - 1)
                inside = (won + k < texts.first[1:, None]) * back[:, own]
                step = np.einsum("df,dfe->ef", inside, vectors[at])
                to_words = (inside[:, :, None] * f[k].T[None]).reshape(-1, DIMENSIONS)
                for table in range(3):
                    np.add.at(self.tables[table], texts.rows[at.ravel(), table], -rate * len(labels) * 0.1 * to_words)
                f[k] -= rate * step
        self.tables[:, BUCKETS] = 0


def _subset(texts: Encoded, chosen: np.ndarray) -> Encoded:
    sizes = np.diff(texts.first)[chosen]
    first = np.concatenate([[0], np.cumsum(sizes)])
    return Encoded(texts.rows[np.repeat(texts.first[chosen] - first[:-1], sizes) + np.arange(first[-1])], first)


def _evidence(texts: Encoded, labels: np.ndarray) -> np.ndarray:
    """For each table row, the log odds of a toxic document given that it has such a word, shrunk if rare."""
    share, out = labels.mean(), np.zeros((3, BUCKETS))
    document = np.repeat(np.arange(len(labels)), np.diff(texts.first))
    for table in range(3):
        seen = np.unique(document * (BUCKETS + 1) + texts.rows[:, table])
        row, toxic = seen % (BUCKETS + 1), labels[seen // (BUCKETS + 1)]
        n_toxic = np.bincount(row, toxic, BUCKETS + 1)[:BUCKETS]
        n_clean = np.bincount(row, 1 - toxic, BUCKETS + 1)[:BUCKETS]
        out[table] = np.log((n_toxic + 12 * share) / share) - np.log((n_clean + 12 * (1 - share)) / (1 - share))
    return out


class ToxicityModel(NamedTuple):
    """A trained network, the score from which a document is rejected for each language, and for others."""

    network: Network | None
    thresholds: dict[str, float]
    threshold: float = 0.5

    def score(self, text: Column | str) -> Column:
        """Probability of being toxic, from the text alone. A null text is scored as an empty one."""
        network = self.network

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            rows = WordRows()
            for texts in batches:
                found = [np.zeros(0)]
                for at, n in byte_slices(texts):
                    found.append(network.scores(rows(*text_bytes(texts.slice(at, n)))) if network else np.zeros(n))
                yield pa.array(np.concatenate(found))

        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, "double")(text)

    def rejects(self, score: Column, lang: Column) -> Column:
        """Whether a score reaches its language's threshold; a null language has the common one."""
        limit = F.lit(self.threshold)
        for name, own in self.thresholds.items():
            limit = F.when(lang == name, F.lit(own)).otherwise(limit)
        return score >= limit


def _threshold(bins: pd.DataFrame) -> float:
    """The middle of the gap below which the F1 measure is best; 0.5 if nothing does better.

    `bins` are ranges of scores without overlap: their lowest and highest score, rows and toxic rows.
    """
    bins = bins.sort_values("low", ascending=False)
    low, high, hits = bins["low"].to_numpy(), bins["high"].to_numpy(), bins["toxic"].cumsum().to_numpy()
    f1 = 2 * hits / (bins["n"].cumsum().to_numpy() + hits[-1])
    usual = int((low >= 0.5).sum())
    if usual and f1[usual - 1] >= f1.max():
        return 0.5
    cut = int(np.argmax(f1))
    return float((low[cut] + np.append(high[1:], low[-1])[cut]) / 2)


def thresholds(model: ToxicityModel, docs: DataFrame, marks: DataFrame) -> dict[str, float]:
    """The best threshold of each language with enough toxic documents, from all marked documents.

    Documents are scored before they meet their marks, so no text is shuffled; only counts by language and
    step of the score's log odds come to the driver.
    """
    scored = docs.select("id", "lang", model.score("text").alias("score")).join(marks, "id").where("lang IS NOT NULL")
    inside = F.least(F.greatest("score", F.lit(1e-9)), F.lit(1 - 1e-9))
    step = F.floor(F.log(inside / (1 - inside)) * STEPS_PER_LOG_ODDS)
    bins = scored.groupBy("lang", step.alias("step")).agg(F.min("score").alias("low"), F.max("score").alias("high"), F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas()
    return {lang: _threshold(own) for lang, own in bins.groupby("lang") if own["toxic"].sum() >= LEAST_TOXIC}


def fit(docs: DataFrame, marks: DataFrame, per_class: int = SAMPLE_PER_CLASS, steps: int = 600, seed: int = 7) -> ToxicityModel:
    """Trains on documents (id, text, lang) and their marks (id, label), where label 1 is toxic and 0 is not.

    At most `per_class` documents of each label train the network, chosen by a hash of their id; their whole
    texts are hashed in Spark tasks, and only table rows come to the driver. Half of them give the words' first
    evidence, the other half train the network, so rare words aren't trusted twice. All marked documents, with
    their natural share of toxic ones, set the thresholds.
    Without documents of both labels every score is 0.
    """
    marks = marks.where("label IN (0, 1) AND id IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
    chosen = [marks.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class) for label in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "id")  # at most 2 * per_class marks

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = WordRows()
        for batch in batches:
            for at, n in byte_slices(batch.column("text")):
                part = batch.slice(at, n)
                texts = rows(*text_bytes(part.column("text")))
                lists = [texts.rows[a:b].tobytes() for a, b in zip(texts.first[:-1], texts.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int32()), pa.array(lists, pa.binary())], ["label", "rows"])

    found = sample.select("label", "text").mapInArrow(encoded, "label int, rows binary").toPandas()
    labels = found["label"].to_numpy(dtype=np.float64)
    if len({*labels}) < 2:
        return ToxicityModel(None, {})
    lists = [np.frombuffer(x, dtype=np.int32).reshape(-1, 3) for x in found["rows"]]
    texts = Encoded(np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])]))
    random = np.random.default_rng(seed)
    half = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        half[random.permutation(np.flatnonzero(labels == label))[::2]] = True
    evidence, training = np.flatnonzero(half), np.flatnonzero(~half)
    if len({*labels[training]}) < 2:
        evidence = training = np.arange(len(labels))
    network = Network(_evidence(_subset(texts, evidence), labels[evidence]), seed)
    share = labels[training].mean()
    weights = np.where(labels == 1, np.sqrt(0.5 / share), np.sqrt(0.5 / (1 - share)))  # half way to equal classes
    for step in range(steps):
        chosen = random.choice(training, min(32, len(training)), replace=False)
        network.train_on(_subset(texts, chosen), labels[chosen], weights[chosen], 0.3 / (1 + 5 * step / steps))
    model = ToxicityModel(network, {})
    return model._replace(thresholds=thresholds(model, docs, marks))


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on documents (doc_id, text, lang) that `labels` (doc_id, toxic) marks, without the held-out fifth."""
    marks = labels.where(~_held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return fit(docs.select(F.col("doc_id").alias("id"), "text", "lang"), marks)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, its prediction at 0.5 and whether its language's threshold rejects it."""
    docs = read_table(spark, tables, "documents")
    model = fit_on_labels(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", "lang", _held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), model.rejects(F.col("score"), F.col("lang")).alias("rejected"))
