"""A class-based bigram model that scores texts.

Every word belongs to a class. The next token's class depends on the class before it, and the word on its
class: P(word | previous) = P(class | previous class) * P(word | class).

Exchange clustering finds the classes in two steps. The first moves one unit at a time to the class that raises
the likelihood of the training text most; its units are the most frequent words and, for all others, the groups
of words that end alike. The second places every word seen MIN_COUNT times or more by itself, and the groups of
rarer words: in each round each moves to the class whose contexts are most like its own, and Spark adds up how
often each class follows each other one. Only that table of classes goes to the tasks.

Counts cover all training tokens. Frequent words' counts and classes go with the tasks, as a table of fixed size;
those of the rest, which grow with the corpus, are joined to the documents that use them. As the word before, a
word stands for the class of its unit in the first step, which every task can tell by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table, stored
from .text import LOWER, Rolling, Words, WordHasher, by_bytes, text_bytes

#: Words whose counts are sent to every task; those that are clustered one by one; groups by ending; classes.
FREQUENT_WORDS, SINGLE_WORDS, ENDINGS, CLASSES = 1 << 17, 511, 512, 48
ENDING_BYTES = 3
UNITS = 1 + SINGLE_WORDS + ENDINGS  # unit 0 is the end of a text
END = np.uint64(0)
#: Words seen less often share the class of their ending.
MIN_COUNT = 5
#: Most rounds of the second step, and the gain per token (natural logarithm) below which it ends.
ROUNDS, LEAST_GAIN = 12, 0.001
#: Taken from the count of every word rarer than MIN_COUNT and shared by the unseen words of its group.
DISCOUNT = 0.6


class Tokens(NamedTuple):
    """Word hashes and ending groups of some texts, each text closed by END."""

    hashes: np.ndarray
    endings: np.ndarray
    texts: np.ndarray


class Reader:
    def __init__(self) -> None:
        self.hasher, self.rolling = WordHasher(ignore_case=True), Rolling(0xC2B2AE3D27D4EB4F)

    def __call__(self, column: pa.Array) -> Tokens:
        data, offsets = text_bytes(column)
        starts, ends = self.hasher.spans(data, offsets)
        values = self.hasher.values[data]
        words = Words(self.hasher.rolling.ranges(values, starts, ends), np.searchsorted(starts, offsets))
        groups = self.rolling.ranges(values, np.maximum(starts, ends - ENDING_BYTES), ends) % np.uint64(ENDINGS)
        texts, close = words.text_of_word, words.first[1:]
        hashes = np.where(words.hashes == END, np.uint64(1), words.hashes)
        return Tokens(np.insert(hashes, close, END), np.insert(groups.astype(np.int64), close, 0), np.insert(texts, close, np.arange(len(column))))


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in order, their counts, endings and labels, and the label of each ending.

    A label is a unit or a class; a word with a label below 0 has that of its ending.
    """

    hashes: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    labels: np.ndarray
    ending_labels: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Place in this table (-1 for words that aren't frequent) and label of each token."""
        at = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == tokens.hashes
        return np.where(known, at, -1), np.where(known & (self.labels[at] >= 0), self.labels[at], self.ending_labels[tokens.endings])

    def end_label(self) -> int:
        """The label of the end of a text, which comes before every first word."""
        return int(self.look_up(Tokens(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)))[1][0])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = Reader()
    for batch in by_bytes(batches, "text"):
        tokens = read(batch.column("text"))
        hashes, at, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(tokens.endings[at].astype(np.int32)), pa.array(counts)], ["word", "ending", "count"])


def _unit_pairs(words: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total = Reader(), np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in by_bytes(batches, "text"):
            units = words.look_up(read(batch.column("text")))[1]
            total += np.bincount(np.append(0, units[:-1]) * UNITS + units, minlength=UNITS * UNITS)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "count"])

    return run


def _contexts(words: Vocabulary):
    """How often each word follows each class: one row per frequent word and class in a task, and one per other token."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(hashes, endings, contexts, counts):
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(contexts.astype(np.int32)), pa.array(counts.astype(np.int64))], ["word", "ending", "context", "count"])

        read, first = Reader(), words.end_label()
        total = np.zeros(len(words.hashes) * CLASSES, dtype=np.int32)
        for batch in by_bytes(batches, "text"):
            tokens = read(batch.column("text"))
            places, labels = words.look_up(tokens)
            before = np.append(first, labels[:-1])
            frequent, rest = places >= 0, np.flatnonzero(places < 0)
            np.add.at(total, places[frequent] * CLASSES + before[frequent], 1)
            yield rows(tokens.hashes[rest], tokens.endings[rest], before[rest], np.ones(len(rest)))
        cells = np.flatnonzero(total)
        for at in range(0, len(cells), 1 << 16):
            part = cells[at : at + (1 << 16)]
            yield rows(words.hashes[part // CLASSES], words.endings[part // CLASSES], part % CLASSES, total[part])

    return run


def _context_fit(table: np.ndarray) -> np.ndarray:
    """log P(context | class) from how often each class (column) follows each context (row), smoothed by all classes."""
    share = (table.sum(axis=1, keepdims=True) + 1) / (table.sum() + len(table))
    return np.log((table + share) / (table.sum(axis=0) + 1))


def _best_classes(fit: np.ndarray, seen: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The class that suits each word's contexts best, and the context, count and word of each cell of `seen`."""
    starts = seen.offsets.to_numpy() - seen.offsets[0].as_py()
    cells = seen.flatten().to_numpy()
    contexts, counts = cells % CLASSES, cells // CLASSES
    best = np.add.reduceat(fit[contexts] * counts[:, None], starts[:-1]).argmax(axis=1)
    return best, contexts, counts, np.repeat(np.arange(len(seen)), np.diff(starts))


def _placed(fit: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = _best_classes(fit, batch.column("seen"))[0]
                yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(best.astype(np.int32))], ["word", "count", "class"])

    return run


def _class_contexts(fit: np.ndarray):
    """How often each class follows each context once every word has its best class: one row per task and cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                best, contexts, counts, word = _best_classes(fit, batch.column("seen"))
                np.add.at(table, contexts * CLASSES + best[word], counts)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], ["cell", "count"])

    return run


def _square(cells: DataFrame, size: int) -> np.ndarray:
    """A table of `size` rows and columns from the sums of its cells (cell, count)."""
    found, table = cells.groupBy("cell").agg(F.sum("count").alias("count")).toPandas(), np.zeros(size * size)
    table[found["cell"].to_numpy(dtype=np.int64)] = found["count"]
    return table.reshape(size, size)


def place_words(words: DataFrame, groups: np.ndarray, table: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Places words (word, count, seen) and groups (a row of context counts each) in classes, from a first class table.

    `seen` lists how often the word follows each class, as count * CLASSES + class. Returns the words with their
    class, the groups' classes, and how often each class (column) follows each other one (row).
    """
    reached = -np.inf
    for _ in range(ROUNDS):
        fit = _context_fit(table)
        own = (groups @ fit).argmax(axis=1)
        table = _square(words.select("seen").mapInArrow(_class_contexts(fit), "cell long, count long"), CLASSES)
        np.add.at(table.T, own, groups)
        likelihood = (table * _context_fit(table)).sum()
        if likelihood - reached <= LEAST_GAIN * table.sum():
            break
        reached = likelihood
    return words.mapInArrow(_placed(fit), "word long, count long, class int"), own, table


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """The class of each unit, from a matrix of how often one unit follows another.

    Units start in classes by frequency rank. In each round every unit moves to the class with the largest
    sum of n * log n over class pairs, less that over the classes themselves; rounds end when none moves.
    """
    log = lambda x: x * np.log(np.maximum(x, 1))
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    order, own = np.argsort(-totals, kind="stable"), np.zeros(len(pairs), dtype=np.int64)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # unit to class, class to unit
    between = member.T @ after
    for _ in range(rounds):
        moved = 0
        for unit in order:
            if not totals[unit]:
                continue
            old, self_pairs = own[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= self_pairs
            left[old] -= self_pairs
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= self_pairs
            rows, columns = between.sum(axis=1) + left, between.sum(axis=0) + right
            gain = (log(between + right) - log(between)).sum(axis=1) + (log(between + left[:, None]) - log(between)).sum(axis=0)
            diagonal = np.diag(between)
            gain += log(diagonal + right + left + self_pairs) - log(diagonal + right) - log(diagonal + left) + log(diagonal)
            gain -= log(rows + right.sum() + self_pairs) - log(rows) + log(columns + left.sum() + self_pairs) - log(columns)
            new = int(np.argmax(gain))
            between[new] += right
            between[:, new] += left
            between[new, new] += self_pairs
            if new != old:
                own[unit], moved = new, moved + 1
                for table, column in ((after, pairs[:, unit]), (before, pairs[unit])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return own


def unseen_word_count(types: np.ndarray, once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """The count that one unseen word of a group gets, from the group's words, those seen once and those seen twice.

    What the group reserves is shared by its unseen words. Chao's estimate gives their number; it is a lower
    bound, so there are at least as many as keep an unseen word from scoring above one seen once.
    """
    reserved = DISCOUNT * types + 1
    return reserved / np.maximum(once * (once - 1) / (2 * (twice + 1)), reserved / (1 - DISCOUNT))


class Scoring(NamedTuple):
    """Frequent words with the classes they stand for as the word before, their own, and those of the endings."""

    before: Vocabulary
    classes: np.ndarray
    ending_classes: np.ndarray


class ClassModel(NamedTuple):
    """Frequent words with their classes, and what scoring adds up.

    `chances` is log10 of P(class | class before) over the class's tokens; a word's probability is that times its
    count. Words rarer than MIN_COUNT count DISCOUNT less, and unseen ones the `unseen` count of their ending.
    `rest` holds the count and class (null for rarer words) of every word.
    """

    words: Scoring
    chances: np.ndarray
    unseen: np.ndarray
    n_tokens: int
    n_words: int
    rest: DataFrame


def _frequent_words(counts: DataFrame) -> tuple[Vocabulary, Column]:
    """The most frequent words, labelled by unit, and the condition that selects them."""
    # By steps of an eighth of a power of two, as many as fit; a sort would send that many from every task.
    level = F.floor(F.log2("count") * 8)
    lowest, room = 0, FREQUENT_WORDS
    for step, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        room -= n
        if room < 0:
            lowest = step + 1
            break
    chosen = (level >= lowest) | (F.col("word") == int(END))
    top = counts.where(chosen).toPandas().sort_values(["count", "word"], ascending=[False, True])
    hashes = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    units = np.full(len(hashes), -1)
    units[hashes == END] = 0
    single = np.flatnonzero(hashes != END)[:SINGLE_WORDS]
    units[single] = np.arange(len(single)) + 1
    order = np.argsort(hashes)
    columns = (hashes, np.uint64(2**64 - 1)), (top["count"].to_numpy(dtype=np.int64), 0), (top["ending"].to_numpy(dtype=np.int64), 0), (units, -1)
    return Vocabulary(*(np.append(x[order], last) for x, last in columns), 1 + SINGLE_WORDS + np.arange(ENDINGS)), chosen


def _words_with_contexts(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """`word, ending, count, seen` of every word; see place_words."""
    # Tasks add up frequent words themselves, so no word has many rows, and both groupings use one shuffle.
    rows = texts.select("text").mapInArrow(_contexts(words), "word long, ending int, context int, count long").repartition("word")
    cells = rows.groupBy("word", "context").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))
    return cells.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"), F.collect_list(F.col("count") * CLASSES + F.col("context")).alias("seen"))


def fit(texts: DataFrame) -> ClassModel:
    """Trains on the column `text`. Counts, contexts and classes of words are tables, stored in the shared folder."""
    counted = texts.select("text").mapInArrow(_word_counts, "word long, ending int, count long")
    counts = stored(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count")))
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words, frequent = _frequent_words(counts)
    pairs = _square(texts.select("text").mapInArrow(_unit_pairs(words), "pair long, count long").withColumnRenamed("pair", "cell"), UNITS)
    classes = exchange_clusters(pairs, CLASSES)
    member = np.eye(CLASSES)[classes]
    words = words._replace(labels=np.where(words.labels >= 0, classes[words.labels], -1), ending_labels=classes[1 + SINGLE_WORDS :])

    seen = stored(_words_with_contexts(texts, words))
    own_class = (F.col("count") >= MIN_COUNT) | (F.col("word") == int(END))
    rare = seen.where(~own_class)
    groups = np.zeros((ENDINGS, CLASSES))
    cells = rare.select("ending", F.explode("seen").alias("cell")).groupBy("ending", (F.col("cell") % CLASSES).alias("context")).agg(F.sum(F.floor(F.col("cell") / CLASSES)).alias("count")).toPandas()  # at most ENDINGS * CLASSES rows
    groups[cells["ending"].to_numpy(dtype=np.int64), cells["context"].to_numpy(dtype=np.int64)] = cells["count"]
    placed, ending_classes, table = place_words(seen.where(own_class), groups, member.T @ pairs @ member)
    rest = stored(placed.unionByName(rare.select("word", "count", F.lit(None).cast("int").alias("class"))))

    top = rest.where(frequent).toPandas()
    labels = np.full(len(words.hashes), -1)
    labels[np.searchsorted(words.hashes, top["word"].to_numpy(dtype=np.int64).view(np.uint64))] = top["class"].fillna(-1)
    kinds = rare.groupBy("ending").agg(F.count("*").alias("types"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).toPandas()
    types, once, twice = np.zeros((3, ENDINGS))
    for values, name in ((types, "types"), (once, "once"), (twice, "twice")):
        values[kinds["ending"].to_numpy(dtype=np.int64)] = kinds[name]
    tokens = table.sum(axis=0) + np.bincount(ending_classes, minlength=CLASSES)  # each group adds 1 for its unseen words
    share = tokens / tokens.sum()
    transitions = (table + 10 * share) / (table.sum(axis=1, keepdims=True) + 10)
    chances = np.log10(np.maximum(transitions, 1e-300)) - np.log10(np.maximum(tokens, 1))
    return ClassModel(Scoring(words, labels, ending_classes), chances, unseen_word_count(types, once, twice), n_tokens, n_words, rest)


def _scored(model: ClassModel):
    """Per text its sums over frequent words (word null), and a row for each other word and class before it."""
    words, chances, unseen, n_tokens, n_words = model[:5]
    base_total = np.log10(n_tokens + n_words + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, first = Reader(), words.before.end_label()
        for batch in by_bytes(batches, "text"):
            tokens, n = read(batch.column("text")), batch.num_rows
            places, before = words.before.look_up(tokens)
            before = np.append(first, before[:-1])
            frequent, counts = places >= 0, words.before.counts[places]
            own = words.classes[places]
            grouped = ~frequent | (own < 0)
            own = np.where(grouped, words.ending_classes[tokens.endings], own)
            score = chances[before, own] + np.log10(np.where(frequent, counts - DISCOUNT * grouped, 1))
            base = np.where(frequent, np.log10(counts + 1.0), 0) - base_total
            sums = [np.bincount(tokens.texts, x, n) for x in (np.ones(len(places)), frequent, base, np.where(frequent, score, 0))]
            none = [pa.nulls(n, kind) for kind in (pa.int64(), pa.int32(), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *none, *(pa.array(x.astype(t)) for x, t in zip(sums, (np.int64, np.int64, float, float)))], SCORED)
            rest = np.flatnonzero(~frequent)
            none = [pa.nulls(len(rest), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
            columns = pa.array(tokens.hashes[rest].view(np.int64)), pa.array(before[rest].astype(np.int32)), pa.array(np.log10(unseen)[tokens.endings[rest]])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(tokens.texts[rest])), *columns, *none, pa.array(score[rest])], SCORED)

    return run


SCORED = ["id", "word", "before", "unseen", "n_tokens", "n_known", "base", "score"]


def score(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of texts (id, text): (id, n_tokens, n_known, base_score, score).

    `base_score` is that of single words with add-one smoothing. `score` / -n_tokens is the log10 of the
    perplexity. A null text is empty and has one token, its end. Rows with the same id are added up; rows
    with a null id too.
    """
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.select("id", "text").mapInArrow(_scored(model), f"id {kind}, word long, before int, unseen double, n_tokens long, n_known long, base double, score double")
    cells = [(i, j, float(x)) for i, line in enumerate(model.chances) for j, x in enumerate(line)]
    chances = F.broadcast(texts.sparkSession.createDataFrame(cells, "before int, class int, chance double"))  # CLASSES ** 2 rows
    # Frequent words are no longer among these rows, so no word has many of them.
    rare = rows.where("word IS NOT NULL").join(model.rest, "word", "left").join(chances, ["before", "class"], "left")
    known = F.col("count").isNotNull()
    # A word without a class of its own has the chance of its ending's class, which `score` holds.
    own = F.when(~known, F.col("score") + F.col("unseen")).when(F.col("class").isNull(), F.col("score") + F.log10(F.col("count") - DISCOUNT)).otherwise(F.col("chance") + F.log10("count"))
    rare = rare.select("id", F.lit(0).cast("long").alias("n_tokens"), known.cast("long").alias("n_known"), F.when(known, F.log10(F.col("count") + 1)).otherwise(0.0).alias("base"), own.alias("score"))
    both = rows.where("word IS NULL").select(rare.columns).union(rare)
    return both.groupBy("id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def _held_out(id_col: Column) -> Column:
    return F.crc32(id_col.cast("string")) % 7 == 2


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    texts = read_table(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    model = fit(texts.where(~_held_out(F.col("id"))))
    found = score(texts, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
