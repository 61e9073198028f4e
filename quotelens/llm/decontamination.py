"""Finds benchmark passages in documents by an exact, prefix-filtered join of word runs.

An item is cut into windows of some consecutive words, and a window into shingles, which are shorter runs. A document
can only hold a window if it holds each of its shingles, so it is enough to look where it holds the rarest one. All
steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

#: 64-bit words of the filter through which the documents' shingles pass: one megabyte, whatever the benchmark's size.
FILTER_WORDS = 1 << 17

#: Words are runs of a-z, digits and characters beyond ASCII, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda word: word != "")


def _runs(words: Column, size: Column | int) -> Column:
    """Every run of `size` consecutive words, joined by spaces; its place is its index."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, size), " "))


def _item_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """`item, window, n_words`: the windows of every item; an item of fewer words, but not none, is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(text_col).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window_words))
    return items.select("item", F.explode(_runs(F.col("words"), size)).alias("window"), size.alias("n_words")).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """`window, n_words, shingle, at, covers`: each window's shingles with their places from 0.

    `covers` marks shingles that together hold every word of the window: every `shingle_words`-th and the last.
    """
    size = F.least("n_words", F.lit(shingle_words))
    shingles = windows.select("window", "n_words", size.alias("size"), F.posexplode(_runs(F.split("window", " "), size)).alias("at", "shingle"))
    covers = (F.col("at") % F.col("size") == 0) | (F.col("at") == F.col("n_words") - F.col("size"))
    return shingles.select("window", "n_words", "size", "shingle", "at", covers.alias("covers"))


def _filter_place(shingle: str) -> tuple[Column, Column]:
    """The word and the bit of the filter that belong to a shingle."""
    value = F.xxhash64(shingle)
    return F.shiftrightunsigned(value, 6) % FILTER_WORDS, value.bitwiseAND(F.lit(63)).cast("int")


def _filter(shingles: DataFrame) -> Column:
    """The filter as one array; the bit of every benchmark shingle is 1."""
    word, bit = _filter_place("shingle")
    used = shingles.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    words = shingles.sparkSession.range(FILTER_WORDS).join(used, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    return words.agg(F.array_sort(F.collect_list("word"))["bits"]).scalar()


def _found_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """`document, at, shingle`: each place (from 0) of a document where a benchmark shingle begins.

    The filter drops almost all other shingles as they are made, so the join shuffles few places.
    """
    word, bit = _filter_place("shingle")
    passes = F.getbit(F.get(_filter(shingles), word.cast("int")), bit) == 1
    sizes = [r.size for r in shingles.select("size").distinct().collect()]  # at most SHINGLE_WORDS numbers
    found = None
    for size in sizes:
        own = docs.select("document", F.posexplode(_runs(F.col("words"), size)).alias("at", "shingle")).where(passes)
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = docs.select("document", F.lit(0).alias("at"), F.lit("").alias("shingle")).where("false")
    return found.join(shingles.select("shingle").distinct(), "shingle")


def _window_places(found: DataFrame, shingles: DataFrame) -> DataFrame:
    """`document, start, window, n_words`: every place where a document holds a whole window."""
    frequency = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency"))
    # A window with a shingle that no document has is nowhere; of the others, the rarest shingle is looked up.
    ranked = shingles.join(frequency, "shingle", "left").groupBy("window", "n_words").agg(
        F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "at", "shingle")).alias("rarest"),
        F.collect_list(F.when(F.col("covers"), F.struct("at", "shingle"))).alias("parts"),
    ).where("rarest.frequency > 0")
    lookup = ranked.select("window", "n_words", "parts", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("offset"))
    # A window can't begin before its document; its last part, which must be found too, keeps it from ending after it.
    possible = found.join(lookup, "shingle").select("document", (F.col("at") - F.col("offset")).alias("start"), "window", "n_words", "parts").where("start >= 0")
    parts = possible.select("document", "start", "window", "n_words", F.size("parts").alias("n_parts"), F.explode("parts").alias("part"))
    needed = parts.select("document", (F.col("start") + F.col("part.at")).alias("at"), F.col("part.shingle").alias("shingle"), "start", "window", "n_words", "n_parts")
    held = needed.join(found, ["document", "at", "shingle"]).groupBy("document", "start", "window", "n_words", "n_parts").count()
    return held.where("count = n_parts").select("document", "start", "window", "n_words")


def _covered_words(places: DataFrame) -> DataFrame:
    """`document, n_hit`: words inside any window; overlapping windows count their words once."""
    ends = places.groupBy("document", "start").agg(F.max(F.col("start") + F.col("n_words")).alias("end"))
    before = Window.partitionBy("document").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    fresh = F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0))
    return ends.select("document", fresh.alias("fresh")).groupBy("document").agg(F.sum("fresh").alias("n_hit"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per row of `docs`: its id, n_words, n_hit (words inside a benchmark window) and the items found.

    A window is `window_words` consecutive words of an item; an item of fewer words is one window. `items` lists the
    ids, as sorted strings, of all items of which the document holds at least one window whole, word by word.

    Defined cases: a null text has no words; an item without words is never found; items with the same id count as
    one, and one without an id marks words but isn't listed; rows with the same id are judged each by its own text.
    Other columns are left out. Only places where a benchmark shingle begins are ever shuffled, never texts.
    """
    # Rows with the same id and text have the same result. The struct makes null ids equal in joins.
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    windows = stored(_item_windows(benchmark, item_col, item_text_col, window_words))
    shingles = stored(_window_shingles(windows.select("window", "n_words").distinct(), shingle_words))
    found = stored(_found_shingles(docs.select(document.alias("document"), _words(text_col).alias("words")), shingles).distinct())
    places = stored(_window_places(found, shingles))
    items = places.select("document", "window").distinct().join(windows.select("window", "item"), "window")
    listed = items.groupBy("document").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = _covered_words(places).join(listed, "document")
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long")
    rows = docs.select(document.alias("document"), n_words.alias("n_words"))
    return rows.join(hits, "document", "left").select(
        F.col("document.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words that benchmark items share, and how many and which items."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
