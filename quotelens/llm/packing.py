"""Packs tokenized documents into training sequences of a fixed length with little room left over.

Only the number of pieces of each length matters for the plan, and there are at most as many lengths as a
sequence has tokens. So the plan is made from that histogram, whose size is bounded whatever the corpus:
the fullest combination of available lengths fills as many sequences as the counts allow, then the next.
The pieces find their places by their rank among the pieces of equal length, in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import read_table, stored
from .text import by_bytes
from .vocabulary import library_words, read_tokenizer, tokenizer_path

#: Parts in which pieces of equal length are ranked, so a very common length is ranked by many tasks.
RANK_PARTS = 4096


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter[int]:
    """The multiset of available lengths with the largest sum up to `capacity`; it holds the longest length.

    Bit s of a set is 1 if the lengths seen so far can add up to s. Each length enters in copies of 1, 2,
    4, ... up to its count, so one shift and one "or" adds any number of copies.
    """
    longest = max(counts)
    room = capacity - longest
    mask, reachable = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []  # length, copies, sums reachable before
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reachable >> room & 1:
            taken = min(copies, left)
            steps.append((length, taken, reachable))
            reachable |= reachable << length * taken & mask
            left, copies = left - taken, copies * 2
    total, chosen = reachable.bit_length() - 1, Counter({longest: 1})
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first_rank, end_rank, per_sequence, first_sequence, offset) that place every piece.

    Among the pieces of `length`, those ranked first_rank up to end_rank go to the sequences from
    first_sequence on, `per_sequence` to each, side by side from `offset`. A combination is used as often
    as its counts allow, which uses up at least one length, so there are at most `capacity` combinations.
    """
    left, used, sequence, plan = {k: v for k, v in histogram.items() if v > 0}, Counter(), 0, []
    while left:
        chosen = fullest_combination(left, capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            plan.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = library_words(tokenizer), end_id.to_bytes(4, "little")
        for batch in by_bytes(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids = words.encode(text or b"") + end
                cuts = [*range(0, len(ids), 4 * capacity), len(ids)]
                rows += [(doc, k, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(pairwise(cuts))]
            columns = list(zip(*rows))
            kinds = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as runs of at most `capacity` tokens: id, piece, start, length, ids_crc32.

    A document's tokens are its text's ids and then `end_id`; a null text is empty and gives one token.
    The checksum covers the ids as little-endian 32-bit integers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_pieces(tokenizer, end_id, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity`.

    Sequences are filled from offset 0 without gaps. Equal rows are placed one by one; an empty table
    gives an empty one. Columns named sequence_id or offset are replaced. The rows are written to the
    shared checkpoint folder first, since their ranks must not change between two readings.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = [f"`{c}`" for c in pieces.columns]
    rows = stored(pieces.select(F.struct(*names).alias("row"), F.col("length").alias("own_length"), F.pmod(F.xxhash64(*names), F.lit(RANK_PARTS)).alias("part")))
    counts = rows.groupBy("own_length", "part").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("own_length").agg(F.sum("count")).collect()}  # at most `capacity` rows
    fields = ["plan_length", "first_rank", "end_rank", "per_sequence", "first_sequence", "first_offset"]
    plan = spark.createDataFrame(packing_plan(histogram, capacity), T.StructType([T.StructField(x, T.LongType()) for x in fields]))
    before = F.sum("count").over(Window.partitionBy("own_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.select("own_length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("own_length", "part").orderBy(F.xxhash64("row")))
    ranked = rows.withColumn("in_part", in_part).join(parts, ["own_length", "part"]).withColumn("rank", F.col("before") + F.col("in_part") - 1)
    placed = ranked.join(F.broadcast(plan), (F.col("own_length") == F.col("plan_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("own_length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None, capacity: int = 4096) -> DataFrame:
    """All documents in sequences of up to `capacity` tokens, one row for each piece."""
    tokenizer = read_tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pack(token_pieces(read_table(spark, tables, "documents"), tokenizer, capacity=capacity), capacity)
