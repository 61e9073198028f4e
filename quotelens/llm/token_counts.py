"""Token counts of texts, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text import byte_slices
from .vocabulary import CACHED_WORDS, tokenizer_path

#: A single space between two letters: no token reaches across it.
BEFORE_SPACE = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")
AT_SPACE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def _counter(tokenizer: bytes, kind: str) -> tuple[Callable[[bytes], list], Callable[[list], list[int]]]:
    """How to cut a text at safe boundaries, and how to count the tokens of a batch of the pieces."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=tokenizer)
        return lambda text: AT_SPACE.split(text.decode("utf-8", "replace")), lambda batch: [len(x) for x in pieces.encode(batch, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer.decode())
    library.no_truncation()
    library.no_padding()
    count = lambda batch: [len(x) for x in library.encode_batch_fast(batch, add_special_tokens=False)]
    alone, both, blank = count(["a", "a a", " \n"])
    if both == 2 * alone and not blank and library.encode("a a", add_special_tokens=False).ids == 2 * library.encode("a", add_special_tokens=False).ids:
        return bytes.split, lambda batch: count([x.decode("utf-8", "replace") for x in batch])  # white space is dropped
    return lambda text: BEFORE_SPACE.split(text.decode("utf-8", "replace")), count


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text column; a null or empty text has none.

    `path` is a .json file of the tokenizers library or a .model file of sentencepiece. No begin, end or
    other special tokens are added; their strings inside a text count as the library takes them. Texts are
    cut between words and the pieces encoded in batches of balanced bytes, each distinct piece once, so a
    very long text needs no more memory than its own size.
    """
    kind = os.path.splitext(path)[1]
    with open(path, "rb") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cut, count = _counter(tokenizer, kind)
        known: dict = {}
        for texts in batches:
            texts, totals = texts.cast(pa.binary()), []
            for at, n in byte_slices(texts):
                pieces = [cut(x or b"") for x in texts.slice(at, n).to_pylist()]
                if len(known) > CACHED_WORDS:
                    known.clear()
                if new := list(set().union(*pieces).difference(known)):
                    known.update(zip(new, count(new)))
                totals += [sum(map(known.__getitem__, x)) for x in pieces]
            yield pa.array(totals, pa.int64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "long")(text)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than `limit`."""
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count("text", tokenizer_path("word_bpe_49k.json", tokenizer_dir)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
