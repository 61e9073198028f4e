"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix ends in exactly one token. An automaton over the vocabulary lists the tokens
that are suffixes of a prefix, longest first; the right one is the first that can follow the last token of
the remaining prefix, which holds if merging the two side by side would not join them. Walking back from
the end of the part gives the ids that repeated merging would give, in one pass over the text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text import byte_slices
from .vocabulary import CachedWords, WordSplitter, id_lists, read_tokenizer, tokenizer_path

#: One character that stands for the end-of-word mark inside the automaton.
END = "\0"
#: Token pairs and words that a task remembers before it starts afresh; they bound memory, not the result.
CACHED_PAIRS = 200_000
CACHED_WORDS = 150_000


class PrefixEncoder:
    """Encodes parts of words. Tokens are ids; the rank of a merge is its place in the merge list."""

    def __init__(self, tokenizer: str) -> None:
        model = json.loads(tokenizer)["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        # The symbols along a token's left and right edge, smallest first, each with the rank of the merge that absorbs it.
        self.left = {i: [(i, math.inf)] for i in vocabulary.values()}
        self.right = dict(self.left)
        merged, valid = set(), set(vocabulary.values())
        for rank, (a, b) in enumerate(merges):
            whole, a, b = vocabulary[a + b], vocabulary[a], vocabulary[b]
            self.left[whole] = [*self.left[a][:-1], (a, rank), (whole, math.inf)]
            self.right[whole] = [*self.right[b][:-1], (b, rank), (whole, math.inf)]
            if whole in merged or a not in valid or b not in valid or self._first_join(a, b) != (a, b):
                valid.discard(whole)  # merging its characters never gives this token
            merged.add(whole)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in valid:
                spelled = token.removesuffix(suffix) + END if token.endswith(suffix) and token != suffix else token
                self.automaton.add_word(spelled, (i, len(spelled)))
        self.automaton.make_automaton()

    def _first_join(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge across the border when tokens a and b are built side by side, if any."""
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_until), (y, y_until) = right[i], left[j]
            rank = self.ranks.get((x, y), math.inf)
            if rank < x_until and rank <= y_until and rank < math.inf:  # of equal merges the left one goes first
                return x, y
            if x_until == y_until == math.inf:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def __call__(self, part: str) -> list[int]:
        known, last, lengths, found = self.pairs.get, [-1] * (len(part) + 1), [0] * (len(part) + 1), -1
        for at, (token, length) in self.automaton.iter(part + END):
            if at == found:  # this prefix has its last token
                continue
            if (before := at - length) >= 0:
                if (previous := last[before]) < 0:
                    continue
                follows = known((previous, token))
                if follows is None:
                    follows = self._first_join(previous, token) is None
                    self.pairs[previous, token] = follows
                if not follows:
                    continue
            last[at], lengths[at], found = token, length, at
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        ids, at = [], len(part)
        while at >= 0:
            if last[at] < 0:
                raise ValueError(f"the vocabulary has no tokens that spell {part!r}")
            ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column as array<int>; a null or empty text has none.

    `tokenizer` is the text of a .json tokenizer that marks word ends. No special tokens are added; their
    strings inside a text become their ids.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = CachedWords(WordSplitter(tokenizer), PrefixEncoder(tokenizer), CACHED_WORDS)
        for texts in batches:
            texts = texts.cast(pa.binary())
            yield id_lists([words.encode(x or b"") for at, n in byte_slices(texts) for x in texts.slice(at, n).to_pylist()])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of token ids for tokenizers without a decoder: the tokens joined by spaces."""
    config = json.loads(tokenizer)
    named = config["model"]["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
    if config.get("decoder") or any("\n" in token for token in named):
        raise ValueError("the tokenizer has a decoder of its own, or a token with a line feed")
    tokens = [""] * (max(named.values()) + 1)
    for token, i in named.items():
        tokens[i] = token
    # Spark splits this constant once and looks the tokens up without leaving the JVM.
    vocabulary = F.split(F.lit("\n".join(tokens)), "\n", -1)
    return F.array_join(F.transform(ids, lambda i: F.get(vocabulary, i)), " ")


def encode_and_decode(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens, and SHA-256 of the ids (decimal, joined by spaces) and of the decoded text."""
    tokenizer = read_tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    docs = read_table(spark, tables, "documents").select("doc_id", encode("text", tokenizer).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )
