"""Token counts, exact encoding, decoding and packing against the tokenizer libraries."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelens.llm.packing import fullest_combination, pack, packing_plan, token_pieces
from quotelens.llm.prefix_bpe import PrefixEncoder, decode, encode
from quotelens.llm.token_counts import token_count
from quotelens.llm.vocabulary import read_tokenizer, tokenizer_path

#: Made-up texts with composed characters, special strings, control characters and long runs.
TEXTS = [
    None, "", "  　 ", "Plain words, and more words.", "it's we'll DON'T x'ſ", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "İstanbul ΣΑΣ σΣ", "été ﬁ Å", "漢字かな交じり文 🎉🎉 ²½३", "\x1c\x1d a\x85b\xa0c \x00\x01", "a" * 700, "ab cd " * 3000, "</w> <unk> <s>",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(docs, name):
    path = tokenizer_path(name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        pieces = SentencePieceProcessor(model_file=path)
        count = lambda text: len(pieces.encode(text))
    found = dict(docs.select("doc_id", token_count("text", path)).collect())
    assert found == {i: count(text or "") for i, text in enumerate(TEXTS)}


def test_encoding_and_decoding_equal_the_library(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library, tokenizer = Tokenizer.from_file(path), read_tokenizer(path)
    rows = docs.withColumn("ids", encode("text", tokenizer)).withColumn("back", decode("ids", tokenizer)).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack(token_pieces(docs.union(docs.where("doc_id = 3")), read_tokenizer(path), capacity=512), 512).collect()
    pieces, sequences = defaultdict(Counter), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected = {(k, a, len(ids[a : a + 512]), zlib.crc32(ids[a : a + 512].tobytes())) for k, a in enumerate(range(0, len(ids), 512))}
        assert pieces[i] == {piece: 1 + (i == 3) for piece in expected}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []


def test_fullest_combination_is_the_best_subset():
    random = np.random.default_rng(2)
    for _ in range(60):
        lengths = random.integers(1, 40, 8).tolist()
        longest = max(lengths)
        rest = sorted(lengths)[:-1]
        sums = {sum(x for k, x in enumerate(rest) if bits >> k & 1) for bits in range(1 << len(rest))}
        best = longest + max(s for s in sums if longest + s <= 60)
        chosen = fullest_combination(Counter(lengths), 60)
        assert sum(k * v for k, v in chosen.items()) == best
        assert not chosen - Counter(lengths)


def test_plan_places_every_piece_once():
    histogram = {4096: 5, 1: 900, 700: 333, 2048: 3, 1365: 10}
    ranks = defaultdict(list)
    for length, first, end, *_ in packing_plan(histogram, 4096):
        ranks[length] += range(first, end)
    assert {length: sorted(r) == list(range(histogram[length])) for length, r in ranks.items()} == dict.fromkeys(histogram, True)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("x.json", "/folder") == "/folder/x.json"
    assert tokenizer_path("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")


def test_counts_are_never_null(docs):
    assert docs.select(token_count("text", tokenizer_path("word_bpe_49k.json")).alias("n")).where(F.col("n").isNull()).count() == 0


def test_word_that_the_vocabulary_cannot_spell():
    encode = PrefixEncoder(json.dumps({"model": {"end_of_word_suffix": "</w>", "vocab": {"a": 0, "a</w>": 1}, "merges": []}}))
    assert encode("aaa") == [0, 0, 1]
    for word in ("b", "ab", "ba"):
        with pytest.raises(ValueError, match="no tokens"):
            encode(word)
