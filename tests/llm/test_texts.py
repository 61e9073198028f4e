"""Fill-in-the-middle texts and benchmark passages against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelens.llm.decontamination import contamination
from quotelens.llm.fill_in_middle import Transformation, character_index, fill_in_middle, restored


def mixed_text(pick: random.Random, n: int) -> str:
    """Stretches of one-, two-, three- and four-byte characters."""
    return "".join("".join(pick.choices(pick.choice(("ab <", "éñü", "中文字", "😀𝄞")), k=pick.randint(1, 900))) for _ in range(n))


def test_character_index_is_exact():
    pick = random.Random(4)
    for text in ["a", "é", "😀", "x" * 300_000, "é" * 200_000 + "中" * 100_000, *(mixed_text(pick, n) for n in (1, 2, 50, 900))]:
        index = character_index(text.encode())
        expected = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert index.n_characters == len(text)
        assert (index.byte_of(np.arange(len(text) + 1)) == expected).all()
    assert len(character_index(b"x" * 300_000).first) == 2  # one segment a slice


def test_cuts_match_brute_force(spark):
    pick = random.Random(6)
    texts = [None, "", "a", "é", "holds <M> itself", "<P", "a<", *(mixed_text(pick, 2)[: pick.randint(2, 60)] for _ in range(300)), mixed_text(pick, 400)]
    docs = spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)] + [(None, "no id", "x", "y")], "doc_id long, text string, cut string, rest string")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "rest", "cut"]
    forms = set()
    for row in out.withColumn("back", restored(F.col("text"), F.col("cut.form"))).collect():
        source = "no id" if row.doc_id is None else texts[row.doc_id]
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        text, n = source or "", len(source or "")
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = (source, (n, "plain", None, None))
        elif h[3] % 100 < 20:
            expected = (f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", (n, "spm", a, b - a))
        else:
            expected = (f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", (n, "psm", a, b - a))
        assert (row.text, tuple(row.cut), row.back) == (*expected, source)
        forms.add(row.cut.form)
    assert forms == {"plain", "psm", "spm"}


def test_cuts_follow_their_parameters(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    how = Transformation("[pre]", "[suf]", "[mid]", plain_percent=0, spm_percent=100, seed=7)
    out = fill_in_middle(docs, how=how)
    assert out.where("cut.form = 'spm' AND text LIKE '[suf]%'").count() == 50
    assert out.where(restored(F.col("text"), F.col("cut.form"), how) == "some text").count() == 50
    assert fill_in_middle(docs.limit(0)).collect() == []


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def passages():
    """Made-up documents with planted item windows, and items of many lengths."""
    pick = random.Random(9)
    some = lambda n: " ".join(pick.choices(["a", "b", "É", "d4", "x"], (9, 4, 3, 1, 1), k=n))
    items = [(k, some(n)) for k, n in enumerate([1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 14, 15, 25, 40] * 2)]
    items += [(50, None), (51, " ,; "), (52, "Rare words, never seen in any of the documents at all"), (53, "b b b b b b b b b b b b"), (7, some(12)), (None, some(10)), (60, "zebra"), (61, items[13][1])]
    texts = [None, "", "...", "b " * 40, "zebra", "The ZEBRA. Zebra?", "zébra", some(3000)]
    for _ in range(150):
        words = items[pick.randrange(28)][1].split()
        at, n = pick.randrange(len(words)), pick.choice((5, 9, 10, 11, 30))
        texts.append(", ".join([some(pick.randrange(8)), *words[at : at + n], some(pick.randrange(8))]).upper().replace("É", "É"))
    return items, texts


def test_passages_match_brute_force(spark, passages):
    items, texts = passages
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, window string")
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, at int")
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    found = contamination(docs, benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        words = words_of(texts[row.doc_id])
        hit, own = set(), set()
        for k in range(len(words)):
            for size in range(1, 11):
                if (names := windows.get(tuple(words[k : k + size]))) and k + size <= len(words):
                    hit |= {*range(k, k + size)}
                    own |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(str(x) for x in own - {None})), texts[row.doc_id]


def test_repeated_ids_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "say one two three"), (1, "nothing here"), (None, "One, two: three!"), (None, None)], "doc_id long, text string")
    found = lambda docs, items: sorted(((r.doc_id or 0, r.n_words, r.n_hit, *r["items"]) for r in contamination(docs, items).collect()))
    assert found(docs, benchmark) == [(0, 0, 0), (0, 3, 3, "1"), (1, 2, 0), (1, 4, 3, "1")]
    assert found(docs, benchmark.limit(0)) == [(0, 0, 0), (0, 3, 0), (1, 2, 0), (1, 4, 0)]
    assert found(docs.limit(0), benchmark) == []
