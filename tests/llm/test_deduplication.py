"""Line, passage and near-duplicate removal against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from corpus_pipeline import without_near_copies
from quotelens.llm.components import connected_components
from quotelens.llm.line_dedup import drop_repeated_lines
from quotelens.llm.similar_documents import bands_for, similar_classes
from quotelens.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, lines string, key string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, schema=SCHEMA):
    """Documents 0, 1, ... with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "a", "b", "c") for i, text in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copied and edited passages, one very common passage, and odd ones."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6)))
    words = lambda n: [word() for _ in range(n)]
    common, base = words(60), words(200)
    out = [None, "", " \n\t ", "one", "one", "two words", " ".join(base)]
    for n in (49, 50, 51, 120, 400):
        out.append(" ".join(base[:n]))
        out.append(" ".join(words(30) + base[40 : 40 + n] + words(5)))
    for k in range(12):
        out.append(" ".join(words(k) + common + words(20)))
        edited = list(base)
        edited[17 * k % 200] = "edited"
        out.append(" \n".join(edited))
    out += ["ab " * 150, "ab " * 70, "x　y " * 60]
    return out


def test_passages_match_brute_force(spark, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (kept if any(gone) else text, len(words), sum(gone))
    out = drop_repeated_passages(table(spark, texts), stats_col="lines")
    assert out.columns == ["doc_id", "text", "key", "id", "lines"]
    assert {r.doc_id: (r.text, *r.lines) for r in out.collect()} == expected


def test_lines_match_brute_force(spark):
    lines = ["  The SAME line here\t", "the same line here", "short", "ÉTÉ ÉTÉ É", "été été é", "a longer line 1", "a longer line 2", ""]
    pick = random.Random(3)
    texts = [None, "", *("\n".join(pick.choices(lines, k=pick.randint(1, 9))) for _ in range(40))]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    owners = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), i)
    expected = {}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or owners[key(x)] == i]
        expected[i] = (None if text is None else "\n".join(kept), len(own), len(own) - len(kept))
    out = drop_repeated_lines(table(spark, texts), stats_col="stats")
    assert {r.doc_id: (r.text, *r.stats) for r in out.collect()} == expected


def test_lines_in_enough_documents(spark):
    """Documents 1 and 2 have both lines, document 3 only one; a second row of a document doesn't count."""
    both = "a line in three\na line in two"
    docs = spark.createDataFrame([(1, both), (2, both), (2, both), (3, "a line in three")], "doc_id long, text string")
    out = drop_repeated_lines(docs, min_documents=3).collect()
    assert sorted(tuple(r) for r in out) == [(1, both), (2, "a line in two"), (2, "a line in two"), (3, "")]


def test_one_text_without_words_stays(spark):
    texts = ["some words", "", None, " \n\t", "other words"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_copies(spark, docs, "").collect()) == [0, 1, 4]


def test_rows_without_or_with_equal_ids(spark):
    line = "this line is in every row"
    docs = spark.createDataFrame([(None, line), (2, line), (2, line), (3, line), (3, None)], "doc_id long, text string")
    for drop in (drop_repeated_lines, drop_repeated_passages):
        out = sorted(drop(docs).collect(), key=str)
        assert len(out) == 5
        assert [r.text for r in out if r.doc_id is None] == [line]
        assert [r.text for r in out if r.doc_id == 2] == [line, line]
    assert {r.text for r in drop_repeated_lines(docs).where("doc_id = 3").collect()} == {"", None}


def test_similarity_classes_match_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links, least = defaultdict(set), list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if a != b and x and y and 10 * len(x & y) >= 8 * len(x | y):
                links[a].add(b)
    for _ in texts:
        least = [min([least[i], *(least[j] for j in links[i])]) for i in range(len(texts))]
    out = similar_classes(table(spark, [*texts])).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in out} == {i: (least[i], len(links[i])) for i in range(len(texts))}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(empty).collect() == []
    assert drop_repeated_passages(empty).collect() == []
    assert similar_classes(empty).collect() == []


def test_bands_reach_the_recall():
    assert 1 - (1 - 0.8**5) ** bands_for(0.8, 0.9999) >= 0.9999


def test_components_of_a_long_chain(spark):
    chain = list(range(300))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (1000, 1001), (5, 5), (7, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}
