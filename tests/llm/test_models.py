"""Quality rules, toxicity, language model and nearest neighbours on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelens.llm import class_model, toxicity
from quotelens.llm.neighbours import nearest
from quotelens.llm.quality import BASE, RULES, STANDARD, ablation, ledger, measured, passes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(n, words, seed=1):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(5, 60))) for _ in range(n)]


def test_measurements_match_brute_force(spark):
    texts = [None, "", "a b c a b c", "x x x x x", "A B\nA B\n\nA  B\n \n", "#1 & <b> | $5 %", "é" * 5, *sentences(60, ["a", "b", "c", "dd"]), "w " * 5000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in measured(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [*zip(words, words[1:], words[2:])]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines, row.n_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(lines))


def test_long_texts_have_no_false_repeats(spark):
    """The hashes of two of these made-up runs agree in their upper 47 bits."""
    text = " ".join([*(f"w{k}" for k in range(70000)), "a4273540 b c", "a29319379 b c"])
    row = measured(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words) == (70006, 0)


def test_policies_and_ablation_read_only_the_ledger(spark):
    words = [f"word{k}" for k in range(80)]
    texts = [" ".join(words), "too short", " ".join(w + "!" for w in words), " ".join(w.upper() + "!" for w in words)]
    entries = ledger(measured(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))).drop("n_words", "word_chars")
    assert [r.doc_id for r in entries.where(passes(BASE)).orderBy("doc_id").collect()] == [0, 2, 3]
    assert [r.doc_id for r in entries.where(passes(STANDARD)).collect()] == [0]
    costs = {r.rule: (r.fails, r.only_this) for r in ablation(entries, STANDARD).collect()}
    assert costs["exclamations"] == (2, 1) and costs["shouting"] == (1, 0) and costs["too_few_words"] == (1, 1)
    assert STANDARD.mask < 1 << len(RULES)


def test_toxicity_generalises_and_ignores_case(spark):
    """The insults are made up."""
    clean = sentences(300, [f"word{k}" for k in range(300)])
    toxic = [x + random.Random(i).choice([" zorgle", " blarfus.", " Zorgle, "]) + " " + x for i, x in enumerate(sentences(120, [f"word{k}" for k in range(300)], 2))]
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate([*clean, *toxic])], "id long, text string, lang string")
    marks = docs.select("id", (F.col("id") >= 300).cast("int").alias("label")).where("id % 5 != 0")
    model = toxicity.fit(docs, marks.union(spark.createDataFrame([(1, None), (None, 1)], "id long, label int")))
    held = docs.where("id % 5 = 0").select((F.col("id") >= 300).alias("toxic"), model.score("text").alias("score")).toPandas()
    assert ((held.score >= 0.5) == held.toxic).mean() > 0.95
    odd = spark.createDataFrame([(None, None), ("", "xx"), ("ZORGLE " * 30000, "en")], "text string, lang string")
    scores = odd.select(model.score("text").alias("s"), "lang").withColumn("r", model.rejects(F.col("s"), F.col("lang"))).collect()
    assert [r.r for r in scores] == [False, False, True]


def test_thresholds_use_all_labels(spark):
    """A language with few of the sampled documents has its own threshold. The insult is made up."""
    texts = sentences(900, [f"word{k}" for k in range(100)])
    rows = [(i, x + " zorgle" * (i % 3 == 0), "xx" if i % 10 == 0 else "en", int(i % 3 == 0)) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string, label int")
    model = toxicity.fit(docs.drop("label"), docs.select("id", "label"), per_class=60, steps=100)
    assert sorted(model.thresholds) == ["en", "xx"]


def test_threshold_is_best_for_the_counted_rows():
    bins = pd.DataFrame({"low": [0.1, 0.3, 0.6, 0.9], "high": [0.2, 0.4, 0.7, 0.95], "n": [900, 50, 40, 10], "toxic": [0, 45, 38, 10]})
    assert toxicity._threshold(bins) == pytest.approx(0.25)
    assert toxicity._threshold(bins.assign(toxic=[0, 0, 38, 10])) == 0.5
    assert toxicity._threshold(bins.assign(toxic=[0, 0, 0, 10])) == pytest.approx(0.8)


def test_toxicity_without_labels_scores_zero(spark):
    docs = spark.createDataFrame([(1, "text", "en")], "id long, text string, lang string")
    model = toxicity.fit(docs, spark.createDataFrame([(1, 0)], "id long, label int"))
    assert docs.select(model.score("text")).first()[0] == 0


def test_language_model_base_and_gain(spark):
    """Two made-up languages: the class before a word tells which one it is."""
    texts = [None, "", *sentences(150, [f"{k}ka" for k in range(60)]), *sentences(150, [f"{k}mo" for k in range(60)], 2)]
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    train = docs.where("id % 5 != 0")
    model = class_model.fit(train)
    found = {r.id: r for r in class_model.score(docs.union(spark.createDataFrame([(900, "unseen Words 1KA")], docs.schema)), model).collect()}
    counts = Counter(w for i, text in enumerate(texts) if i % 5 for w in [*WORD.findall(text or ""), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in [*enumerate(texts), (900, "unseen words 1ka")]:
        words = [*WORD.findall(text or ""), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    held = [r for i, r in found.items() if i % 5 == 0 and i != 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in found.values())


def test_word_probabilities_add_up(spark):
    """After any class, all known words and the unseen words of every group share a probability of 1."""
    words = [f"{a}{b}" for a in "abcdef" for b in "xyz"]
    train = spark.createDataFrame([(x,) for x in [*sentences(40, words), *(f"rare{k} only{k} only{k}" for k in range(30))]], "text string")
    model = class_model.fit(train)
    tokens = class_model.Reader()(pa.array([r.text for r in train.collect()]))
    endings = dict(zip(tokens.hashes.view(np.int64).tolist(), tokens.endings.tolist()))
    total = (10**model.chances)[:, model.words.ending_classes].sum(axis=1)  # each group keeps 1 for its unseen words
    for r in model.rest.collect():  # what a rare word's count loses goes to the unseen words of its group
        total += r["count"] * 10 ** model.chances[:, model.words.ending_classes[endings[r.word]] if r["class"] is None else r["class"]]
    assert np.allclose(total, 1)


def test_every_common_word_is_placed_by_its_contexts(spark):
    """Two made-up languages whose words end alike; more words than the first step clusters one by one."""
    words = [[f"{side}{k}end" for k in range(1200)] for side in "pq"]
    train = spark.createDataFrame([(x,) for k in (0, 1) for x in sentences(1200, words[k], k)], "text string")
    model = class_model.fit(train)
    tokens = class_model.Reader()(pa.array([" ".join(side) for side in words]))
    side = dict(zip(tokens.hashes.view(np.int64).tolist(), tokens.texts.tolist()))
    classes = {}
    for r in model.rest.where("word != 0").collect():
        assert (r["class"] is not None) == (r["count"] >= class_model.MIN_COUNT)
        classes.setdefault(r["class"], Counter())[side[r.word]] += 1
    assert sum(max(n.values()) for n in classes.values()) > 0.95 * 2400


def test_language_model_without_training_text(spark):
    texts = spark.createDataFrame([(1, "some words"), (2, None)], "id long, text string")
    found = class_model.score(texts, class_model.fit(texts.where("false"))).collect()
    assert sorted((r.id, r.n_tokens, r.n_known) for r in found) == [(1, 3, 0), (2, 1, 0)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_unseen_words_score_no_higher_than_words_seen_once(spark):
    """The words are made up; all end alike, so they are in one group."""
    train = spark.createDataFrame([(" ".join(f"{k}ending" for k in range(3000)),), (" ".join(f"w{k} w{k}" for k in range(600)),)], "text string")
    model = class_model.fit(train)
    texts = spark.createDataFrame([(k, f"{k}ending") for k in range(2990, 3010)], "id long, text string")
    found = {r.id: r.score for r in class_model.score(texts, model).collect()}
    assert max(found[k] for k in range(3000, 3010)) <= min(found[k] for k in range(2990, 3000)) + 1e-9


def test_exchange_clustering_finds_alternating_groups():
    pairs = np.zeros((20, 20))
    pairs[:10, 10:] = pairs[10:, :10] = 5
    own = class_model.exchange_clusters(pairs, 2)
    assert len({*own[:10]}) == len({*own[10:]}) == 1 and own[0] != own[10]


def test_neighbours_match_brute_force(spark):
    make = np.random.default_rng(4)
    data = make.normal(size=(300, 24)).round(3) * make.uniform(0.1, 5, (300, 1))
    data[50:90] = data[7]
    rows = [(i, x.tolist(), "a") for i, x in enumerate(data)]
    odd = [(1000, None, "a"), (1020, [0.0] * 24, "a"), (1040, [float("nan")] * 24, "a"), (1060, [None] * 24, "a"), (1080, [1.0], "a"), (None, rows[0][1], "a"), rows[3]]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string"), F.col("vec_id") % 20 == 0, k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert sorted(by_query) == list(range(0, 300, 20))
    for query, got in by_query.items():
        scores = (data * data[query]).sum(axis=1)
        scores[query] = -np.inf
        assert got == [(k + 1, i) for k, i in enumerate(np.argsort(-scores, kind="stable")[:10].tolist())]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert [tuple(r)[:3] for r in nearest(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 0.0])], schema), F.col("vec_id") == 1).collect()] == [(1, 1, 2)]
