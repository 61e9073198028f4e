"""Whole result rows of the document queries and the pipeline, over small tables of made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotelens.llm.class_model import document_scores
from quotelens.llm.line_dedup import line_dedup
from quotelens.llm.prefix_bpe import encode_and_decode
from quotelens.llm.quality import document_quality
from quotelens.llm.substring_dedup import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(n: int, seed: int, size: int = 3000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = words(70, 1)
    found = [None, "", " \n\t\n", words(90, 2), f"{words(30, 3)} {passage}\n{words(20, 4)}", f"{passage} {words(9, 5)}", words(90, 2), "A repeated LINE\nshort\nown text", " a repeated line \nshort\nshort",
             "éİ ﬁ <s> ΣΣ #1 & 2 | 3", "x y z " * 40, f"{words(49, 6)} end", f"{words(49, 6)} other", "\n".join([words(12, 7)] * 3)]
    return {10 * k + 3: text for k, text in enumerate(found)}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(k, text, "en", "web", len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def by_document(found) -> dict[int, dict]:
    rows = [r.asDict() for r in found.collect()]
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r.pop("doc_id"): r for r in rows}


def test_repeated_passages(spark, tables, texts):
    owner, expected = {}, {}
    for k, text in sorted(texts.items()):
        own = WORD.findall(text or "")
        windows = [tuple(own[i : i + 50]) for i in range(len(own) - 49)]
        covered = {i + j for i, window in enumerate(windows) if owner.get(window, k) < k for j in range(50)}
        for window in windows:
            owner.setdefault(window, k)
        kept = " ".join(word for i, word in enumerate(own) if i not in covered)
        expected[k] = {"n_words": len(own), "n_removed": len(covered), "kept_sha256": digest(kept)}
    assert any(r["n_removed"] == 70 for r in expected.values())
    assert by_document(substring_dedup(spark, tables)) == expected


def test_repeated_lines(spark, tables, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders, expected = {}, {}
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(k)
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == k]
        expected[k] = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept_sha256": digest("\n".join(kept))}
    assert by_document(line_dedup(spark, tables)) == expected


def test_quality_base(spark, tables, texts):
    found = by_document(document_quality(spark, tables))
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        own, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [*zip(own, own[1:], own[2:])]
        often = Counter(runs)
        repeated = len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)})
        failed = len(own) < 50 or 100 * repeated > 50 * len(own)
        expected = {"n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len({*lines}), "n_repeat_words": repeated, "base_failed": failed}
        assert {c: found[k][c] for c in expected} == expected
        assert not (failed and found[k]["kept"])


def test_encoding_digests(spark, tables, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {k: library.encode(text or "", add_special_tokens=False).ids for k, text in texts.items()}
    expected = {k: {"n_tokens": len(x), "ids_sha256": digest(" ".join(map(str, x))), "decoded_sha256": digest(library.decode(x, skip_special_tokens=False))} for k, x in ids.items()}
    assert by_document(encode_and_decode(spark, tables)) == expected


def test_language_model_columns(spark, tables, texts):
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    assert {*held.values()} == {True, False}
    tokens = {k: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for k, text in texts.items()}
    counts = Counter(x for k in texts if not held[k] for x in tokens[k])
    total = sum(counts.values())
    found = by_document(document_scores(spark, tables))
    assert found.keys() == texts.keys()
    for k, own in tokens.items():
        assert (found[k]["held_out"], found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (held[k], len(own), sum(x in counts for x in own), total)
        assert found[k]["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own))
        assert found[k]["score"] < 0


def test_pipeline_removes_planted_documents_and_keeps_the_rest(spark, tmp_path):
    """The insult is made up."""
    clean = {k: words(120, k) for k in range(1, 301)}
    toxic = {k: f"{words(40, k)} zorgle {words(20, k + 1)} zorgle {words(20, k + 2)}" for k in range(1001, 1121)}
    exact = {2000 + k: clean[k] for k in range(1, 21)}
    near = {3000 + k: clean[k].replace(" ", " changed ", 1) for k in range(21, 41)}
    passages = {4000 + k: f"{words(100, 5000 + k)} {' '.join(clean[k].split()[:80])}" for k in range(41, 61)}
    rows = [(k, text, "en", "web", len(text)) for part in (clean, toxic, exact, near, passages) for k, text in part.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    lengths, places = Counter(), {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        lengths[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids) + 1
    with_text = {k for k, n in lengths.items() if n > 1}  # one of the emptied copies stays, as its end token
    assert with_text == {*clean, *passages}
    assert all(lengths[k] == size(text) for k, text in clean.items())
    assert all(lengths[k] == size(words(100, 5000 + k - 4000)) for k in passages)
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 4096
