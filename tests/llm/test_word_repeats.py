"""Removal of repeated word sequences against a scan of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktrail.llm.word_repeats import drop_repeated_words, repeated_words_digest, window_anchors, word_hashes


def scan(rows, width):
    """``(n_words, n_removed, kept)`` of each ``(doc_id, text)`` row, rows in order of their ids."""
    seen, out = set(), []
    for _, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                gone[k:k + width] = [True] * width
            seen.add(window)
        out.append((len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return out


def made_up_texts(rng):
    words = [f"w{k}" for k in range(60)] + ["é", "\xa0", "𝔘", "the", "the", "the"]
    passage = rng.choices(words, k=150)
    texts = []
    for _ in range(60):
        at, n = rng.randrange(100), rng.choice([5, 19, 20, 21, 45])
        texts.append(" ".join([*rng.choices(words, k=rng.choice([0, 3, 30])), *passage[at:at + n], *rng.choices(words, k=9)]))
    return [*texts, None, "", " \t\n", "ha " * 300, "ha " * 90, "a b " * 100, "b a " * 100, texts[3], "\n".join(texts[5].split())]


@pytest.mark.parametrize("width", [5, 20, 40])
def test_every_repeated_window_is_cut_and_no_other(spark, width):
    rows = list(enumerate(made_up_texts(random.Random(width))))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, windows string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_words(docs, width).collect()}
    assert got == dict(enumerate(scan(rows, width)))


def test_equal_windows_have_equal_anchors():
    rng = random.Random(4)
    words = [word_hashes(" ".join(rng.choices("abcdefgh", k=n)).encode()) for n in (400, 30, 400)]
    one, two = np.concatenate(words[:2]), np.concatenate(words[1:])
    for width in (3, 20, 30):
        (name, place), (other, elsewhere) = window_anchors(one, width), window_anchors(two, width)
        same = np.arange(31 - width)
        assert (name[400 + same] == other[same]).all()
        assert (place[400 + same] - 400 == elsewhere[same]).all()


def test_a_text_longer_than_a_piece(spark):
    rng = random.Random(2)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(450_000))
    inner = " ".join(long.split()[199_970:200_030])
    got = drop_repeated_words(spark.createDataFrame([(2, f"x {inner} y"), (1, long)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed, r.kept == "x y") for r in got} == {(1, 0, False), (2, 60, True)}


def test_rows_with_missing_or_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(5, text), (5, text), (None, text), (None, f"{text} end"), (7, None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_words(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 30), (0, 30), (5, 0), (5, 0), (7, 0)]


def test_an_empty_table(spark):
    assert drop_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_documents(spark, tables_root):
    rows = spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    got = repeated_words_digest(spark, f"{tables_root}/sf0.001").orderBy("doc_id").collect()
    want = scan(rows, 20)
    assert [(r.n_words, r.n_removed) for r in got] == [w[:2] for w in want]
    assert sum(r.n_removed for r in got) > 1000
