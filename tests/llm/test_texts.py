"""Classifiers, piece encoding, mixing, URL lists and fingerprints on rows built here."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktrail.llm.fingerprints import as_text, like_fingerprints, likeness, signatures
from clicktrail.llm.mixing import mix_sources, poisson_steps
from clicktrail.llm.pieces import load_pieces, with_round_trip
from clicktrail.llm.quality import quality_scores, score_quality, train_quality
from clicktrail.llm.toxicity import score_toxicity, train_toxicity
from clicktrail.llm.url_filter import filter_captures


def sentences(rng, words, n, extra=()):
    return [" ".join([*rng.choice(words, 12), *(rng.choice(extra, 2) if len(extra) else [])]) for _ in range(n)]


@pytest.mark.parametrize("train, score, good, bad", [
    (train_quality, score_quality, (), ("%%%", "$$$", "!!!")),
    (train_toxicity, score_toxicity, ("grumbly", "grumblo", "grumbler"), ()),
])
def test_classifiers_on_held_out_texts(spark, train, score, good, bad):
    """The texts and the marked words in them are made up for the test."""
    rng = np.random.default_rng(0)
    words = np.array(["".join(rng.choice(list("aeioustrn"), 5)) for _ in range(300)])
    ones, zeros = sentences(rng, words, 150, good), sentences(rng, words, 150, bad)
    sample = pd.DataFrame({"text": ones[:100] + zeros[:100], "label": [1] * 100 + [0] * 100})
    model = train(sample.sample(frac=1, random_state=0))
    rows = [(t, 1, "clash") for t in ones[100:]] + [(t, 0, "clash") for t in zeros[100:]]
    got = score(spark.createDataFrame(rows, "text string, label int, score string"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in got]) >= 0.95
    odd = score(spark.createDataFrame([(None,), ("",), ("a",)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert train(sample[sample.label == 1]).score("any text") == 0.5


def test_quality_is_learnt_from_words_alone():
    """Both classes are made up of words from the same letters, so only whole words tell them apart."""
    rng = np.random.default_rng(3)
    words = np.array(sorted({"".join(rng.permutation(list("aeioustrn"))[:6]) for _ in range(600)}))
    good, poor = (sentences(rng, part, 400) for part in (words[::2], words[1::2]))
    sample = pd.DataFrame({"text": good[:300] + poor[:300], "label": [1] * 300 + [0] * 300})
    model = train_quality(sample.sample(frac=1, random_state=0))
    right = [model.score(t) >= 0.5 for t in good[300:]] + [model.score(t) < 0.5 for t in poor[300:]]
    assert np.mean(right) >= 0.95


def test_quality_of_held_out_documents(spark, tables_root):
    """Of documents whose labels were not learnt from, no more than a few are misjudged."""
    labels = spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet").where("quality is not null")
    judged = quality_scores(spark, f"{tables_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    for quality, least in ((1, 0.99), (0, 0.95)):
        assert np.mean([r.predicted == quality for r in judged if r.quality == quality]) >= least


def test_long_clean_texts_are_not_taken_for_repetitive_ones():
    """The stuttering texts are made up for the test."""
    rng = np.random.default_rng(2)
    words = np.array(["".join(rng.choice(list("aeioustrn"), 5)) for _ in range(300)])
    clean = sentences(rng, words, 200)
    stutter = [f"{t} {' '.join([t.split()[0]] * 120)}" for t in sentences(rng, words, 200)]
    model = train_quality(pd.DataFrame({"text": clean + stutter, "label": [1] * 200 + [0] * 200}).sample(frac=1, random_state=0))
    assert model.score(" ".join(rng.choice(words, 40_000))) > 0.5 > model.score(stutter[0])


def test_misspelt_words_share_their_grams():
    rng = np.random.default_rng(1)
    words = np.array(["".join(rng.choice(list("aeioustrn"), 5)) for _ in range(300)])
    sample = pd.DataFrame({"text": sentences(rng, words, 200, ("grumbly", "grumblo")) + sentences(rng, words, 200),
                           "label": [1] * 200 + [0] * 200})
    model = train_toxicity(sample)
    plain = " ".join(words[:12])
    assert model.score(f"{plain} grumblyy xgrumblo") > 0.5 > model.score(f"{plain} stone river")


def test_pieces_equal_the_models_own_encoding(spark):
    from sentencepiece import SentencePieceProcessor

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["The quick brown fox", "  two  spaces ", "été 日本語 🎉\n\ttab", "aaaaaaaaaaaaaaaaaaaaaaaa", "x", "", None,
             "unbelievably-long_identifierWithCamelCase0123456789"]
    own = SentencePieceProcessor(model_file=model_file)
    got = with_round_trip(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"),
                          load_pieces(model_file)).orderBy("doc_id").collect()
    assert [list(r.ids) for r in got] == [own.encode(t or "") for t in texts]
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in got)


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 12 > 1, "big").when(F.col("id") % 12 == 1, "small").alias("source"),
        F.lit("clash").alias("copy"))
    mixed = mix_sources(docs, {"big": 1.0, "small": 3.0}, total=8000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert abs(counts["big"] - 2000) < 250 and abs(counts["small"] - 6000) < 500
    assert mixed.select("doc_id", "copy").distinct().count() == sum(counts.values())
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs).where("source is null").count() > 0
    assert abs(sum(1 - p for p in poisson_steps(900.0)) - 900) < 1e-6


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame([
        ("Bad.example", "a", True, day(5)), ("bad.example", "a", False, day(10)), ("bad.example", "b", True, day(20)),
        ("ok.example/ads", "ads", True, day(1)), (None, "x", True, day(1)), ("late.example", "x", True, None),
    ], "pattern string, category string, listed boolean, since timestamp_ntz")
    cases = [
        ("http://bad.example/x", 4, None), ("http://www.BAD.example:80/x", 5, "a"), ("http://bad.example", 10, None),
        ("http://bad.example/", 25, "b"), ("http://notbad.example/", 25, None), ("https://ok.example/ads/1?q", 2, "ads"),
        ("https://ok.example/adsense", 2, None), ("no url", 2, None), (None, 2, None), ("http://late.example/", 9, None),
    ]
    rows = [(k, u, day(d), "clash") for k, (u, d, _) in enumerate(cases)]
    got = filter_captures(spark.createDataFrame(rows, "id int, url string, fetched_at timestamp_ntz, blocked string"), entries)
    assert {r.id: (r.blocked, r.category) for r in got.collect()} == {
        k: (c is not None, c) for k, (_, _, c) in enumerate(cases)}


def test_fingerprints_follow_the_words_behind_anchors(spark):
    texts = ["the cat and dog ran to town", "The cat AND dog  ran to town", "the cat and bird ran to town", "", None,
             "the " * 20_000, "menu home about"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    got = {r.id: r for r in rows.select("id", signatures(F.col("text")).alias("s")).select(
        "id", "s", as_text(F.col("s")).alias("f")).collect()}
    assert got[0].f == got[1].f != got[2].f
    assert got[3].f == got[4].f == "" and len(got[6].s) == 1
    pair = spark.createDataFrame([(got[0].s, got[2].s, [])], "a array<bigint>, b array<bigint>, c array<bigint>")
    near, none, both = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c")),
                                   likeness(F.col("c"), F.col("c"))).first()
    assert 0 < near < 1 and none == 0 and both == 1


@pytest.mark.parametrize("form", ["the&&& {}", "OF!! {}", "{} |", "{}"])
def test_every_part_of_a_text_adds_signatures(spark, form):
    """Symbols around anchors, or texts without any, are made up for the test."""
    parts = [" ".join(form.format(f"w{part}x{k}") for k in range(60)) for part in range(5)]
    a, b, c = (" ".join(parts[k] for k in ks) for ks in ((0, 1, 2, 3), (0, 1, 2, 4), (0, 4, 4, 4)))
    near, far = spark.createDataFrame([(a, b, c)], "a string, b string, c string").select(
        *(likeness(signatures(F.col("a")), signatures(F.col(other))) for other in "bc")).first()
    assert 0.4 < near < 0.8 and 0 < far < 0.35


@pytest.mark.parametrize("percent", [50, 80])
def test_like_fingerprints_equal_a_comparison_of_all_pairs(spark, percent):
    """Every two texts of the test are compared; some are copies, some differ in a few words."""
    rng = np.random.default_rng(percent)
    texts = [None, "", " \n", "alone"]
    for _ in range(12):
        base = [f"w{k}" for k in rng.integers(0, 400, rng.choice([1, 4, 5, 8, 30]))]
        for changes in (0, 0, 1, 2, 4):
            words = list(base)
            for k in rng.integers(0, len(words), changes):
                words[k] = f"x{rng.integers(0, 9)}"
            texts.append(" ".join(f"the {w} common" for w in words))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, "the lost row", "clash")],
                                 "doc_id long, text string, found string")
    sets = {r.doc_id: frozenset(r.s) for r in docs.where("doc_id is not null").select(
        "doc_id", signatures(F.col("text")).alias("s")).collect() if r.s}
    first = {}
    for k in sorted(sets):
        first.setdefault(sets[k], k)
    want = {(a, b) for s, a in first.items() for t, b in first.items()
            if a < b and 100 * len(s & t) >= percent * len(s | t)}
    members, links = like_fingerprints(docs, percent)
    assert {tuple(r) for r in members.collect()} == {(k, first[s]) for k, s in sets.items()}
    got = [(r.a, r.b) for r in links.collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    assert all(part.count() == 0 for part in like_fingerprints(docs.limit(0), percent))
