"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm.filter_audit import absent, audit_filters, filter_interactions, merged, text_filters, unions

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(docs):
    """Letters that each ``(doc_id, text)`` fails, judged on plain strings."""
    first, out = {}, {}
    for i, text in sorted(docs):
        first.setdefault(text or "", i)
    for i, text in docs:
        text = text or ""
        words = text.encode().split()
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": first[text] < i}
        out[i] = {f for f, bad in tests.items() if bad}
    return out


def audit(parts, fails, good, toxic, filters="ABCDE"):
    """Every order of the filters run over the documents of each part."""
    rows, shapley = {}, Counter()
    for order in permutations(filters):
        for part in set(parts.values()):
            left = {i for i, p in parts.items() if p == part}
            everything = set(left)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                failing = {i for i in everything if f in fails[i]}
                left = left - gone
                shapley[part, f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {f} for i in failing),
                    len(gone & good), len(gone & toxic)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def as_dict(df):
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in df.collect()}


def test_any_filters_of_the_caller(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-200_000, 400_000), 300) + [2**40, 2**40 + 1]
    parts = {i: rng.choice(["", "web", "web", "web", "books"]) for i in ids}
    fails = {i: {f for f in "XYZ" if rng.random() < 0.3} for i in ids}
    labels = [(i, *rng.choice([(1, 0), (0, 1), (1, 1), (0, 0), (None, 1), (1, None)])) for i in ids[::2]]
    rows = [(parts[i], i, sorted(fails[i]), "clash") for i in ids]
    # Repeated rows and labels count once; rows without an id are left out.
    rows += rows[:20] + [("web", None, ["X"], "clash")]
    got = audit_filters(
        spark.createDataFrame(rows, "part string, doc_id long, fails array<string>, mark string").repartition(4),
        spark.createDataFrame([*labels, *labels[:9], (None, 1, 1), (77, 1, 1)], "doc_id long, quality int, toxic int"), "XYZ")
    assert as_dict(got) == audit(
        parts, fails, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}, "XYZ")


def test_text_filters_on_odd_texts(spark):
    texts = [None, "", " \t\n", "a " * 199, "a " * 200, "\xa0".join("ab" * 300), " ".join(f"w{k}" for k in range(200)),
             " ".join(f"w{k}" for k in range(99)) + " w0" * 101, "A" * 3 + "b" * 97, "AB" + "c" * 98, "É" * 50, "50% off", "a|b", None, "a " * 199]
    docs = list(enumerate(texts))
    got = {}
    for r in text_filters(spark.createDataFrame([(i, t, None) for i, t in docs], "doc_id long, text string, source string")).collect():
        got.setdefault(r.doc_id, set()).update(r.fails)
        assert r.part == ""
    assert got == failed_filters(docs)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(text_filters(docs), labels).count() == 0


def test_all_documents(spark, tables_root):
    def table(name, *columns):
        return spark.read.parquet(f"{tables_root}/sf0.01/{name}.parquet").select(*columns).collect()

    docs, labels = table("documents", "doc_id", "text", "source"), table("labels", "doc_id", "quality", "toxic")
    want = audit({i: s or "" for i, _, s in docs}, failed_filters([(i, t) for i, t, _ in docs]),
                 {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert as_dict(filter_interactions(spark, f"{tables_root}/sf0.01")) == want


ID_SETS = st.sets(st.integers(0, 50))


@given(st.lists(ID_SETS, min_size=1, max_size=4))
def test_merges_of_sorted_lists(sets):
    lists = [np.array(sorted(s), dtype=np.int64) for s in sets]
    assert absent(lists[0], lists[-1]).tolist() == sorted(sets[0] - sets[-1])
    assert merged(lists[0], lists[-1]).tolist() == sorted(sets[0] | sets[-1])
    for subset, ids in enumerate(unions(lists)):
        assert ids.tolist() == sorted(set().union(*(s for k, s in enumerate(sets) if subset >> k & 1)))
