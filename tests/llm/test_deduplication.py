"""Line, near-duplicate, vector and repeated-string removal against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktrail.llm import repeats, vector_dedup
from clicktrail.llm.line_dedup import drop_shared_lines
from clicktrail.llm.near_dedup import near_duplicates, shared_counts
from clicktrail.llm.repeats import drop_repeated_strings
from clicktrail.llm.vector_dedup import cells_of, fit_cells, near_vectors, unit_rows

DOCS = "doc_id long, text string, n_lines string"


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def edited(rng, words, share):
    return [w if rng.random() > share else f"x{rng.random()}" for w in words]


def random_texts(rng, n):
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 40, 120]))] for _ in range(n // 4)]
    return [" ".join(edited(rng, rng.choice(base), rng.choice([0, 0.01, 0.03, 0.08]))) for _ in range(n)]


def test_shared_lines_stay_in_the_largest_document_only(spark):
    shared, twice = "A line that many documents share", "a line that just two documents have"
    texts = {
        1: f"{shared}\nown text of one\n\n{twice}", 2: f"  {shared.upper()}\t\nshort", 3: shared,
        4: f"{shared}\n{shared}", 5: None, 6: "", 7: "short\nshort", 8: twice, 9: "short",
    }
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(
        spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], DOCS)).collect()}
    assert got == {
        1: (f"own text of one\n\n{twice}", 4, 1), 2: ("short", 2, 1), 3: ("", 1, 1),
        4: (f"{shared}\n{shared}", 2, 0), 5: ("", 1, 0), 6: ("", 1, 0), 7: ("short\nshort", 2, 0),
        8: (twice, 1, 0), 9: ("short", 1, 0),
    }


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, width):
    rng = random.Random(width)
    texts = dict(enumerate([*random_texts(rng, 60), None, "", " \t\n", "One two", "one  TWO", "\xa0"]))

    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates(spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], DOCS), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    assert sum(i != c for i, c in want.items()) > 5


def test_intersections_do_not_depend_on_how_many_shingles_are_matched_at_a_time():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**64, 300, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 40, 200, 500)]
    want = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    others = ~np.eye(len(sets), dtype=bool)
    for most in (1, 50, 10**6):
        assert (shared_counts(sets, most) == want)[others].all()


@pytest.mark.parametrize("numbers, block", [("double", vector_dedup.BLOCK), ("double", 16 * 7), ("float", 16 * 7)])
def test_vectors_equal_all_pairs(spark, monkeypatch, numbers, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(12, 16))
    rows = [(k, (base[k % 12] + rng.normal(size=16) * rng.choice([0, 0.05, 0.15])).tolist(), int(k % 2)) for k in range(120)]
    odd = [(200, None, 0), (201, [], 0), (202, [0.0] * 16, 0), (203, [float("nan")] + [1.0] * 15, 0),
           (204, [None] + [1.0] * 15, 0), (205, rows[0][1], None), (206, [1.0, 2.0], 0), (207, [2.0, 4.0], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in [*rows, *odd[-2:]]}
    label = {i: n for i, _, n in [*rows, *odd]}

    def linked(a, b):
        return (a != b and a in unit and b in unit and label[a] == label[b] and len(unit[a]) == len(unit[b])
                and unit[a] @ unit[b] >= 0.98)

    want = components(list(label), linked)
    got = near_vectors(spark.createDataFrame([*rows, *odd], f"vec_id long, embedding array<{numbers}>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(linked(i, j) for j in label), want[i], want[i] == i) for i in label}


def test_tables_with_a_row_per_document_are_not_broadcast(spark, capsys):
    near_duplicates(spark.createDataFrame([(i, f"one text of {i % 3}", "") for i in range(9)], DOCS)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_vectors_without_clusters_are_sent_to_few_cells():
    x = unit_rows(np.random.default_rng(0).normal(size=(3000, 64)))
    assert len(cells_of(x, fit_cells(x, 60, 0.98), 0.98)[0]) <= 2 * len(x)


@pytest.mark.parametrize("sampled, most", [(0.02, 300_000), (1.0, 300_000), (1.0, 50)])
def test_repeated_strings_equal_a_scan_of_all_windows(spark, monkeypatch, sampled, most):
    monkeypatch.setattr(repeats, "SAMPLED", sampled)
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdé ") for _ in range(400))
    texts = {i: "".join(rng.choice("abcdé ") for _ in range(rng.choice([0, 50, 300])))
             + passage[rng.randrange(200):][:rng.choice([60, 99, 130, 300])] + str(rng.random()) for i in range(40)}
    texts |= {50: "ha " * 200, 51: "ha " * 90, 52: None, 53: "", 54: texts[3], 55: texts[3]}
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = drop_repeated_strings(spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], DOCS), most=most).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


@pytest.mark.parametrize("operator", [drop_shared_lines, near_duplicates, drop_repeated_strings])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
