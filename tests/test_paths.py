"""Frequent paths and the next-item backtest against direct computations over short lines."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from clicktrail.operators.paths import frequent_paths, next_item_backtest

LINES = "line_id long, line string"


def tokens(line):
    if line is None:
        return []
    return [""] if line == "" else line.rstrip(";").split(";") if line.rstrip(";") else []


def made_up_lines(seed, n=120):
    rng = random.Random(seed)
    lines = [";".join(rng.choices(["a", "a", "b", "c", "d", "", " a", "é"], k=rng.randrange(1, 9))) for _ in range(n)]
    return [*lines, None, "", ";;", "a", "b;", ";".join("ab" * 40)]


def followed(lines):
    """How many lines follow each path of two or three items, and the number of lines with tokens."""
    seqs = [t for t in map(tokens, lines) if t]
    return Counter(p for t in seqs for n in (2, 3) for p in set(combinations(t, n))), len(seqs)


@pytest.mark.parametrize("percent", [1, 10, 20])
def test_paths_that_enough_lines_follow(spark, percent):
    lines = made_up_lines(percent)
    counts, n = followed(lines)
    got = frequent_paths(spark.createDataFrame(list(enumerate(lines)), LINES).repartition(3), percent).collect()
    assert {(r.path, r["items"]): r.lines for r in got} == {
        (";".join(p), len(p)): c for p, c in counts.items() if 100 * c >= percent * n}
    assert got


def test_paths_of_browse_sequences(spark, tables_root):
    rows = spark.read.parquet(f"{tables_root}/sf0.001/seq_lines.parquet").select("line_id", "line")
    lines = [r.line for r in rows.where("length(line) < 300").collect()]
    counts, n = followed(lines)
    got = frequent_paths(rows.where("line is null or length(line) < 300"), 3).collect()
    assert {tuple(r.path.split(";")): r.lines for r in got} == {p: c for p, c in counts.items() if 100 * c >= 3 * n}


def backtest(lines, ks):
    steps = [list(zip(t, t[1:])) for t in map(tokens, lines) if len(t) > 1]
    learnt, tests = Counter(s for line in steps for s in line[:-1]), [line[-1] for line in steps]
    popular = Counter(b for line in steps for _, b in line[:-1])

    def ranked(counts):
        return sorted(counts, key=lambda i: (-counts[i], i.encode()))

    following = {a: ranked({b: c for (x, b), c in learnt.items() if x == a}) for a, _ in tests}
    for name, ranks in (("next_item", following), ("popular", {a: ranked(popular) for a, _ in tests})):
        for k in ks:
            hits = sum(b in ranks[a][:k] for a, b in tests)
            yield name, k, len(tests), hits, hits / len(tests) if tests else None


@pytest.mark.parametrize("lines", [made_up_lines(1), made_up_lines(2, 5), ["a", "", None], ["a;b", "a;b"], []])
def test_the_last_step_is_guessed_from_the_others(spark, lines):
    ks = (1, 2, 10)
    got = next_item_backtest(spark.createDataFrame(list(enumerate(lines)), LINES), ks).collect()
    assert sorted(map(tuple, got)) == sorted(backtest(lines, ks))
    assert len(got) == 6
