"""The JVM split rule for tokens, against a plain Python model of it."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.functions.tokens import adjacent_joined, first_pieces, first_token, split_tokens
from clicktrail.operators.sequences import adjacent_pair_counts


def java_split(line: str, d: str) -> list[str]:
    """What java.lang.String.split(d) returns for a one-character, non-regex delimiter."""
    parts = line.split(d)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


SEQUENCES = [
    ("a;b;c;a;b", ["a", "b", "c", "a", "b"], ["a,b", "b,c", "c,a", "a,b"]),
    ("a;b;;", ["a", "b"], ["a,b"]),
    (";a", ["", "a"], [",a"]),
    ("a;;b", ["a", "", "b"], ["a,", ",b"]),
    ("solo", ["solo"], []),
    ("", [""], []),
    (";;", [], []),
    (None, None, None),
]


def test_sequence_fixture(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SEQUENCES], "line string")
    got = df.select(split_tokens("line", ";").alias("t"),
                    adjacent_joined(split_tokens("line", ";")).alias("p")).collect()
    for (line, tokens, pairs), row in zip(SEQUENCES, got):
        assert row["t"] == tokens, line
        assert row["p"] == pairs, line


def test_click_pieces(spark):
    lines = ["i1:u1", "i1:u3:extra", "i5", "i5:", ":", "", ":u1", "i6::x", "a::b", "::"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    valid, item, user = first_pieces(F.col("line"))
    got = [tuple(r) for r in df.select(valid, item, user, first_token("line")).collect()]
    assert got == [
        (True, "i1", "u1", "i1"), (True, "i1", "u3", "i1"), (False, None, None, "i5"),
        (False, None, None, "i5"), (False, None, None, None), (False, None, None, ""),
        (True, "", "u1", ""), (True, "i6", "", "i6"), (True, "a", "", "a"), (False, None, None, None),
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab; ", max_size=8), min_size=1, max_size=12))
def test_split_matches_java_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_tokens("line", ";")).collect()]
    assert got == [java_split(x, ";") for x in lines]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab;", max_size=10)), min_size=1, max_size=15),
       st.integers(min_value=1, max_value=5))
def test_pair_counts_sum_and_partition_independence(spark, lines, parts):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = {r.pair: r["count"] for r in adjacent_pair_counts(df.repartition(parts)).collect()}
    want = Counter()
    for x in lines:
        if x is None:
            continue
        t = java_split(x, ";")
        want.update(f"{a},{b}" for a, b in zip(t, t[1:]))
    assert got == dict(want)
    assert sum(got.values()) == sum(max(len(java_split(x, ";")) - 1, 0) for x in lines if x is not None)
