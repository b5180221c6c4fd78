"""Sequence, word and small-table operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail.operators import sequences as S
from clicktrail.operators.actions import cross_labels
from clicktrail.operators.keyed import remove_values
from clicktrail.operators.clicks import values_frame
from clicktrail.plans.sequences import run_adjacent_pair_counts


def seq_lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


SEQ = ["a;b;c;a;b", "a;b;;", ";a", "a;;b", "solo", "", ";;", None]


def test_pair_counts_fixture(spark):
    got = {r.pair: r["count"] for r in S.adjacent_pair_counts(seq_lines(spark, SEQ)).collect()}
    assert got == {"a,b": 3, "b,c": 1, "c,a": 1, ",a": 1, "a,": 1, ",b": 1}
    assert sum(got.values()) == 8


def test_pair_places_and_shares(spark):
    pairs = S.adjacent_pairs(seq_lines(spark, SEQ))
    assert [(r.pos, r.pair) for r in pairs.where("line_id = 0").orderBy("pos").collect()] == [
        (0, "a,b"), (1, "b,c"), (2, "c,a"), (3, "a,b")]
    shares = {(r.from_item, r.to_item): r.share for r in S.transition_shares(seq_lines(spark, SEQ)).collect()}
    assert shares[("a", "b")] == 3 / 4 and shares[("a", "")] == 1 / 4
    total = {}
    for (a, _), s in shares.items():
        total[a] = total.get(a, 0) + s
    assert all(abs(v - 1) < 1e-12 for v in total.values())


def test_pairs_never_cross_lines_and_sum_rule(spark):
    lines = ["x;y", "z", "y;z;", "q;r;s;t"]
    counts = S.adjacent_pair_counts(seq_lines(spark, lines))
    assert counts.agg(F.sum("count")).first()[0] == 1 + 0 + 1 + 3
    assert counts.where("pair = 'y,z'").first()["count"] == 1


def test_pair_counts_same_under_repartitioning(spark):
    lines = seq_lines(spark, [";".join(str(j % 5) for j in range(i % 9)) for i in range(300)])
    a = sorted(map(tuple, S.adjacent_pair_counts(lines).collect()))
    b = sorted(map(tuple, S.adjacent_pair_counts(lines.repartition(7)).collect()))
    assert a == b


def test_words_and_their_joined_neighbours(spark):
    lines = seq_lines(spark, ["rain", "", None, "late late rain stops", "rain  stops ", "Rain stops late"])
    words = S.explode_tokens(lines, " ")
    assert {(r.line_id, r.token) for r in words.where("pos = 1").collect()} == {(3, "late"), (4, ""), (5, "stops")}
    assert {r.token for r in words.select("token").distinct().collect()} == {"rain", "", "late", "stops", "Rain"}
    counts = {r.pair: r["count"] for r in S.adjacent_pair_counts(lines, " ", "").collect()}
    assert counts == {"latelate": 1, "laterain": 1, "rainstops": 1, "rain": 1, "stops": 1, "Rainstops": 1,
                      "stopslate": 1}


def test_concat_keys_collide(spark):
    counts = S.adjacent_pair_counts(seq_lines(spark, ["ab c", "a bc"]), " ", "")
    assert [tuple(r) for r in counts.collect()] == [("abc", 2)]


def test_contains_is_case_sensitive(spark):
    lines = seq_lines(spark, ["a zks b", "xzksx", "ZKS", "z k s", None])
    assert sorted(r.line for r in S.filter_contains(lines, "zks").collect()) == ["a zks b", "xzksx"]
    assert S.filter_contains(lines, "").count() == 4


def test_max_length_counts_code_points(spark):
    words = S.explode_tokens(seq_lines(spark, ["ab 😀😀 abc  x"]), " ")
    assert [r.token for r in S.filter_max_length(words, 2).orderBy("pos").collect()] == ["ab", "😀😀", "", "x"]


def test_first_and_skip_first(spark):
    df = spark.createDataFrame([(40, None), (12, "p"), (7, "q"), (90, "p")], "seq long, value string")
    assert S.first_row(df, "seq").first().value == "q"
    assert [r.value for r in S.skip_first(df, "seq").orderBy("seq").collect()] == ["p", None, "p"]
    assert S.skip_first(df.where("false"), "seq").count() == 0


def test_remove_all_keeps_repeats(spark):
    values = ["s", "t", "s", "S", " s", "u", "t"]
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    kept = remove_values(df, values_frame(spark, ["s", "u", "absent"]))
    assert [r.value for r in kept.orderBy("seq").collect()] == ["t", "S", " s", "t"]
    assert remove_values(df, values_frame(spark, [])).count() == 7


def test_cross_labels(spark):
    left = spark.createDataFrame([("A07",), ("é-9",), ("",)], "item_position string")
    right = spark.createDataFrame([(5,), (None,), (-1,), (5,), (30,)], "rec_type int")
    got = cross_labels(left, right, "item_position", "rec_type")
    assert got.count() == 9
    rows = {tuple(r) for r in got.collect()}
    assert rows == {(a, b, f"{a} {b}") for a in ("A07", "é-9", "") for b in (-1, 5, 30)}


def test_pair_job_writes_text(spark, tmp_path):
    src = tmp_path / "seq"
    src.mkdir()
    (src / "a.txt").write_text("a;b;c;a;b\na;b;;\n", encoding="utf-8")
    run_adjacent_pair_counts(spark, str(src), str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["a,b3", "b,c1", "c,a1"]
