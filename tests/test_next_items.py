"""Next items and comment keywords against direct computations, and histories of documents."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from clicktrail.operators.documents import unversioned_rows, version_history
from clicktrail.operators.keywords import keywords
from clicktrail.operators.next_items import next_items
from clicktrail.plans.sequences import run_user_next_items

ACTION = "uid string, item_id string, action_type int, action_ts timestamp_ntz"
START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("k", [1, 4, 50])
def test_next_items_of_each_user(spark, k):
    rng = random.Random(k)
    items = ["a", "b", "c", "d", "e", "f", "g", "", "a "]
    lines = [";".join(rng.choices(items[:rng.choice([3, 9])], k=rng.randrange(1, 6))) for _ in range(40)] + [None]
    action = [(rng.choice(["u1", "u2", "u3", "u4", None]), rng.choice([*items, "unseen", None]), rng.choice([1, 1, 6]),
               START + dt.timedelta(hours=rng.randrange(20)) if rng.random() < 0.9 else None) for _ in range(40)]
    action.append(("only ordered", "a", 6, None))
    steps = Counter()
    for line in lines:
        tokens = (line or "").rstrip(";").split(";") if line else []
        steps.update(zip(tokens, tokens[1:]))
    popular = Counter()
    for (_, to), n in steps.items():
        popular[to] += n
    want = []
    for uid in {r[0] for r in action} - {None}:
        timed = [(r[3], r[1]) for r in action if r[0] == uid and None not in (r[1], r[3])]
        if not timed:
            continue
        end = max(t for t, _ in timed)
        latest = min(i for t, i in timed if t == end)
        out = {latest, ""} | {r[1] for r in action if r[0] == uid and r[2] == 6}
        near = {to: n for (a, to), n in steps.items() if a == latest}
        offers = [("next", -n, i) for i, n in near.items()] + [("popular", -n, i) for i, n in popular.items() if i not in near]
        best = sorted(o for o in offers if o[2] not in out)[:k]
        want += [(uid, rank, i, source, -n) for rank, (source, n, i) in enumerate(best, 1)]
    got = next_items(spark.createDataFrame(action, ACTION), spark.createDataFrame([(x,) for x in lines], "line string"), k)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("followers", [3, 4, 5, 6])
def test_popular_items_only_fill_what_followers_leave_open(spark, followers):
    near = ["", "a", "f1", "f2", "f3", "f4"][:followers]
    lines = [f"a;{item};x" for item in near] + ["p;q"] * 9
    action = [("u", "a", 1, START), ("u", "f1", 6, None)]
    got = next_items(spark.createDataFrame(action, ACTION), spark.createDataFrame([(x,) for x in lines], "line string"), 2)
    want = [*((i, "next") for i in [*near[3:], "x"]), ("q", "popular")][:2]
    assert [(r.item_id, r.source) for r in sorted(got.collect(), key=lambda r: r["rank"])] == want


def test_offers_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    items = [f"i{n:02}" for n in range(60)]
    lines = spark.createDataFrame([("a;" + ";".join(items[n:]),) for n in range(60)], "line string")
    rows = [(f"u{n}", "a", 1, START) for n in range(40)] + [("much", item, 6, None) for item in items[:55] * 2] + [("much", "a", 1, START)]
    action = spark.createDataFrame(rows, ACTION)
    at_once = next_items(action, lines, 3)
    monkeypatch.setattr("clicktrail.operators.next_items.ROWS_PER_TASK", 10)
    dealt = next_items(action, lines, 3)
    assert at_once.rdd.getNumPartitions() == 1 and dealt.rdd.getNumPartitions() > 20
    assert sorted(dealt.collect()) == sorted(at_once.collect())
    # Each item follows "a" once, so the first ones not yet ordered are offered.
    assert {r.item_id for r in dealt.collect() if r.uid == "much"} == {"i55", "i56", "i57"}


def test_a_rerun_replaces_the_lists(spark, out_dir):
    lines = spark.createDataFrame([("a;b",)], "line string")
    for uid in ("u1", "u2"):
        got = run_user_next_items(spark.createDataFrame([(uid, "a", 1, START)], ACTION), lines, out_dir).collect()
    assert [tuple(r) for r in got] == [("u2", 1, "b", "next", 1)]


def test_keywords_of_each_comment(spark):
    rng = random.Random(3)
    words = ["the", "The", "cat", "CAT.", "déjà", "DÉJÀ", "ﬁn", "漢字", "x"]
    lines = [(rng.randrange(8), rng.choice([" ", "\t", "  ", "\r\n"]).join(["the", *rng.choices(words, k=rng.randrange(6))]))
             for _ in range(30)] + [(90, None), (91, " \t"), (92, "the")]
    held = defaultdict(Counter)
    for doc, line in lines:
        held[doc].update((line or "").lower().split())
    held = {doc: c for doc, c in held.items() if c}
    comments = Counter(w for c in held.values() for w in c)
    want = []
    for doc, c in held.items():
        scored = sorted((-round(n * math.log(len(held) / comments[w]), 6), w) for w, n in c.items())
        want += [(doc, rank, w, c[w], comments[w], pytest.approx(-s)) for rank, (s, w) in enumerate(scored[:3], 1) if s < 0]
    got = keywords(spark.createDataFrame(lines, "doc_id long, line string"), 3).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda r: r[:2])
    assert all(r.word != "the" for r in got)


def test_states_of_a_document(spark):
    posts = spark.createDataFrame([(1, "ann", 5, "u", "g"), (2, None, None, None, None)],
                                  "_id long, author string, likes int, uid string, group_id string")
    at = [START + dt.timedelta(days=d) for d in range(5)]
    fields = ("u", "g")
    rows = [
        (1, "ann", 5, *fields, None, None, at[0]),             # nothing new
        (1, "ann", 6, *fields, None, None, at[1]), (1, "ann", 6, *fields, None, None, at[1]),
        (1, "ann", 6, *fields, None, (None, None), at[2]),     # an empty extra is not a missing one
        (1, "bob", 1, *fields, ["x"], None, at[3]), (1, "ann", 9, *fields, ["x"], None, at[3]),
        (3, "new", 1, *fields, [], None, at[4]), (3, "new", 1, *fields, [], None, None), (None, "no", 1, *fields, [], None, at[4]),
    ]
    batch = spark.createDataFrame(rows, "_id long, author string, likes int, uid string, group_id string, tags array<string>, "
                                        "extra struct<lang: string, pinned: boolean>, updated_at timestamp_ntz")
    got = sorted(version_history(posts, batch).collect(), key=lambda r: (r._id, r.valid_from or dt.datetime.min))
    assert [(r._id, r.valid_from, r.valid_to, r.author, r.likes) for r in got] == [
        (1, None, at[1], "ann", 5), (1, at[1], at[2], "ann", 6), (1, at[2], at[3], "ann", 6), (1, at[3], None, "bob", 1),
        (2, None, None, None, None), (3, at[4], None, "new", 1)]
    assert unversioned_rows(batch).count() == 2
