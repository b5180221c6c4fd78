"""Visits, credited clicks and profiles against direct computations over small histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clicktrail.operators.profiles import user_profiles
from clicktrail.operators.visits import busy_users, order_attribution, sessions
from clicktrail.plans.visits import run_user_profiles

ACTION = "uid string, item_id string, item_position string, action_type int, rec_type int, day string, action_ts timestamp_ntz"
START = dt.datetime(2024, 3, 1, 22, 50)


def history(seed, rows=600):
    """Made-up actions of few users, in steps of ten minutes, so that visits cross hours and midnight."""
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        at = START + dt.timedelta(minutes=10 * rng.randrange(900), microseconds=rng.choice([0, 0, 0, 1]))
        out.append((rng.choice(["u1", "u1", "u1", "u2", "U2", "", None]), rng.choice(["i1", "i2", "i2 ", None]),
                    rng.choice(["A01", "B02", "a01", None]), rng.choice([1, 2, 6, None]), rng.choice([1, 2, None]), "x",
                    at if rng.random() < 0.95 else None))
    return out + out[:30]


@pytest.mark.parametrize("busy_rows", [50_000, 150, 0])
@pytest.mark.parametrize("gap", [30, 45, 200])
def test_visits_end_with_a_long_pause(spark, monkeypatch, gap, busy_rows):
    monkeypatch.setattr("clicktrail.operators.visits.BUSY_ROWS", busy_rows)
    rows = history(gap)
    by_user = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[6] is not None:
            by_user[r[0]].append(r)
    want = []
    for uid, own in by_user.items():
        visits = []
        for r in sorted(own, key=lambda r: r[6]):
            if not visits or r[6] - visits[-1][-1][6] > dt.timedelta(minutes=gap):
                visits.append([])
            visits[-1].append(r)
        want += [(uid, v[0][6], v[-1][6], len(v), len({r[1] for r in v} - {None}), sum(r[3] == 6 for r in v)) for v in visits]
    got = sessions(spark.createDataFrame(rows, ACTION).repartition(3), gap).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    # Some visit lasts over midnight, and some users stay away for hours.
    assert any(a.date() != b.date() for _, a, b, *_ in want) and len(want) > len(by_user)


def test_only_busy_users_are_found_busy(spark, monkeypatch):
    monkeypatch.setattr("clicktrail.operators.visits.BUSY_ROWS", 20)
    action = spark.createDataFrame([(u,) for u in ["a"] * 21 + ["b"] * 20 + [None] * 90 + [f"u{n}" for n in range(300)]], "uid string")
    assert busy_users(action.repartition(4), action.count()) == {"a": 21}
    assert busy_users(action.limit(0), 0) == {}


def test_rows_of_usual_users_are_shuffled_once(spark):
    plan = sessions(spark.createDataFrame(history(1), ACTION))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_orders_are_credited_to_the_last_click(spark):
    rows = history(1, 1500)
    want = Counter()

    def order(r):
        return -r[6].timestamp(), r[2] is None, r[2] or "", r[4] is None, r[4] or 0

    for uid, item, _, kind, _, _, at in rows:
        if kind == 6 and None not in (uid, item, at):
            clicks = [r for r in rows if r[3] == 2 and r[:2] == (uid, item) and r[6] is not None and r[6] <= at]
            last = min(clicks, key=order, default=None)
            want[(last is not None, last and last[2], last and last[4])] += 1
    got = order_attribution(spark.createDataFrame(rows, ACTION).repartition(3)).collect()
    assert {tuple(r)[:3]: r.orders for r in got} == want
    assert len(want) > 5


def test_an_order_without_any_click_is_not_credited(spark):
    rows = [("u", "i", "A01", 6, 2, "x", START), ("u", "i", "B01", 2, 1, "x", START + dt.timedelta(microseconds=1))]
    assert [tuple(r) for r in order_attribution(spark.createDataFrame(rows, ACTION)).collect()] == [(False, None, None, 1)]


CLICKS, POSTS, WRITES = "line_id long, item_id string, uid string", "_id long, likes int, uid string", "seq long, cmd string, key string, value string"


def test_a_profile_joins_what_each_source_has(spark):
    at = [START + dt.timedelta(hours=k) for k in range(3)]
    action = spark.createDataFrame([
        ("u1", "b", None, 6, 2, "x", at[0]), ("u1", "a", None, 1, 2, "x", at[2]), ("u1", None, None, 1, 2, "x", None),
        ("u1", None, None, 1, 2, "x", None), ("u1", None, None, None, 2, "x", at[1]), (None, "a", None, 6, 2, "x", at[1])], ACTION)
    clicks = spark.createDataFrame([(1, "a", "u1"), (2, "a", "u2"), (3, "b", "u2")], CLICKS)
    posts = spark.createDataFrame([(1, None, "u3"), (2, 5, "u2"), (3, 7, "u2"), (4, 1, None)], POSTS)
    log = spark.createDataFrame([
        (5, "set", "user:u2:last_item", "new"), (4, "SET", "user:u2:last_item", "old"), (9, "LPUSH", "user:u2:last_item", "no"),
        (1, "SET", "user:ghost:last_item", "x"), (1, "SET", "user:last_item", "x")], WRITES)
    got = {r.uid: tuple(r)[1:] for r in user_profiles(action, clicks, posts, log).collect()}
    assert got == {
        "u1": (5, 1, at[2], "a", 1, 0, 0, None),
        "u2": (0, 0, None, None, 2, 2, 12, "new"),
        "u3": (0, 0, None, None, 0, 1, 0, None),
    }


def test_a_rerun_replaces_the_profiles(spark, out_dir):
    clicks = [spark.createDataFrame(rows, CLICKS) for rows in ([(1, "a", "u1"), (2, "a", "u2")], [(1, "a", "u2")])]
    action, posts, log = (spark.createDataFrame([], s) for s in (ACTION, POSTS, WRITES))
    assert run_user_profiles(action, clicks[0], posts, log, out_dir).count() == 2
    assert [r.uid for r in run_user_profiles(action, clicks[1], posts, log, out_dir).collect()] == ["u2"]
