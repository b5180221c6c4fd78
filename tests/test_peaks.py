"""Busiest hours, visits in progress and open carts against direct computations over small histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from clicktrail.operators.peaks import busiest_span, concurrent_visits
from clicktrail.operators.visits import open_carts

ACTION = "uid string, item_id string, action_type int, action_ts timestamp_ntz"
START = dt.datetime(2024, 3, 30, 22, 50)


def moments(rng, n, minutes):
    return [START + dt.timedelta(minutes=5 * rng.randrange(minutes // 5), microseconds=rng.choice([0, 0, 1])) for _ in range(n)]


@pytest.mark.parametrize("busy_rows", [50_000, 120, 0])
@pytest.mark.parametrize("minutes", [60, 25])
def test_busiest_span_of_each_user(spark, monkeypatch, minutes, busy_rows):
    monkeypatch.setattr("clicktrail.operators.visits.BUSY_ROWS", busy_rows)
    rng = random.Random(minutes)
    rows = [(rng.choice(["u1", "u1", "u2", "", None]), "i", 1, at) for at in moments(rng, 400, 3000)] + [("u1", "i", 1, None)]
    rows += rows[:40]
    own = defaultdict(list)
    for uid, _, _, at in rows:
        if uid is not None and at is not None:
            own[uid].append(at)
    span = dt.timedelta(minutes=minutes)
    want = []
    for uid, times in own.items():
        held = {s: sum(s <= t < s + span for t in times) for s in times}
        peak = max(held.values())
        want.append((uid, len(times), peak, min(s for s in held if held[s] == peak)))
    got = busiest_span(spark.createDataFrame(rows, ACTION).repartition(3), minutes).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_actions_of_usual_users_are_shuffled_once(spark):
    action = spark.createDataFrame([("u", "i", 1, START), ("v", "i", 1, START)], ACTION)
    assert busiest_span(action)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_actions_a_whole_hour_apart_share_no_hour(spark):
    rows = [("u", "i", 1, START), ("u", "i", 1, START + dt.timedelta(hours=1)),
            ("v", "i", 1, START), ("v", "i", 1, START + dt.timedelta(minutes=59, seconds=59, microseconds=999999))]
    assert {r.uid: r.peak_actions for r in busiest_span(spark.createDataFrame(rows, ACTION)).collect()} == {"u": 1, "v": 2}


@pytest.mark.parametrize("longest", [10, 400])
def test_visits_in_progress(spark, longest):
    rng = random.Random(longest)
    visits = [(at, at + dt.timedelta(minutes=5 * rng.randrange(longest // 5))) for at in moments(rng, 60, 4000)]
    hours = {}
    hour = START.replace(minute=0)
    while hour <= max(end for _, end in visits):
        begins = [hour] + [s for s, _ in visits if hour <= s < hour + dt.timedelta(hours=1)]
        now = {t: sum(s <= t <= e for s, e in visits) for t in begins}
        peak = max(now.values())
        if peak:
            hours[hour] = (peak, min(t for t in now if now[t] == peak))
        hour += dt.timedelta(hours=1)
    schema = "session_start timestamp_ntz, session_end timestamp_ntz"
    got = concurrent_visits(spark.createDataFrame(visits, schema).repartition(3)).collect()
    assert len(got) == len(hours) and {r.hour: (r.peak_visits, r.peak_at) for r in got} == hours
    assert concurrent_visits(spark.createDataFrame([], schema)).count() == 0


def test_one_long_visit_fills_the_hours_between(spark):
    visits = [(START, START + dt.timedelta(hours=3))]
    got = concurrent_visits(spark.createDataFrame(visits, "session_start timestamp_ntz, session_end timestamp_ntz"))
    full = [dt.datetime(2024, 3, 30, 23), dt.datetime(2024, 3, 31), dt.datetime(2024, 3, 31, 1)]
    assert sorted(map(tuple, got.collect())) == [(START.replace(minute=0), 1, START)] + [(h, 1, h) for h in full]


def test_an_order_closes_earlier_carts_only(spark):
    at = [START + dt.timedelta(hours=k) for k in range(5)]
    rows = [("u", "again", 4, at[0]), ("u", "again", 6, at[1]), ("u", "again", 4, at[2]), ("u", "again", 4, at[3]),
            ("u", "same time", 4, at[1]), ("u", "same time", 6, at[1]), ("v", "same time", 4, at[4]), ("v", "same time", 4, at[4]),
            ("u", "view", 1, at[0]), (None, "x", 4, at[0]), ("u", None, 4, at[0]), ("u", "x", 4, None), ("u", "x", 6, None)]
    got = open_carts(spark.createDataFrame(rows, ACTION)).collect()
    assert sorted(map(tuple, got)) == [("u", "again", at[2], at[3]), ("v", "same time", at[4], at[4])]
