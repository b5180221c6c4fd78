"""Daily order report, backfill and action ingestion on a small made-up action table."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from clicktrail.operators import actions as A
from clicktrail.plans.actions import run_action_ingest, run_daily_order_report, run_order_backfill
from clicktrail.sources.schemas import ACTION

TS = dt.datetime(2024, 1, 17, 10, 0, 0)
ROWS = [
    ("u1", "i1", "p1", 6, 2, "2024-01-17", TS),
    ("u1", "i1", "p1", 6, 2, "2024-01-17", TS),
    ("u2", "i2", "p2", 6, 2, "2024-01-17", TS),
    ("u3", "i1", "p1", 6, 1, "2024-01-17", TS),
    ("u4", "i1", "p2", 6, 3, "2024-01-17", TS),
    ("u5", "i3", "p1", 6, None, "2024-01-17", TS),
    ("u6", "i1", "p1", 1, 2, "2024-01-17", TS),
    ("u7", "i1", "p1", 6, 2, "2024-01-16", TS),
    ("u8", "i1", None, 6, 2, "2024-01-17", TS),
    ("u9", "i1", "p1", 6, 2, "2024/01/17", TS),
]


def action(spark, rows=ROWS):
    return spark.createDataFrame(rows, ACTION)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_branches(spark):
    day = "2024-01-17"
    plain = A.count_by(A.plain_orders(action(spark), day), "item_position", "area_code", "order_sum")
    assert as_dict(plain, "area_code", "order_sum") == {"p1": 2, "p2": 1, None: 1}
    smart = A.count_by(A.smart_orders(action(spark), day), "item_id", "item_id", "order_sum")
    assert as_dict(smart, "item_id", "order_sum") == {"i1": 2}
    by_type = A.count_by(A.orders_on(action(spark), day), "rec_type", "rec_type", "orders")
    assert as_dict(by_type, "rec_type", "orders") == {1: 1, 2: 4, 3: 1, None: 1}


def test_summary_document(spark):
    counts = A.count_by(A.plain_orders(action(spark), "2024-01-17"), "item_position", "k", "n")
    doc = A.counts_document(counts, "k", "n").first()[0]
    assert doc == '{"__null__":1,"p1":2,"p2":1}'
    empty = counts.where("false")
    assert A.counts_document(empty, "k", "n").first()[0] == "{}"
    clash = spark.createDataFrame([(None, 1), ("__null__", 2), ('q"\\', 1)], "k string, n long")
    assert A.counts_document(clash, "k", "n").first()[0] == '{"__null__":3,"q\\"\\\\":1}'


def test_daily_job_replaces_its_day_and_keeps_it_on_empty_rerun(spark, out_dir):
    saved = run_daily_order_report(action(spark), "2024-01-18", out_dir)
    assert sorted((r.area_code or "", r.order_sum) for r in saved.collect()) == [("", 1), ("p1", 2), ("p2", 1)]
    run_daily_order_report(action(spark), "2024-01-17", out_dir)
    run_daily_order_report(action(spark), "2024-01-18", out_dir)
    report = spark.read.parquet(f"{out_dir}/report")
    assert report.where(F.col("date") == dt.date(2024, 1, 17)).count() == 3
    assert report.where(F.col("date") == dt.date(2024, 1, 16)).count() == 1
    run_daily_order_report(action(spark).where("false"), "2024-01-18", out_dir)
    assert spark.read.parquet(f"{out_dir}/report").where(F.col("date") == dt.date(2024, 1, 17)).count() == 3
    docs = [json.loads(x) for f in os.listdir(f"{out_dir}/summary") if f.endswith(".json")
            for x in open(f"{out_dir}/summary/{f}", encoding="utf-8") if x.strip()]
    assert {"date": "2024-01-17", "doc": '{"__null__":1,"p1":2,"p2":1}'} in docs


def test_backfill_resumes_without_double_counting(spark, out_dir):
    rows = ROWS + [("u1", "i9", "p3", 6, 2, f"2024-01-{d:02d}", TS) for d in range(1, 15)]
    df = action(spark, rows)
    full = A.plain_order_counts_by_day(df)
    # A first run stopped after its first batch: only those days are recorded as done.
    first_days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    run_order_backfill(df.where(F.col("day").isin(first_days)), out_dir, days_per_batch=3)
    result = run_order_backfill(df, out_dir, days_per_batch=4)
    want = full.select("date", "area_code", "order_sum").collect()
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, want), key=repr)
    again = run_order_backfill(df, out_dir, days_per_batch=4)
    assert again.count() == full.count()
    assert spark.read.parquet(f"{out_dir}/invalid_days").first().day == "2024/01/17"


def test_ingest_drops_repeats_and_quarantines(spark, out_dir):
    rows = ROWS + [("u1", "i1", "p1", 9, 2, "2024-01-17", TS), (None, "i1", "p1", 6, 2, "2024-01-17", TS)]
    clean = run_action_ingest(action(spark, rows), out_dir)
    assert clean.count() == 7
    assert clean.schema == ACTION
    reasons = {r.reason for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}
    assert reasons == {"item_position is NULL", "day is not a yyyy-MM-dd date",
                       "action_type outside 1..6", "uid is NULL"}
    repeats = {str(r.day): r.repeats_removed for r in spark.read.parquet(f"{out_dir}/repeats").collect()}
    assert repeats["2024-01-17"] == 1


def test_ingest_rerun_replaces(spark, out_dir):
    first = run_action_ingest(action(spark), out_dir).count()
    assert run_action_ingest(action(spark), out_dir).count() == first
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 2


def test_orders_by_event_date(spark):
    late = ("u10", "i2", "p1", 6, 2, "2024-01-18", TS)
    undated = ("u11", "i2", "p1", 6, 2, "2024-01-18", None)
    got = {(r.date.isoformat(), r.area_code): (r.loaded_orders, r.event_orders, r.late_loaded)
           for r in A.plain_orders_by_event_date(action(spark, ROWS + [late, undated])).collect()}
    assert got == {
        ("2024-01-17", "p1"): (2, 4, 0),
        ("2024-01-17", "p2"): (1, 1, 0),
        ("2024-01-17", None): (1, 1, 0),
        ("2024-01-16", "p1"): (1, 0, 0),
        ("2024-01-18", "p1"): (2, 0, 1),
    }
    backfill = {(r.date.isoformat(), r.area_code): r.order_sum
                for r in A.plain_order_counts_by_day(action(spark, ROWS + [late, undated])).collect()}
    assert backfill == {k: v[0] for k, v in got.items() if v[0] > 0}


def test_user_return_rates_against_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(400):
        uid = rnd.choice(["u1", "u2", "u3", "u4", " u4", "crawler", "crawler", "crawler", None])
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20), hours=rnd.randint(0, 23))
        ts = None if i % 37 == 0 else day
        rows.append((uid, "i1", "p1", 1, 2, day.date().isoformat(), ts))
    rows.append(rows[1])
    got = {r.event_date: (r.users, r.returned_next_day, r.returned_within_horizon)
           for r in A.user_return_rates(action(spark, rows), 7).collect()}
    active = {(u, ts.date()) for u, _, _, _, _, _, ts in rows if u is not None and ts is not None}
    want = {}
    for u, d in active:
        later = [e for v, e in active if v == u and e > d]
        nxt = min(later) if later else None
        users, one, week = want.get(d, (0, 0, 0))
        want[d] = (users + 1, one + (nxt is not None and (nxt - d).days == 1),
                   week + (nxt is not None and (nxt - d).days <= 7))
    assert got == want


def test_new_and_returning_users(spark):
    day = dt.datetime(2024, 1, 1, 9)
    rows = [("a", "i", "p", 1, 2, "2024-01-01", day), ("a", "i", "p", 1, 2, "2024-01-01", day),
            ("a", "i", "p", 1, 2, "2024-01-03", day + dt.timedelta(days=2)),
            ("b", "i", "p", 1, 2, "2024-01-03", day + dt.timedelta(days=2)),
            ("c", "i", "p", 1, 2, "2024-01-03", None), (None, "i", "p", 1, 2, "2024-01-01", day),
            ("c", "i", "p", 1, 2, "2024-01-04", day + dt.timedelta(days=3))]
    got = {r.event_date.isoformat(): (r.users, r.new_users, r.returning_users)
           for r in A.new_and_returning_users(action(spark, rows)).collect()}
    assert got == {"2024-01-01": (1, 1, 0), "2024-01-03": (2, 1, 1), "2024-01-04": (1, 1, 0)}


def test_click_to_order_latency_against_brute_force(spark):
    import random

    rnd = random.Random(9)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        ts = None if i % 41 == 0 else t0 + dt.timedelta(minutes=rnd.randint(0, 5000), microseconds=rnd.randint(0, 999))
        rows.append((rnd.choice(["u1", "u2", "u3", None]), rnd.choice(["i1", "i2", "i1 "]), "p1",
                     rnd.choice([1, 2, 6, 6]), 2, "2024-01-01", ts))
    rows += [rows[3], rows[3], ("u9", "i1", "p1", 6, 2, "2024-01-01", t0)]
    got = {r.item_id: (r.clicked_users, r.converted_users, r.avg_hours_to_order)
           for r in A.click_to_order_latency(action(spark, rows)).collect()}
    kept = [r for r in rows if r[0] is not None and r[1] is not None and r[6] is not None]
    want = {}
    for item in {r[1] for r in kept if r[3] == 2}:
        waits = []
        users = {r[0] for r in kept if r[1] == item and r[3] == 2}
        for u in users:
            first = min(r[6] for r in kept if r[1] == item and r[0] == u and r[3] == 2)
            later = [r[6] for r in kept if r[1] == item and r[0] == u and r[3] == 6 and r[6] >= first]
            if later:
                waits.append((min(later) - first) / dt.timedelta(hours=1))
        want[item] = (len(users), len(waits), sum(waits) / len(waits) if waits else None)
    assert got.keys() == want.keys()
    for item, (clicked, converted, hours) in want.items():
        assert got[item][:2] == (clicked, converted)
        assert (hours is None and got[item][2] is None) or abs(got[item][2] - hours) < 1e-9


def test_reorder_intervals_against_brute_force(spark):
    import random

    rnd = random.Random(13)
    t0 = dt.datetime(2024, 2, 1, 8)
    rows = [(rnd.choice(["u1", "u2", "u3", "u3 "]), rnd.choice(["i1", "i2", None]), "p1",
             rnd.choice([2, 6, 6, 6]), 2, "2024-02-01",
             None if i % 29 == 0 else t0 + dt.timedelta(days=rnd.randint(0, 30), hours=rnd.randint(0, 15)))
            for i in range(250)]
    rows += [rows[0]] * 3 + [("u7", "i9", "p1", 6, 2, "2024-02-01", t0)]
    got = {r.item_id: (r.repeat_buyers, r.reorder_gaps, r.avg_days_between, r.max_days_between)
           for r in A.reorder_intervals(action(spark, rows)).collect()}
    dates = {}
    for u, item, _, kind, _, _, ts in rows:
        if kind == 6 and u is not None and item is not None and ts is not None:
            dates.setdefault((item, u), set()).add(ts.date())
    want = {}
    for (item, u), ds in dates.items():
        ds = sorted(ds)
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        if gaps:
            buyers, all_gaps = want.get(item, (set(), []))
            want[item] = (buyers | {u}, all_gaps + gaps)
    assert got == {k: (len(b), len(g), sum(g) / len(g), max(g)) for k, (b, g) in want.items()}


def test_first_day_without_orders_gives_an_empty_report(spark, out_dir):
    saved = run_daily_order_report(action(spark, []), "2024-01-18", out_dir)
    assert saved.count() == 0
    assert [r.doc for r in spark.read.json(f"{out_dir}/summary").collect()] == ["{}"]


def test_a_finished_backfill_counts_corrected_days_again(spark, out_dir):
    order = ("u1", "i1", "p1", 6, 2, "2024-01-17", TS)
    run_order_backfill(action(spark, [order]), out_dir)
    corrected = run_order_backfill(action(spark, [order] * 3), out_dir)
    assert [r.order_sum for r in corrected.collect()] == [3]


def test_ingesting_a_day_leaves_the_quarantine_of_others(spark, out_dir):
    for day in ("2024-01-17", "2024-01-18"):
        run_action_ingest(action(spark, [(None, "i1", "p1", 6, 2, day, TS)]), out_dir)
    assert {str(r.day) for r in spark.read.parquet(f"{out_dir}/quarantine").collect()} == {"2024-01-17", "2024-01-18"}
