"""Comparing reports on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from clicktrail.operators.trends import cohort_retention, order_trend, recommendation_lift
from clicktrail.plans.actions import run_daily_orders_to_store

ACTION = "uid string, item_id string, item_position string, action_type int, rec_type int, day string, action_ts timestamp_ntz"


def actions(spark, rows):
    return spark.createDataFrame(rows, ACTION)


def shown(position, smart, orders, others):
    """Made-up actions: orders and views of one kind of recommendation at a position."""
    kind = 1 if smart else 2
    return [("u", "i", position, 6, kind, "x", None)] * orders + [("u", "i", position, 1, kind, "x", None)] * others


def test_lift_compares_within_positions(spark):
    # Within each position smart recommendation has twice the odds; taken together it would seem worse.
    rows = shown("A", True, 20, 10) + shown("A", False, 100, 100) + shown("B", True, 20, 100) + shown("B", False, 2, 20)
    got = {r.item_position: r for r in recommendation_lift(actions(spark, rows)).collect()}
    assert got["A"].odds_ratio == pytest.approx(2) and got["B"].odds_ratio == pytest.approx(2)
    whole = got[None]
    assert (whole.scope, whole.smart_actions, whole.smart_orders, whole.plain_actions, whole.plain_orders) == ("all", 150, 40, 222, 102)
    assert whole.odds_ratio == pytest.approx(2)
    expected = 30 * 120 / 230 + 120 * 22 / 142
    variance = 30 * 200 * 120 * 110 / (230**2 * 229) + 120 * 22 * 22 * 120 / (142**2 * 141)
    assert whole.z == pytest.approx((40 - expected) / math.sqrt(variance))


def test_lift_without_anything_to_compare(spark):
    rows = shown("A", True, 1, 0) + [("u", "i", None, 6, 1, "x", None), ("u", "i", "A", None, 1, "x", None)]
    got = {r.scope: tuple(r)[1:] for r in recommendation_lift(actions(spark, rows)).collect()}
    assert got == {"position": ("A", 1, 1, 0, 0, None, None), "all": (None, 1, 1, 0, 0, None, None)}
    assert [tuple(r) for r in recommendation_lift(actions(spark, [])).collect()] == [("all", None, 0, 0, 0, 0, None, None)]


def test_trend_has_every_position_on_every_report_day(spark):
    def order(day, position, n=1, kind=2):
        return [("u", "i", position, 6, kind, day, None)] * n

    rows = (order("2024-03-01", "A", 4) + order("2024-03-02", "B", 1, kind=1) + order("2024-03-05", "A", 1)
            + order("2024-03-05", None, 2) + order("2024/03/06", "C") + order("2024-02-30", "C"))
    got = {(str(r.date), r.area_code): (r.order_sum, r.mean_before) for r in order_trend(actions(spark, rows)).collect()}
    assert got == {
        ("2024-03-01", "A"): (4, None), ("2024-03-02", "A"): (0, 4.0), ("2024-03-05", "A"): (1, 2.0),
        ("2024-03-01", None): (0, None), ("2024-03-02", None): (0, 0.0), ("2024-03-05", None): (2, 0.0),
    }
    two = order_trend(actions(spark, rows), days_before=1).where("area_code = 'A' and date = '2024-03-05'").first()
    assert two.mean_before == 0.0


def test_cohorts_are_followed_by_calendar_weeks(spark):
    def seen(uid, *days):
        return [(uid, "i", "A", 1, 2, "x", dt.datetime.fromisoformat(d)) for d in days]

    # 2024-03-03 is a Sunday, 2024-03-04 a Monday.
    rows = (seen("a", "2024-03-03 23:59:59", "2024-03-04 00:00:00", "2024-03-20") + seen("b", "2024-03-03", "2024-03-03")
            + seen("c", "2024-03-10", "2024-03-11") + seen(None, "2024-03-01") + [("a", "i", "A", 1, 2, "x", None)])
    got = [(str(r.cohort_week), *tuple(r)[1:]) for r in cohort_retention(actions(spark, rows)).collect()]
    assert sorted(got) == [
        ("2024-02-26", 0, 2, 2, 1.0), ("2024-02-26", 1, 1, 2, 0.5), ("2024-02-26", 3, 1, 2, 0.5),
        ("2024-03-04", 0, 1, 1, 1.0), ("2024-03-04", 1, 1, 1, 1.0)]


def test_a_rerun_of_the_order_job_replaces_its_day_alone(spark, out_dir):
    def run(rows, run_date, **store):
        actions(spark, rows).createOrReplaceTempView("stored_actions")
        got = run_daily_orders_to_store(spark, "stored_actions", run_date, out_dir, **store).collect()
        return sorted((r.branch, r.area_code or "", r.order_sum, str(r.date)) for r in got)

    first = [("u", "i1", "A", 6, 2, "2024-03-01", None), ("u", "i1", None, 6, 2, "2024-03-01", None),
             ("u", "i1", "A", 6, 3, "2024-03-01", None), ("v", "i1", "A", 6, 1, "2024-03-01", None),
             ("u", "i1", "A", 6, None, "2024-03-01", None), ("u", "i1", "A", 1, 2, "2024-03-01", None)]
    assert run([], "2024-03-02") == []
    done = run(first, "2024-03-02")
    assert done == [("plain", "", 1, "2024-03-01"), ("plain", "A", 1, "2024-03-01"), ("smart", "i1", 2, "2024-03-01")]
    other = [("u", "i2", "B", 6, 2, "2024-03-02", None)]
    assert run(other, "2024-03-03") == [("plain", "B", 1, "2024-03-02")]
    # A run that finds nothing leaves the day as it was; one that finds orders replaces it.
    assert run([], "2024-03-02") == done
    assert run(first[:1], "2024-03-02") == [("plain", "A", 1, "2024-03-01")]
    saved = spark.read.json(out_dir)
    assert sorted((r.date, r.order_sum) for r in saved.collect()) == [("2024-03-01", 1), ("2024-03-02", 1)]
