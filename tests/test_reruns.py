"""Jobs that run again after their input was corrected, or after a run that stopped."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import nested as N
from clicktrail.plans import kv
from clicktrail.plans.actions import run_action_ingest, run_order_backfill

ACTION = "uid string, item_id string, item_position string, action_type int, rec_type int, day string, action_ts timestamp_ntz"
AT = dt.datetime(2024, 3, 1, 12)


def actions(spark, *rows):
    """Rows of ``(uid, action_type, day)``; the other fields are always valid."""
    return spark.createDataFrame([(uid, "i", "A", kind, 2, day, AT) for uid, kind, day in rows], ACTION)


def test_ingesting_corrected_days_clears_what_they_no_longer_have(spark, out_dir):
    def stored(name):
        return sorted((r.day, r.uid) for r in spark.read.schema(ACTION).parquet(f"{out_dir}/{name}").collect())

    run_action_ingest(actions(
        spark, ("a", 9, "2024-03-01"), ("b", 6, "2024-03-01"), ("c", 6, "2024-03-02"), ("c", 6, "2024-03-02"),
        ("d", 9, "2024-03-03"), ("e", 6, "2024/03/04")), out_dir)
    assert stored("quarantine") == [("2024-03-01", "a"), ("2024-03-03", "d"), ("2024/03/04", "e")]
    # The bad row of the first day is mended, the only row of the second turns bad, the third stays out.
    run_action_ingest(actions(spark, ("a", 6, "2024-03-01"), ("c", 9, "2024-03-02")), out_dir)
    assert stored("clean") == [("2024-03-01", "a")]
    assert stored("quarantine") == [("2024-03-02", "c"), ("2024-03-03", "d"), ("2024/03/04", "e")]
    repeats = spark.read.schema("repeats_removed long, day string").parquet(f"{out_dir}/repeats").collect()
    assert [(r.day, r.repeats_removed) for r in repeats] == [("2024-03-01", 0)]


def test_a_backfill_drops_days_whose_orders_were_withdrawn(spark, out_dir):
    def report(*rows):
        return sorted((str(r.date), r.order_sum) for r in run_order_backfill(actions(spark, *rows), out_dir, 1).collect())

    assert report(("a", 6, "2024-03-01"), ("a", 6, "2024-03-02")) == [("2024-03-01", 1), ("2024-03-02", 1)]
    assert report(("a", 1, "2024-03-01"), ("a", 6, "2024-03-03")) == [("2024-03-02", 1), ("2024-03-03", 1)]


def test_a_snapshot_that_stopped_keeps_its_rejected_writes(spark, out_dir, monkeypatch):
    log = spark.createDataFrame(
        [(1, AT, "SET", "k", "v"), (2, AT, "LPUSH", "k", "lost?")], "seq long, ts timestamp_ntz, cmd string, key string, value string")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(kv.K, "rejected_writes", stop)
        with pytest.raises(KeyboardInterrupt):
            kv.run_kv_snapshot(log, out_dir)
    kv.run_kv_snapshot(log, out_dir)
    assert [r.value for r in spark.read.parquet(f"{out_dir}/rejects").collect()] == ["lost?"]


def test_text_inside_a_string_member_is_no_field(spark):
    bodies = [r'{"class":"c","members":["{\"name\":\"x\"}",{"name":"{y}","age":7},[{"name":"z"}],null]}',
              '{"class":"d","members":[{"name":"a"},{"age":1,"age":2,"name":"b"}]}']
    rows = N.flatten_members(N.parse_rosters(
        spark.createDataFrame(list(enumerate(bodies)), "roster_id long, body string"))).collect()
    assert sorted((r.roster_id, r.idx, r.name) for r in rows) == [
        (0, 0, None), (0, 1, "{y}"), (0, 2, None), (0, 3, None), (1, 0, "a"), (1, 1, "b")]
