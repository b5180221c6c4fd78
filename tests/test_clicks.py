"""Click-log operators and the top-item job on a small made-up log."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from clicktrail.operators import clicks as C
from clicktrail.plans.clicks import run_click_log_ingest, run_top_item_report

LOG = ["i1:u1", "i1:u1", "i1:u2", "i1:u3:extra", "i2:u1", "i2:u2", "i3:u1", "i3:u4", "i4:u9",
       "i5", "i5:", ":", ""]


def lines(spark, values=LOG):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, line string")


def users(spark):
    return C.distinct_users_per_item(C.parse_clicks(lines(spark)))


def test_parse_and_rejects(spark):
    assert C.parse_clicks(lines(spark)).count() == 9
    assert sorted(r.line for r in C.click_rejects(lines(spark)).collect()) == ["", ":", "i5", "i5:"]


def test_distinct_pairs_and_users(spark):
    assert C.distinct_pairs(C.parse_clicks(lines(spark))).count() == 8
    assert {r.item_id: r.users for r in users(spark).collect()} == {"i1": 3, "i2": 2, "i3": 2, "i4": 1}


def test_top_k_breaks_ties_by_item(spark):
    assert [(r.rank, r.item_id) for r in C.top_k(users(spark), 2).collect()] == [(1, "i1"), (2, "i2")]
    assert C.top_k(users(spark), 10).count() == 4


def test_rank_is_dense_over_many_partitions(spark):
    counts = spark.range(5000).select(F.col("id").cast("string").alias("item_id"),
                                      (F.col("id") % 7).alias("users")).repartition(13)
    ranked = C.rank_by_count(counts).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 5001))
    keys = [(-r.users, r.item_id) for r in ranked]
    assert keys == sorted(keys)
    asc = C.rank_by_count(counts, ascending=True).orderBy("rank").first()
    assert (asc.users, asc.item_id) == (0, "0")


def test_first_fields_flagged(spark):
    got = {r.key: r.n for r in C.distinct_first_fields(lines(spark)).collect()}
    assert got == {"i1": 1, "i2": 1, "i3": 1, "i4": 1, "i5": 1, "": 1}


def test_blocked_and_required_users(spark):
    clicks = C.parse_clicks(lines(spark))
    kept = C.remove_users(clicks, C.values_frame(spark, ["u1", "nobody"]))
    assert kept.count() == 5
    assert C.contains_all_values(clicks, C.values_frame(spark, ["u1", "u9"])).first()[0] is True
    assert C.contains_all_values(clicks, C.values_frame(spark, ["u1", "u7"])).first()[0] is False
    assert C.contains_all_values(clicks, C.values_frame(spark, [])).first()[0] is True


def test_top_item_job_writes_document_report_and_rejects(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    (log_dir / "part-0.txt").write_text("\n".join(LOG[:7]) + "\n", encoding="utf-8")
    (log_dir / "part-1.txt").write_text("\r\n".join(LOG[7:]) + "\r\n", encoding="utf-8")
    out = str(tmp_path / "out")
    doc = run_top_item_report(spark, str(log_dir), out)
    assert [tuple(r) for r in doc.collect()] == [(1, "i1", 3)]
    run_top_item_report(spark, str(log_dir), out)
    saved = [json.loads(x) for f in sorted(os.listdir(f"{out}/top_items")) if f.endswith(".json")
             for x in open(f"{out}/top_items/{f}", encoding="utf-8") if x.strip()]
    assert saved == [{"category": 1, "item_id": "i1", "watch_duration": 3}] * 2
    report = spark.read.text(f"{out}/report").collect()
    assert [r.value for r in report] == ["key:i1,values:3", "key:i2,values:2"]
    assert spark.read.parquet(f"{out}/rejects").count() == 4


def test_click_ingest_job_replaces_on_rerun(spark, out_dir):
    first = run_click_log_ingest(lines(spark), out_dir).count()
    again = run_click_log_ingest(lines(spark), out_dir).count()
    assert first == again == 9
    assert spark.read.parquet(f"{out_dir}/rejects").count() == 4
