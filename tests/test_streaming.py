"""Streaming jobs over made-up logs arriving in several files, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.operators import clicks as C
from clicktrail.operators import keyed as K
from clicktrail.operators import sequences as S
from clicktrail.sources import schemas
from clicktrail.streaming import jobs as J
from clicktrail.streaming.io import KeyedTable


def drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_click_streams_survive_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    part1 = [(1, "i1:u1"), (2, "i1:u2"), (3, "bad"), (4, "i2:u1")]
    part2 = [(5, "i1:u1"), (6, "i3:u3:x"), (7, ":")]
    drop(spark, src, "a", part1, schemas.CLICK_LINES)
    for q in J.start_click_ingest(stream(spark, src, schemas.CLICK_LINES), out):
        q.awaitTermination()
    # A restart picks up only the new file; lines 2 and 3 are delivered again and must appear once.
    drop(spark, src, "b", part2 + [(2, "i1:u2"), (3, "bad")], schemas.CLICK_LINES)
    for q in J.start_click_ingest(stream(spark, src, schemas.CLICK_LINES), out):
        q.awaitTermination()
    all_lines = spark.createDataFrame(part1 + part2, schemas.CLICK_LINES)
    assert rows_of(spark.read.parquet(f"{out}/clean")) == rows_of(C.parse_clicks(all_lines))
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_top_item_and_users_stream(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    drop(spark, src, "a", [(1, "b:u1"), (2, "a:u1")], schemas.CLICK_LINES)
    drop(spark, src, "b", [(3, "a:u2"), (4, "b:u2"), (5, "b:u3")], schemas.CLICK_LINES)
    for q in J.start_top_item(stream(spark, src, schemas.CLICK_LINES), out):
        q.awaitTermination()
    top = KeyedTable(f"{out}/top", ["category"]).read(spark)
    assert [tuple(r) for r in top.select("category", "item_id", "watch_duration").collect()] == [(1, "b", 3)]
    users = KeyedTable(f"{out}/users", ["item_id"]).read(spark)
    assert rows_of(users) == [("a", 2), ("b", 3)]


def test_pair_counts_stream_equals_batch(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    lines = [(i, v) for i, v in enumerate(["a;b;c", "a;b;;", ";;", None, "b;c;a;b", "x"])]
    drop(spark, src, "a", lines[:3], schemas.SEQ_LINES)
    drop(spark, src, "b", lines[3:], schemas.SEQ_LINES)
    for q in J.start_adjacent_pair_counts(stream(spark, src, schemas.SEQ_LINES), out):
        q.awaitTermination()
    batch = S.adjacent_pair_counts(spark.createDataFrame(lines, schemas.SEQ_LINES))
    assert rows_of(KeyedTable(f"{out}/pairs", ["pair"]).read(spark)) == rows_of(batch)


def test_kv_stream_orders_by_seq_not_arrival(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    t = dt.datetime(2024, 3, 1)
    later = [(10, t, "LPUSH", "l", "c"), (11, t, "SET", "s", "new"), (12, t, "lpush", "s", "rej")]
    earlier = [(1, t, "LPUSH", "l", "a"), (2, t, "LPUSH", "l", "b"), (3, t, "SET", "s", "old"),
               (13, t, "LPUSH", "l", "d")]
    drop(spark, src, "a", later, schemas.KV_WRITES)
    drop(spark, src, "b", earlier, schemas.KV_WRITES)
    for q in J.start_kv_snapshot(stream(spark, src, schemas.KV_WRITES), out):
        q.awaitTermination()
    got = {r.key: (r.kind, r.value, r.length, r.head) for r in KeyedTable(f"{out}/snapshot", ["key"]).read(spark).collect()}
    want = {r.key: (r.kind, r.value, r.length, r.head)
            for r in K.snapshot(spark.createDataFrame(later + earlier, schemas.KV_WRITES)).collect()}
    assert got == want == {"l": ("list", None, 4, ["d", "c", "b"]), "s": ("string", "new", None, None)}
    assert [r.seq for r in J.rejected_pushes(spark, out).collect()] == [12]


def test_pushes_are_rejected_by_a_set_that_arrives_later(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    ts = dt.datetime(2024, 3, 1)
    assert J.rejected_pushes(spark, out).count() == 0
    found = []
    for name, rows in (("a", [(5, "LPUSH", "k"), (2, "LPUSH", "k"), (6, "LPUSH", "free")]), ("b", [(3, "SET", "k")])):
        drop(spark, src, name, [(seq, ts, cmd, key, "v") for seq, cmd, key in rows], schemas.KV_WRITES)
        for q in J.start_kv_snapshot(stream(spark, src, schemas.KV_WRITES), out):
            q.awaitTermination()
        found.append([tuple(r) for r in J.rejected_pushes(spark, out).collect()])
    assert found == [[], [("k", 5)]]


def test_action_streams(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    ts = dt.datetime(2024, 3, 1, 10)
    row = ("u1", "i1", "A01", 6, 2, "2024-03-01", ts)
    late_repeat = row
    drop(spark, src, "a", [row, ("u2", "i1", "A01", 6, 2, "2024-03-02", ts), ("u3", "i1", None, 6, 2, "2024-03-01", ts)],
         schemas.ACTION)
    drop(spark, src, "b", [late_repeat, ("u4", "i2", "A02", 1, None, "2024/03/01", ts)], schemas.ACTION)
    for job in (J.start_action_dedup, J.start_daily_order_counts, J.start_daily_active_users):
        for q in job(stream(spark, src, schemas.ACTION), out):
            q.awaitTermination()
    clean = spark.read.schema(schemas.ACTION).parquet(f"{out}/clean")
    assert clean.count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    report = KeyedTable(f"{out}/report", ["date", "area_code"]).read(spark)
    assert rows_of(report.select("date", "area_code", "order_sum")) == sorted(
        [(dt.date(2024, 3, 1), "A01", 2), (dt.date(2024, 3, 1), None, 1), (dt.date(2024, 3, 2), "A01", 1)], key=repr)
    dau = KeyedTable(f"{out}/users", ["event_date"]).read(spark)
    assert rows_of(dau) == [(dt.date(2024, 3, 1), 4)]


def test_watermark_drops_rows_after_their_hour_closed(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    base = dt.datetime(2024, 3, 1, 8)
    first = [("u", "i", "A01", 6, 2, "2024-03-01", base + dt.timedelta(minutes=m)) for m in (0, 10, 70)]
    second = [("u", "i", "A01", 6, 2, "2024-03-01", base + dt.timedelta(hours=5))]
    third = [("u", "i", "A01", 6, 2, "2024-03-01", base + dt.timedelta(minutes=20)),
             ("u", "i", "A01", 6, 2, "2024-03-01", base + dt.timedelta(hours=9))]
    fourth = [("u", "i", "A01", 6, 2, "2024-03-01", base + dt.timedelta(minutes=30))]
    for name, rows in (("a", first), ("b", second), ("c", third), ("d", fourth)):
        drop(spark, src, name, rows, schemas.ACTION)
    for q in J.start_hourly_orders_watermarked(stream(spark, src, schemas.ACTION), out, delay="1 hour"):
        q.awaitTermination()
    hours = {r.hour_start: r.orders for r in spark.read.parquet(f"{out}/hourly").collect()}
    # 08:20 arrives in the batch that closes 08:00-09:00 and still counts; 08:30 comes a batch
    # later, after the hour was written, and is dropped.
    assert hours[base] == 3
    assert hours[base + dt.timedelta(hours=1)] == 1
