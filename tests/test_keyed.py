"""Key/value write-log queries: snapshots by replay, incremental snapshots and slices."""

from __future__ import annotations

import datetime as dt
import random

from clicktrail.operators import keyed as K
from clicktrail.plans.kv import run_kv_snapshot
from clicktrail.sources.schemas import KV_WRITES

T0 = dt.datetime(2024, 3, 1)


def log(spark, rows):
    return spark.createDataFrame([(s, T0, c, k, v) for s, c, k, v in rows], KV_WRITES)


def replay(rows):
    """A direct model of the store: apply writes in seq order."""
    store = {}
    for _, cmd, key, value in sorted(rows):
        cmd = cmd.lower()
        if cmd == "set":
            store[key] = ("string", value)
        elif cmd == "lpush":
            cur = store.get(key)
            if cur is None or cur[0] == "list":
                items = [value] + (cur[1] if cur else [])
                store[key] = ("list", items)
    out = {}
    for key, (kind, v) in store.items():
        out[key] = (kind, v, None, None) if kind == "string" else (kind, None, len(v), v[:3])
    return out


def snapshot_dict(df):
    return {r.key: (r.kind, r.value, r.length, r.head) for r in df.collect()}


def test_set_and_push_commands(spark):
    pushes = [(10 * k, "Lpush" if k % 2 else "LPUSH", f"q{k % 2}", str(k)) for k in range(1, 8)]
    df = log(spark, [(75, "set", "limit", "3"), *reversed(pushes), (5, "SET", "limit", "9"), (76, "SET", "mode", "")])
    assert {tuple(r) for r in K.latest_set_values(df).collect()} == {("limit", "3"), ("mode", "")}
    newest = K.newest_pushes(df, 1, 2).orderBy("key", "pos").collect()
    assert [(r.key, r.value) for r in newest] == [("q0", "4"), ("q0", "2"), ("q1", "5"), ("q1", "3")]


def random_log(seed, n=300):
    rnd = random.Random(seed)
    keys = ["a", "b", "c", "d", "feed"]
    return [(i * 3 + rnd.randint(0, 2), rnd.choice(["SET", "set", "LPUSH", "lpush", "Lpush"]),
             rnd.choice(keys), rnd.choice(["1", "2", "", "x"])) for i in range(n)]


def test_snapshot_equals_replay(spark):
    for seed in range(3):
        rows = random_log(seed)
        assert snapshot_dict(K.snapshot(log(spark, rows))) == replay(rows)


def test_rejected_pushes(spark):
    rows = [(1, "LPUSH", "k", "a"), (2, "SET", "k", "s"), (3, "LPUSH", "k", "b"), (4, "LPUSH", "j", "c")]
    assert [r.seq for r in K.rejected_writes(log(spark, rows)).collect()] == [3]


def test_incremental_snapshot_equals_full_replay(spark, tmp_path):
    rows = sorted(random_log(7))
    root = str(tmp_path / "snap")
    run_kv_snapshot(log(spark, rows[:100]), root)
    run_kv_snapshot(log(spark, rows[:220]), root)
    _, snap = run_kv_snapshot(log(spark, rows), root)
    assert snapshot_dict(snap) == replay(rows)
    path, same = run_kv_snapshot(log(spark, rows), root)
    assert snapshot_dict(same) == replay(rows)


def test_snapshot_job_reports_pushes_onto_strings_of_earlier_runs(spark, tmp_path):
    root = str(tmp_path / "kv")
    run_kv_snapshot(log(spark, [(1, "SET", "name", "x"), (2, "LPUSH", "queue", "x")]), root)
    run_kv_snapshot(log(spark, [(3, "LPUSH", "name", "y"), (4, "LPUSH", "queue", "y"), (5, "SET", "name", "z"),
                                (6, "lpush", "name", "y"), (7, "SET", "fresh", "z"), (8, "LPUSH", "fresh", "z")]), root)
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/rejects").collect()) == [3, 6, 8]


def test_key_activity(spark):
    rows = [(1, "SET", "k", "a"), (2, "set", "k", "a"), (3, "LPUSH", "k", "b"), (4, "LPUSH", "j", "c")]
    act = {r.key: r for r in K.key_activity(log(spark, rows)).collect()}
    assert (act["k"].writes, act["k"].sets, act["k"].pushes, act["k"].distinct_values) == (3, 2, 1, 2)
    assert act["j"].share == 0.25


def test_snapshot_at_equals_replay_of_prefix(spark, tmp_path):
    from clicktrail.plans.kv import kv_snapshot_at

    rows = random_log(11)
    log(spark, rows).write.parquet(str(tmp_path / "kv_writes.parquet"))
    for bound in (0, 150, 451, 10_000):
        snap = kv_snapshot_at(spark, str(tmp_path), bound)
        assert {r.as_of_seq for r in snap.collect()} <= {bound}
        assert snapshot_dict(snap) == replay([r for r in rows if r[0] <= bound])
    plan = kv_snapshot_at(spark, str(tmp_path), 150)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(seq,150)" in plan.replace(" ", "")
