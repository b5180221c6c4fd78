"""Erasing users: what goes, what stays, and a second run on the new tables."""

from __future__ import annotations

import datetime as dt

from clicktrail.operators.erasure import COUNTS, inactive_users
from clicktrail.plans.erasure import run_erase_users
from clicktrail.sources.tables import read_table

DAY = dt.datetime(2024, 3, 10)


def small_tables(spark):
    """Made-up rows of the users ``u1`` and ``u2``, with white space around some ids."""
    return {
        "action": spark.createDataFrame(
            [("u1", "a"), (" u1\t", "b"), ("u2", "c"), (None, "d"), ("", "e"), ("U1", "f"), ("u1", "a")], "uid string, item_id string"),
        "click_lines": spark.createDataFrame(
            [(1, "a:u1"), (2, "a:u1\r"), (3, "u1"), (4, ":u1:app"), (5, "a:u2"), (6, None), (7, "u1:a")], "line_id long, line string"),
        "posts": spark.createDataFrame([(1, "u2"), (2, None)], "_id long, uid string"),
        "post_batch": spark.createDataFrame([(None, "u1"), (3, "u1 "), (4, "u2")], "_id long, uid string"),
        "kv_writes": spark.createDataFrame(
            [(1, "user:u1:last_item"), (2, "recent:u1"), (3, "user:u1:first_item"), (4, "recent: u1"), (5, "user:last_item"),
             (6, "feed:home:latest"), (7, "recent:u12"), (8, "recent:")], "seq long, key string"),
    }


def test_only_the_users_rows_go(spark, out_dir):
    tables = small_tables(spark)
    users = spark.createDataFrame([("u1 ",), ("u1",), ("nobody",), (" ",), (None,)], "id string")
    got = run_erase_users(tables, users, out_dir)
    assert got.columns == ["uid", *COUNTS.values()]
    assert sorted(map(tuple, got.collect())) == [("nobody", 0, 0, 0, 0, 0), ("u1", 3, 3, 0, 2, 2)]
    kept = {name: spark.read.parquet(f"{out_dir}/{name}.parquet") for name in tables}
    assert sorted(r.item_id for r in kept["action"].collect()) == ["c", "d", "e", "f"]
    assert sorted(r.line_id for r in kept["click_lines"].collect()) == [3, 5, 6, 7]
    assert kept["posts"].count() == 2 and [r._id for r in kept["post_batch"].collect()] == [4]
    assert sorted(r.seq for r in kept["kv_writes"].collect()) == [3, 4, 5, 6, 7, 8]
    again = run_erase_users(kept, spark.read.parquet(f"{out_dir}/erased_users"), out_dir + "-again")
    assert sorted(map(tuple, again.collect())) == [("nobody", 0, 0, 0, 0, 0), ("u1", 0, 0, 0, 0, 0)]


def test_users_are_inactive_after_more_than_a_week(spark):
    rows = [("new", DAY), ("edge", DAY - dt.timedelta(days=7)), ("old", DAY - dt.timedelta(days=7, microseconds=1)),
            ("back", DAY - dt.timedelta(days=20)), ("back ", DAY), ("never", None), (None, DAY + dt.timedelta(days=90)), (" ", DAY)]
    got = inactive_users(spark.createDataFrame(rows, "uid string, action_ts timestamp_ntz")).collect()
    assert [r.uid for r in got] == ["old"]


def test_new_tables_keep_every_other_row(spark, tables_root, out_dir):
    source = f"{tables_root}/odd"
    tables = {name: read_table(spark, source, name) for name in COUNTS}
    gone = run_erase_users(tables, inactive_users(tables["action"]), out_dir).groupBy().sum().first()
    for name, count in COUNTS.items():
        new = read_table(spark, out_dir, name)
        assert new.exceptAll(tables[name]).isEmpty()
        assert new.count() + gone[f"sum({count})"] == tables[name].count()
    assert gone["sum(actions)"] > 0
