"""Reports over a few rows each, against results written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clicktrail.plans import actions, clicks, posts, rosters
from clicktrail.sources.schemas import TABLES
from clicktrail.sources.tables import table_path

DAY, NEXT = "2024-03-14", "2024-03-15"
MORNING, NIGHT = dt.datetime(2024, 3, 14, 9, 59, 59), dt.datetime(2024, 3, 13, 23, 0)

# uid, item_id, item_position, action_type, rec_type, day, action_ts
ACTIONS = [
    ("u1", "i1", "A01", 6, 2, DAY, MORNING),
    ("u1", "i1", "A01", 6, 2, DAY, MORNING),
    ("u1", "i1", "a01", 6, 1, NEXT, NIGHT),
    ("u2", "i1", "A01", 1, 2, DAY, MORNING),
    ("u2", "i1", "A01", 1, 2, DAY, NIGHT),
    ("u2", "i1", "A01", 2, 2, DAY, None),
    ("u2", "i2", None, 6, 2, DAY, NIGHT),
    (None, "i2", "B01", 6, None, DAY, MORNING),
    ("u3", "i2 ", "B01", 2, 3, "2024/03/14", MORNING),
    ("u3", None, "B01", 4, 3, DAY, dt.datetime(2024, 3, 16)),
    ("u3", "i3", "B01", None, 3, DAY, MORNING),
]
POSTS = [
    (1, "ann", 5, "u1", "g1", None, None), (2, "ann", None, "u1", "g1", None, None), (3, "Ann", 2_000_000_000, "u2", "g1", None, None),
    (4, "Ann", 2_000_000_000, None, None, None, None), (5, None, 7, "u3", "g2", None, None), (6, "bob", None, None, "g3", None, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    rows = {
        "action": ACTIONS,
        "click_lines": [(1, "i1:u1"), (2, "i2:u1"), (3, "i2 :u1"), (4, "i2 :u1"), (5, "i2 :u2"), (6, "i9"), (7, "i3:u1:app")],
        "posts": POSTS,
        "pupils": [(1, "c", "x", 9, 50), (2, "c", "y", 9, None), (3, "d", "z", 9, 75), (4, "d", "z", 9, 0)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(table_path(folder, name))
    return folder


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def check(df, columns: str, want: list) -> None:
    assert df.columns == columns.split()
    assert found(df) == sorted(want, key=repr)


def test_order_rows_read_from_the_catalog(spark, tables):
    check(actions.scan_catalog_sql(spark, tables, NEXT), "uid item_id item_position rec_type", [
        ("u1", "i1", "A01", 2), ("u1", "i1", "A01", 2), ("u2", "i2", None, 2), (None, "i2", "B01", None)])


def test_daily_orders_as_documents(spark, tables):
    got = {r.area_code: json.loads(r.doc) for r in actions.shape_daily_orders(spark, tables, NEXT).collect()}
    assert got == {"A01": {"area_code": "A01", "order_sum": 2, "date": DAY}, None: {"order_sum": 1, "date": DAY}}


def test_order_rate_by_position(spark, tables):
    check(actions.order_rate_by_position(spark, tables), "day item_position actions orders order_rate", [
        (DAY, "A01", 5, 2, 0.4), (NEXT, "a01", 1, 1, 1.0), (DAY, None, 1, 1, 1.0), (DAY, "B01", 2, 1, 0.5), ("2024/03/14", "B01", 1, 0, 0.0)])


def test_click_through_by_position(spark, tables):
    check(actions.click_through_by_position(spark, tables), "day item_position views clicks ctr", [
        (DAY, "A01", 2, 1, 0.5), ("2024/03/14", "B01", 0, 1, None)])


def test_late_arrivals(spark, tables):
    # A row from the future is early, not late; malformed load days are left out.
    check(actions.late_arrival_report(spark, tables), "day rows late_rows max_lag_days", [(DAY, 8, 2, 1), (NEXT, 1, 1, 2)])


def test_order_funnel_by_item(spark, tables):
    check(actions.order_funnel_by_item(spark, tables), "item_id views clicks favourites carts shares orders buyers", [
        ("i1", 2, 1, 0, 0, 0, 3, 1), ("i2", 0, 0, 0, 0, 0, 2, 1), ("i2 ", 0, 1, 0, 0, 0, 0, 0), ("i3", 0, 0, 0, 0, 0, 0, 0)])


def test_repeat_orders_need_two_load_days(spark, tables):
    check(actions.repeat_orders(spark, tables), "uid item_id order_days orders", [("u1", "i1", 2, 3)])


def test_hourly_order_profile(spark, tables):
    check(actions.hourly_order_profile(spark, tables), "hour branch orders", [(9, "plain", 2), (23, "smart", 1), (23, "plain", 1)])


def test_daily_branch_share(spark, tables):
    check(actions.daily_branch_share(spark, tables), "day plain smart smart_share", [(DAY, 3, 0, 0.0), (NEXT, 0, 1, 1.0)])


def test_clicked_items_never_ordered(spark, tables):
    check(clicks.items_clicked_never_ordered(spark, tables), "item_id users", [("i2 ", 2), ("i3", 1)])


def test_clicks_of_a_list_of_items(spark, tables):
    check(clicks.clicks_of_items(spark, tables, ["i2 ", "i2 ", "i3", None, "i9", "nothing"]), "line_id item_id uid", [
        (3, "i2 ", "u1"), (4, "i2 ", "u1"), (5, "i2 ", "u2"), (7, "i3", "u1")])


def test_likes_per_author_exceed_an_int(spark, tables):
    check(posts.sum_by_key(spark, tables), "author likes_sum", [("ann", 5), ("Ann", 4_000_000_000), (None, 7), ("bob", None)])


def test_group_activity(spark, tables):
    check(posts.group_activity(spark, tables), "group_id posts posters likes_sum", [
        ("g1", 3, 2, 2_000_000_005), ("g2", 1, 1, 7), ("g3", 1, 0, 0)])


def test_appended_values_keep_repeats(spark, tables):
    check(posts.append_rows(spark, tables, ["ann", "ann", "new"]), "value", [
        (v,) for v in ("ann", "ann", "Ann", "Ann", None, "bob", "ann", "ann", "new")])


def test_found_and_incremented_posts(spark, tables):
    assert [r._id for r in posts.find_documents(spark, tables, value="ann").orderBy("_id").collect()] == [1, 2]
    assert [r._id for r in posts.find_documents(spark, tables, value=None).collect()] == [5]
    likes = {r._id: r.likes for r in posts.increment_first(spark, tables, "bob", 3).collect()}
    assert likes == {p[0]: p[2] for p in POSTS} | {6: 3}
    assert [tuple(r) for r in posts.increment_first_before(spark, tables, "ann").collect()] == [POSTS[0]]


def test_mean_score_ignores_missing_ones(spark, tables):
    check(rosters.mean_value(spark, tables), "mean_score", [(125 / 3,)])
