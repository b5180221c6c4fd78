"""Physical plans: filters reach the scan, top-k and top-n per key stay bounded, no Python runs
where built-in expressions suffice."""

from __future__ import annotations

import contextlib
import io

import pytest

from clicktrail.plans import actions, clicks, comments, kv, posts, rosters, sequences


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(tables_root):
    return f"{tables_root}/sf0.01"


def test_daily_report_pushes_day_and_type_filters(spark, sf):
    text = plan(actions.daily_order_report(spark, sf))
    assert "PushedFilters: [IsNotNull(action_type), IsNotNull(day), IsNotNull(rec_type), EqualTo(action_type,6), EqualTo(day,2024-03-14), EqualTo(rec_type,2)]" in text
    assert "ReadSchema: struct<item_position:string,action_type:int,rec_type:int,day:string>" in text


def test_top_k_is_take_ordered(spark, sf):
    assert "TakeOrderedAndProject" in plan(clicks.top_item_report(spark, sf))


def test_recent_values_limits_before_shuffle(spark, sf):
    assert "WindowGroupLimit" in plan(kv.recent_values(spark, sf))


def test_skip_first_keeps_table_distributed(spark, sf):
    text = plan(kv.skip_first(spark, sf))
    assert "Subquery" in text and "Window" not in text


@pytest.mark.parametrize("query", [
    clicks.top_item_report, clicks.distinct_pairs, actions.daily_order_backfill, actions.top_items_per_day,
    sequences.adjacent_pair_counts, comments.token_counts, posts.post_collection_upsert,
    kv.kv_log_snapshot, rosters.roster_documents, rosters.roster_flatten,
])
def test_no_python_in_plan(spark, sf, query):
    text = plan(query(spark, sf))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def nodes(text: str, name: str) -> int:
    """Number of physical operators called ``name`` in a formatted plan's numbered details."""
    import re

    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_orders_by_event_date_scans_once_and_shuffles_once(spark, sf):
    text = plan(actions.daily_orders_by_event_date(spark, sf))
    assert nodes(text, "Scan parquet") == 1
    assert nodes(text, "Exchange") == 1
    assert "EqualTo(action_type,6), EqualTo(rec_type,2)" in text
    assert "ReadSchema: struct<item_position:string,action_type:int,rec_type:int,day:string,action_ts:timestamp_ntz>" in text


def test_user_reports_read_two_columns_and_shuffle_reduced_rows(spark, sf):
    for df in (actions.user_return_rates(spark, sf), actions.new_and_returning_users(spark, sf)):
        text = plan(df)
        assert "ReadSchema: struct<uid:string,action_ts:timestamp_ntz>" in text
        assert nodes(text, "Scan parquet") == 1
        # distinct (uid, date), the per-user window, then the per-date counts
        assert nodes(text, "Exchange") == 3
        assert nodes(text, "Window") == 1
