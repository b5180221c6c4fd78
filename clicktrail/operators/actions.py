"""Operators over the ``action`` table: order filters, daily counts and activity metrics.

``action_type`` 6 is an order; ``rec_type`` 2 marks a plain (non-smart) recommendation and any
other non-NULL value a smart one. ``day`` is the load day as text; ``action_ts`` the event time.
Filters on ``day``, ``action_type`` and ``rec_type`` are plain column predicates so they reach the
Parquet scan (and prune ``day`` partitions when the table is partitioned by load day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.dates import is_valid_day, parse_day

ORDER = 6
PLAIN = 2
ACTION_KINDS = {1: "views", 2: "clicks", 3: "favourites", 4: "carts", 5: "shares", 6: "orders"}


def _day_text(day: str | dt.date) -> str:
    return day.isoformat() if isinstance(day, dt.date) else day


def orders_on(action: DataFrame, day: str | dt.date) -> DataFrame:
    """Order rows loaded on ``day`` (compared as ``yyyy-MM-dd`` text)."""
    return action.where((F.col("action_type") == ORDER) & (F.col("day") == _day_text(day)))


def plain_orders(action: DataFrame, day: str | dt.date) -> DataFrame:
    """Orders of ``day`` from plain recommendation (``rec_type = 2``)."""
    return orders_on(action, day).where(F.col("rec_type") == PLAIN)


def smart_orders(action: DataFrame, day: str | dt.date) -> DataFrame:
    """Orders of ``day`` from smart recommendation (``rec_type`` not NULL and not 2)."""
    return orders_on(action, day).where(F.col("rec_type") != PLAIN)


def count_by(rows: DataFrame, key: str, key_alias: str, count_alias: str,
             date: str | dt.date | None = None) -> DataFrame:
    """Rows counted per ``key`` (NULL its own group), optionally stamped with a report ``date``."""
    out = rows.groupBy(F.col(key).alias(key_alias)).agg(F.count(F.lit(1)).alias(count_alias))
    if date is not None:
        out = out.withColumn("date", F.lit(_day_text(date)).cast(T.DateType()))
    return out


def counts_document(counts: DataFrame, key: str, count: str, null_label: str = "__null__") -> DataFrame:
    """One row ``doc``: ``(key, count)`` rows folded into one JSON object text.

    Members are sorted by name (code-point order); a NULL name becomes ``null_label``, and counts
    are summed per name first, so a stored name equal to the label merges with it instead of
    failing. All names meet in one aggregation buffer, so use it for small key sets such as
    display positions. No rows give ``{}``.
    """
    named = counts.groupBy(F.coalesce(F.col(key), F.lit(null_label)).alias("k")) \
        .agg(F.sum(count).alias("v"))
    entries = F.array_sort(F.collect_list(F.struct("k", "v")))
    return named.agg(F.to_json(F.map_from_entries(entries)).alias("doc"))


def plain_order_counts_by_day(action: DataFrame) -> DataFrame:
    """Plain-order counts per valid load day and position: ``(date, area_code, order_sum)``."""
    return (
        action.where((F.col("action_type") == ORDER) & (F.col("rec_type") == PLAIN))
        .where(is_valid_day("day"))
        .groupBy(parse_day("day").alias("date"), F.col("item_position").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("order_sum"))
    )


def plain_orders_by_event_date(action: DataFrame) -> DataFrame:
    """Plain orders per date and position, counted by load day and by event date.

    ``(date, area_code, loaded_orders, event_orders, late_loaded)``: ``loaded_orders`` is what the
    daily report counts for that load day, ``event_orders`` the orders whose event happened on that
    date whatever day they were loaded (rows without an event time have none), and ``late_loaded``
    the rows loaded that day whose event date is earlier. Each order row yields one entry for its
    load date and one for its event date, so the table is scanned once and the partial aggregation
    before the shuffle holds one row per (date, position) per task.
    """
    load = parse_day("day")
    when = event_date()
    entries = F.array(
        F.struct(load.alias("date"), F.lit(1).alias("loaded"), F.lit(0).alias("event"),
                 F.when(when < load, 1).otherwise(0).alias("late")),
        F.struct(when.alias("date"), F.lit(0).alias("loaded"), F.lit(1).alias("event"),
                 F.lit(0).alias("late")),
    )
    return (
        action.where((F.col("action_type") == ORDER) & (F.col("rec_type") == PLAIN))
        .where(is_valid_day("day"))
        .select("item_position", F.inline(entries))
        .where(F.col("date").isNotNull())
        .groupBy("date", F.col("item_position").alias("area_code"))
        .agg(
            F.sum("loaded").cast(T.LongType()).alias("loaded_orders"),
            F.sum("event").cast(T.LongType()).alias("event_orders"),
            F.sum("late").cast(T.LongType()).alias("late_loaded"),
        )
    )


def order_rate_by_position(action: DataFrame) -> DataFrame:
    """Per ``(day, item_position)``: actions, orders and their ratio; NULL action types skipped."""
    return (
        action.where(F.col("action_type").isNotNull())
        .groupBy("day", "item_position")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("action_type") == ORDER).alias("orders"),
        )
        .withColumn("order_rate", F.col("orders") / F.col("actions"))
    )


def event_date(ts: Column | str = "action_ts") -> Column:
    """Calendar date of a wall-clock event time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def daily_active_users(action: DataFrame) -> DataFrame:
    """Exact distinct users per event date.

    Planned as an aggregation on ``(date, uid)`` followed by a count per date, so one busy day
    is spread over many tasks before the final count.
    """
    return (
        action.where(F.col("action_ts").isNotNull() & F.col("uid").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(F.count_distinct("uid").alias("users"))
    )


def active_user_days(action: DataFrame) -> DataFrame:
    """Distinct ``(uid, event_date)`` of rows with a user and an event time."""
    return (
        action.where(F.col("uid").isNotNull() & F.col("action_ts").isNotNull())
        .select("uid", event_date().alias("event_date"))
        .distinct()
    )


def new_and_returning_users(action: DataFrame) -> DataFrame:
    """Per event date: active users, those seen for the first time that date, and the rest.

    ``(event_date, users, new_users, returning_users)``. A user is new on the first date with any
    activity in the data. Computed on distinct ``(uid, date)`` rows with the first date taken by a
    ``min`` over each user's dates, so no join back is needed.
    """
    first = F.min("event_date").over(Window.partitionBy("uid"))
    return (
        active_user_days(action)
        .select("event_date", (F.col("event_date") == first).alias("is_new"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if("is_new").alias("new_users"),
            F.count_if(~F.col("is_new")).alias("returning_users"),
        )
    )


def user_return_rates(action: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per event date: active users, and how many of them are active again later.

    ``(event_date, users, returned_next_day, returned_within_horizon)``: a user active on date d
    returns next day if active on d + 1, and within the horizon if active again on some date up to
    ``horizon_days`` after d. Users are compared exactly. Activity is first reduced to distinct
    ``(uid, date)`` rows (partial aggregation, so a crawler-like user with a large share of rows is
    cut to one row per day before the shuffle); each user's next active date then comes from
    ``lead`` over that user's dates, a partition no longer than the calendar. Users of the last
    dates of the data can only return within the dates present.
    """
    active = active_user_days(action)
    gap = F.datediff(F.lead("event_date").over(Window.partitionBy("uid").orderBy("event_date")),
                     F.col("event_date"))
    return (
        active.select("event_date", gap.alias("gap"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("gap") == 1).alias("returned_next_day"),
            F.count_if(F.col("gap") <= horizon_days).alias("returned_within_horizon"),
        )
    )


def click_to_order_latency(action: DataFrame) -> DataFrame:
    """Per item: users who clicked it, those who then ordered it, and the mean time to order.

    ``(item_id, clicked_users, converted_users, avg_hours_to_order)``: a user converts when an order
    of the item has an event time at or after the user's first click on it; the latency is from that
    first click to the first such order, in hours (microsecond precision). Items and users are
    compared exactly; rows without user, item or event time are skipped. The first click per
    ``(item, user)`` is a partial aggregate (one row per pair); order rows are joined to it, so a pair
    with very many orders meets a single row and can be split by adaptive skew handling. Both uses
    of the first-click aggregate read the same columns, so its shuffle is computed once and reused.
    """
    rows = action.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull()
                        & F.col("action_ts").isNotNull())
    first_click = (
        rows.where(F.col("action_type") == 2)
        .groupBy("item_id", "uid")
        .agg(F.min("action_ts").alias("first_click"))
    )
    first_order = (
        rows.where(F.col("action_type") == ORDER)
        .select("item_id", "uid", F.col("action_ts").alias("order_ts"))
        .join(first_click, ["item_id", "uid"])
        .where(F.col("order_ts") >= F.col("first_click"))
        .groupBy("item_id", "uid")
        .agg(F.min("order_ts").alias("first_order"), F.first("first_click").alias("first_click"))
        .select("item_id", "uid", (F.timestamp_diff("MICROSECOND", "first_click", "first_order")
                                   / 3.6e9).alias("hours"))
    )
    return (
        first_click.join(first_order, ["item_id", "uid"], "left")
        .groupBy("item_id")
        .agg(
            F.count("first_click").alias("clicked_users"),
            F.count("hours").alias("converted_users"),
            F.avg("hours").alias("avg_hours_to_order"),
        )
    )


def late_arrivals(action: DataFrame) -> DataFrame:
    """Per valid load day: rows, rows loaded after their event date, and the largest lag in days."""
    lag = F.datediff(parse_day("day"), event_date())
    return (
        action.where(F.col("action_ts").isNotNull() & is_valid_day("day"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > 0).alias("late_rows"),
            F.greatest(F.max(lag), F.lit(0)).cast(T.IntegerType()).alias("max_lag_days"),
        )
    )


def top_items_per_day(action: DataFrame, k: int = 3) -> DataFrame:
    """Per event date, the ``k`` items with most distinct users, ranked (ties by item id).

    The filter on ``row_number`` lets Spark insert a per-partition group limit before the window
    shuffle, so each task forwards at most ``k`` items per date.
    """
    users = (
        action.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull()
                     & F.col("action_ts").isNotNull())
        .groupBy(event_date().alias("event_date"), "item_id")
        .agg(F.count_distinct("uid").alias("users"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("users").desc(), F.col("item_id").asc())
    return (
        users.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast(T.IntegerType()), "item_id", "users")
    )


def order_funnel(action: DataFrame) -> DataFrame:
    """Per item: rows of each action kind, and distinct buyers (users with an order).

    One scan and one aggregation, which Spark plans as partial counts per item and buyer first.
    """
    return action.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        *[F.count_if(F.col("action_type") == code).alias(name) for code, name in ACTION_KINDS.items()],
        F.count_distinct(F.when(F.col("action_type") == ORDER, F.col("uid"))).alias("buyers"),
    )


def repeat_orders(action: DataFrame, min_days: int = 2) -> DataFrame:
    """``(uid, item_id)`` ordered on at least ``min_days`` distinct load days, with row counts."""
    return (
        action.where((F.col("action_type") == ORDER) & F.col("uid").isNotNull()
                     & F.col("item_id").isNotNull())
        .groupBy("uid", "item_id")
        .agg(F.count_distinct("day").alias("order_days"), F.count(F.lit(1)).alias("orders"))
        .where(F.col("order_days") >= min_days)
    )


def reorder_intervals(action: DataFrame) -> DataFrame:
    """Per item: how long users wait between ordering it again, by event date.

    ``(item_id, repeat_buyers, reorder_gaps, avg_days_between, max_days_between)``: for each user the
    distinct event dates on which they ordered the item are taken in order, and every step from one
    such date to the next is a gap in days. ``repeat_buyers`` counts users with at least one gap.
    Only items with a gap appear. Orders are first reduced to distinct ``(item, user, date)`` rows
    (partial aggregation), so the ``lead`` over one user's dates of one item holds at most one row
    per calendar day, however many orders the pair has.
    """
    days = (
        action.where((F.col("action_type") == ORDER) & F.col("uid").isNotNull()
                     & F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
        .select("item_id", "uid", event_date().alias("d"))
        .distinct()
    )
    following = F.lead("d").over(Window.partitionBy("item_id", "uid").orderBy("d"))
    gaps = days.select("item_id", "uid", F.datediff(following, F.col("d")).alias("gap")) \
        .where(F.col("gap").isNotNull())
    return gaps.groupBy("item_id").agg(
        F.count_distinct("uid").alias("repeat_buyers"),
        F.count(F.lit(1)).alias("reorder_gaps"),
        F.avg("gap").alias("avg_days_between"),
        F.max("gap").alias("max_days_between"),
    )


def branch(rec_type: Column | str = "rec_type") -> Column:
    """``'plain'`` for ``rec_type = 2``, ``'smart'`` for any other non-NULL value."""
    rt = F.col(rec_type) if isinstance(rec_type, str) else rec_type
    return F.when(rt == PLAIN, F.lit("plain")).when(rt.isNotNull(), F.lit("smart"))


def hourly_order_profile(action: DataFrame) -> DataFrame:
    """Orders per event hour (0-23) and branch."""
    return (
        action.where((F.col("action_type") == ORDER) & F.col("action_ts").isNotNull()
                     & F.col("rec_type").isNotNull())
        .groupBy(F.hour("action_ts").alias("hour"), branch().alias("branch"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def daily_branch_share(action: DataFrame) -> DataFrame:
    """Per load day: plain and smart order totals and the smart share."""
    return (
        action.where((F.col("action_type") == ORDER) & F.col("rec_type").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("rec_type") == PLAIN).alias("plain"),
            F.count_if(F.col("rec_type") != PLAIN).alias("smart"),
        )
        .withColumn("smart_share", F.col("smart") / (F.col("plain") + F.col("smart")))
    )


INVALID_REASONS = [
    ("uid", "uid is NULL"),
    ("item_id", "item_id is NULL"),
    ("item_position", "item_position is NULL"),
    ("action_type", "action_type is NULL"),
    ("action_ts", "action_ts is NULL"),
]


def invalid_reason(action: DataFrame) -> Column:
    """Why a raw action row is invalid, or NULL for a valid row."""
    reason = F.when(~is_valid_day("day"), F.lit("day is not a yyyy-MM-dd date"))
    reason = F.when(
        F.col("action_type").isNotNull() & ~F.col("action_type").between(1, 6),
        F.lit("action_type outside 1..6"),
    ).otherwise(reason)
    for col_name, text in reversed(INVALID_REASONS):
        reason = F.when(F.col(col_name).isNull(), F.lit(text)).otherwise(reason)
    return reason


def is_valid_action() -> Column:
    """A raw action row is valid: ids, position, type and time present, type 1..6, real day.

    Written as a plain conjunction so the NOT NULL parts reach the Parquet scan.
    """
    present = [F.col(c).isNotNull() for c in ("uid", "item_id", "item_position", "action_type", "action_ts")]
    cond = present[0]
    for c in present[1:]:
        cond = cond & c
    return cond & F.col("action_type").between(1, 6) & is_valid_day("day")


def clean_actions(action: DataFrame) -> DataFrame:
    """Each distinct valid action row once (all seven columns; NULLs compare equal)."""
    return action.where(is_valid_action()).distinct()


def cross_labels(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Every ``left_col`` value with every ``right_col`` value and ``label = left + ' ' + right``.

    The output is the full grid, so its size is the product of the two sides by definition. Repeated
    and NULL values of the right side count once and not at all.
    """
    values = right.select(right_col).where(F.col(right_col).isNotNull()).distinct()
    return left.select(left_col).crossJoin(values).withColumn(
        "label", F.concat(F.col(left_col), F.lit(" "), F.col(right_col).cast("string"))
    )


def click_through_by_position(action: DataFrame) -> DataFrame:
    """Per ``(day, item_position)``: views, clicks and the click-through rate clicks / views
    (NULL without views). Rows with NULL action type or position are skipped."""
    return (
        action.where(F.col("action_type").isin(1, 2) & F.col("item_position").isNotNull())
        .groupBy("day", "item_position")
        .agg(F.count_if(F.col("action_type") == 1).alias("views"),
             F.count_if(F.col("action_type") == 2).alias("clicks"))
        .withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))
    )
