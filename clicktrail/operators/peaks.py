"""Busiest moments: of each user, and of the service as a whole.

Both sweep over points in time at which a number rises or falls. The time of busy users and of the service is cut
into short slots that are swept apart from each other, so neither a crawler nor a busy day has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.visits import ROWS_PER_TASK, busy_users, hour_number
from clicktrail.sources.workspace import materialize


def _minute_number(ts: Column | str) -> Column:
    return hour_number(ts) * 60 + F.minute(ts)


def _hour_start(hour: Column) -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(hours=hour)


def busiest_span(action: DataFrame, minutes: int = 60) -> DataFrame:
    """Most actions of each user within ``minutes``: ``(uid, actions, peak_actions, peak_start)``.

    A span may begin at any action and excludes its end; ``peak_start`` is the earliest that holds the most.
    Rows without a user or time are left out; repeated rows count each time.
    """
    count = action.count()
    busy = busy_users(action, count)
    known = action.where(F.col("uid").isNotNull() & F.col("action_ts").isNotNull()).select("uid", "action_ts")
    at, span = F.col("action_ts"), F.make_dt_interval(mins=F.lit(minutes))

    # Back in time, an action joins the spans that begin at or before it and leaves those that begin a whole
    # span before it.
    usual = (
        known.where(~F.col("uid").isin([*busy])).repartition(2 * count // ROWS_PER_TASK + 1, "uid")
        .select("uid", F.inline(F.array(_step(at, F.lit(1), True), _step(at - span, F.lit(-1), False))))
    )
    if not busy:
        return _busiest(usual, "uid")

    # Busy users are swept slot by slot. Spans of one slot reach into the next slot only.
    slot, n = F.floor(_minute_number("action_ts") / minutes), F.col("n")
    slots = (
        known.where(F.col("uid").isin([*busy])).groupBy("uid", "action_ts").agg(F.count(F.lit(1)).alias("n"))
        .select("uid", F.inline(F.array(
            _step(at, n, True, slot), _step(at, n, False, slot - 1), _step(at - span, -n, False, slot - 1))))
    )
    return _busiest(usual, "uid").unionByName(_busiest(slots, "uid", "slot"))


def _step(when: Column, change: Column, begins: bool, slot: Column | None = None) -> Column:
    fields = [when.alias("at"), change.alias("change"), F.lit(begins).alias("begins")]
    return F.struct(*fields, *([] if slot is None else [slot.alias("slot")]))


def _busiest(steps: DataFrame, *keys: str) -> DataFrame:
    """Each user's actions and busiest span, from steps that are swept apart for each value of ``keys``."""
    held = F.sum("change").over(Window.partitionBy(*keys).orderBy(F.col("at").desc()))
    return (
        steps.withColumn("held", held).where("begins").groupBy("uid")
        .agg(F.sum("change").alias("actions"), F.min(F.struct((-F.col("held")).alias("fewer"), "at")).alias("peak"))
        .select("uid", "actions", (-F.col("peak.fewer")).alias("peak_actions"), F.col("peak.at").alias("peak_start"))
    )


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """Most visits in progress at one moment of each clock hour: ``(hour, peak_visits, peak_at)``.

    ``visits`` has ``session_start`` and ``session_end``, both part of the visit. ``peak_at`` is the earliest
    such moment of the hour. Hours without a visit in progress are absent.
    """
    # Saved once, as the visits are read for the hours, the minutes and the moments.
    visits, _ = materialize(visits.select("session_start", "session_end"), "visits")
    tasks = 2 * visits.count() // ROWS_PER_TASK + 1
    changes = (
        visits.select(F.inline(F.array(
            F.struct(F.col("session_start").alias("at"), F.lit(False).alias("over"), F.lit(1).alias("change")),
            F.struct(F.col("session_end").alias("at"), F.lit(True).alias("over"), F.lit(-1).alias("change")))))
        .withColumns({"hour": hour_number("at"), "minute": _minute_number("at")})
    )
    minutes = changes.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
    # One row per hour of the calendar, however many visits there are.
    calendar = Window.orderBy("hour")
    open_hours = (
        minutes.groupBy("hour").agg(F.sum("change").alias("change"))
        .select("hour", F.sum("change").over(calendar).alias("carried"), F.lead("hour").over(calendar).alias("next"))
        .where("carried > 0")
        .select(F.explode(F.sequence(F.col("hour") + 1, "next")).alias("hour"), "carried")
    )
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.withColumn("within", F.coalesce(F.sum("change").over(earlier), F.lit(0))) \
        .join(open_hours, "hour", "left") \
        .select("minute", (F.col("within") + F.coalesce("carried", F.lit(0))).alias("before")) \
        .repartition(tasks, "minute")
    # Visits that end at a moment are still in progress when others begin at it.
    now = F.col("before") + F.sum("change").over(Window.partitionBy("minute").orderBy("at", "over"))
    begun = changes.repartition(tasks, "minute").join(before, "minute").withColumn("now", now).where(~F.col("over")).select("hour", "now", "at")
    return (
        begun.unionByName(open_hours.select("hour", F.col("carried").alias("now"), _hour_start(F.col("hour")).alias("at")))
        .groupBy("hour").agg(F.min(F.struct((-F.col("now")).alias("fewer"), "at")).alias("peak"))
        .select(_hour_start(F.col("hour")).alias("hour"), (-F.col("peak.fewer")).alias("peak_visits"),
                F.col("peak.at").alias("peak_at"))
    )
