"""Comparisons over the action table: between recommendation types, report days and weekly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.dates import is_valid_day, parse_day
from clicktrail.operators.actions import ORDER, PLAIN


def recommendation_lift(action: DataFrame) -> DataFrame:
    """Whether smart recommendation leads to more orders than plain, per position and overall:
    ``(scope, item_position, smart_actions, smart_orders, plain_actions, plain_orders, odds_ratio, z)``.

    The overall row compares like with like: its odds ratio (Mantel-Haenszel) and test statistic
    (Cochran-Mantel-Haenszel) add up differences within positions, so it does not matter that a position
    with many orders shows one kind more often. Both are NULL where their divisor is 0. Values above 1 and
    0 favour smart recommendation.
    """
    smart, order = F.col("rec_type") != PLAIN, F.col("action_type") == ORDER
    counts = (
        action.where(F.col("item_position").isNotNull() & F.col("action_type").isNotNull() & F.col("rec_type").isNotNull())
        .groupBy("item_position").agg(
            F.count_if(smart).alias("smart_actions"), F.count_if(smart & order).alias("smart_orders"),
            F.count_if(~smart).alias("plain_actions"), F.count_if(~smart & order).alias("plain_orders"))
    )
    # As doubles: products of four counts outgrow whole numbers.
    s, a, p, b = (F.col(c).cast("double") for c in ("smart_actions", "smart_orders", "plain_actions", "plain_orders"))
    n, m = s + p, a + b
    terms = counts.select(
        "*", (a * (p - b) / n).alias("for"), (b * (s - a) / n).alias("against"), (a - s * m / n).alias("excess"),
        F.when(n > 1, s * p * m * (n - m) / (n * n * (n - 1))).otherwise(0.0).alias("variance"))

    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:]]
    ratio = F.try_divide(F.sum("for"), F.sum("against")).alias("odds_ratio")
    z = F.try_divide(F.sum("excess"), F.sqrt(F.sum("variance"))).alias("z")
    each = terms.groupBy("item_position").agg(*sums, ratio, z).select(F.lit("position").alias("scope"), "*")
    whole = terms.agg(*sums, ratio, z).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("item_position"), "*")
    return each.unionByName(whole)


def order_trend(action: DataFrame, days_before: int = 7) -> DataFrame:
    """Plain orders of every position on every report day beside their mean over the report days before:
    ``(date, area_code, order_sum, mean_before)``.

    Report days are the valid load days of the table. Days without orders count as 0. The result has one
    row for each position and day, as a chart of the positions needs.
    """
    valid = action.where(is_valid_day("day"))
    days = valid.select("day").distinct().select(parse_day("day").alias("date"))
    orders = (
        valid.where((F.col("action_type") == ORDER) & (F.col("rec_type") == PLAIN))
        .groupBy(parse_day("day").alias("date"), F.col("item_position").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = orders.select("area_code").distinct().crossJoin(days)
    same = (grid["date"] == orders["date"]) & grid["area_code"].eqNullSafe(orders["area_code"])
    before = Window.partitionBy("area_code").orderBy("date").rowsBetween(-days_before, -1)
    return (
        grid.join(orders, same, "left")
        .select(grid["date"], grid["area_code"], F.coalesce("n", F.lit(0).cast("long")).alias("order_sum"))
        .withColumn("mean_before", F.avg("order_sum").over(before))
    )


def cohort_retention(action: DataFrame) -> DataFrame:
    """How many users of each weekly cohort act again in later weeks:
    ``(cohort_week, weeks_after, active_users, cohort_users, retention)``.

    A user belongs to the week of their first action; weeks begin on Monday. Rows are reduced to one per
    user and week before any window.
    """
    weeks = (
        action.where(F.col("uid").isNotNull() & F.col("action_ts").isNotNull())
        .select("uid", F.trunc(F.to_date("action_ts"), "week").alias("week")).distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("uid")).alias("cohort_week")
    after = (F.date_diff("week", "cohort_week") / 7).cast("int")
    users = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_after"))
    return (
        weeks.select("week", cohort).groupBy("cohort_week", after.alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .withColumn("cohort_users", users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
