"""Reports that compare: recommendation types, report days, and weekly cohorts of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import trends as R
from clicktrail.sources.tables import read_table


def smart_recommendation_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio and test statistic of orders after smart against plain recommendation, by position."""
    return R.recommendation_lift(read_table(spark, tables_dir, "action"))


SMART_RECOMMENDATION_LIFT_SQL = """
WITH c AS (
  SELECT item_position, count(*) FILTER (WHERE rec_type <> 2) AS s,
         count(*) FILTER (WHERE rec_type <> 2 AND action_type = 6) AS a, count(*) FILTER (WHERE rec_type = 2) AS p,
         count(*) FILTER (WHERE rec_type = 2 AND action_type = 6) AS b
  FROM action WHERE item_position IS NOT NULL AND action_type IS NOT NULL AND rec_type IS NOT NULL GROUP BY item_position),
d AS (SELECT *, (s + p)::DOUBLE AS n, (a + b)::DOUBLE AS m FROM c),
e AS (
  SELECT *, a * (p - b) / n AS up, b * (s - a) / n AS down, a - s * m / n AS excess,
         CASE WHEN n > 1 THEN s * p * m * (n - m) / (n * n * (n - 1)) ELSE 0 END AS variance FROM d),
r AS (
  SELECT 'position' AS scope, * FROM e UNION ALL SELECT 'all', * REPLACE (NULL AS item_position) FROM e)
SELECT scope, item_position, CAST(sum(s) AS BIGINT) AS smart_actions, CAST(sum(a) AS BIGINT) AS smart_orders,
       CAST(sum(p) AS BIGINT) AS plain_actions, CAST(sum(b) AS BIGINT) AS plain_orders,
       CASE WHEN sum(down) <> 0 THEN sum(up) / sum(down) END AS odds_ratio,
       CASE WHEN sum(variance) > 0 THEN sum(excess) / sqrt(sum(variance)) END AS z
FROM r GROUP BY scope, item_position
"""


def daily_order_trend(spark: SparkSession, tables_dir: str, days_before: int = 7) -> DataFrame:
    """Each report day's plain orders per position beside their mean over the report days before."""
    return R.order_trend(read_table(spark, tables_dir, "action"), days_before)


DAILY_ORDER_TREND_SQL = """
WITH v AS (
  SELECT *, CAST(day AS DATE) AS date FROM action
  WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) IS NOT NULL),
o AS (
  SELECT date, item_position AS area_code, count(*) AS n FROM v WHERE action_type = 6 AND rec_type = 2 GROUP BY ALL),
g AS (
  SELECT d.date, s.area_code, coalesce(n, 0) AS order_sum
  FROM (SELECT DISTINCT date FROM v) d CROSS JOIN (SELECT DISTINCT area_code FROM o) s
    LEFT JOIN o ON o.date = d.date AND o.area_code IS NOT DISTINCT FROM s.area_code)
SELECT date, area_code, order_sum,
       avg(order_sum) OVER (PARTITION BY area_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_before
FROM g
"""


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users first active in one week act again in each later week."""
    return R.cohort_retention(read_table(spark, tables_dir, "action"))


WEEKLY_COHORT_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT uid, CAST(date_trunc('week', action_ts) AS DATE) AS week FROM action
  WHERE uid IS NOT NULL AND action_ts IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY uid) AS cohort_week FROM w),
n AS (
  SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS active_users
  FROM c GROUP BY ALL)
SELECT *, max(active_users) FILTER (WHERE weeks_after = 0) OVER (PARTITION BY cohort_week) AS cohort_users,
       active_users / cohort_users AS retention
FROM n
"""
