"""Approximate reports over the click log and the action table, for very large logs.

These results are estimates with stated error bounds, so they have no SQL oracle; the tests
check the bounds against exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import actions as A
from clicktrail.operators import clicks as C
from clicktrail.operators import sketches as K
from clicktrail.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per clicked item (HLL sketches, about 1% error)."""
    clicks = C.parse_clicks(read_table(spark, tables_dir, "click_lines"))
    return K.approx_distinct(clicks, "item_id", "uid")


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per event date."""
    action = read_table(spark, tables_dir, "action").where(F.col("action_ts").isNotNull())
    return K.approx_distinct(action.withColumn("event_date", A.event_date()), "event_date", "uid")


def approx_heavy_items(spark: SparkSession, tables_dir: str, phi: float = 0.01,
                       eps: float = 0.001) -> DataFrame:
    """Items with at least a ``phi`` share of valid clicks, counts within ``eps`` of all clicks."""
    clicks = C.parse_clicks(read_table(spark, tables_dir, "click_lines"))
    return K.heavy_hitters(clicks, "item_id", phi, eps)


def approx_user_order_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of orders per ordering user."""
    per_user = (
        read_table(spark, tables_dir, "action")
        .where(F.col("uid").isNotNull() & (F.col("action_type") == A.ORDER))
        .groupBy("uid").agg(F.count(F.lit(1)).alias("orders"))
    )
    return K.approx_quantiles(per_user, "orders", QUANTILES)
