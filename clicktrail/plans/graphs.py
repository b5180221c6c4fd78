"""Graph jobs: item communities from shared click users, and item importance from browse paths.

Results come from iterative algorithms, so they have no SQL oracle; the tests compare them with
brute-force computations on small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import clicks as C
from clicktrail.operators import graphs as G
from clicktrail.operators import sequences as S
from clicktrail.sources.tables import read_table


def item_components(clicks: DataFrame) -> DataFrame:
    """``(item_id, component, items)`` over the item-user click graph.

    Items and users become one node space: items as ``"0" + item_id`` and users as
    ``"1" + uid``, so every component's smallest node is its smallest item by code point.
    """
    pairs = C.distinct_pairs(clicks)
    edges = pairs.select(F.concat(F.lit("0"), "item_id").alias("src"),
                         F.concat(F.lit("1"), "uid").alias("dst"))
    comp = G.connected_components(edges)
    items = comp.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("item_id"),
        F.expr("substring(component, 2)").alias("component"))
    sizes = items.groupBy("component").agg(F.count(F.lit(1)).alias("items"))
    return items.join(sizes, "component").select("item_id", "component", "items")


def click_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items grouped into communities connected through shared click users."""
    return item_components(C.parse_clicks(read_table(spark, tables_dir, "click_lines")))


def item_transition_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary importance of each item in the graph of browse transitions."""
    shares = S.transition_shares(read_table(spark, tables_dir, "seq_lines"), ";")
    ranked = G.stationary_rank(
        shares.select(F.col("from_item").alias("src"), F.col("to_item").alias("dst"), "share"),
        damping)
    return ranked.select(F.col("node").alias("item_id"), "rank")
