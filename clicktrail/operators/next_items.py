"""Items to show each user next, from what others browse after the user's latest item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.actions import ORDER
from clicktrail.operators.lookup import SLICES, look_up
from clicktrail.operators.ranking import sequential_rank
from clicktrail.operators.sequences import transitions
from clicktrail.operators.visits import ROWS_PER_TASK


def next_items(action: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` items for each user: ``(uid, rank, item_id, source, count)``.

    Items that follow the user's latest item in the browse sequences come first (``next``), then those that any
    item leads to (``popular``), each by number of such steps, ties by item. The latest item, items the user
    ever ordered and empty ones are left out. Of several latest items the smallest counts.
    """
    known = action.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull())
    ago = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) - F.col("action_ts")
    latest = (
        known.where(F.col("action_ts").isNotNull())
        .groupBy("uid").agg(F.min(F.struct(ago.alias("ago"), "item_id"))["item_id"].alias("from_item"))
    )
    ordered = known.where(F.col("action_type") == ORDER).select("uid", "item_id").distinct()
    steps = transitions(lines).groupBy("from_item", F.col("to_item").alias("item_id")).agg(F.count(F.lit(1)).alias("count"))
    first = [F.col("count").desc(), F.col("item_id")]
    followers = steps.withColumn("place", F.row_number().over(Window.partitionBy("from_item").orderBy(*first)).cast("long"))
    popular = sequential_rank(steps.groupBy("item_id").agg(F.sum("count").alias("count")), first, "place")

    # Of any list, a user needs no more than k items beyond those that may be left out, and popular ones only
    # if the latest item has fewer followers than that.
    needed = F.coalesce("orders", F.lit(0)) + 2 + k
    users = (
        latest.join(ordered.groupBy("uid").agg(F.count(F.lit(1)).alias("orders")), "uid", "left")
        .join(steps.groupBy("from_item").agg(F.count(F.lit(1)).alias("followers")), "from_item", "left")
        .select("uid", "from_item", needed.alias("needed"), F.coalesce("followers", F.lit(0)).alias("followers"))
    )

    def places(of: DataFrame, last: Column) -> DataFrame:
        return of.select("uid", "from_item", F.explode(F.sequence(F.lit(1).cast("long"), last)).alias("place"))

    near = places(users.where(F.col("followers") > 0), F.least("needed", "followers"))
    far = places(users.where(F.col("followers") < F.col("needed")), F.col("needed"))

    # A task holds about so many offers however many users there are: k and two more for each, and one per order.
    known_users, orders = known.agg(F.approx_count_distinct("uid"), F.count_if(F.col("action_type") == ORDER)).first()
    tasks = (known_users * (k + 2) + orders) // ROWS_PER_TASK + 1
    columns = ["uid", "from_item", "item_id", "source", "count"]
    offers = (
        look_up(near, followers, ["from_item", "place"], "uid").withColumn("source", F.lit("next")).select(*columns)
        .unionByName(look_up(far, popular, ["place"], "uid").withColumn("source", F.lit("popular")).select(*columns))
        .where((F.col("item_id") != F.col("from_item")) & (F.col("item_id") != ""))
        .select("uid", "item_id", F.struct("source", "count").alias("offer"))
        .unionByName(ordered.withColumn("ordered", F.lit(True)), allowMissingColumns=True)
        .withColumn("part", F.pmod(F.hash("item_id"), F.lit(SLICES))).repartition(tasks, "uid", "part")
        .groupBy("uid", "part", "item_id").agg(F.min("offer").alias("offer"), F.max("ordered").alias("ordered"))
        .where(F.col("ordered").isNull()).select("uid", "part", "item_id", "offer.*")
    )

    def best(of: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("source", *first))
        return of.withColumn("rank", rank).where(F.col("rank") <= k)

    # Someone who ordered much has offers for many tasks, so only the best of each part of the items meet.
    return (
        best(best(offers, "uid", "part").repartition(tasks, "uid"), "uid")
        .select("uid", "rank", "item_id", "source", "count")
    )
