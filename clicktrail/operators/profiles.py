"""One profile per user, put together from everything the service knows of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.actions import ORDER
from clicktrail.operators.keyed import is_cmd

LAST_ITEM_KEY = ("user:", ":last_item")


def user_profiles(action: DataFrame, clicks: DataFrame, posts: DataFrame, log: DataFrame) -> DataFrame:
    """``(uid, actions, orders, last_action, top_item, clicks, posts, likes_sum, last_item)`` of every user
    with an action, click or post.

    ``top_item`` is the item of most of the user's actions, the smallest of several. ``last_item`` is what
    the key/value store holds for them; a user known to it alone has no profile. Counts and sums are 0 and
    other fields NULL where a source has nothing.

    Each source is reduced before all of them meet in one aggregation by user. Actions are counted by user
    and item first, so a very active user is spread over tasks.
    """
    head, tail = LAST_ITEM_KEY
    of_actions = action.groupBy("uid", "item_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action_type") == ORDER).alias("orders"),
        F.max("action_ts").alias("last_action"),
    ).withColumn("favourite", F.when(F.col("item_id").isNotNull(), F.struct((-F.col("actions")).alias("n"), "item_id")))
    of_posts = posts.groupBy("uid").agg(F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes_sum"))
    key = F.col("key")
    stored = log.where(
        is_cmd("set") & key.startswith(head) & key.endswith(tail) & (F.length(key) >= len(head + tail))
    ).groupBy(F.substring(key, F.lit(len(head) + 1), F.length(key) - len(head + tail)).alias("uid")).agg(
        F.max(F.struct("seq", "value")).alias("stored"))
    parts = (
        of_actions.drop("item_id")
        .unionByName(clicks.groupBy("uid").agg(F.count(F.lit(1)).alias("clicks")), allowMissingColumns=True)
        .unionByName(of_posts, allowMissingColumns=True)
        .withColumn("known", F.lit(True))
        .unionByName(stored, allowMissingColumns=True)
    )

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    return (
        parts.where(F.col("uid").isNotNull()).groupBy("uid")
        .agg(total("actions"), total("orders"), F.max("last_action").alias("last_action"),
             F.min("favourite")["item_id"].alias("top_item"), total("clicks"), total("posts"), total("likes_sum"),
             F.max("stored")["value"].alias("last_item"), F.max("known").alias("known"))
        .where("known").drop("known")
    )
