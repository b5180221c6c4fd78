"""Erasing users from every table that holds their data.

User ids are compared without white space at their ends. Each table gets an ``owner`` for every row, NULL where
the row is nobody's, so that keeping, erasing and counting all follow one rule.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.tokens import first_pieces

#: Tables with users' data, and the name of each one's count in the receipt.
COUNTS = {"action": "actions", "click_lines": "clicks", "posts": "posts", "post_batch": "batch_posts", "kv_writes": "kv_writes"}


def user_id(value: Column | str) -> Column:
    """The id without spaces, tabs and line ends around it; NULL if nothing is left."""
    bare = F.btrim(value, F.lit(" \t\r\n"))
    return F.when(bare != "", bare)


def _owner(table: str) -> Column:
    if table == "click_lines":
        valid, _, user = first_pieces(F.col("line"), ":")
        return F.when(valid, user_id(user))
    if table == "kv_writes":
        # Keys hold the bare id, so one with white space around it is no user's.
        user = F.coalesce(*[F.when(F.col("key").startswith(head) & F.col("key").endswith(tail)
                                   & (F.length("key") > len(head + tail)),
                                   F.substring("key", F.lit(len(head) + 1), F.length("key") - len(head + tail)))
                            for head, tail in (("user:", ":last_item"), ("recent:", ""))])
        return F.when(user == user_id(user), user)
    return user_id("uid")


def inactive_users(action: DataFrame, days: int = 7) -> DataFrame:
    """Users whose latest action is more than ``days`` before the latest of all: ``(uid)``."""
    latest = action.groupBy(user_id("uid").alias("uid")).agg(F.max("action_ts").alias("latest")).where("uid IS NOT NULL")
    end = latest.agg(F.max("latest")).scalar()
    return latest.where(F.col("latest") < end - F.lit(dt.timedelta(days=days))).select("uid")


def without_users(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` of the named table without those of ``users`` (distinct bare ids ``uid``); others stay unchanged."""
    gone = users.select(F.col("uid").alias("_owner"))
    return rows.withColumn("_owner", _owner(table)).join(gone, "_owner", "left_anti").select(*rows.columns)


def receipt(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Rows of each of ``users`` by table: ``uid`` and one count per table of :data:`COUNTS`."""
    owned = reduce(DataFrame.unionByName, [
        rows.select(_owner(table).alias("uid")).groupBy("uid").agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(table))
        for table, rows in tables.items()])
    counts = [F.coalesce(F.sum(F.when(F.col("table") == table, F.col("n"))), F.lit(0)).alias(name)
              for table, name in COUNTS.items()]
    return users.join(owned, "uid", "left").groupBy("uid").agg(*counts)
