"""The job that erases users from every table that holds their data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import erasure as E
from clicktrail.operators.clicks import values_frame
from clicktrail.plans.clicks import CLICKS_CTE
from clicktrail.sources.tables import read_table, table_path
from clicktrail.sources.workspace import fresh_dir


def run_erase_users(tables: dict[str, DataFrame], users: DataFrame, path: str) -> DataFrame:
    """Write ``tables`` anew under ``path`` without the rows of ``users`` (one column of ids).

    ``path`` must be a new folder; it then serves as a tables folder. The tables read are left as they are, to
    be dropped once the new ones are in use. The receipt in ``path/receipt`` is written last, so it stands for
    a finished run, and is returned. ``path/erased_users`` lists the ids for another run with the same users.
    """
    spark = users.sparkSession
    listed = f"{path}/erased_users"
    users.select(E.user_id(users.columns[0]).alias("uid")).where("uid IS NOT NULL").distinct() \
        .write.mode("error").parquet(listed)
    gone = spark.read.parquet(listed)
    for name, rows in tables.items():
        E.without_users(name, rows, gone).write.mode("error").parquet(table_path(path, name))
    E.receipt(tables, gone).write.mode("error").parquet(f"{path}/receipt")
    return spark.read.parquet(f"{path}/receipt")


def erase_users(spark: SparkSession, tables_dir: str, uids: Sequence[str] | None = None) -> DataFrame:
    """Erase ``uids``, by default users inactive for a week, and return how many rows of each went from where."""
    tables = {name: read_table(spark, tables_dir, name) for name in E.COUNTS}
    users = E.inactive_users(tables["action"]) if uids is None else values_frame(spark, uids, "uid")
    return run_erase_users(tables, users, fresh_dir(spark, "erased"))


ERASE_USERS_SQL = f"""
WITH {CLICKS_CTE},
o AS (
  SELECT 'a' AS t, trim(uid, E' \\t\\r\\n') AS uid, action_ts FROM action
  UNION ALL SELECT 'c', trim(uid, E' \\t\\r\\n'), NULL FROM clicks
  UNION ALL SELECT 'p', trim(uid, E' \\t\\r\\n'), NULL FROM posts
  UNION ALL SELECT 'b', trim(uid, E' \\t\\r\\n'), NULL FROM post_batch),
e AS (
  SELECT uid FROM o WHERE uid <> '' GROUP BY uid
  HAVING max(action_ts) < (SELECT max(action_ts) FROM o WHERE uid <> '') - INTERVAL 7 DAY),
k AS (
  SELECT uid, count(*) AS n FROM kv_writes JOIN e ON key = 'user:' || uid || ':last_item' GROUP BY uid
  UNION ALL SELECT uid, count(*) FROM kv_writes JOIN e ON key = 'recent:' || uid GROUP BY uid),
s AS (SELECT uid, sum(n) AS n FROM k GROUP BY uid)
SELECT e.uid, count(*) FILTER (WHERE t = 'a') AS actions, count(*) FILTER (WHERE t = 'c') AS clicks,
       count(*) FILTER (WHERE t = 'p') AS posts, count(*) FILTER (WHERE t = 'b') AS batch_posts,
       CAST(coalesce(any_value(s.n), 0) AS BIGINT) AS kv_writes
FROM e JOIN o ON e.uid = o.uid LEFT JOIN s ON e.uid = s.uid GROUP BY e.uid
"""
