"""Jobs that follow users: visits, busiest hours, the click behind each order, open carts, and one profile per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktrail.operators import peaks as P
from clicktrail.operators import visits as V
from clicktrail.operators.clicks import parse_clicks
from clicktrail.operators.profiles import user_profiles as profiles
from clicktrail.plans.clicks import CLICKS_CTE
from clicktrail.sources.documents import read_documents, write_documents
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import output_dir


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: actions with no pause of more than ``gap_minutes`` between them."""
    return V.sessions(read_table(spark, tables_dir, "action"), gap_minutes)


USER_SESSIONS_SQL = """
WITH a AS (
  SELECT *, action_ts - lag(action_ts) OVER (PARTITION BY uid ORDER BY action_ts) AS pause
  FROM action WHERE uid IS NOT NULL AND action_ts IS NOT NULL),
s AS (
  SELECT *, count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY uid ORDER BY action_ts) AS visit FROM a)
SELECT uid, min(action_ts) AS session_start, max(action_ts) AS session_end, count(*) AS actions,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE action_type = 6) AS orders
FROM s GROUP BY uid, visit
"""


def peak_concurrent_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per clock hour, the most visits in progress at one moment, to size the recommendation service."""
    return P.concurrent_visits(user_sessions(spark, tables_dir, gap_minutes))


PEAK_CONCURRENT_VISITS_SQL = f"""
WITH v AS ({USER_SESSIONS_SQL}),
e AS (
  SELECT session_start AS moment, 0 AS ended, 1 AS change FROM v UNION ALL SELECT session_end, 1, -1 FROM v UNION ALL
  SELECT unnest(generate_series(date_trunc('hour', min(session_start)), max(session_end), INTERVAL 1 HOUR)), 0, 0 FROM v),
n AS (
  SELECT moment, ended, date_trunc('hour', moment) AS hour, sum(change) OVER (ORDER BY moment, ended) AS visits FROM e)
SELECT hour, CAST(visits AS BIGINT) AS peak_visits, moment AS peak_at FROM n WHERE ended = 0 AND visits > 0
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY visits DESC, moment) = 1
"""


def user_busiest_hour(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Each user's most actions within an hour that may begin at any moment, to find crawlers."""
    return P.busiest_span(read_table(spark, tables_dir, "action"), minutes)


USER_BUSIEST_HOUR_SQL = """
WITH a AS (
  SELECT uid, action_ts, count(*) OVER (PARTITION BY uid ORDER BY action_ts RANGE BETWEEN CURRENT ROW
                                        AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING) AS held
  FROM action WHERE uid IS NOT NULL AND action_ts IS NOT NULL),
m AS (SELECT *, max(held) OVER (PARTITION BY uid) AS peak FROM a)
SELECT uid, count(*) AS actions, max(peak) AS peak_actions, min(action_ts) FILTER (WHERE held = peak) AS peak_start
FROM m GROUP BY uid
"""


def cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that users put in their cart and have not ordered since."""
    return V.open_carts(read_table(spark, tables_dir, "action"))


CART_REMINDERS_SQL = """
SELECT uid, item_id, min(action_ts) AS first_carted, max(action_ts) AS last_carted FROM action c
WHERE action_type = 4 AND uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM action o
  WHERE o.action_type = 6 AND o.uid = c.uid AND o.item_id = c.item_id AND o.action_ts >= c.action_ts)
GROUP BY uid, item_id
"""


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders credited to the position and recommendation type of the user's last click on the item."""
    return V.order_attribution(read_table(spark, tables_dir, "action"))


ORDER_ATTRIBUTION_SQL = """
WITH a AS (SELECT * FROM action WHERE uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL),
c AS (
  SELECT true AS credited, * FROM a WHERE action_type = 2
  QUALIFY row_number() OVER (PARTITION BY uid, item_id, action_ts
                             ORDER BY item_position NULLS LAST, rec_type NULLS LAST) = 1),
o AS (SELECT uid, item_id, action_ts FROM a WHERE action_type = 6)
SELECT coalesce(c.credited, false) AS credited, c.item_position, c.rec_type, count(*) AS orders
FROM o ASOF LEFT JOIN c ON o.uid = c.uid AND o.item_id = c.item_id AND o.action_ts >= c.action_ts
GROUP BY ALL
"""


def run_user_profiles(action: DataFrame, clicks: DataFrame, posts: DataFrame, log: DataFrame, path: str,
                      fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Save one profile document per user under ``path``, in place of those of an earlier run, and return
    what was saved. ``fmt`` and ``options`` may name another document store's Spark connector."""
    made = profiles(action, clicks, posts, log)
    write_documents(made, path, mode="overwrite", fmt=fmt, options=options)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in made.schema.fields])
    return read_documents(action.sparkSession, path, schema, fmt, options).select(*made.columns)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user from actions, clicks, posts and the key/value store, as saved for the recommender."""
    action, posts, log = (read_table(spark, tables_dir, t) for t in ("action", "posts", "kv_writes"))
    return run_user_profiles(action, parse_clicks(read_table(spark, tables_dir, "click_lines")), posts, log,
                             output_dir(spark, "user-profiles", tables_dir))


USER_PROFILES_SQL = f"""
WITH {CLICKS_CTE},
a AS (
  SELECT uid, count(*) AS actions, count(*) FILTER (WHERE action_type = 6) AS orders, max(action_ts) AS last_action
  FROM action GROUP BY uid),
t AS (
  SELECT uid, item_id AS top_item FROM action WHERE item_id IS NOT NULL GROUP BY uid, item_id
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, item_id) = 1),
c AS (SELECT uid, count(*) AS clicks FROM clicks GROUP BY uid),
p AS (SELECT uid, count(*) AS posts, sum(likes) AS likes_sum FROM posts GROUP BY uid),
k AS (SELECT key, arg_max(value, seq) AS last_item FROM kv_writes WHERE lower(cmd) = 'set' GROUP BY key),
u AS (SELECT uid FROM a UNION SELECT uid FROM c UNION SELECT uid FROM p)
SELECT u.uid, coalesce(actions, 0) AS actions, coalesce(orders, 0) AS orders, last_action, top_item,
       coalesce(clicks, 0) AS clicks, coalesce(posts, 0) AS posts, CAST(coalesce(likes_sum, 0) AS BIGINT) AS likes_sum,
       last_item
FROM u LEFT JOIN a ON u.uid = a.uid LEFT JOIN t ON u.uid = t.uid LEFT JOIN c ON u.uid = c.uid
  LEFT JOIN p ON u.uid = p.uid LEFT JOIN k ON k.key = 'user:' || u.uid || ':last_item'
WHERE u.uid IS NOT NULL
"""
