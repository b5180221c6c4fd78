"""Jobs over the ``action`` table: the daily order report, its backfill, ingestion and metrics.

Queries take ``(spark, tables_dir)``; the ``run_*`` jobs also take an output folder and do the
writes their reports need. Report jobs take the run date as an argument; the report day is the
day before it. ``*_SQL`` constants restate each query for DuckDB as a test oracle.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions import dates as D
from clicktrail.operators import actions as A
from clicktrail.sources import schemas
from clicktrail.sources.documents import write_documents
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import output_dir

DEFAULT_RUN_DATE = "2024-03-15"


def _action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action")


def catalog_orders(spark: SparkSession, table: str, day: str | dt.date) -> DataFrame:
    """One day's order rows of a catalog table, as parameterized SQL (day is bound, not pasted)."""
    day_text = day.isoformat() if isinstance(day, dt.date) else day
    return spark.sql(
        "SELECT uid, item_id, item_position, rec_type FROM IDENTIFIER(:t) "
        "WHERE action_type = 6 AND day = :d",
        args={"t": table, "d": day_text},
    )


# ---------------------------------------------------------------- daily report (plain branch)

def daily_order_report(spark: SparkSession, tables_dir: str,
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Plain orders of the day before ``run_date`` per position: ``(area_code, order_sum, date)``."""
    day = D.report_day(run_date)
    return A.count_by(A.plain_orders(_action(spark, tables_dir), day),
                      "item_position", "area_code", "order_sum", day)


DAILY_ORDER_REPORT_SQL = """
SELECT item_position AS area_code, count(*) AS order_sum, DATE '2024-03-14' AS date
FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2
GROUP BY item_position
"""


def daily_smart_orders_by_item(spark: SparkSession, tables_dir: str,
                               run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Smart orders of the day before ``run_date`` per item: ``(item_id, order_sum, date)``."""
    day = D.report_day(run_date)
    return A.count_by(A.smart_orders(_action(spark, tables_dir), day),
                      "item_id", "item_id", "order_sum", day)


DAILY_SMART_ORDERS_BY_ITEM_SQL = """
SELECT item_id, count(*) AS order_sum, DATE '2024-03-14' AS date
FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type <> 2
GROUP BY item_id
"""


def daily_order_summary_document(spark: SparkSession, tables_dir: str,
                                 run_date: str = DEFAULT_RUN_DATE,
                                 null_label: str = "__null__") -> DataFrame:
    """One row ``(date, doc)``: the day's plain order counts as a JSON object keyed by position."""
    day = D.report_day(run_date)
    counts = A.count_by(A.plain_orders(_action(spark, tables_dir), day),
                        "item_position", "area_code", "order_sum")
    return A.counts_document(counts, "area_code", "order_sum", null_label) \
        .select(F.lit(day.isoformat()).cast(T.DateType()).alias("date"), "doc")


DAILY_ORDER_SUMMARY_DOCUMENT_SQL = """
WITH c AS (
  SELECT coalesce(item_position, '__null__') AS k, count(*) AS v
  FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2
  GROUP BY item_position)
SELECT DATE '2024-03-14' AS date,
       '{' || coalesce(string_agg(to_json(k)::VARCHAR || ':' || v::VARCHAR, ',' ORDER BY k), '') || '}' AS doc
FROM c
"""


def orders_by_rec_type(spark: SparkSession, tables_dir: str,
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders of the day before ``run_date`` per ``rec_type``, NULL included."""
    day = D.report_day(run_date)
    return A.count_by(A.orders_on(_action(spark, tables_dir), day), "rec_type", "rec_type", "orders")


ORDERS_BY_REC_TYPE_SQL = """
SELECT rec_type, count(*) AS orders FROM action
WHERE action_type = 6 AND day = '2024-03-14' GROUP BY rec_type
"""


def run_daily_order_report(action: DataFrame, run_date: str | dt.date, out_dir: str,
                           null_label: str = "__null__", fmt: str = "json",
                           options: dict[str, str] | None = None) -> DataFrame:
    """The daily order job for ``run_date``; returns the saved report rows of the report day.

    * reads only the report day's order rows (the day predicate reaches the scan);
    * writes ``(area_code, order_sum)`` into the ``date=<day>`` partition of ``out_dir/report``
      with dynamic partition overwrite, so a rerun replaces that day and no other; a rerun that
      finds no rows writes nothing and the earlier partition stays;
    * appends the one-row summary document to ``out_dir/summary``, or to the document store that
      ``fmt`` (the name of its Spark connector) and the connector's ``options`` lead to;
    * writes the smart branch per item into ``out_dir/smart_by_item``, also one partition per day.
    """
    spark = action.sparkSession
    day = D.report_day(run_date)
    orders = A.orders_on(action, day).select("item_id", "item_position", "rec_type")
    plain = A.count_by(orders.where(F.col("rec_type") == A.PLAIN), "item_position", "area_code",
                       "order_sum", day)
    smart = A.count_by(orders.where(F.col("rec_type") != A.PLAIN), "item_id", "item_id",
                       "order_sum", day)
    with _dynamic_overwrite(spark):
        plain.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/report")
        smart.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/smart_by_item")
    # Read under a declared schema: after a first day without orders there are no files to ask.
    saved = _saved_report(spark, out_dir).where(F.col("date") == F.lit(day))
    summary = A.counts_document(plain, "area_code", "order_sum", null_label) \
        .select(F.lit(day).alias("date"), "doc")
    write_documents(summary, f"{out_dir}/summary", mode="append", fmt=fmt, options=options)
    return saved.select("area_code", "order_sum", "date")


def _saved_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("area_code string, order_sum long, date date").parquet(f"{out_dir}/report")


ORDER_DOCUMENT = "branch string, area_code string, order_sum long, date date"
#: Spark's own file formats; any other name is taken for a document store's connector.
FILE_FORMATS = ("json", "parquet", "orc")


def run_daily_orders_to_store(spark: SparkSession, table: str, run_date: str | dt.date, path: str = "",
                              fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Count both branches of the report day and save each count as a dated document:
    ``(branch, area_code, order_sum, date)``.

    Plain orders are counted per position, smart ones per item, in one pass over the day's rows of the
    catalog table ``table``. Files under ``path`` are kept in one folder per day, so a rerun that finds
    orders replaces that day's documents alone, and one that finds none leaves all as they are. Another
    document store is reached through its Spark connector ``fmt`` and ``options``; its documents carry an
    ``_id`` of branch, value and date, by which such stores replace what they hold.
    Returns the day's documents.
    """
    day = D.report_day(run_date)
    plain = F.col("rec_type") == A.PLAIN
    counts = (
        catalog_orders(spark, table, day).where(F.col("rec_type").isNotNull())
        .groupBy(F.when(plain, "plain").otherwise("smart").alias("branch"),
                 F.when(plain, F.col("item_position")).otherwise(F.col("item_id")).alias("area_code"))
        .agg(F.count(F.lit(1)).alias("order_sum"))
        .withColumn("date", F.lit(day))
    )
    if fmt not in FILE_FORMATS:
        key = F.to_json(F.struct("branch", "area_code", "date"))
        write_documents(counts.withColumn("_id", key), path, fmt=fmt, options=options)
        return counts
    with _dynamic_overwrite(spark):
        writer = counts.withColumn("day", F.lit(day.isoformat())).write.format(fmt).options(**(options or {}))
        writer.mode("overwrite").partitionBy("day").save(path)
    saved = spark.read.format(fmt).schema(f"{ORDER_DOCUMENT}, day string").load(path)
    return saved.where(F.col("day") == day.isoformat()).drop("day")


def daily_orders_to_store(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The report day's documents of both branches, as the job saved them from a catalog view."""
    _action(spark, tables_dir).createOrReplaceTempView(ORDER_ROWS_VIEW)
    return run_daily_orders_to_store(spark, ORDER_ROWS_VIEW, run_date, output_dir(spark, "daily-orders", tables_dir))


DAILY_ORDERS_TO_STORE_SQL = """
SELECT CASE WHEN rec_type = 2 THEN 'plain' ELSE 'smart' END AS branch,
       CASE WHEN rec_type = 2 THEN item_position ELSE item_id END AS area_code, count(*) AS order_sum,
       DATE '2024-03-14' AS date
FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type IS NOT NULL GROUP BY ALL
"""


class _dynamic_overwrite:
    """Context manager: overwrite only the partitions a write produces."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.key = "spark.sql.sources.partitionOverwriteMode"

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, "static")
        self.spark.conf.set(self.key, "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set(self.key, self.old)


def _replace_partitions(rows: DataFrame, path: str, column: str, judged: set[str], found: set[str]) -> None:
    """Write ``rows`` into one partition per value of ``column``. Of the values ``judged`` in this run,
    those not ``found`` among ``rows`` lose what an earlier run stored; all others keep it."""
    spark = rows.sparkSession
    with _dynamic_overwrite(spark):
        rows.write.mode("overwrite").partitionBy(column).parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).select(F.col(column).cast("string")).distinct()
    nothing = rows.drop(column).where(F.lit(False))
    for value in sorted({r[0] for r in stored.collect()} & (judged - found)):
        # The characters that Spark writes as numbers in the names of partition folders.
        name = re.sub(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda c: f"%{ord(c[0]):02X}", value)
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={name}")


# ---------------------------------------------------------------- backfill

def daily_order_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain-order report for every valid load day: ``(date, area_code, order_sum)``."""
    return A.plain_order_counts_by_day(_action(spark, tables_dir))


DAILY_ORDER_BACKFILL_SQL = """
SELECT CAST(day AS DATE) AS date, item_position AS area_code, count(*) AS order_sum
FROM action
WHERE action_type = 6 AND rec_type = 2
  AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) IS NOT NULL
GROUP BY day, item_position
"""


def daily_orders_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain-order report restated by event date beside the load-day counts.

    Shows, per date and position, how many orders the daily report counted on that load day, how
    many actually happened that date, and how many it counted late.
    """
    return A.plain_orders_by_event_date(_action(spark, tables_dir))


DAILY_ORDERS_BY_EVENT_DATE_SQL = """
WITH q AS (
  SELECT item_position, CAST(day AS DATE) AS load_date, CAST(action_ts AS DATE) AS event_date FROM action
  WHERE action_type = 6 AND rec_type = 2
    AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) IS NOT NULL),
l AS (
  SELECT load_date AS date, item_position AS area_code, count(*) AS loaded_orders,
         count(*) FILTER (WHERE event_date < load_date) AS late_loaded
  FROM q GROUP BY 1, 2),
e AS (
  SELECT event_date AS date, item_position AS area_code, count(*) AS event_orders
  FROM q WHERE event_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.date, e.date) AS date, coalesce(l.area_code, e.area_code) AS area_code,
       coalesce(loaded_orders, 0) AS loaded_orders, coalesce(event_orders, 0) AS event_orders,
       coalesce(late_loaded, 0) AS late_loaded
FROM l FULL JOIN e ON l.date = e.date AND l.area_code IS NOT DISTINCT FROM e.area_code
"""


def run_order_backfill(action: DataFrame, out_dir: str, days_per_batch: int = 7) -> DataFrame:
    """Rebuild the daily plain-order report for every valid load day, resumably.

    Valid days are processed in batches of ``days_per_batch``. Each batch is written as one partition
    per day, so a rerun replaces exactly those days, also where no order is left, and then
    recorded in ``out_dir/_done``. A restart after a stop skips recorded days; a batch cut short is
    simply written again, replacing its partial partitions, so nothing is counted twice. A run that
    reaches the end clears the record, so the next one counts every day anew. Day values that
    are not valid dates are written with their row counts to ``out_dir/invalid_days``.
    Returns the report read back from ``out_dir/report``.
    """
    spark = action.sparkSession
    (action.where(~D.is_valid_day("day")).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{out_dir}/invalid_days"))
    # The distinct load days are calendar days, a bounded list the driver can hold.
    plain = (F.col("action_type") == A.ORDER) & (F.col("rec_type") == A.PLAIN)
    per_day = action.where(D.is_valid_day("day")).groupBy("day").agg(F.count_if(plain)).collect()
    days, ordered = sorted(r[0] for r in per_day), {r[0] for r in per_day if r[1]}
    done_path = f"{out_dir}/_done"
    try:
        done = {r[0] for r in spark.read.parquet(done_path).select("day").collect()}
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        done = set()  # no progress recorded yet
    todo = [d for d in days if d not in done]
    step = max(days_per_batch, 1)
    for i in range(0, len(todo), step):
        batch = todo[i:i + step]
        rows = A.plain_order_counts_by_day(action.where(F.col("day").isin(batch)))
        _replace_partitions(rows, f"{out_dir}/report", "date", set(batch), set(batch) & ordered)
        spark.createDataFrame([(d,) for d in batch], "day string").write.mode("append").parquet(done_path)
    spark.createDataFrame([], "day string").write.mode("overwrite").parquet(done_path)
    return _saved_report(spark, out_dir).select("date", "area_code", "order_sum")


# ---------------------------------------------------------------- ingestion

def action_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid action row once."""
    return A.clean_actions(_action(spark, tables_dir))


VALID_ACTION_WHERE = """
uid IS NOT NULL AND item_id IS NOT NULL AND item_position IS NOT NULL AND action_type IS NOT NULL
AND action_ts IS NOT NULL AND action_type BETWEEN 1 AND 6
AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) IS NOT NULL
"""

ACTION_LOG_INGEST_SQL = f"SELECT DISTINCT * FROM action WHERE {VALID_ACTION_WHERE}"


def run_action_ingest(action: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw actions and write the clean table partitioned by load day.

    * ``out_dir/clean``: each distinct valid row once, partitioned by ``day``;
    * ``out_dir/quarantine``: invalid rows with a ``reason``;
    * ``out_dir/repeats``: per day, how many exact repeats were removed.

    All three are partitioned by day. A rerun replaces everything stored for the days in ``action``,
    also where they have no valid or no invalid rows any more, and leaves other days alone.
    """
    spark = action.sparkSession
    valid = action.where(A.is_valid_action())
    # Load days are calendar days, a bounded list the driver can hold.
    per_day = action.groupBy("day").agg(F.count_if(A.is_valid_action()), F.count_if(~A.is_valid_action())).collect()
    days, good, bad = ({r[0] for r in per_day if r[k]} for k in range(3))
    _replace_partitions(valid.distinct(), f"{out_dir}/clean", "day", days, good)
    _replace_partitions(action.where(~A.is_valid_action()).withColumn("reason", A.invalid_reason(action)),
                        f"{out_dir}/quarantine", "day", days, bad)
    _replace_partitions(
        valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("day").agg(F.sum(F.col("n") - 1).alias("repeats_removed")), f"{out_dir}/repeats", "day", days, good)
    return spark.read.schema(schemas.ACTION).parquet(f"{out_dir}/clean").select(*action.columns)


# ---------------------------------------------------------------- metrics

def order_rate_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day and position: actions, orders and their ratio."""
    return A.order_rate_by_position(_action(spark, tables_dir))


ORDER_RATE_BY_POSITION_SQL = """
SELECT day, item_position, count(*) AS actions, count(*) FILTER (WHERE action_type = 6) AS orders,
       (count(*) FILTER (WHERE action_type = 6))::DOUBLE / count(*) AS order_rate
FROM action WHERE action_type IS NOT NULL GROUP BY day, item_position
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per event date."""
    return A.daily_active_users(_action(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(action_ts AS DATE) AS event_date, count(DISTINCT uid) AS users
FROM action WHERE action_ts IS NOT NULL AND uid IS NOT NULL GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, late rows and the largest lag in days."""
    return A.late_arrivals(_action(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
  SELECT day, date_diff('day', CAST(action_ts AS DATE), CAST(day AS DATE)) AS lag FROM action
  WHERE action_ts IS NOT NULL AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(day AS DATE) IS NOT NULL)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(greatest(max(lag), 0) AS INTEGER) AS max_lag_days
FROM t GROUP BY day
"""


def user_return_rates(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Per event date: active users, those active the next day and those back within a week."""
    return A.user_return_rates(_action(spark, tables_dir), horizon_days)


USER_RETURN_RATES_SQL = """
WITH a AS (
  SELECT DISTINCT uid, CAST(action_ts AS DATE) AS d FROM action
  WHERE uid IS NOT NULL AND action_ts IS NOT NULL),
n AS (SELECT d, date_diff('day', d, lead(d) OVER (PARTITION BY uid ORDER BY d)) AS gap FROM a)
SELECT d AS event_date, count(*) AS users, count(*) FILTER (WHERE gap = 1) AS returned_next_day,
       count(*) FILTER (WHERE gap <= 7) AS returned_within_horizon
FROM n GROUP BY d
"""


def new_and_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: active users split into first-time and returning users."""
    return A.new_and_returning_users(_action(spark, tables_dir))


NEW_AND_RETURNING_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT uid, CAST(action_ts AS DATE) AS d FROM action
  WHERE uid IS NOT NULL AND action_ts IS NOT NULL),
f AS (SELECT uid, min(d) AS first_d FROM a GROUP BY uid)
SELECT a.d AS event_date, count(*) AS users, count(*) FILTER (WHERE a.d = f.first_d) AS new_users,
       count(*) FILTER (WHERE a.d > f.first_d) AS returning_users
FROM a JOIN f ON a.uid = f.uid GROUP BY a.d
"""


def click_to_order_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: clicking users, those who ordered after clicking, and the mean hours in between."""
    return A.click_to_order_latency(_action(spark, tables_dir))


CLICK_TO_ORDER_LATENCY_SQL = """
WITH r AS (SELECT * FROM action WHERE uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL),
c AS (SELECT item_id, uid, min(action_ts) AS first_click FROM r WHERE action_type = 2 GROUP BY 1, 2),
o AS (
  SELECT c.item_id, c.uid, min(r.action_ts) AS first_order FROM c
  JOIN r ON r.item_id = c.item_id AND r.uid = c.uid AND r.action_type = 6 AND r.action_ts >= c.first_click
  GROUP BY 1, 2)
SELECT c.item_id, count(*) AS clicked_users, count(o.first_order) AS converted_users,
       avg(date_diff('microsecond', c.first_click, o.first_order) / 3.6e9) AS avg_hours_to_order
FROM c LEFT JOIN o ON c.item_id = o.item_id AND c.uid = o.uid GROUP BY c.item_id
"""


def top_items_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per event date, the ``k`` items with most distinct users."""
    return A.top_items_per_day(_action(spark, tables_dir), k)


TOP_ITEMS_PER_DAY_SQL = """
WITH u AS (
  SELECT CAST(action_ts AS DATE) AS event_date, item_id, count(DISTINCT uid) AS users FROM action
  WHERE uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY users DESC, item_id) AS INTEGER) AS rank FROM u)
SELECT event_date, rank, item_id, users FROM r WHERE rank <= 3
"""


def order_funnel_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: rows of each action kind and distinct buyers."""
    return A.order_funnel(_action(spark, tables_dir))


ORDER_FUNNEL_BY_ITEM_SQL = """
SELECT item_id,
  count(*) FILTER (WHERE action_type = 1) AS views, count(*) FILTER (WHERE action_type = 2) AS clicks,
  count(*) FILTER (WHERE action_type = 3) AS favourites, count(*) FILTER (WHERE action_type = 4) AS carts,
  count(*) FILTER (WHERE action_type = 5) AS shares, count(*) FILTER (WHERE action_type = 6) AS orders,
  count(DISTINCT uid) FILTER (WHERE action_type = 6) AS buyers
FROM action WHERE item_id IS NOT NULL GROUP BY item_id
"""


def repeat_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who ordered the same item on two or more load days."""
    return A.repeat_orders(_action(spark, tables_dir))


REPEAT_ORDERS_SQL = """
SELECT uid, item_id, count(DISTINCT day) AS order_days, count(*) AS orders FROM action
WHERE action_type = 6 AND uid IS NOT NULL AND item_id IS NOT NULL
GROUP BY uid, item_id HAVING count(DISTINCT day) >= 2
"""


def reorder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: repeat buyers and the days between a user's consecutive order dates of it."""
    return A.reorder_intervals(_action(spark, tables_dir))


REORDER_INTERVALS_SQL = """
WITH d AS (
  SELECT DISTINCT item_id, uid, CAST(action_ts AS DATE) AS d FROM action
  WHERE action_type = 6 AND uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL),
g AS (
  SELECT item_id, uid, date_diff('day', d, lead(d) OVER (PARTITION BY item_id, uid ORDER BY d)) AS gap FROM d)
SELECT item_id, count(DISTINCT uid) AS repeat_buyers, count(*) AS reorder_gaps,
       avg(gap) AS avg_days_between, CAST(max(gap) AS INTEGER) AS max_days_between
FROM g WHERE gap IS NOT NULL GROUP BY item_id
"""


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per event hour and branch (plain or smart)."""
    return A.hourly_order_profile(_action(spark, tables_dir))


HOURLY_ORDER_PROFILE_SQL = """
SELECT CAST(hour(action_ts) AS INTEGER) AS hour,
       CASE WHEN rec_type = 2 THEN 'plain' ELSE 'smart' END AS branch, count(*) AS orders
FROM action WHERE action_type = 6 AND action_ts IS NOT NULL AND rec_type IS NOT NULL GROUP BY 1, 2
"""


def daily_branch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: plain and smart orders and the smart share."""
    return A.daily_branch_share(_action(spark, tables_dir))


DAILY_BRANCH_SHARE_SQL = """
SELECT day, count(*) FILTER (WHERE rec_type = 2) AS plain, count(*) FILTER (WHERE rec_type <> 2) AS smart,
       (count(*) FILTER (WHERE rec_type <> 2))::DOUBLE / count(*) AS smart_share
FROM action WHERE action_type = 6 AND rec_type IS NOT NULL GROUP BY day
"""


def cross_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every display position with every recommendation type, labelled ``'<position> <type>'``."""
    action = _action(spark, tables_dir)
    positions = action.select("item_position").where(F.col("item_position").isNotNull()).distinct()
    types = action.select("rec_type").where(F.col("rec_type").isNotNull()).distinct()
    return A.cross_labels(positions, types, "item_position", "rec_type")


CROSS_CONCAT_SQL = """
SELECT p.item_position, r.rec_type, p.item_position || ' ' || CAST(r.rec_type AS VARCHAR) AS label
FROM (SELECT DISTINCT item_position FROM action WHERE item_position IS NOT NULL) p,
     (SELECT DISTINCT rec_type FROM action WHERE rec_type IS NOT NULL) r
"""


# ---------------------------------------------------------------- dates

def format_timestamps(spark: SparkSession, tables_dir: str, zone_name: str = "UTC") -> DataFrame:
    """Each action time in the two printed layouts."""
    ts = F.col("action_ts")
    return _action(spark, tables_dir).select(
        ts.alias("ts"), D.short_text(ts).alias("ts_text"), D.long_text(ts, zone_name).alias("ts_long"))


FORMAT_TIMESTAMPS_SQL = """
SELECT action_ts AS ts, strftime(action_ts, '%Y-%m-%d %I:%M:%S') AS ts_text,
       strftime(action_ts, '%a %b %d %H:%M:%S') || ' UTC ' || strftime(action_ts, '%Y') AS ts_long
FROM action
"""


def calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each action time (weekday Sunday = 1)."""
    ts = F.col("action_ts")
    fields = D.calendar_fields(ts)
    return _action(spark, tables_dir).select(
        ts.alias("ts"), *[c.cast(T.IntegerType()).alias(n) for n, c in fields.items()])


CALENDAR_FIELDS_SQL = """
SELECT action_ts AS ts, CAST(year(action_ts) AS INTEGER) AS year, CAST(month(action_ts) AS INTEGER) AS month,
  CAST(day(action_ts) AS INTEGER) AS day, CAST(hour(action_ts) AS INTEGER) AS hour,
  CAST(minute(action_ts) AS INTEGER) AS minute, CAST(second(action_ts) AS INTEGER) AS second,
  CAST(dayofweek(action_ts) + 1 AS INTEGER) AS weekday
FROM action
"""


def set_date(spark: SparkSession, tables_dir: str, year: int = 2009, month: int = 6,
             day: int = 12) -> DataFrame:
    """Each action time moved to the given date, keeping its time of day."""
    ts = F.col("action_ts")
    return _action(spark, tables_dir).select(ts.alias("ts"), D.with_date(ts, year, month, day).alias("new_ts"))


SET_DATE_SQL = """
SELECT action_ts AS ts, DATE '2009-06-12' + (action_ts - date_trunc('day', action_ts)) AS new_ts FROM action
"""


def previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct load-day value, the day before as DATE and as text."""
    days = _action(spark, tables_dir).select("day").distinct()
    prev_date, prev_day = D.previous_day("day")
    return days.select("day", prev_date.alias("prev_date"), prev_day.alias("prev_day"))


PREVIOUS_DAY_SQL = """
WITH d AS (SELECT DISTINCT day FROM action),
p AS (SELECT day, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_cast(day AS DATE) - 1 AS DATE) END AS prev_date FROM d)
SELECT day, prev_date, strftime(prev_date, '%Y-%m-%d') AS prev_day FROM p
"""


# ---------------------------------------------------------------- steps of the daily report

ORDER_ROWS_VIEW = "clicktrail_action"


def scan_catalog_sql(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The report day's order rows read through SQL over a catalog view of the action table.

    The table name and day are bound parameters (``IDENTIFIER(:t)``, ``:d``), not pasted text.
    """
    _action(spark, tables_dir).createOrReplaceTempView(ORDER_ROWS_VIEW)
    return catalog_orders(spark, ORDER_ROWS_VIEW, D.report_day(run_date))


SCAN_CATALOG_SQL_SQL = """
SELECT uid, item_id, item_position, rec_type FROM action WHERE action_type = 6 AND day = '2024-03-14'
"""


def filter_plain_orders(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The report day's plain-recommendation orders: ``(uid, item_id, item_position)``."""
    return A.plain_orders(_action(spark, tables_dir), D.report_day(run_date)) \
        .select("uid", "item_id", "item_position")


FILTER_PLAIN_ORDERS_SQL = """
SELECT uid, item_id, item_position FROM action
WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2
"""


def filter_smart_orders(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The report day's smart-recommendation orders: ``(uid, item_id, item_position)``."""
    return A.smart_orders(_action(spark, tables_dir), D.report_day(run_date)) \
        .select("uid", "item_id", "item_position")


FILTER_SMART_ORDERS_SQL = """
SELECT uid, item_id, item_position FROM action
WHERE action_type = 6 AND day = '2024-03-14' AND rec_type <> 2
"""


def project_pairs(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """``(item_position, uid)`` of the report day's plain orders, one row per order."""
    return filter_plain_orders(spark, tables_dir, run_date).select("item_position", "uid")


PROJECT_PAIRS_SQL = """
SELECT item_position, uid FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2
"""


def smart_order_pairs(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """``(item_id, uid)`` of the report day's smart orders, one row per order."""
    return filter_smart_orders(spark, tables_dir, run_date).select("item_id", "uid")


SMART_ORDER_PAIRS_SQL = """
SELECT item_id, uid FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type <> 2
"""


def orders_by_position(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Plain orders of the report day per position: ``(item_position, orders)``."""
    return A.count_by(A.plain_orders(_action(spark, tables_dir), D.report_day(run_date)),
                      "item_position", "item_position", "orders")


ORDERS_BY_POSITION_SQL = """
SELECT item_position, count(*) AS orders FROM action
WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2 GROUP BY item_position
"""


def orders_by_item(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Smart orders of the report day per item: ``(item_id, orders)``."""
    return A.count_by(A.smart_orders(_action(spark, tables_dir), D.report_day(run_date)),
                      "item_id", "item_id", "orders")


ORDERS_BY_ITEM_SQL = """
SELECT item_id, count(*) AS orders FROM action
WHERE action_type = 6 AND day = '2024-03-14' AND rec_type <> 2 GROUP BY item_id
"""


def shape_daily_orders(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily report rows as the JSON documents saved to the report collection:
    ``(area_code, doc)`` with ``doc = {"area_code", "order_sum", "date"}`` (NULL fields left out)."""
    rows = daily_order_report(spark, tables_dir, run_date)
    doc = F.to_json(F.struct("area_code", "order_sum", D.day_text("date").alias("date")))
    return rows.select("area_code", doc.alias("doc"))


SHAPE_DAILY_ORDERS_SQL = """
SELECT item_position AS area_code,
  '{' || CASE WHEN item_position IS NOT NULL THEN '"area_code":' || to_json(item_position)::VARCHAR || ',' ELSE '' END
  || '"order_sum":' || CAST(count(*) AS VARCHAR) || ',"date":"2024-03-14"}' AS doc
FROM action WHERE action_type = 6 AND day = '2024-03-14' AND rec_type = 2 GROUP BY item_position
"""


def counts_to_document(spark: SparkSession, tables_dir: str, null_label: str = "__null__") -> DataFrame:
    """Plain orders per position over all load days folded into one JSON document ``doc``."""
    counts = A.count_by(_action(spark, tables_dir).where(
        (F.col("action_type") == A.ORDER) & (F.col("rec_type") == A.PLAIN)), "item_position", "k", "n")
    return A.counts_document(counts, "k", "n", null_label)


COUNTS_TO_DOCUMENT_SQL = """
WITH c AS (
  SELECT coalesce(item_position, '__null__') AS k, count(*) AS v
  FROM action WHERE action_type = 6 AND rec_type = 2 GROUP BY item_position)
SELECT '{' || coalesce(string_agg(to_json(k)::VARCHAR || ':' || v::VARCHAR, ',' ORDER BY k), '') || '}' AS doc
FROM c
"""


def click_through_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day and display position: views, clicks and click-through rate."""
    return A.click_through_by_position(_action(spark, tables_dir))


CLICK_THROUGH_BY_POSITION_SQL = """
SELECT day, item_position, count(*) FILTER (WHERE action_type = 1) AS views,
       count(*) FILTER (WHERE action_type = 2) AS clicks,
       CASE WHEN count(*) FILTER (WHERE action_type = 1) > 0
            THEN (count(*) FILTER (WHERE action_type = 2))::DOUBLE / count(*) FILTER (WHERE action_type = 1) END AS ctr
FROM action WHERE action_type IN (1, 2) AND item_position IS NOT NULL GROUP BY day, item_position
"""
