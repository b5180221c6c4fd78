"""Jobs over the key/value write log (``kv_writes``): store snapshots and key activity.

Queries take ``(spark, tables_dir)``; :func:`run_kv_snapshot` keeps a snapshot table current.
``*_SQL`` constants restate each query for DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import keyed as K
from clicktrail.operators import sequences as S
from clicktrail.operators.clicks import values_frame
from clicktrail.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_writes")


def kv_log_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's final state per key after replaying the whole write log."""
    return K.snapshot(_log(spark, tables_dir))


KV_LOG_SNAPSHOT_SQL = """
WITH s AS (
  SELECT key, count(*) FILTER (WHERE lower(cmd) = 'lpush') AS pushes,
         min(seq) FILTER (WHERE lower(cmd) = 'set') AS first_set,
         arg_max(value, seq) FILTER (WHERE lower(cmd) = 'set') AS last_set
  FROM kv_writes GROUP BY key),
h AS (
  SELECT key, list(value ORDER BY seq DESC) AS vals FROM kv_writes WHERE lower(cmd) = 'lpush' GROUP BY key)
SELECT s.key,
  CASE WHEN first_set IS NOT NULL THEN 'string' ELSE 'list' END AS kind,
  CASE WHEN first_set IS NOT NULL THEN last_set END AS value,
  CASE WHEN first_set IS NULL THEN pushes END AS length,
  CASE WHEN first_set IS NULL THEN h.vals[1:3] END AS head
FROM s LEFT JOIN h ON s.key = h.key
WHERE first_set IS NOT NULL OR pushes > 0
"""


def kv_snapshot_at(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """The store's state per key as it stood after write ``as_of_seq`` (point-in-time replay).

    Only writes with ``seq <= as_of_seq`` are replayed; the bound is a literal, so it reaches the
    Parquet scan and row groups wholly past it are skipped. Without a bound, the middle of the
    log's ``seq`` range is used (one scalar aggregate over the ``seq`` column). The result carries
    the bound as ``as_of_seq``.
    """
    log = _log(spark, tables_dir)
    if as_of_seq is None:
        low, high = log.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return K.snapshot(log).withColumn("as_of_seq", F.lit(None).cast("bigint"))
        as_of_seq = low + (high - low) // 2
    return K.snapshot(log.where(F.col("seq") <= F.lit(as_of_seq))) \
        .withColumn("as_of_seq", F.lit(as_of_seq).cast("bigint"))


KV_SNAPSHOT_AT_SQL = """
WITH b AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS as_of_seq FROM kv_writes),
w AS (SELECT kv_writes.* FROM kv_writes, b WHERE seq <= b.as_of_seq),
s AS (
  SELECT key, count(*) FILTER (WHERE lower(cmd) = 'lpush') AS pushes,
         min(seq) FILTER (WHERE lower(cmd) = 'set') AS first_set,
         arg_max(value, seq) FILTER (WHERE lower(cmd) = 'set') AS last_set
  FROM w GROUP BY key),
h AS (SELECT key, list(value ORDER BY seq DESC) AS vals FROM w WHERE lower(cmd) = 'lpush' GROUP BY key)
SELECT s.key,
  CASE WHEN first_set IS NOT NULL THEN 'string' ELSE 'list' END AS kind,
  CASE WHEN first_set IS NOT NULL THEN last_set END AS value,
  CASE WHEN first_set IS NULL THEN pushes END AS length,
  CASE WHEN first_set IS NULL THEN h.vals[1:3] END AS head,
  b.as_of_seq
FROM s LEFT JOIN h ON s.key = h.key CROSS JOIN b
WHERE first_set IS NOT NULL OR pushes > 0
"""


def kv_rejected_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes the store rejected because their key held a string."""
    return K.rejected_writes(_log(spark, tables_dir))


KV_REJECTED_WRITES_SQL = """
SELECT w.seq, w.ts, w.cmd, w.key, w.value FROM kv_writes w
JOIN (SELECT key, min(seq) AS first_set FROM kv_writes WHERE lower(cmd) = 'set' GROUP BY key) s
  ON w.key = s.key
WHERE lower(w.cmd) = 'lpush' AND w.seq > s.first_set
"""


def run_kv_snapshot(log: DataFrame, snapshot_root: str) -> tuple[str, DataFrame]:
    """Bring the snapshot table under ``snapshot_root`` up to date with ``log``.

    The current snapshot and the last applied ``seq`` are read from the newest version folder
    (``version=<n>``); only writes with a greater ``seq`` are applied, and the result is written as
    version ``n + 1`` with its ``last_seq``, never over the version being read. Rejected writes of
    the applied range go to ``rejects/version=<n + 1>`` first: a run that stops before its version is
    complete is repeated in full by the next one. Returns the new version's path and its snapshot.
    """
    spark = log.sparkSession
    latest = _latest_version(spark, snapshot_root)
    if latest is None:
        previous, last_seq, number = None, None, 0
    else:
        number, path = latest
        stored = spark.read.parquet(path)
        previous = stored.drop("last_seq")
        last_seq = stored.agg(F.max("last_seq")).first()[0]
    new_writes = log if last_seq is None else log.where(F.col("seq") > last_seq)
    top_seq = new_writes.agg(F.max("seq")).first()[0]
    if top_seq is None and latest is not None:
        return latest[1], previous
    state = K.snapshot(new_writes) if previous is None else K.apply_to_snapshot(previous, new_writes)
    target = f"{snapshot_root}/version={number + 1:09d}"
    rejected = K.rejected_writes(new_writes)
    if previous is not None:
        # A key that held a string before these writes rejects every push among them.
        strings = previous.where(F.col("kind") == "string").select("key")
        rejected = rejected.join(strings, "key", "left_anti").unionByName(
            new_writes.where(K.is_cmd("lpush")).join(strings, "key", "left_semi"))
    rejected.select(*log.columns).write.mode("overwrite").parquet(f"{snapshot_root}/rejects/version={number + 1:09d}")
    state.withColumn("last_seq", F.lit(top_seq if top_seq is not None else last_seq).cast("bigint")) \
        .write.mode("overwrite").parquet(target)
    return target, spark.read.parquet(target).drop("last_seq")


def _latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Newest ``version=<n>`` folder under ``root`` as ``(n, path)``, using the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                n = int(name.split("=", 1)[1])
                if best is None or n > best[0]:
                    best = (n, status.getPath().toString())
    return best


def latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value written by ``SET`` per key."""
    return K.latest_set_values(_log(spark, tables_dir))


LATEST_VALUE_SQL = "SELECT key, arg_max(value, seq) AS value FROM kv_writes WHERE lower(cmd) = 'set' GROUP BY key"


def recent_values(spark: SparkSession, tables_dir: str, start: int = 0, stop: int = 2) -> DataFrame:
    """Per list key, pushed values ``start..stop`` counted newest first from 0."""
    return K.newest_pushes(_log(spark, tables_dir), start, stop).drop("seq")


RECENT_VALUES_SQL = """
SELECT key, CAST(rn - 1 AS INTEGER) AS pos, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM kv_writes WHERE lower(cmd) = 'lpush') WHERE rn <= 3
"""


def skip_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log without its first record (smallest ``seq``)."""
    return S.skip_first(_log(spark, tables_dir), "seq")


SKIP_FIRST_SQL = "SELECT seq, ts, cmd, key, value FROM kv_writes WHERE seq <> (SELECT min(seq) FROM kv_writes)"

# Values removed by default in remove_all: the hot item id and the empty string.
REMOVED_VALUES = ("700000001", "")


def remove_all(spark: SparkSession, tables_dir: str,
               values: Sequence[str] = REMOVED_VALUES) -> DataFrame:
    """Write-log rows whose value is none of ``values``; repeats stay."""
    return K.remove_values(_log(spark, tables_dir), values_frame(spark, values))


REMOVE_ALL_SQL = "SELECT seq, ts, cmd, key, value FROM kv_writes WHERE value NOT IN ('700000001', '')"


def key_write_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: writes by kind, distinct values, time span and share of all writes."""
    return K.key_activity(_log(spark, tables_dir))


KEY_WRITE_ACTIVITY_SQL = """
SELECT key, count(*) AS writes, count(*) FILTER (WHERE lower(cmd) = 'set') AS sets,
       count(*) FILTER (WHERE lower(cmd) = 'lpush') AS pushes, count(DISTINCT value) AS distinct_values,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) / (SELECT count(*) FROM kv_writes) AS share
FROM kv_writes GROUP BY key
"""
