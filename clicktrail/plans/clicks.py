"""Jobs over the raw click log: top items by audience, ingestion and click-set queries.

Every query takes ``(spark, tables_dir)`` and reads the ``click_lines`` table; the ``run_*`` jobs
take explicit input and output paths and perform the writes. The ``*_SQL`` constants state the
same results in DuckDB's dialect and serve as test oracles over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import clicks as C
from clicktrail.operators.similarity import similar_items as rank_similar
from clicktrail.sources import schemas
from clicktrail.sources.documents import read_documents, split_misfits, write_documents
from clicktrail.sources.tables import read_table
from clicktrail.sources.text import read_text_lines, write_text_lines
from clicktrail.sources.workspace import discard, fresh_dir, materialize

# Valid click lines in DuckDB: the line with trailing ':' removed must still contain ':'.
CLICKS_CTE = """
clicks AS (
  SELECT line_id, split_part(s, ':', 1) AS item_id, split_part(s, ':', 2) AS uid
  FROM (SELECT line_id, rtrim(line, ':') AS s FROM click_lines)
  WHERE strpos(s, ':') > 0
),
users AS (SELECT item_id, CAST(count(DISTINCT uid) AS BIGINT) AS users FROM clicks GROUP BY item_id)
"""


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_clicks(read_table(spark, tables_dir, "click_lines"))


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.distinct_users_per_item(_clicks(spark, tables_dir))


def click_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid click lines parsed into ``(line_id, item_id, uid)``."""
    return _clicks(spark, tables_dir)


CLICK_LOG_INGEST_SQL = f"WITH {CLICKS_CTE} SELECT line_id, item_id, uid FROM clicks"


def click_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed click lines with their ``line_id``, unchanged."""
    return C.click_rejects(read_table(spark, tables_dir, "click_lines"))


CLICK_LINE_REJECTS_SQL = """
SELECT line_id, line FROM click_lines WHERE strpos(rtrim(line, ':'), ':') = 0
"""


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(item_id, uid)`` pairs of the click log."""
    return C.distinct_pairs(_clicks(spark, tables_dir))


DISTINCT_PAIRS_SQL = f"WITH {CLICKS_CTE} SELECT DISTINCT item_id, uid FROM clicks"


def distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per item."""
    return _users(spark, tables_dir)


DISTINCT_USERS_PER_ITEM_SQL = f"WITH {CLICKS_CTE} SELECT item_id, users FROM users"


def sort_by_count(spark: SparkSession, tables_dir: str, ascending: bool = False) -> DataFrame:
    """All items with a dense rank by distinct users (most first), ties by item id."""
    return C.rank_by_count(_users(spark, tables_dir), ascending=ascending)


SORT_BY_COUNT_SQL = f"""
WITH {CLICKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY users DESC, item_id) AS BIGINT) AS rank, item_id, users
FROM users
"""


def top_k(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` items with most distinct users, ranked."""
    return C.top_k(_users(spark, tables_dir), k)


TOP_K_SQL = f"""
WITH {CLICKS_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY users DESC, item_id) AS BIGINT) AS rank, item_id, users
  FROM users) WHERE rank <= 2
"""


def top_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item reached by most distinct users as ``(category=1, item_id, watch_duration)``."""
    return C.top_item_document(_users(spark, tables_dir))


TOP_ITEM_REPORT_SQL = f"""
WITH {CLICKS_CTE}
SELECT 1 AS category, item_id, users AS watch_duration
FROM users ORDER BY users DESC, item_id LIMIT 1
"""


def top_items_text_report(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """``(rank, line)`` lines ``key:<item>,values:<users>`` for the top ``k`` items."""
    return C.report_lines(C.top_k(_users(spark, tables_dir), k))


TOP_ITEMS_TEXT_REPORT_SQL = f"""
WITH {CLICKS_CTE}
SELECT rank, 'key:' || item_id || ',values:' || CAST(users AS VARCHAR) AS line FROM (
  SELECT CAST(row_number() OVER (ORDER BY users DESC, item_id) AS BIGINT) AS rank, item_id, users
  FROM users) WHERE rank <= 2
"""


def distinct_key_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct first ``:`` field of the log, flagged with ``n = 1``."""
    return C.distinct_first_fields(read_table(spark, tables_dir, "click_lines"))


DISTINCT_KEY_FLAGS_SQL = """
SELECT DISTINCT split_part(rtrim(line, ':'), ':', 1) AS key, CAST(1 AS INTEGER) AS n
FROM click_lines WHERE line = '' OR rtrim(line, ':') <> ''
"""

# Users blocked by default in remove_blocked_users: the first valid user id of the log is not
# known in advance, so the default list names ids of the log's form plus one that never occurs.
DEFAULT_BLOCKED_USERS = ("10000000001", "10000000002", "no-such-user")


def remove_blocked_users(spark: SparkSession, tables_dir: str,
                         blocked: Sequence[str] = DEFAULT_BLOCKED_USERS) -> DataFrame:
    """Valid clicks of users not in ``blocked``; repeats stay."""
    return C.remove_users(_clicks(spark, tables_dir), C.values_frame(spark, blocked))


REMOVE_BLOCKED_USERS_SQL = f"""
WITH {CLICKS_CTE}
SELECT line_id, item_id, uid FROM clicks
WHERE uid NOT IN ('10000000001', '10000000002', 'no-such-user')
"""

DEFAULT_REQUIRED_USERS = ("10000000003", "10000000004")


def contains_all(spark: SparkSession, tables_dir: str,
                 required: Sequence[str] = DEFAULT_REQUIRED_USERS) -> DataFrame:
    """One row ``all_present``: whether every id in ``required`` is a user of a valid click."""
    return C.contains_all_values(_clicks(spark, tables_dir), C.values_frame(spark, required))


CONTAINS_ALL_SQL = f"""
WITH {CLICKS_CTE}, req(u) AS (VALUES ('10000000003'), ('10000000004'))
SELECT count(*) = 0 AS all_present FROM req WHERE u NOT IN (SELECT uid FROM clicks)
"""


def items_clicked_never_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked items never ordered (action_type 6, any day) with their distinct click users.

    The ordered-item set is deduplicated before the anti join, so each side is one row per item.
    """
    ordered = (
        read_table(spark, tables_dir, "action")
        .where(F.col("action_type") == 6)
        .select("item_id").where(F.col("item_id").isNotNull()).distinct()
    )
    return _users(spark, tables_dir).join(ordered, "item_id", "left_anti")


ITEMS_CLICKED_NEVER_ORDERED_SQL = f"""
WITH {CLICKS_CTE}
SELECT item_id, users FROM users
WHERE item_id NOT IN (SELECT item_id FROM action WHERE action_type = 6 AND item_id IS NOT NULL)
"""


def run_top_item_report(spark: SparkSession, log_path: str, out_dir: str, print_k: int = 2,
                        fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """The top-item job: text log in, saved document and printed report out.

    * reads the click log as text lines under ``log_path``;
    * writes malformed lines to ``out_dir/rejects`` (replacing an earlier run's);
    * appends the top-item document to the ``out_dir/top_items`` collection, or to the document
      store that ``fmt`` (the name of its Spark connector) and the connector's ``options`` lead to;
    * writes the top ``print_k`` report lines, in rank order, to ``out_dir/report``.

    The per-item counts are computed once and reused through ``top_k``; only ``print_k`` rows
    leave the aggregation. Returns the saved document.
    """
    raw = read_text_lines(spark, log_path).withColumn("line_id", F.monotonically_increasing_id())
    parsed = C.with_click_fields(raw)
    parsed.where(~F.col("valid")).select("line_id", "line").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")
    users = C.distinct_users_per_item(parsed.where("valid").select("item_id", "uid"))
    best = C.top_k(users, max(print_k, 1))
    best.write.mode("overwrite").parquet(f"{out_dir}/_top")
    top = spark.read.parquet(f"{out_dir}/_top")
    doc = top.where(F.col("rank") == 1).select(
        F.lit(1).cast("int").alias("category"), "item_id", F.col("users").alias("watch_duration"))
    write_documents(doc, f"{out_dir}/top_items", mode="append", fmt=fmt, options=options)
    write_text_lines(C.report_lines(top.where(F.col("rank") <= print_k)).orderBy("rank"),
                     f"{out_dir}/report", mode="overwrite", single_file=True)
    return doc


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click log written as UTF-8 text files to a fresh folder and read back as lines.

    Lines are split only at ``\\n`` and one carriage return before it is dropped, so a ``\\r``
    inside a line survives the round trip.
    """
    path = fresh_dir(spark, "click-text")
    write_text_lines(read_table(spark, tables_dir, "click_lines"), path)
    return read_text_lines(spark, path)


SCAN_TEXT_LINES_SQL = r"SELECT regexp_replace(line, '\r\z', '') AS line FROM click_lines"



def parse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid click line split into ``(item_id, uid)``; repeats stay."""
    return _clicks(spark, tables_dir).select("item_id", "uid")


PARSE_PAIRS_SQL = f"WITH {CLICKS_CTE} SELECT item_id, uid FROM clicks"


def shape_top_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's audience shaped as the top-items document ``{category, item_id,
    watch_duration}``, as JSON text keyed by item."""
    users = _users(spark, tables_dir)
    doc = F.to_json(F.struct(F.lit(1).alias("category"), "item_id", F.col("users").alias("watch_duration")))
    return users.select("item_id", doc.alias("doc"))


SHAPE_TOP_ITEM_SQL = f"""
WITH {CLICKS_CTE}
SELECT item_id, '{{"category":1,"item_id":' || to_json(item_id)::VARCHAR || ',"watch_duration":'
       || CAST(users AS VARCHAR) || '}}' AS doc FROM users
"""


def sink_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-item document appended to a fresh JSON-lines collection and read back from it."""
    path = fresh_dir(spark, "top-items-collection")
    write_documents(top_item_report(spark, tables_dir), path, mode="append")
    fitting, _ = split_misfits(read_documents(spark, path, schemas.TOP_ITEM_DOCUMENT))
    return fitting


SINK_DOCUMENTS_SQL = TOP_ITEM_REPORT_SQL


def sink_text_report(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The top-``k`` report lines written as a text file and read back, one row per line."""
    path = fresh_dir(spark, "top-items-report")
    write_text_lines(top_items_text_report(spark, tables_dir, k).orderBy("rank"), path, single_file=True)
    return read_text_lines(spark, path)


SINK_TEXT_REPORT_SQL = f"""
WITH {CLICKS_CTE}
SELECT 'key:' || item_id || ',values:' || CAST(users AS VARCHAR) AS line
FROM users ORDER BY users DESC, item_id LIMIT 2
"""


def similar_items(spark: SparkSession, tables_dir: str, k: int = 5, busy_items: int = 100) -> DataFrame:
    """For each item, the ``k`` items whose click audiences overlap most (cosine of audiences)."""
    return rank_similar(C.distinct_pairs(_clicks(spark, tables_dir)), k, busy_items)


SIMILAR_ITEMS_SQL = f"""
WITH {CLICKS_CTE},
p AS (SELECT DISTINCT item_id, uid FROM clicks),
n AS (SELECT item_id, count(*) AS n FROM p GROUP BY item_id),
c AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS common
      FROM p x JOIN p y ON x.uid = y.uid AND x.item_id <> y.item_id GROUP BY 1, 2),
s AS (SELECT a, b, common, common / sqrt(na.n * nb.n) AS similarity
      FROM c JOIN n na ON na.item_id = a JOIN n nb ON nb.item_id = b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, common DESC, b) AS rank FROM s)
SELECT a AS item_id, CAST(rank AS INTEGER) AS rank, b AS other_item_id, common, similarity FROM r WHERE rank <= 5
"""

# Items whose clicks clicks_of_items returns by default: the hot item and one id that is rare.
DEFAULT_ITEMS = ("700000001", "701000000")


def clicks_of_items(spark: SparkSession, tables_dir: str,
                    items: Sequence[str] = DEFAULT_ITEMS) -> DataFrame:
    """Valid clicks of a caller's list of items.

    The local list is distributed as a DataFrame (``createDataFrame``) and semi-joined to the
    parsed log; Spark broadcasts it when it is small and shuffles it otherwise.
    """
    wanted = C.values_frame(spark, items, "item_id").where(F.col("item_id").isNotNull()).distinct()
    return _clicks(spark, tables_dir).join(wanted, "item_id", "left_semi").select("line_id", "item_id", "uid")


CLICKS_OF_ITEMS_SQL = f"""
WITH {CLICKS_CTE}
SELECT line_id, item_id, uid FROM clicks WHERE item_id IN ('700000001', '701000000')
"""


def run_click_log_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the click log once into ``out_dir/clean`` ``(line_id, item_id, uid)`` and
    ``out_dir/rejects`` ``(line_id, line)``; a rerun replaces both. Returns the clean table."""
    spark = lines.sparkSession
    parsed, parsed_path = materialize(C.with_click_fields(lines), "click-ingest-parsed")
    parsed.where("valid").select("line_id", "item_id", "uid").write.mode("overwrite").parquet(f"{out_dir}/clean")
    parsed.where(~F.col("valid")).select("line_id", "line").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    discard(spark, parsed_path)
    return spark.read.parquet(f"{out_dir}/clean")
