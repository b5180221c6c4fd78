"""Jobs over browse sequences (``seq_lines``): neighbour pairs, transitions, and what to show users next.

Queries take ``(spark, tables_dir)``; ``*_SQL`` constants restate them for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import paths as P
from clicktrail.operators import sequences as S
from clicktrail.operators.next_items import next_items
from clicktrail.sources.documents import read_documents, write_documents
from clicktrail.sources.tables import read_table
from clicktrail.sources.text import read_text_lines, write_text_lines
from clicktrail.sources.workspace import output_dir

# Tokens in DuckDB under the JVM split rule, for a one-character delimiter.
TOKENS_MACRO_SQL = """
CREATE OR REPLACE MACRO jtokens(x, d) AS
CASE WHEN x = '' THEN [''] WHEN rtrim(x, d) = '' THEN [] ELSE string_split(rtrim(x, d), d) END
"""

PAIRS_CTE = """
toks AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []
              ELSE string_split(rtrim(line, ';'), ';') END AS t
  FROM seq_lines WHERE line IS NOT NULL),
pairs AS (
  SELECT line_id, i - 1 AS pos, t[i] AS a, t[i + 1] AS b
  FROM (SELECT line_id, t, unnest(range(1, len(t))) AS i FROM toks))
"""


def _seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seq_lines")


def adjacent_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each ``a,b`` neighbour pair text in the browse sequences."""
    return S.adjacent_pair_counts(_seq(spark, tables_dir), ";", ",")


ADJACENT_PAIR_COUNTS_SQL = f"WITH {PAIRS_CTE} SELECT a || ',' || b AS pair, count(*) AS count FROM pairs GROUP BY 1"


def split_tokens(spark: SparkSession, tables_dir: str, delimiter: str = ";") -> DataFrame:
    """Each sequence line as its token array."""
    return S.with_tokens(_seq(spark, tables_dir), delimiter).select("line_id", "tokens")


SPLIT_TOKENS_SQL = """
SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []
                     ELSE string_split(rtrim(line, ';'), ';') END AS tokens
FROM seq_lines
"""


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every neighbour pair occurrence with its line and place."""
    return S.adjacent_pairs(_seq(spark, tables_dir), ";", ",")


ADJACENT_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, a || ',' || b AS pair FROM pairs"


def item_transition_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item, the items that follow it and their share of its outgoing steps."""
    return S.transition_shares(_seq(spark, tables_dir), ";")


ITEM_TRANSITION_SHARES_SQL = f"""
WITH {PAIRS_CTE}, c AS (SELECT a AS from_item, b AS to_item, count(*) AS count FROM pairs GROUP BY 1, 2)
SELECT from_item, to_item, count, count / sum(count) OVER (PARTITION BY from_item) AS share FROM c
"""


def first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence line with the smallest ``line_id``."""
    return S.first_row(_seq(spark, tables_dir), "line_id")


FIRST_ROW_SQL = "SELECT line_id, line FROM seq_lines ORDER BY line_id LIMIT 1"


def frequent_browse_paths(spark: SparkSession, tables_dir: str, percent: float = 1) -> DataFrame:
    """Paths of two or three items that at least ``percent`` of the browse sequences follow, others in between."""
    return P.frequent_paths(_seq(spark, tables_dir), percent)


def next_item_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each sequence's last step leads to one of the first 1, 5 or 10 recommended items."""
    return P.next_item_backtest(_seq(spark, tables_dir))


NEXT_ITEM_BACKTEST_SQL = f"""
WITH {PAIRS_CTE},
c AS (
  SELECT a, b, count(*) FILTER (WHERE NOT held) AS learnt, count(*) FILTER (WHERE held) AS tests
  FROM (SELECT a, b, pos = max(pos) OVER (PARTITION BY line_id) AS held FROM pairs) GROUP BY a, b),
n AS (
  SELECT 'next_item' AS recommender, tests, row_number() OVER (PARTITION BY a ORDER BY learnt DESC, b) AS rank
  FROM c WHERE learnt > 0),
o AS (
  SELECT b, row_number() OVER (ORDER BY sum(learnt) DESC, b) AS rank FROM c WHERE learnt > 0 GROUP BY b),
h AS (SELECT * FROM n UNION ALL SELECT 'popular', tests, rank FROM c JOIN o USING (b)),
t AS (SELECT CAST(coalesce(sum(tests), 0) AS BIGINT) AS tested FROM c)
SELECT *, CASE WHEN tested > 0 THEN hits / tested END AS hit_rate FROM (
  SELECT recommender, CAST(k AS INTEGER) AS k, tested, CAST(coalesce(
           (SELECT sum(tests) FROM h WHERE h.recommender = r.recommender AND rank <= k), 0) AS BIGINT) AS hits
  FROM (SELECT unnest(['next_item', 'popular']) AS recommender) r, (SELECT unnest([1, 5, 10]) AS k) ks, t)
"""


def run_user_next_items(action: DataFrame, lines: DataFrame, path: str, k: int = 10, fmt: str = "json",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Save one document per user with the ``k`` items to show next under ``path``, in place of those of an
    earlier run, and return them as one row per item. ``fmt`` and ``options`` may name a document store's connector."""
    item = F.struct("rank", "item_id", "source", "count")
    lists = next_items(action, lines, k).groupBy("uid").agg(F.array_sort(F.collect_list(item)).alias("items"))
    write_documents(lists, path, mode="overwrite", fmt=fmt, options=options)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in lists.schema.fields])
    return read_documents(action.sparkSession, path, schema, fmt, options).select("uid", F.inline("items"))


def user_next_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` items to show next, as saved for the recommender."""
    return run_user_next_items(read_table(spark, tables_dir, "action"), _seq(spark, tables_dir),
                               output_dir(spark, "user-next-items", tables_dir), k)


USER_NEXT_ITEMS_SQL = f"""
WITH {PAIRS_CTE},
c AS (SELECT a, b AS item_id, count(*) AS count FROM pairs GROUP BY 1, 2),
p AS (SELECT item_id, CAST(sum(count) AS BIGINT) AS count FROM c GROUP BY item_id),
u AS (
  SELECT uid, item_id AS a FROM action WHERE uid IS NOT NULL AND item_id IS NOT NULL AND action_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY action_ts DESC, item_id) = 1),
o AS (
  SELECT uid, u.a, c.item_id, 'next' AS source, count FROM u JOIN c ON u.a = c.a UNION ALL
  SELECT uid, u.a, p.item_id, 'popular', p.count FROM u CROSS JOIN p LEFT JOIN c ON c.a = u.a AND c.item_id = p.item_id
  WHERE c.a IS NULL)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY source, count DESC, item_id) AS INTEGER) AS rank,
       item_id, source, count
FROM o WHERE item_id <> a AND item_id <> '' AND (uid, item_id) NOT IN (
  SELECT (uid, item_id) FROM action WHERE action_type = 6 AND uid IS NOT NULL AND item_id IS NOT NULL)
QUALIFY rank <= 10
"""


def run_adjacent_pair_counts(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """The pair-count job: sequences read as text lines, counts written as ``<pair><count>`` text.

    The output lines run the pair and its count together (``a,b3``), the log's printed form.
    """
    counts = S.adjacent_pair_counts(read_text_lines(spark, log_path), ";", ",")
    lines = counts.select(F.concat(F.col("pair"), F.col("count").cast("string")).alias("line"))
    write_text_lines(lines, out_path, mode="overwrite")
    return counts
