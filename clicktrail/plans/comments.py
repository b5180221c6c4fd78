"""Jobs over free-text comment lines (``comment_lines``): words, vocabulary, word pairs and keywords.

Unless a job says otherwise, words are the pieces of a line split at single spaces under the JVM rule
(tabs are not delimiters; trailing empty pieces dropped). ``*_SQL`` constants restate each query for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import sequences as S
from clicktrail.operators.keywords import keywords
from clicktrail.sources.tables import read_table

WORDS_CTE = """
toks AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                       ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM comment_lines WHERE line IS NOT NULL),
words AS (
  SELECT line_id, i - 1 AS pos, t[i] AS token
  FROM (SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks))
"""


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_lines")


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.explode_tokens(_comments(spark, tables_dir), " ")


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = "zks") -> DataFrame:
    """Comment lines containing ``needle``, case-sensitive."""
    return S.filter_contains(_comments(spark, tables_dir), needle)


FILTER_CONTAINS_SQL = "SELECT line_id, doc_id, line FROM comment_lines WHERE contains(line, 'zks')"


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every comment line, with its place."""
    return _words(spark, tables_dir)


EXPLODE_TOKENS_SQL = f"WITH {WORDS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM words"


def distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of the comment lines."""
    return _words(spark, tables_dir).select("token").distinct()


DISTINCT_TOKENS_SQL = f"WITH {WORDS_CTE} SELECT DISTINCT token FROM words"


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word."""
    return S.token_counts(_words(spark, tables_dir))


TOKEN_COUNTS_SQL = f"WITH {WORDS_CTE} SELECT token, count(*) AS count FROM words GROUP BY token"


def filter_max_length(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Words of at most ``n`` characters (code points)."""
    return S.filter_max_length(_words(spark, tables_dir), n)


FILTER_MAX_LENGTH_SQL = f"WITH {WORDS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM words WHERE length(token) <= 2"


def adjacent_concat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of neighbour word pairs joined without a separator."""
    return S.adjacent_pair_counts(_comments(spark, tables_dir), " ", "")


ADJACENT_CONCAT_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT a.token || b.token AS pair, count(*) AS count
FROM words a JOIN words b ON a.line_id = b.line_id AND b.pos = a.pos + 1 GROUP BY 1
"""


def comment_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words that set each comment apart from the others; words end at any white space, case is ignored."""
    return keywords(_comments(spark, tables_dir), k)


COMMENT_KEYWORDS_SQL = """
WITH w AS (
  SELECT doc_id, word, count(*) AS occurrences
  FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(line), '[ \\t\\r\\n]+')) AS word FROM comment_lines)
  WHERE word <> '' GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS comments, (SELECT count(DISTINCT doc_id) FROM w) AS total FROM w),
r AS (SELECT *, round(occurrences * ln(total / comments), 6) AS score FROM s)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, comments, score
FROM r WHERE score > 0 QUALIFY rank <= 5
"""
