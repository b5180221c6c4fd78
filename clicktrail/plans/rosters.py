"""Jobs over class rosters: JSON roster documents (``rosters``) and flat pupil rows (``pupils``).

Queries take ``(spark, tables_dir)``; :func:`run_roster_flatten` writes member rows, quarantines
unparsable bodies and flags rosters whose total disagrees. ``*_SQL`` constants restate each query
for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import nested as N
from clicktrail.sources.tables import read_table


def _rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rosters")


def _pupils(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pupils")


VALID_ROSTERS_CTE = """
v AS (SELECT roster_id, body::JSON AS j FROM rosters
      WHERE try_cast(body AS JSON) IS NOT NULL AND json_type(try_cast(body AS JSON)) = 'OBJECT')
"""


def extract_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level ``class`` and ``total`` of each roster, as text."""
    return N.top_fields(_rosters(spark, tables_dir))


EXTRACT_JSON_FIELDS_SQL = f"""
WITH {VALID_ROSTERS_CTE}
SELECT r.roster_id, v.j->>'class' AS class, v.j->>'total' AS total
FROM rosters r LEFT JOIN v ON r.roster_id = v.roster_id
"""


def roster_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member of every valid roster."""
    return N.flatten_members(N.parse_rosters(_rosters(spark, tables_dir)))


ROSTER_FLATTEN_SQL = f"""
WITH {VALID_ROSTERS_CTE},
m AS (SELECT roster_id, j->>'class' AS class, unnest(range(CAST(json_array_length(j->'members') AS BIGINT))) AS i, j
      FROM v WHERE json_type(j->'members') = 'ARRAY')
SELECT roster_id, class, CAST(i AS INTEGER) AS idx,
       j->'members'->(i::INTEGER)->>'name' AS name, j->'members'->(i::INTEGER)->>'age' AS age,
       j->'members'->(i::INTEGER)->>'score' AS score
FROM m
"""


def roster_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rosters whose stated total is not their member count."""
    return N.total_mismatches(N.parse_rosters(_rosters(spark, tables_dir)))


ROSTER_TOTAL_MISMATCH_SQL = f"""
WITH {VALID_ROSTERS_CTE},
c AS (SELECT roster_id, j->>'class' AS class, j->>'total' AS stated_total,
             CAST(coalesce(json_array_length(j->'members'), 0) AS INTEGER) AS member_count FROM v)
SELECT * FROM c WHERE stated_total IS NULL OR stated_total <> CAST(member_count AS VARCHAR)
"""


def run_roster_flatten(rosters: DataFrame, out_dir: str) -> DataFrame:
    """Flatten rosters: members to ``out_dir/members``, unparsable bodies to
    ``out_dir/quarantine`` and total mismatches to ``out_dir/total_mismatch``; returns members."""
    spark = rosters.sparkSession
    parsed = N.parse_rosters(rosters)
    N.flatten_members(parsed).write.mode("overwrite").parquet(f"{out_dir}/members")
    N.invalid_rosters(rosters).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    N.total_mismatches(parsed).write.mode("overwrite").parquet(f"{out_dir}/total_mismatch")
    return spark.read.parquet(f"{out_dir}/members")


def roster_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON roster document per class of the pupil rows."""
    return N.build_documents(_pupils(spark, tables_dir))


ROSTER_DOCUMENTS_SQL = """
WITH m AS (
  SELECT class, name, age, score,
         '{' || concat_ws(',',
            CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name)::VARCHAR END,
            CASE WHEN age IS NOT NULL THEN '"age":' || CAST(age AS VARCHAR) END,
            CASE WHEN score IS NOT NULL THEN '"score":' || CAST(score AS VARCHAR) END) || '}' AS mj
  FROM pupils)
SELECT class, CAST(count(*) AS INTEGER) AS total,
  '{"class":' || to_json(class)::VARCHAR || ',"total":' || CAST(count(*) AS VARCHAR) || ',"members":['
  || string_agg(mj, ',' ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST, score ASC NULLS FIRST) || ']}' AS doc
FROM m GROUP BY class
"""


def class_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: pupils, scored pupils, mean, lowest and highest score."""
    return N.score_stats(_pupils(spark, tables_dir))


CLASS_SCORE_STATS_SQL = """
SELECT class, count(*) AS pupils, count(score) AS scored, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM pupils GROUP BY class
"""


def mean_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all non-NULL pupil scores (NULL when there is none)."""
    return _pupils(spark, tables_dir).agg(F.avg("score").alias("mean_score"))


MEAN_VALUE_SQL = "SELECT avg(score) AS mean_score FROM pupils"
