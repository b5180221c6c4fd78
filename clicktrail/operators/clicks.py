"""Operators over the raw click log (``item_id:uid`` text lines).

Parsing follows the JVM split rule (see :mod:`clicktrail.functions.tokens`): a line is valid when
it has at least two ``:``-separated pieces after trailing empty pieces are dropped; piece 1 is the
item, piece 2 the user, later pieces are ignored and nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.tokens import first_pieces, first_token
from clicktrail.operators.ranking import sequential_rank


def with_click_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``item_id`` and ``uid`` parsed from ``line_col``; all rows are kept."""
    valid, item, user = first_pieces(F.col(line_col), ":")
    return lines.withColumns({"valid": valid, "item_id": item, "uid": user})


def parse_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid click lines as ``(line_id, item_id, uid)``; malformed lines are left out."""
    return (
        with_click_fields(lines, line_col)
        .where("valid")
        .select("line_id", "item_id", "uid")
    )


def click_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Malformed click lines, unchanged, as ``(line_id, line)``."""
    valid, _, _ = first_pieces(F.col(line_col), ":")
    return lines.where(~valid).select("line_id", F.col(line_col).alias("line"))


def distinct_pairs(clicks: DataFrame) -> DataFrame:
    """Distinct ``(item_id, uid)`` pairs, compared exactly as text."""
    return clicks.select("item_id", "uid").distinct()


def distinct_users_per_item(clicks: DataFrame) -> DataFrame:
    """Exact number of distinct users per item as ``(item_id, users)``.

    Spark plans ``count(DISTINCT uid)`` as two aggregations keyed first on ``(item_id, uid)``,
    so a hot item's rows are spread over many tasks before the final per-item count.
    """
    return clicks.groupBy("item_id").agg(F.count_distinct("uid").alias("users"))


def _rank_order(count_col: str, key_col: str, ascending: bool) -> list:
    count = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return [count, F.col(key_col).asc()]


def rank_by_count(counts: DataFrame, count_col: str = "users", key_col: str = "item_id",
                  ascending: bool = False) -> DataFrame:
    """Every row with a unique, dense 1-based ``rank`` by count (descending) then key.

    Built on a distributed sort (:func:`clicktrail.operators.ranking.sequential_rank`), never a
    single-partition window. ``key_col`` must be unique for ranks to be stable.
    """
    return sequential_rank(counts, _rank_order(count_col, key_col, ascending))


def top_k(counts: DataFrame, k: int = 2, count_col: str = "users", key_col: str = "item_id",
          ascending: bool = False) -> DataFrame:
    """The first ``k`` rows by count then key, with ``rank`` 1..k (fewer when there are fewer rows).

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` rows and only those
    reach the final merge, so no full sort happens.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    order = _rank_order(count_col, key_col, ascending)
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.LongType()).alias("rank"),
        *counts.columns,
    )


def top_item_document(user_counts: DataFrame, category: int = 1) -> DataFrame:
    """The item with most distinct users shaped as ``(category, item_id, watch_duration)``.

    A single ordered row needs no rank: the plan is one ``TakeOrderedAndProject``.
    """
    best = user_counts.orderBy(*_rank_order("users", "item_id", False)).limit(1)
    return best.select(
        F.lit(category).cast(T.IntegerType()).alias("category"),
        "item_id",
        F.col("users").alias("watch_duration"),
    )


def report_lines(ranked: DataFrame, key_col: str = "item_id", count_col: str = "users") -> DataFrame:
    """``(rank, line)`` with line ``key:<key>,values:<count>``, the project's printed report form."""
    return ranked.select(
        "rank",
        F.concat(F.lit("key:"), F.col(key_col), F.lit(",values:"),
                 F.col(count_col).cast("string")).alias("line"),
    )


def distinct_first_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each distinct first ``:`` field of the log as ``(key, n = 1)``."""
    key = first_token(F.col(line_col), ":")
    return (
        lines.select(key.alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
        .withColumn("n", F.lit(1).cast(T.IntegerType()))
    )


def values_frame(spark, values: Sequence[str | None], name: str = "value") -> DataFrame:
    """A one-column DataFrame of caller-supplied parameter values (a small, bounded list)."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def remove_users(clicks: DataFrame, blocked: DataFrame, user_col: str = "uid") -> DataFrame:
    """Clicks whose user equals no value of ``blocked`` (one column); repeats stay.

    A left anti join: Spark broadcasts ``blocked`` when it is below the broadcast threshold and
    otherwise shuffles both sides, so a large block list also works.
    """
    b = blocked.select(F.col(blocked.columns[0]).alias("_blocked")).where(F.col("_blocked").isNotNull())
    return clicks.join(b, clicks[user_col] == b["_blocked"], "left_anti")


def contains_all_values(values: DataFrame, required: DataFrame, value_col: str = "uid") -> DataFrame:
    """One row ``all_present``: every value of ``required`` occurs in ``values[value_col]``.

    The log is first cut down to required values, so a short list never makes the whole log shuffle.
    """
    req = required.select(F.col(required.columns[0]).alias("_req")).distinct()
    present = values.select(F.col(value_col).alias("_req")).join(req, "_req", "left_semi").distinct()
    missing = req.join(present, "_req", "left_anti")
    return missing.agg((F.count(F.lit(1)) == 0).alias("all_present"))
