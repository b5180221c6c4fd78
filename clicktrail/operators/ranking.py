"""Global ranks without a single-partition window.

A window with no partition key moves every row into one task. These helpers rank rows over the
whole table with a distributed sort instead: rows are range-partitioned and sorted, numbered in
sort order within each partition (``monotonically_increasing_id``, whose upper bits carry the
partition), written once to the shared folder so every later use reads the same numbers, and
shifted by the row counts of the partitions before them (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources.workspace import materialize


def sequential_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1-based position in ``order`` (unique and dense when ``order``
    is a total order over the rows)."""
    numbered, _ = materialize(
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "sequential-rank")
    tagged = numbered.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    offsets = (
        tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    # One row per partition of the sort: bounded by the partition count, so broadcasting is safe.
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (local_index + F.col("_offset") + 1).cast(T.LongType()).alias(rank_col), *df.columns)


def dense_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 0.. in code-point order: ``(col, index_col)``."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = sequential_rank(distinct, [F.col(col).asc()], "_r")
    return ranked.select(col, (F.col("_r") - 1).cast(T.IntegerType()).alias(index_col))
