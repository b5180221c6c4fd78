"""Operators over delimited token sequences: browse paths and free-text lines.

Tokens follow the JVM split rule (:func:`clicktrail.functions.tokens.split_tokens`). Pairs never
cross lines. Counting uses a partial aggregation before the shuffle, so a frequent token or pair
costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.tokens import adjacent_structs, split_tokens


def _joined(left, right, joiner: str):
    return F.concat(left, F.lit(joiner), right)


def with_tokens(lines: DataFrame, delimiter: str, line_col: str = "line") -> DataFrame:
    """Add ``tokens`` (ARRAY<STRING>) split from ``line_col``."""
    return lines.withColumn("tokens", split_tokens(F.col(line_col), delimiter))


def explode_tokens(lines: DataFrame, delimiter: str = " ", line_col: str = "line",
                   id_col: str = "line_id") -> DataFrame:
    """One row per token: ``(id_col, pos, token)`` with 0-based ``pos``."""
    return lines.select(
        id_col, F.posexplode(split_tokens(F.col(line_col), delimiter)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast(T.IntegerType()))


def token_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Occurrences per distinct token."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("count"))


def adjacent_pairs(lines: DataFrame, delimiter: str = ";", joiner: str = ",",
                   line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Every neighbour pair occurrence as ``(id_col, pos, pair)``; ``pair`` joins the two tokens."""
    tokens = lines.select(id_col, split_tokens(F.col(line_col), delimiter).alias("_t"))
    steps = tokens.select(id_col, F.posexplode(adjacent_structs(F.col("_t"))).alias("pos", "_s"))
    return steps.select(id_col, F.col("pos").cast(T.IntegerType()),
                        _joined(F.col("_s.left"), F.col("_s.right"), joiner).alias("pair"))


def adjacent_pair_counts(lines: DataFrame, delimiter: str = ";", joiner: str = ",",
                         line_col: str = "line") -> DataFrame:
    """Occurrences of each joined neighbour pair text: ``(pair, count)``.

    Pairs are grouped by their joined text, so ``('a,b', 'c')`` and ``('a', 'b,c')`` share a row.
    """
    # The token array is projected once; neighbours are zipped without a lambda and joined after
    # the explode, so the whole step stays in generated code.
    tokens = lines.select(split_tokens(F.col(line_col), delimiter).alias("_t"))
    return (
        tokens.select(F.inline(adjacent_structs(F.col("_t"))))
        .select(_joined(F.col("left"), F.col("right"), joiner).alias("pair"))
        .groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    )


def transitions(lines: DataFrame, delimiter: str = ";", line_col: str = "line") -> DataFrame:
    """Neighbour occurrences as ``(from_item, to_item)`` rows, one per occurrence."""
    tokens = lines.select(split_tokens(F.col(line_col), delimiter).alias("_t"))
    return tokens.select(F.inline(adjacent_structs(F.col("_t")))).toDF("from_item", "to_item")


def transition_shares(lines: DataFrame, delimiter: str = ";", line_col: str = "line") -> DataFrame:
    """Per ``(from_item, to_item)``: occurrences and their share of all steps leaving ``from_item``.

    The per-item totals are a second aggregation joined back on ``from_item`` rather than a
    window, so a very frequent item does not have to sit in one window partition.
    """
    counts = (
        transitions(lines, delimiter, line_col)
        .groupBy("from_item", "to_item").agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("from_item").agg(F.sum("count").alias("_out"))
    return counts.join(totals, "from_item").select(
        "from_item", "to_item", "count", (F.col("count") / F.col("_out")).alias("share")
    )


def first_row(df: DataFrame, order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` (a unique order column); top-1, no full sort."""
    return df.orderBy(F.col(order_col).asc()).limit(1)


def skip_first(df: DataFrame, order_col: str) -> DataFrame:
    """All rows but the one with the smallest ``order_col`` (a unique order column).

    The minimum is a scalar subquery evaluated once; the table itself is filtered in place and
    never moved to a single partition, as an offset over a global sort would.
    """
    first = df.agg(F.min(order_col)).scalar()
    return df.where(~F.coalesce(F.col(order_col) == first, F.lit(False)))


def filter_contains(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Rows whose ``line_col`` contains ``needle`` (case-sensitive, code point by code point)."""
    return lines.where(F.col(line_col).contains(F.lit(needle)))


def filter_max_length(tokens: DataFrame, n: int, token_col: str = "token") -> DataFrame:
    """Rows whose token has at most ``n`` characters (Unicode code points)."""
    return tokens.where(F.length(token_col) <= n)
