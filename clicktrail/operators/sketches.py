"""Approximate aggregates for logs too large for exact answers.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task keeps one small
  sketch per key, sketches merge across tasks, and the same sketches can be stored and unioned
  later (``hll_union_agg``), for example per day.
* Heavy items use Misra-Gries summaries: each partition keeps at most ``k`` counters, and the
  per-partition summaries are added up per item. An item's estimate undercounts its true count
  by at most ``N / (k + 1)``, so with ``k >= 1 / eps`` every estimate lies within ``eps * N``.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary per task).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources.workspace import materialize

DEFAULT_LG_K = 14  # 2^14 registers: about 0.8% relative standard error


def approx_distinct(df: DataFrame, key: str | list, value: str, alias: str = "users_est",
                    lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` as DOUBLE (at least 1 for a non-empty group)."""
    keys = [key] if isinstance(key, str) else key
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.greatest(est.cast(T.DoubleType()), F.lit(1.0)).alias(alias))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary over an ``item`` column; emits ``(item, count)`` rows
    plus one row with a NULL item carrying the partition's row count."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["item"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtracting the (k+1)-th largest counter from all keeps at most k positive
                # counters; every subtraction removes k + 1 units, which bounds the undercount.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "c": counters.values})
        out = pd.concat([out, pd.DataFrame({"item": [None], "c": [seen]})], ignore_index=True)
        yield out

    return summarize


def heavy_hitters(df: DataFrame, item: str, phi: float = 0.01, eps: float = 0.001,
                  alias: str = "clicks_est") -> DataFrame:
    """Items holding at least a ``phi`` share of all rows, with estimated counts.

    Guarantees: every item with count >= ``phi * N`` is returned, none with count
    < ``(phi - eps) * N``, and each estimate is within ``[count - eps * N, count]``. Each task
    emits at most ``ceil(1 / eps)`` counters, so the shuffle does not grow with the data.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)
    summaries = (
        df.select(F.col(item).alias("item"))
        .mapInPandas(_misra_gries(k), "item string, c long")
    )
    # Write the small summaries once; the total and the candidates both read them.
    summaries, _ = materialize(summaries, "heavy-hitter-summaries")
    total = summaries.where(F.col("item").isNull()).agg(F.sum("c")).scalar()
    return (
        summaries.where(F.col("item").isNotNull())
        .groupBy("item").agg(F.sum("c").alias(alias))
        .where(F.col(alias) >= F.lit(phi - eps) * total)
        .withColumnRenamed("item", item)
    )


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per ``q``: an approximate ``q``-quantile of ``col`` (rank error <= 1/accuracy)."""
    pct = F.percentile_approx(F.col(col), list(qs), accuracy)
    return (
        values.agg(pct.alias("_v"))
        .select(F.posexplode("_v").alias("_i", "value"))
        .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                F.col("value").cast(T.LongType()).alias("value"))
    )
