"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is the number of rows its weight asks for over the number it has.
Every document appears a Poisson-distributed number of times with that mean: the distribution is
inverted at a number hashed from the document's id, so a rerun or a recomputed task repeats the
same copies. The copies are then shuffled globally by another hash.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize


def poisson_steps(rate: float) -> list[float]:
    """``P(X <= k)`` for k = 0, 1, ... until what is left is below 1e-12."""
    if not rate > 0:
        return [1.0]
    steps, total, k = [], 0.0, 0
    while total < 1 - 1e-12 and k < rate + 12 * math.sqrt(rate) + 40:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append(total)
        k += 1
    return steps


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, weights: dict[str, float] | None, smoothing: float,
                 total: int | None) -> DataFrame:
    """``(source, rows, rate)``: how often each source's documents are to appear on average."""
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(smoothing))
    else:
        listed = F.create_map(*[F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))])
        weight = F.coalesce(F.try_element_at(listed, F.coalesce("source", F.lit(""))), F.lit(0.0))
    weighed = counts.withColumn("_weight", weight)
    sums = weighed.agg(F.sum("_weight").alias("_weights"), F.sum("rows").alias("_rows"))
    wanted = F.lit(total) if total is not None else F.col("_rows")
    return weighed.join(F.broadcast(sums)).select(
        "source", "rows",
        F.coalesce(F.try_divide(F.col("_weight") * wanted, F.col("_weights") * F.col("rows")),
                   F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                total: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` replicated so that each source's share approaches its weight, in random order.

    ``weights`` maps sources to relative weights (a null source is listed as ``""``; one that is
    not listed is left out). Without them a source of n documents weighs ``n ** smoothing``, which
    raises small sources and lowers large ones. ``total`` is the expected number of rows, by
    default as many as there are. Adds ``copy`` (1, 2, ... for a document's appearances), replacing
    a column of that name. Rows that repeat a ``doc_id`` appear equally often. An empty table
    stays empty.
    """
    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    # Written first so that its true size decides how it is joined: a few sources are broadcast,
    # millions of them are not.
    rates, _ = materialize(
        source_rates(docs, weights, smoothing, total)
        .select(F.col("source").alias("_source"), steps("rate").alias("_steps")), "source-rates")
    u = _uniform(F.lit(seed), F.col("doc_id"))
    times = F.size(F.filter("_steps", lambda p: p <= u))
    rest = [c for c in docs.columns if c != "copy"]
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_times", times).where(F.col("_times") > 0)
        .select(*rest, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))
        .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "copy"), "doc_id", "copy")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with sources weighing the square root of their size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
