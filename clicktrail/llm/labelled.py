"""Bounded training samples of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int,
                    max_chars: int = 100_000) -> pd.DataFrame:
    """At most ``per_class`` documents of each class of ``labels.target``, as ``(text, label)``.

    This is the only part of a classifier that leaves the executors, and both its bounds are
    parameters: rows per class, and the length of a training text (longer ones are passed over
    for training, never for scoring). Rows are taken in the order of a hash of ``doc_id``, so the
    same tables give the same sample. Labels other than 0 and 1, and null texts, are not used.
    """
    ids = [
        labels.where(F.col(target) == label)
        .select(F.col("doc_id").alias("_id"), F.lit(label).alias("label")).distinct()
        .orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        for label in (0, 1)
    ]
    # 2 * per_class rows of two numbers at most, so broadcasting them is safe at any table size.
    chosen = F.broadcast(ids[0].unionByName(ids[1]))
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= max_chars)
        .join(chosen, F.col("doc_id") == F.col("_id")).select("_id", "text", "label").toPandas()
    )
    return rows.sort_values(["_id", "text"]).reset_index(drop=True)[["text", "label"]]


def positive_share(labels: DataFrame, target: str) -> float:
    """Part of class 1 among all rows labelled 0 or 1, kept off 0 and 1 by one row of each."""
    n, ones = (
        labels.where(F.col(target).isin(0, 1))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum(target), F.lit(0))).first()
    )
    return (ones + 1) / (n + 2)
