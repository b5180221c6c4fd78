"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if more than one in so many rows has it, so there are fewer hot keys than that.
SHARES = 1000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, a stored table of one row for each of some keys with
    ``n``, how many of ``rows`` have it.

    The hot keys, of which there are fewer than ``SHARES``, are broadcast and their rows stay where
    they are. Only the others are shuffled, so no task receives more than a small share of all rows
    for one key. Null keys match nothing.
    """
    hot = F.col("n") * SHARES > rows.count()
    few = F.broadcast(counted.where(hot))
    rest = rows.join(few.select(*keys), keys, "left_anti").join(counted.where(~hot), keys)
    return rows.join(few, keys).unionByName(rest).drop("n")
