"""Looking up a value for each row by a key that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread at most.
SLICES = 256


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has few rows per key.

    Rows of one key are split into slices by the hash of their ``spread`` column, and each slice gets its own
    copy of the values. A rare key has no more slices than rows, so few values are copied. NULL keys match nothing.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.hash(spread), F.lit(SLICES)))
    copies = sliced.select(*keys, "_slice").distinct().join(values, keys)
    return sliced.join(copies, [*keys, "_slice"]).drop("_slice")
