"""Plain text logs: one row per line, and text-line sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """One row per line of every text file under ``path`` (a file, folder or glob).

    Lines end at ``\\n``; one carriage return right before it belongs to the line ending and is
    dropped, while a ``\\r`` anywhere else stays part of the line. Files are split across tasks
    by size, so a large log is read in parallel.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias(line_col))


def write_text_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "error",
                     single_file: bool = False) -> None:
    """Write ``line_col`` as UTF-8 text, one line per row, each ended by ``\\n``.

    ``single_file`` keeps the row order of an ordered DataFrame in one file; it is meant for
    small reports such as a top-k listing, never for whole logs.
    """
    out = df.select(F.col(line_col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)
