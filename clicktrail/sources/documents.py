"""Document collections stored as JSON lines.

A collection is a folder of JSON-lines files; each document is one JSON object per line and absent
(NULL) fields are left out. Reading applies a declared schema so types never depend on the sample
of documents; rows that do not fit are reported instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COL = "_corrupt_record"

# Timestamps keep microseconds and carry no zone, matching TIMESTAMP_NTZ columns.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_documents(df: DataFrame, path: str, mode: str = "append", fmt: str = "json",
                    options: dict[str, str] | None = None) -> None:
    """Write every row as one document (JSON lines by default); NULL fields are omitted.

    ``fmt`` and ``options`` pass through to the writer so another document store's Spark
    connector can be used instead of files. ``append`` adds to the collection, like an insert.
    """
    opts = {"timestampNTZFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}
    opts.update(options or {})
    df.write.format(fmt).options(**opts).mode(mode).save(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Documents under ``path`` with the declared ``schema``; absent fields read as NULL.

    JSON-lines collections are read as text and parsed with ``from_json`` in PERMISSIVE mode
    with a corrupt-record column, so documents that are not valid JSON or whose values do not
    fit the schema keep their raw text there and can be reported; use :func:`split_misfits` to
    separate them. Other formats are loaded through their own Spark data source.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COL, T.StringType())])
    opts = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COL,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
    }
    opts.update(options or {})
    if fmt != "json":
        return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path) \
            .withColumn(CORRUPT_COL, F.lit(None).cast(T.StringType()))
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    return lines.select(F.from_json("value", with_corrupt, opts).alias("_doc")).select("_doc.*")


def split_misfits(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fitting, misfits)``: documents that fit the schema, and the raw text of those that do not."""
    fitting = docs.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
    misfits = docs.where(F.col(CORRUPT_COL).isNotNull()).select(F.col(CORRUPT_COL).alias("document"))
    return fitting, misfits
