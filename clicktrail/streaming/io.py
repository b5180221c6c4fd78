"""Streaming sources and sinks.

Sources are file streams over table folders, read with the declared schema. Appends go to
Spark's file sink, which records committed files in its metadata log and is exactly-once with a
checkpoint. Aggregates whose rows change go to a :class:`KeyedTable`: each micro-batch's changed
rows replace the rows with the same key, and the result is written as a new version named by the
batch id, so a replayed batch rewrites the same version instead of applying twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources import schemas
from clicktrail.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream of its files, with the declared schema.

    A table stored as a folder is streamed file by file as files arrive; a table stored as one
    file is read from its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


class KeyedTable:
    """A table of rows unique by ``keys``, updated by upserts from micro-batches.

    Versions live in ``path/version=<batch id>``; readers take the newest committed version.
    Writing version ``n`` reads version ``< n`` and never overwrites the version being read.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        fs, hpath, jvm = _fs(spark, self.path)
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append((int(name.split("=", 1)[1]), status.getPath().toString()))
        return sorted(out)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given), or None."""
        versions = [v for v in self._versions(spark) if before is None or v[0] < before]
        return spark.read.parquet(versions[-1][1]) if versions else None

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows whose keys appear in ``changed`` (NULL keys match NULL keys)."""
        spark = changed.sparkSession
        target = f"{self.path}/version={batch_id:012d}"
        previous = self.read(spark, before=batch_id)
        if previous is None:
            merged = changed
        else:
            ch = changed.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
            cond = None
            for k in self.keys:
                c = previous[k].eqNullSafe(ch[f"_k_{k}"])
                cond = c if cond is None else cond & c
            merged = previous.join(ch, cond, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(target)


def run_available(query_builder, checkpoint: str, trigger_available_now: bool = True):
    """Start a ``DataStreamWriter`` with its checkpoint and process everything available."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
