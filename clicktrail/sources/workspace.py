"""Shared folders for job outputs and lineage cuts.

Jobs never use a machine-local temporary folder: every path they create lies under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), so any executor can read what another wrote.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            # setCheckpointDir appends a per-application folder; outputs live beside it.
            root = sc_dir.rstrip("/").rsplit("/", 1)[0]
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs in this one process, so a folder of this machine is
        # shared by all of them; on a cluster the folder must be configured.
        root = tempfile.mkdtemp(prefix="clicktrail-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared root if nothing was set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (not created; writers create it)."""
    return f"{shared_root(spark)}/clicktrail/scratch/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` for input ``source``, so a rerun replaces its own output."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/clicktrail/out/{job}/{tag}"


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a Parquet table in a fresh folder of the shared root and read it back.

    This cuts the lineage (a lost executor recomputes from the table, not from the start) and,
    unlike a reliable checkpoint of an unpersisted plan, computes ``df`` only once. Returns the
    re-read DataFrame and the folder, which the caller may :func:`discard` once unused.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created with :func:`materialize` and no longer reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
