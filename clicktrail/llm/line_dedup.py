"""Line deduplication over an index of line hashes kept as levelled sorted runs.

A line that many documents share (navigation, licences, notices) is kept in one of them only.
Documents go in from the largest id down, in batches. The index holds, per line hash, the number
of documents seen with it and the largest of their ids. Once a line has reached the number of
documents that makes it boilerplate it is settled: its keeper can't change any more, and later
batches anti-join it away instead of adding it again. Each batch adds its own run, sorted by hash;
runs of one level are merged into a run of the next level when enough of them have gathered, as in
a log-structured merge tree. Everything is built-in column functions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import discard, materialize

#: White space stripped at both ends of a line before it is compared.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of the line's key; NULL for a key too short to be compared."""
    key = F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)
    return F.when(F.length(key) >= min_chars, F.unhex(F.md5(key)))


class LineIndex:
    """Line hashes seen so far: ``(line, docs, keeper)`` rows in levelled sorted runs.

    A line may have rows in several runs until they are merged. Documents must be added from the
    largest id down, so that a settled line's keeper is final.
    """

    def __init__(self, min_docs: int, fanout: int = 2) -> None:
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[tuple[DataFrame, str]]] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run, _ in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(line, doc_id)`` rows, one for each line and document."""
        own = lines.groupBy("line").agg(
            F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        for run in self._runs():
            settled = run.where(F.col("docs") >= self.min_docs).select("line")
            own = own.join(settled, "line", "left_anti")
        self._put(own, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(materialize(
            run.repartition("line").sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._put(self._merge([run for run, _ in merged]), level + 1)
            for run, path in merged:
                discard(run.sparkSession, path)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def shared(self) -> DataFrame:
        """``(line, keeper)`` of the lines found in at least ``min_docs`` documents."""
        return self._merge(self._runs()).where(F.col("docs") >= self.min_docs).select("line", "keeper")


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                      batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them share, except in the document
    with the largest ``doc_id`` that holds the line.

    Lines are compared without white space at their ends and with A-Z lower-cased; keys of fewer
    than ``min_chars`` characters always stay. Adds ``n_lines`` (before dropping) and
    ``n_dropped``, replacing columns of these names; other columns are kept. A null text counts as
    one empty line and comes back empty. Rows that repeat a ``doc_id`` count as one document when
    it is the keeper and as several when documents are counted. A row without ``doc_id`` counts,
    but keeps a shared line only if no row with a ``doc_id`` has it and then in every such row.
    """
    hashes = F.array_distinct(F.transform(_lines(F.col("text")), lambda x: _line_hash(x, min_chars)))
    bounds = docs.select(F.percentile_approx(
        "doc_id", [k / batches for k in range(batches - 1, 0, -1)], 1000)).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") <= b, F.lit(True)).cast("int") for b in bounds), F.lit(0))
    lines, _ = materialize(
        docs.select("doc_id", batch.alias("batch"), F.explode(hashes).alias("line"))
        .where(F.col("line").isNotNull()), "document-lines")
    index = LineIndex(min_docs)
    for k in range(len(bounds) + 1):
        index.add(lines.where(F.col("batch") == k))
    dropped = (
        lines.join(index.shared(), "line")
        .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_dropped"))
    )
    split = _lines(F.col("text"))
    kept = F.filter(split, lambda x: ~F.coalesce(
        F.array_contains("_dropped", _line_hash(x, min_chars)), F.lit(False)))
    kept = F.when(F.col("_dropped").isNull(), split).otherwise(kept)
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumn("_kept", kept)
        .select(
            *[F.array_join("_kept", "\n").alias(c) if c == "text" else F.col(c) for c in rest],
            F.size(split).cast("long").alias("n_lines"),
            (F.size(split) - F.size("_kept")).cast("long").alias("n_dropped"))
    )


def line_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line deduplication does to every document: lines, dropped lines, hash of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
