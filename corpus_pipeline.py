"""From raw documents to training tokens: drop poor text, repeated lines and near duplicates, mix
the sources, and encode what is left.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on everything its predecessor
kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.labelled import labelled_sample, positive_share
from clicktrail.llm.line_dedup import drop_shared_lines
from clicktrail.llm.mixing import mix_sources
from clicktrail.llm.near_dedup import near_duplicates
from clicktrail.llm.pieces import default_model_file, load_pieces, with_round_trip
from clicktrail.llm.quality import score_quality, train_quality
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import discard, materialize

#: Documents with a lower chance of being good text are rejected.
LEAST_QUALITY = 0.7


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Without labelled texts of both classes
    among ``docs`` there is nothing to judge by: all are kept, with a warning."""
    labels = read_table(spark, tables_dir, "labels")
    sample = labelled_sample(docs, labels, "quality", per_class=1500)
    if sample["label"].nunique() < 2:
        warnings.warn("no labelled texts of both quality classes: all documents are kept", stacklevel=2)
        return docs
    model = train_quality(sample, positive_share(labels, "quality"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    return drop_shared_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so ``doc_id`` may be missing or repeated; of rows that
    repeat both ``doc_id`` and text, one stays.
    """
    # Written first, so that a row has the same key wherever it is read.
    rows, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id", "n_shingles")
    # Texts without shingles are in no group: only their id can tell that they are copies.
    blank = F.col("n_shingles") == 0
    group = F.when(~blank | F.col("doc_id").isNull(), F.col("component_id"))
    kept = (
        rows.select("_row", "doc_id", F.md5(F.col("text").cast("binary")).alias("_text")).join(groups, "_row")
        .groupBy(group.alias("group"), F.when(group.isNull(), F.struct("doc_id", "_text")).alias("copy"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("first"))
        .select("first._row")
    )
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that a source weighs the square root of its size."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its piece ids."""
    return with_round_trip(docs, load_pieces(default_model_file()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written before the next begins and
    deleted when that is written."""
    docs, read = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        docs, written = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if read:
            discard(spark, read)
        read = written
    return docs
