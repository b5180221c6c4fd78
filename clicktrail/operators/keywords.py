"""Words that tell one comment from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.lookup import look_up


def keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each comment with the highest score:
    ``(doc_id, rank, word, occurrences, comments, score)``.

    A word scores its occurrences in the comment times the logarithm of all comments per comment that holds it.
    Words are lower-cased pieces between white space. A word of every comment scores 0 and is never listed.
    """
    words = (
        lines.select("doc_id", F.explode(F.split(F.lower("line"), "[ \t\r\n]+")).alias("word")).where("word <> ''")
        .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    holders = words.groupBy("word").agg(F.count(F.lit(1)).alias("comments"))
    total = words.agg(F.count_distinct("doc_id")).scalar()
    score = F.round(F.col("occurrences") * F.ln(total / F.col("comments")), 6)
    best = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), "word")
    return (
        look_up(words, holders, ["word"], "doc_id").withColumn("score", score).where("score > 0")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("doc_id", "rank", "word", "occurrences", "comments", "score")
    )
