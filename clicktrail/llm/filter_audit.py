"""What each of several text filters removes, whatever order they run in.

For every part of a corpus and every filter there are sorted lists of the ids that fail it, one for each
range of ids. Merging the lists gives the size of the union of any set of filters. What a filter removes
after others is the difference of two such sizes, so all orders follow from one pass over the lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.hot_keys import join_counted
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

#: Ids of a range: a list holds no more than 2 to this power.
RANGE_BITS = 16
#: Runs of white space between words.
_GAPS = "[ \\x09-\\x0D]+"


def absent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of ``a`` that ``b`` lacks, both sorted. The shorter list leaps through the longer one."""
    if not len(a) or not len(b):
        return a
    if len(a) <= len(b):
        return a[b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a]
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    return np.delete(a, at[a[at] == b])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists of ids."""
    if len(a) > len(b):
        a, b = b, a
    new = absent(a, b)
    return np.insert(b, np.searchsorted(b, new), new)


def unions(lists: list[np.ndarray]) -> list[np.ndarray]:
    """The union of every subset of ``lists``; bit k of a subset's number stands for list k."""
    out = [np.empty(0, dtype=np.int64)]
    for ids in lists:
        out += [merged(ids, before) for before in out]
    return out


def text_filters(docs: DataFrame) -> DataFrame:
    """``(part, doc_id, fails)``: the letters of the filters that each document fails.

    A: under 200 words. B: under half of its words distinct. C: over 2 % capitals A-Z. D: a symbol of
    ``#$%&*|``. E: the text of a document with a smaller id, removed or not; such copies come as rows
    of their own. ``part`` is the source. A null source or text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", _GAPS), "")
    fails = {
        "A": F.size("words") < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    judged, _ = materialize(
        docs.select(F.coalesce("source", F.lit("")).alias("part"), "doc_id", text.alias("text")).withColumn("words", words)
        .select("part", "doc_id", F.array_compact(F.array(*(F.when(c, F.lit(f)) for f, c in fails.items()))).alias("fails"),
                F.sha2(F.col("text").cast("binary"), 256).alias("digest")),
        "filtered-texts")
    copied, _ = materialize(
        judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1),
        "copied-texts")
    copies = join_counted(judged, copied, ["digest"]).where(F.col("doc_id") > F.col("first"))
    return judged.drop("digest").unionByName(
        copies.select("part", "doc_id", F.array(F.lit("E")).alias("fails")))


def posting_lists(judged: DataFrame, marks: DataFrame, names: list[str]) -> DataFrame:
    """One row for each part and range of ids, with a sorted list of ids for each of ``names`` that
    ``fails`` or ``mark`` holds, and ``every`` id."""
    marked = judged.select("part", "doc_id").join(marks, "doc_id").select(
        "part", "doc_id", F.array("mark").alias("fails"))
    rows = judged.select("part", "doc_id", "fails").unionByName(marked).where(F.col("doc_id").isNotNull())
    return rows.groupBy("part", F.shiftright("doc_id", RANGE_BITS).alias("range")).agg(
        F.sort_array(F.collect_set("doc_id")).alias("every"),
        *(F.sort_array(F.collect_set(F.when(F.array_contains("fails", n), F.col("doc_id")))).alias(n) for n in names))


def union_sizes(lists: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """``(part, documents, sizes)``: for every subset of ``filters``, numbered by its bits, how many
    documents fail one of them (``failing``), also among those with each of ``marks``."""
    columns = ["failing", *marks]

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edges = np.arange(len(batch) + 1) << RANGE_BITS

            def ids(name: str) -> np.ndarray:
                # All rows' lists in one: the row above, the place in its range below.
                rows = np.repeat(np.arange(len(batch)), [len(x) for x in batch[name]])
                return (rows << RANGE_BITS) | (np.concatenate(list(batch[name])).astype(np.int64) & ((1 << RANGE_BITS) - 1))

            def sizes(found: list[np.ndarray]) -> np.ndarray:
                return np.array([np.diff(np.searchsorted(u, edges)) for u in found]).T.ravel()

            failing = [ids(f) for f in filters]
            marked = [ids(m) for m in marks]
            n = 1 << len(filters)
            yield pd.DataFrame({
                "part": np.repeat(batch["part"].to_numpy(), n), "subset": np.tile(np.arange(n), len(batch)),
                "documents": np.repeat([len(x) for x in batch["every"]], n), "failing": sizes(unions(failing)),
                **{m: sizes(unions([absent(f, absent(f, ids_)) for f in failing])) for m, ids_ in zip(marks, marked)}})

    schema = ", ".join(f"{c} long" for c in ["subset", "documents", *columns])
    found = lists.mapInPandas(merge, f"part string, {schema}").groupBy("part", "subset").agg(
        *(F.sum(c).alias(c) for c in ["documents", *columns]))
    return found.groupBy("part").agg(
        F.max("documents").alias("documents"), F.array_sort(F.collect_list(F.struct("subset", *columns))).alias("sizes"))


def audit_filters(judged: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order of ``filters``, for each part.

    ``judged`` has ``part``, ``doc_id`` and ``fails``, an array of the one-letter filters that a
    document fails. ``labels`` tells which documents have ``quality`` or ``toxic`` 1; those without a
    label count as neither. Rows that share part and id are one document, which fails what any of them
    fails; rows without an id are left out.

    Columns: ``part``, ``filter_order``, ``step``, and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing it but removed before), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here with that label), and ``shapley``, what the
    step's filter removes summed over all orders.
    """
    marks = labels.select("doc_id", F.explode(F.array(
        F.when(F.col("quality") == 1, F.lit("good")), F.when(F.col("toxic") == 1, F.lit("toxic")))).alias("mark"))
    lists = posting_lists(judged, marks.where(F.col("mark").isNotNull()).distinct(), [*filters, "good", "toxic"])
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))

    def subset(letters: Column) -> Column:
        return sum((F.when(letters.contains(f), 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))

    def size(letters: Column, what: str = "failing") -> Column:
        return F.get("sizes", subset(letters))[what]

    step, own = F.col("step"), F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    before, after = F.left("filter_order", step - 1), F.left("filter_order", step)
    others = F.replace("filter_order", own, F.lit(""))
    removed = size(after) - size(before)
    return (
        union_sizes(lists, filters, ["good", "toxic"])
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .select(
            "part", "filter_order", "step", (F.col("documents") - size(after)).alias("kept"), removed.alias("removed"),
            (size(own) - removed).alias("redundant"), (size(F.col("filter_order")) - size(others)).alias("unique_fails"),
            (size(after, "good") - size(before, "good")).alias("good_lost"),
            (size(after, "toxic") - size(before, "toxic")).alias("toxic_lost"), own.alias("_own"))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_own"))).drop("_own")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five text filters over all documents, for each source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return audit_filters(text_filters(docs), read_table(spark, tables_dir, "labels"))
