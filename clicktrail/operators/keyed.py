"""Queries over the write log of a key/value store (``seq, ts, cmd, key, value``).

``SET k v`` makes ``k`` a string; ``LPUSH k v`` pushes ``v`` onto the head of list ``k`` and is
rejected while ``k`` holds a string. Replaying the log in ``seq`` order therefore reduces to
per-key aggregates: once a key has seen a ``SET`` it stays a string (later pushes are rejected),
so its final value is that of its last ``SET``; a key that never saw a ``SET`` is a list of all its
pushes. No key's writes are ever gathered in one place: each result is a partial-then-final
aggregation, and list heads come from a top-n per key that is limited before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEAD_SIZE = 3


def is_cmd(name: str) -> Column:
    """``cmd`` equals ``name`` ignoring case."""
    return F.lower(F.col("cmd")) == name.lower()


def latest_set_values(log: DataFrame) -> DataFrame:
    """Per key, the value of its last ``SET`` by ``seq`` (pushes ignored)."""
    return (
        log.where(is_cmd("set"))
        .groupBy("key")
        .agg(F.max_by("value", "seq").alias("value"))
    )


def newest_pushes(log: DataFrame, start: int = 0, stop: int = 2) -> DataFrame:
    """Per list key, pushed values numbered newest first from 0; rows ``start..stop`` inclusive.

    Filtering on the raw ``row_number`` lets Spark limit each key to ``stop + 1`` rows inside
    every task before the shuffle, so a key with millions of pushes moves only a few rows.
    """
    if start < 0 or stop < 0:
        raise ValueError("start and stop must be non-negative")
    w = Window.partitionBy("key").orderBy(F.col("seq").desc())
    return (
        log.where(is_cmd("lpush"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= stop + 1)
        .where(F.col("_rn") >= start + 1)
        .select("key", (F.col("_rn") - 1).cast(T.IntegerType()).alias("pos"), "value", "seq")
    )


def key_summary(log: DataFrame) -> DataFrame:
    """Per key: pushes, whether it saw a SET, the last SET's value and the first SET's seq."""
    is_set = is_cmd("set")
    return log.groupBy("key").agg(
        F.count_if(is_cmd("lpush")).alias("pushes"),
        F.min(F.when(is_set, F.col("seq"))).alias("first_set_seq"),
        F.max_by(F.when(is_set, F.col("value")), F.when(is_set, F.col("seq"))).alias("last_set_value"),
    )


def rejected_writes(log: DataFrame) -> DataFrame:
    """Pushes rejected because the key already held a string (a SET with a smaller seq)."""
    first_set = (
        log.where(is_cmd("set")).groupBy("key").agg(F.min("seq").alias("_first_set"))
    )
    return (
        log.where(is_cmd("lpush"))
        .join(first_set, "key")
        .where(F.col("seq") > F.col("_first_set"))
        .select(*log.columns)
    )


def snapshot(log: DataFrame, head_size: int = HEAD_SIZE) -> DataFrame:
    """Final store state per key: ``(key, kind, value, length, head)``.

    Strings carry ``value``; lists carry ``length`` and the ``head_size`` newest items.
    """
    summary = key_summary(log)
    heads = (
        newest_pushes(log, 0, head_size - 1)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_h"))
        .select("key", F.transform("_h", lambda e: e["value"]).alias("head"))
    )
    is_string = F.col("first_set_seq").isNotNull()
    return (
        summary.where(is_string | (F.col("pushes") > 0))
        .join(heads, "key", "left")
        .select(
            "key",
            F.when(is_string, F.lit("string")).otherwise(F.lit("list")).alias("kind"),
            F.when(is_string, F.col("last_set_value")).alias("value"),
            F.when(~is_string, F.col("pushes").cast(T.LongType())).alias("length"),
            F.when(~is_string, F.col("head")).alias("head"),
        )
    )


def apply_to_snapshot(previous: DataFrame, new_writes: DataFrame,
                      head_size: int = HEAD_SIZE) -> DataFrame:
    """Advance a snapshot by writes that all come after it (greater ``seq``).

    Per key: a new ``SET`` makes it a string with the last new ``SET``'s value; otherwise a string
    key stays as it was (its pushes are rejected) and a list key (or a new key) gains the new
    pushes: its length grows by their number and its head is the newest ``head_size`` of the new
    pushes followed by the old head. The result equals a full replay of the whole log.
    """
    delta = snapshot(new_writes, head_size).alias("n")
    prev = previous.alias("p")
    joined = prev.join(delta, F.col("p.key") == F.col("n.key"), "full_outer")
    new_is_string = F.col("n.kind") == "string"
    old_is_string = F.col("p.kind") == "string"
    merged_head = F.slice(
        F.concat(F.coalesce(F.col("n.head"), F.array().cast("array<string>")),
                 F.coalesce(F.col("p.head"), F.array().cast("array<string>"))),
        1, head_size)
    # A key with a SET among the new writes is decided by them alone (its pushes before that SET
    # were replaced, and those after were rejected).
    return joined.select(
        F.coalesce(F.col("n.key"), F.col("p.key")).alias("key"),
        F.when(F.col("n.key").isNull(), F.col("p.kind"))
        .when(new_is_string | old_is_string, F.lit("string"))
        .otherwise(F.lit("list")).alias("kind"),
        F.when(F.col("n.key").isNull(), F.col("p.value"))
        .when(new_is_string, F.col("n.value"))
        .when(old_is_string, F.col("p.value")).alias("value"),
        F.when(F.col("n.key").isNull(), F.col("p.length"))
        .when(new_is_string | old_is_string, F.lit(None).cast(T.LongType()))
        .otherwise(F.coalesce(F.col("p.length"), F.lit(0)) + F.col("n.length")).alias("length"),
        F.when(F.col("n.key").isNull(), F.col("p.head"))
        .when(new_is_string | old_is_string, F.lit(None).cast("array<string>"))
        .otherwise(merged_head).alias("head"),
    )


def key_activity(log: DataFrame) -> DataFrame:
    """Per key: writes, sets, pushes, distinct values, first and last ``ts``, share of all writes.

    Two aggregation levels (per key and value, then per key) give the distinct-value count
    without expanding the rows; the total is a scalar subquery evaluated once.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    per_value = log.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("w"),
        F.count_if(is_cmd("set")).alias("s"),
        F.count_if(is_cmd("lpush")).alias("p"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
    )
    return per_value.groupBy("key").agg(
        F.sum("w").alias("writes"),
        F.sum("s").alias("sets"),
        F.sum("p").alias("pushes"),
        F.count("value").alias("distinct_values"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    ).withColumn("share", F.col("writes") / total)


def remove_values(log: DataFrame, values: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose ``value_col`` equals no value of ``values`` (one column); repeats stay."""
    v = values.select(F.col(values.columns[0]).alias("_v")).where(F.col("_v").isNotNull())
    return log.join(v, log[value_col] == v["_v"], "left_anti")
