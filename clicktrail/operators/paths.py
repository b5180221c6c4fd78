"""Patterns in browse paths: sub-paths that many lines follow, and how well the next item can be guessed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.tokens import adjacent_structs, split_tokens
from clicktrail.sources.workspace import materialize


def _later(places: str, reach: Column | str) -> Column:
    """The first of sorted ``places`` behind ``reach``; NULL if there is none."""
    return F.array_min(F.filter(places, lambda p: p > F.col(reach)))


def frequent_paths(lines: DataFrame, percent: float = 1, delimiter: str = ";") -> DataFrame:
    """Paths of two and three items that at least ``percent`` of the lines follow: ``(path, items, lines)``.

    A line follows a path when it holds the items in that order, with any others in between. It counts once
    for each path. Items, then pairs, that are too rare are dropped before longer paths are formed, since a
    path is never more frequent than its parts. ``line_id`` must be unique.
    """
    tokens = lines.select("line_id", split_tokens("line", delimiter).alias("tokens")).where(F.size("tokens") > 0)
    # The path that ends earliest leaves most room for the next item, so its last place is all that is kept.
    places, _ = materialize(
        tokens.select("line_id", F.posexplode("tokens").alias("place", "item"))
        .groupBy("line_id", "item").agg(F.sort_array(F.collect_list("place")).alias("places")), "item-places")
    n = tokens.count()

    def frequent(paths: DataFrame, *items: str) -> DataFrame:
        counted = paths.groupBy(*items).agg(F.count(F.lit(1)).alias("lines"))
        return materialize(counted.where(100 * F.col("lines") >= percent * n), f"frequent-{len(items)}-item-paths")[0]

    places, _ = materialize(places.join(frequent(places, "item").select("item"), "item"), "frequent-item-places")
    first = places.select("line_id", F.col("item").alias("a"), F.get("places", F.lit(0)).alias("reach"))
    pairs = first.join(places.withColumnRenamed("item", "b"), "line_id").select(
        "line_id", "a", "b", _later("places", "reach").alias("reach")).where(F.col("reach").isNotNull())
    two = frequent(pairs, "a", "b")
    known = two.select("a", "b")
    # A path of three can only be frequent if all three pairs in it are.
    wanted = known.join(known.toDF("b", "c"), "b").join(known.toDF("a", "c"), ["a", "c"])
    three = frequent(
        pairs.join(wanted, ["a", "b"]).join(places.withColumnRenamed("item", "c"), ["line_id", "c"])
        .where(_later("places", "reach").isNotNull()), "a", "b", "c")
    return two.select(F.concat_ws(delimiter, "a", "b").alias("path"), F.lit(2).alias("items"), "lines").unionByName(
        three.select(F.concat_ws(delimiter, "a", "b", "c").alias("path"), F.lit(3).alias("items"), "lines"))


def next_item_backtest(lines: DataFrame, ks: tuple[int, ...] = (1, 5, 10), delimiter: str = ";") -> DataFrame:
    """How often the last step of a line leads to one of the first k recommended items:
    ``(recommender, k, tested, hits, hit_rate)``.

    The steps before it are learnt from. 'next_item' recommends what followed the same item most often,
    'popular' what was stepped to most often from anywhere; ties go to the smaller item.
    """
    steps = lines.select(split_tokens("line", delimiter).alias("t")).select(
        F.size("t").alias("n"), F.posexplode(adjacent_structs(F.col("t"))).alias("place", "step"))
    held_out = F.col("place") == F.col("n") - 2
    counts, _ = materialize(
        steps.groupBy(F.col("step.left").alias("from_item"), F.col("step.right").alias("to_item"))
        .agg(F.count_if(~held_out).alias("learnt"), F.count_if(held_out).alias("tests")), "step-counts")
    most, learnt = max(ks), counts.where(F.col("learnt") > 0)
    by_count = [F.desc("learnt"), F.asc("to_item")]
    following = learnt.withColumn("rank", F.row_number().over(Window.partitionBy("from_item").orderBy(*by_count))) \
        .where(F.col("rank") <= most).select(F.lit("next_item").alias("recommender"), "rank", "tests")
    top = learnt.groupBy("to_item").agg(F.sum("learnt").alias("learnt")).orderBy(*by_count).limit(most)
    # No more than the greatest k rows are numbered in one place and broadcast.
    popular = counts.join(F.broadcast(top.select(
        "to_item", F.row_number().over(Window.orderBy(*by_count)).alias("rank"))), "to_item").select(
        F.lit("popular").alias("recommender"), "rank", "tests")
    hits = following.unionByName(popular).withColumn("k", F.explode(F.array(*map(F.lit, ks)))) \
        .where(F.col("rank") <= F.col("k")).groupBy("recommender", "k").agg(F.sum("tests").alias("hits"))
    cases = F.array(*(F.struct(F.lit(r).alias("recommender"), F.lit(k).alias("k")) for r in ("next_item", "popular") for k in ks))
    hit = F.coalesce("hits", F.lit(0).cast("long"))
    return (
        counts.agg(F.coalesce(F.sum("tests"), F.lit(0)).alias("tested")).select("tested", F.inline(cases))
        .join(hits, ["recommender", "k"], "left")
        .select("recommender", "k", "tested", hit.alias("hits"),
                F.when(F.col("tested") > 0, hit / F.col("tested")).alias("hit_rate"))
    )
