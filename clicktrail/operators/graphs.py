"""Iterative graph computations over edge lists held as DataFrames.

Both algorithms run a bounded number of shuffle rounds and cut the lineage by writing each
round's table to the shared folder, so a lost executor recomputes at most one block of rounds,
the plans stay small, and each round is computed once. A round's table is deleted once the next
one is written.

* :func:`connected_components` uses the large-star / small-star algorithm (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", SoCC 2014). Each round is a few aggregations
  and joins keyed by node; it needs O(log^2 n) rounds in the worst case, independent of the
  graph's diameter, and never gathers a node's neighbourhood in one place (a hub's edges are
  handled by partial aggregation and skew-aware joins). Tables with a row per node are joined by
  sorting: compressed files look small enough to broadcast long before their rows are.
* :func:`stationary_rank` solves the PageRank fixed point with uniform teleport and uniform
  redistribution of dangling mass. It iterates the linear map ``x <- d * P' x + 1/M`` (``P'`` the
  transition shares without dangling rows) and normalizes at the end: the normalized solution
  equals PageRank with dangling nodes (Langville & Meyer, "Deeper Inside PageRank"), and no
  global sum is needed from step to step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.workspace import discard, materialize

EDGES_PER_TASK = 500_000
SCALED_BLOCKS = 3


def _oriented(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(src, dst)`` with ``src > dst``; self loops dropped."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _smallest_below(e: DataFrame) -> DataFrame:
    """``(node, m)``: each node with a smaller neighbour, and its smallest neighbour."""
    return e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")).hint("merge")


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour ``v`` of each node ``u`` to the smallest node
    around ``u`` (``u`` itself when it has no smaller neighbour)."""
    mins = _smallest_below(e)
    return (
        e.join(mins, e["dst"] == mins["node"], "left")
        .select(F.col("src"), F.coalesce(F.col("m"), F.col("dst")).alias("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    mins = _smallest_below(e)
    moved = (
        e.join(mins, e["src"] == mins["node"])
        .where(F.col("dst") != F.col("m"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )
    own = mins.select(F.col("node").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Converged: every node points to exactly one node, and that node points nowhere."""
    if e.groupBy("src").count().where(F.col("count") > 1).limit(1).count():
        return False
    roots_pointing = e.join(e.select(F.col("src").alias("dst")).distinct().hint("merge"), "dst", "left_semi")
    return roots_pointing.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: every node of ``edges (src, dst)`` with the smallest node it is
    connected to. Node ids must be comparable; isolated nodes do not appear.

    Edges are kept oriented from the larger to the smaller node. Rounds alternate large-star
    and small-star until the edges form stars around each component's smallest node.
    """
    spark = edges.sparkSession
    e, path = materialize(_oriented(edges), "components-round")
    rounds = 0
    while not _is_star_forest(e):
        if rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        e, new_path = materialize(_small_star(_large_star(e)), "components-round")
        discard(spark, path)
        path = new_path
        rounds += 1
    nodes = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = e.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    return nodes.unionByName(roots)


def stationary_rank(shares: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
                    block: int = 10, max_iter: int = 5000) -> DataFrame:
    """``(node, rank)`` of the random walk given by ``shares (src, dst, share)``.

    ``rank`` is the unique vector summing to 1 with
    ``rank(b) = (1 - d) / M + d * (sum_a rank(a) * share(a, b) + dangling mass / M)``.

    Iterates in blocks of ``block`` steps between written tables. Every eigenvalue of the
    iteration's linear map has modulus at most ``d``, so once the error decays geometrically a
    node whose value moved by a relative ``D`` over the last block has at most about
    ``D * d^block / (1 - d^block)`` relative error left; iteration stops when that estimate is
    below ``rel_tol`` for every node (default 1e-5, well inside a 0.1% tolerance).

    The part of the error that decays slowest is mostly one common factor: the total is still too
    small. The total of the solution is known from the walk's balance, so the first blocks end by
    scaling the vector to it. Later blocks go without, as plain steps always converge.

    Edges carry numbers instead of node names and stay dealt out by source for all steps, so a step
    shuffles only what it adds up.
    """
    spark = shares.sparkSession
    shares, shares_path = materialize(shares.select("src", "dst", "share"), "rank-shares")
    nodes, _ = materialize(
        shares.select(F.col("src").alias("node"), F.lit(True).alias("leads"), F.lit(False).alias("reached"))
        .unionByName(shares.select(F.col("dst").alias("node"), F.lit(False).alias("leads"), F.lit(True).alias("reached")))
        .groupBy("node").agg(F.max("leads").alias("leads"), F.max("reached").alias("reached"))
        .withColumn("id", F.monotonically_increasing_id()), "rank-nodes")
    m, unreached = nodes.agg(F.count(F.lit(1)), F.count_if(~F.col("reached"))).first()
    if m == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    base = 1.0 / m
    factor = damping ** block / (1 - damping ** block)
    edges = (
        shares.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from")), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
        .select("from", "to", "share")
        .repartition(shares.count() // EDGES_PER_TASK + 1, "from").persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Only nodes with incoming shares change; every other node stays at ``base``, so ``x`` holds
    # just the former and each step is one aggregation over the edges.
    reached = nodes.where("reached").select("id", "leads")
    x, x_path = materialize(reached.select("id", F.lit(base).alias("x")), "rank-x")
    done, scale = 0, 1.0
    while True:
        prev = x.select("id", (F.col("x") * scale).alias("x"))
        x = prev
        for _ in range(block):
            x = (
                edges.join(x.withColumnRenamed("id", "from").hint("shuffle_hash"), "from", "left")
                .groupBy(F.col("to").alias("id"))
                .agg((F.lit(base) + F.lit(damping)
                      * F.sum(F.coalesce(F.col("x"), F.lit(base)) * F.col("share"))).alias("x"))
            )
        x, new_path = materialize(x, "rank-x")
        done += block
        change, total, leading = (
            x.join(prev.withColumnRenamed("x", "_p"), "id").join(reached, "id")
            .agg(F.max(F.abs(F.col("x") - F.col("_p")) / F.col("x")), F.sum("x"),
                 F.sum(F.when(F.col("leads"), F.col("x")).otherwise(0.0))).first())
        discard(spark, x_path)
        x_path = new_path
        if change * factor <= rel_tol:
            break
        if done >= max_iter:
            raise RuntimeError(f"rank did not converge in {max_iter} iterations")
        # In the solution, all values less what the walk passes on add up to 1.
        scale = (1 - unreached * base * (1 - damping)) / (total - damping * leading) if done <= SCALED_BLOCKS * block else 1.0
    edges.unpersist()
    discard(spark, shares_path)
    x = nodes.join(x, "id", "left").select("node", F.coalesce(F.col("x"), F.lit(base)).alias("x"))
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
