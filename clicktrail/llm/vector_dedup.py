"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared only within a label. Equal vectors are folded into one first. Centroids fitted
on a bounded sample deal the vectors out to cells; a vector close enough to the border of another
cell also visits that one, so no pair above the threshold is missed. Vectors without clusters would
visit most cells, so there are only as many cells as keep the visits few. A cell is compared in blocks
of bounded size by matrix products, tile by tile, which give each vector's number of links and the
links that join a block's groups, never all pairs. One representative of each group is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.graphs import connected_components
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

#: Wanted vectors of a label in a cell, and most cells: the centroids stay a few MB.
CELL, MOST_CELLS = 1000, 2048
#: Most cells that a vector is sent to on average, its own included.
VISITS = 2.0
#: Numbers in a block of vectors; two blocks are compared in one task. Each vector is sent once for every
#: block of its cell, so blocks are as large as a task's memory easily holds.
BLOCK = 4_000_000
#: Most tasks that compare blocks.
MOST_TASKS = 2000
#: Vectors on each side of one matrix product.
TILE = 2000
#: More than single precision can be wrong by in a cosine.
ROUNDING = 1e-4


def unit_rows(vectors: Iterable[np.ndarray]) -> np.ndarray:
    x = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def fit_centroids(x: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means: unit centroids that maximise the cosine to their own vectors."""
    rng = np.random.default_rng(seed)
    centroids = x[rng.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        length = np.sqrt((sums**2).sum(axis=1, keepdims=True))
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-300), centroids)
    return centroids


def cells_of(x: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, home)``: each vector's own cell, and the lower-numbered cells it visits.

    A partner in another cell lies beyond the plane halfway between the two centroids, so only a
    vector within the threshold's angle of that plane can have one. Of two such cells the higher
    one's vectors visit the lower one, so a pair meets exactly once.
    """
    near = x @ centroids.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-30))[own]
    gap = (near[np.arange(len(x)), own][:, None] - near) / apart
    visits = (gap <= np.sqrt(1 - cosine**2) + 1e-9) & (np.arange(len(centroids)) < own[:, None])
    row, cell = np.nonzero(visits)
    return (np.concatenate([np.arange(len(x)), row]), np.concatenate([own, cell]),
            np.concatenate([np.ones(len(x), bool), np.zeros(len(row), bool)]))


def fit_cells(x: np.ndarray, most: int, cosine: float) -> np.ndarray:
    """Centroids of at most ``most`` cells, of which a vector is sent to no more than ``VISITS`` on average."""
    fitted, cells = fit_centroids(x, 1), 1
    while cells < min(most, len(x)):
        cells = min(2 * cells, most)
        finer = fit_centroids(x, cells)
        if len(cells_of(x, finer, cosine)[0]) > VISITS * len(x):
            break
        fitted = finer
    return fitted


def _dealt(firsts: DataFrame, centroids: dict[int, np.ndarray], cosine: float) -> DataFrame:
    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                k, cell, home = cells_of(unit_rows(rows["embedding"]), centroids[size], cosine)
                yield rows.iloc[k].assign(cell=cell.astype(np.int64) + (size << 32), home=home)

    numbers = firsts.schema["embedding"].dataType.simpleString()
    return firsts.select("vec_id", "label", "copies", "embedding").mapInPandas(
        deal, f"vec_id long, label string, copies long, embedding {numbers}, cell long, home boolean")


def _joined(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``lowest``, the lowest row each row can reach, after rows ``a`` were linked with rows ``b``."""
    while True:
        before = lowest.copy()
        one, other = before[a], before[b]
        np.minimum.at(lowest, one, other)
        np.minimum.at(lowest, other, one)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def linked_rows(x: np.ndarray, home: np.ndarray, sides: list[np.ndarray], copies: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """``(lowest, linked)`` for unit vectors: the lowest row each one can reach and how many vectors,
    copies counted, it is linked with.

    Two vectors that only visit the cell aren't compared. ``sides`` has the rows of one block, to compare with
    each other, or of two, to compare the first with the second.
    """
    single, lowest, linked = x.astype(np.float32), np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    tiles = [[side[k:k + TILE] for k in range(0, len(side), TILE)] for side in sides]
    for a, b in product(*tiles) if len(tiles) == 2 else combinations_with_replacement(tiles[0], 2):
        near = single[a] @ single[b].T >= cosine - ROUNDING
        a, b, same = a[near.any(axis=1)], b[near.any(axis=0)], a is b
        if not len(a):
            continue
        close = (x[a] @ x[b].T >= cosine) & (home[a][:, None] | home[b][None, :]) & (a[:, None] != b[None, :])
        linked[a] += close @ copies[b]
        if not same:
            linked[b] += copies[a] @ close
        i, j = np.nonzero(close & (lowest[a][:, None] != lowest[b][None, :]))
        lowest = _joined(lowest, a[i], b[j])
    return lowest, linked


def _compared(dealt: DataFrame, cosine: float, tasks: int) -> DataFrame:
    """``(vec_id, lowest, linked)``: for each linked vector of a block pair, the smallest id it
    reaches there and how many vectors, copies counted, it is linked with."""
    blocks = dealt.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.size("embedding")) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # A vector goes to one part for each block of its cell: with its own block alone, and with every other.
    parts = (
        dealt.join(blocks, ["label", "cell"]).withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("label", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                "vec_id", "copies", "embedding", "home", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"))
    )

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, members in groupby(rows, key=lambda row: row[0]):
            _, ids, copies, vectors, home, side = zip(*sorted(members, key=lambda row: row[1]))
            ids, side = np.array(ids, dtype=np.int64), np.array(side)
            sides = [np.flatnonzero(side == k) for k in ([-1, 1] if side[0] else [0])]
            lowest, linked = linked_rows(unit_rows(vectors), np.array(home), sides, np.array(copies), cosine)
            some = linked > 0
            if some.any():
                yield pd.DataFrame({"vec_id": ids[some], "lowest": ids[lowest[some]], "linked": linked[some]})

    return parts.repartition(tasks, "part").sortWithinPartitions("part").mapInPandas(
        compare, "vec_id long, lowest long, linked long")


def near_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors with equal labels are linked when their cosine is at least ``cosine``. Vectors that are
    null, empty, zero or hold null or non-finite components, and those without a label, are linked
    with nothing; vectors of different lengths aren't compared. ``component_id`` is the smallest
    ``vec_id`` reachable over links, and that vector alone is ``kept``. ``vec_id`` must be unique.
    The centroids are fitted on at most ``sample`` vectors of each length; all vectors are compared.
    """
    # Single-precision vectors stay as they are: that halves what is shuffled.
    numbers = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast(numbers).alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    folded = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    firsts, _ = materialize(folded, "distinct-vectors")
    centroids, parts = {}, 1
    lengths = firsts.groupBy(F.size("embedding").alias("size"), "label").count().groupBy("size").agg(
        F.max("count").alias("most"), F.count(F.lit(1)).alias("labels")).collect()
    for size, most, labels in lengths:
        taken = firsts.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(sample)
        x = unit_rows(r[0] for r in taken.select("embedding").toLocalIterator())
        centroids[size] = fit_cells(x, min(MOST_CELLS, -(-most // CELL)), cosine)
        blocks = 1 + int(VISITS * most * size / len(centroids[size]) / BLOCK)
        parts += labels * len(centroids[size]) * blocks * (blocks + 1) // 2
    # Parts are few and heavy: more tasks than parts keep most of them apart.
    found, _ = materialize(_compared(_dealt(firsts, centroids, cosine), cosine, min(2 * parts, MOST_TASKS)), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("lowest").alias("dst")))
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("linked").alias("linked"))
    own = usable.join(firsts.withColumnRenamed("vec_id", "first"), ["label", "embedding"]).select(
        "vec_id", "first", "copies")
    component = F.coalesce("component", "first", "vec_id")
    return (
        rows.select("vec_id").join(own, "vec_id", "left")
        .join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
        .select("vec_id", (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
