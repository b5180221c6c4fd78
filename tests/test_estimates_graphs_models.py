"""Estimates against exact answers, graph results against brute force, and the propensity model
against an independent Newton solver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clicktrail.operators import graphs as G
from clicktrail.operators import sketches as K
from clicktrail.plans import actions, clicks, estimates, graphs


def test_distinct_estimates_within_bounds(spark, tables_root):
    sf = f"{tables_root}/sf0.01"
    est = estimates.approx_distinct_users_per_item(spark, sf).join(
        clicks.distinct_users_per_item(spark, sf), "item_id", "full_outer")
    assert est.where(F.col("users").isNull() | F.col("users_est").isNull()).count() == 0
    assert est.where(F.abs(F.col("users_est") / F.col("users") - 1) > 0.1).count() == 0
    dau = estimates.approx_daily_active_users(spark, sf).join(actions.daily_active_users(spark, sf), "event_date")
    assert dau.where(F.abs(F.col("users_est") / F.col("users") - 1) > 0.05).count() == 0


def test_heavy_hitters_bounds_on_skewed_data(spark):
    # Made-up skewed stream: one item takes a third of the rows, a long tail takes the rest.
    n = 60000
    items = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit("warm"))
        .otherwise((F.col("id") % 9973).cast("string")).alias("item_id")).repartition(9)
    phi, eps = 0.01, 0.001
    got = {r.item_id: r.clicks_est for r in K.heavy_hitters(items, "item_id", phi, eps).collect()}
    exact = {r.item_id: r["count"] for r in items.groupBy("item_id").count().collect()}
    for item, c in exact.items():
        if c >= phi * n:
            assert item in got
        if c < (phi - eps) * n:
            assert item not in got
    for item, e in got.items():
        assert exact[item] - eps * n <= e <= exact[item] + eps * n


def test_quantiles_within_rank_error(spark, tables_root):
    sf = f"{tables_root}/sf0.01"
    per_user = (spark.read.parquet(f"{sf}/action.parquet")
                .where("uid IS NOT NULL AND action_type = 6").groupBy("uid").count().toPandas()["count"])
    for row in estimates.approx_user_order_quantiles(spark, sf).collect():
        assert (per_user < row.value).mean() <= row.q + 0.01
        assert (per_user <= row.value).mean() >= row.q - 0.01


def union_find_components(pairs):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, u in pairs:
        ra, rb = find(("i", i)), find(("u", u))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for i, _ in pairs:
        groups.setdefault(find(("i", i)), set()).add(i)
    return {i: (min(g, key=lambda s: s.encode("utf-8")), len(g)) for g in groups.values() for i in g}


def test_components_match_union_find(spark):
    # Made-up click pairs: a chain (long diameter), a star around a busy user, and a lone pair.
    pairs = [(f"c{k:02d}", f"u{k}") for k in range(30)] + [(f"c{k + 1:02d}", f"u{k}") for k in range(29)]
    pairs += [(f"s{k}", "hub") for k in range(20)] + [("z", "lone")]
    df = spark.createDataFrame(pairs, "item_id string, uid string")
    got = {r.item_id: (r.component, r["items"]) for r in graphs.item_components(df).collect()}
    assert got == union_find_components(pairs)


def test_rank_matches_linear_solve(spark):
    # Made-up transition graph with a dangling node ("d") and a node without in-links ("s").
    shares = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 0.9), ("c", "d", 0.1),
              ("s", "a", 1.0)]
    df = spark.createDataFrame(shares, "src string, dst string, share double")
    got = {r.node: r.rank for r in G.stationary_rank(df).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    m, d = len(nodes), 0.85
    p = np.zeros((m, m))
    for a, b, s in shares:
        p[idx[a], idx[b]] = s
    dangling = p.sum(1) == 0
    a_mat = np.eye(m) - d * (p.T + np.outer(np.ones(m), dangling) / m)
    want = np.linalg.solve(a_mat, np.full(m, (1 - d) / m))
    for n in nodes:
        assert abs(got[n] / want[idx[n]] - 1) < 1e-3


def test_rank_of_a_well_connected_graph_needs_few_steps(spark):
    # Made-up graph: 40 nodes with random successors, then three dead ends and two nodes nobody leads to.
    rng = np.random.default_rng(5)
    shares = []
    for a in [*range(40), 50, 51]:
        to = rng.choice(43, size=8, replace=False)
        shares += [(f"n{a}", f"n{b}", 1 / 8) for b in to]
    got = {r.node: r.rank for r in G.stationary_rank(spark.createDataFrame(shares, "src string, dst string, share double"), max_iter=40).collect()}
    sources = {a for a, _, _ in shares}
    assert len(got) == len(sources | {b for _, b, _ in shares})
    loose = 0.15 + 0.85 * sum(rank for n, rank in got.items() if n not in sources)
    for n, rank in got.items():
        assert abs((loose / len(got) + 0.85 * sum(got[a] * s for a, b, s in shares if b == n)) / rank - 1) < 1e-4


def newton_logistic(cells: pd.DataFrame) -> np.ndarray:
    cells = cells.assign(rl=cells.rec_type.astype("string").fillna("N"))
    pos, rec = sorted(cells.item_position.unique()), sorted(cells.rl.unique())
    x = np.zeros((len(cells), len(pos) + len(rec) - 1))
    x[:, 0] = 1
    for i, (p, r) in enumerate(zip(cells.item_position, cells.rl)):
        if pos.index(p):
            x[i, pos.index(p)] = 1
        if rec.index(r):
            x[i, len(pos) - 1 + rec.index(r)] = 1
    n, y = cells.rows.to_numpy(float), cells.orders.to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + 1e-12 * np.eye(x.shape[1]),
                               x.T @ (y - n * p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return 1 / (1 + np.exp(-(x @ beta)))
