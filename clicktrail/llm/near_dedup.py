"""Near-duplicate documents by MinHash bands, odd sketches and exact verification.

1. Every text becomes its set of word shingles. Documents with equal sets form one class, and only
   a class's smallest ``doc_id`` goes on.
2. Bands of MinHash values propose candidates: two sets at the wanted similarity share a band with a
   chance of all but about 5e-8. Only links to a band's smallest document are made; their connected
   components hold every candidate pair inside them.
3. Members of a component are compared in blocks of bounded size. Odd sketches (Mitzenmacher, Pagh &
   Pham, WWW 2014: MinHash samples folded into a parity bitmap, so that the bits in which two
   bitmaps differ estimate the difference of the sets) put aside documents that are close to no
   other; the rest are compared exactly on their full sets. A block gives one link per linked
   document, not one per pair.
4. Connected components of the confirmed links are the groups of near duplicates.

Tables with a row per document are joined by sorting. Their compressed files look small enough to
broadcast long before their rows are, and a broadcast table passes through the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.shingles import mixed, shingle_set
from clicktrail.operators.graphs import connected_components
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Estimates this far below the wanted similarity are beyond any error of the sketches (5 sigma).
SKETCH_MARGIN = 0.25
#: Documents of a component that are compared in one piece are at most about twice as many.
BLOCK = 400
#: Shingles that are matched at a time, and characters whose shingles are sent on together.
MATCHED, SENT_CHARS = 1_000_000, 2_000_000

_MULTIPLIERS = np.random.default_rng(1).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of a set that isn't empty."""
    pieces = [
        (shingles[k:k + 4096][None, :] * _MULTIPLIERS[:, None]).min(axis=1)
        for k in range(0, len(shingles), 4096)
    ]
    return np.min(pieces, axis=0)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; different bands never share keys on purpose."""
    key = np.arange(BANDS, dtype=np.uint64)
    for row in samples.reshape(BANDS, BAND_ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) ^ row)
    return key


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit words."""
    places = mixed(samples ^ np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sketch_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each row of ``a`` with each row of ``b``."""
    differing = np.zeros((len(a), len(b)), dtype=np.int64)
    for word in range(a.shape[1]):
        differing += np.bitwise_count(a[:, word][:, None] ^ b[:, word][None, :])
    left = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def shared_counts(sets: list[np.ndarray], most: int = MATCHED) -> np.ndarray:
    """Exact size of the intersection of every two different sorted sets, found for one range of hashes
    after the other, with about ``most`` shingles in each."""
    ranges = sum(map(len, sets)) // most + 1
    edges = np.array([k * 2**64 // ranges for k in range(1, ranges)], dtype=np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low, high in zip(cuts.T, cuts.T[1:]):
        owner = np.repeat(np.arange(len(sets)), high - low)
        values = np.concatenate([s[a:b] for s, a, b in zip(sets, low, high)])
        _, place, times = np.unique(values, return_inverse=True, return_counts=True)
        common = times[place] > 1
        owner, place = owner[common], (np.cumsum(times > 1) - 1)[place[common]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            lo, hi = np.searchsorted(place, [start, start + 4096])
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[owner[lo:hi], place[lo:hi] - start] = 1
            counts += part @ part.T
    return counts.astype(np.int64)


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest row number that each row can reach."""
    a, b = np.nonzero(linked)
    lowest = np.arange(len(linked))
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def _links(members: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join what is similar among ``(part, id, sketch, shingles)`` rows."""
    members.sort(key=lambda m: m[1])
    sketches = np.array([np.frombuffer(m[2], dtype=np.uint64) for m in members])
    estimate = sketch_similarity(sketches, sketches)
    np.fill_diagonal(estimate, 0)
    members = [m for m, best in zip(members, estimate.max(axis=1)) if best >= percent / 100 - SKETCH_MARGIN]
    if len(members) < 2:
        return
    sets = [np.frombuffer(m[3], dtype=np.uint64) for m in members]
    sizes = np.array([len(s) for s in sets])
    common = shared_counts(sets)
    union = sizes[:, None] + sizes[None, :] - common
    for k, lowest in enumerate(smallest_reachable(100 * common >= percent * union)):
        if lowest != k:
            yield members[k][1], members[lowest][1]


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)``: the set's size, a 128-bit key of the whole set and
    its band keys."""

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, width)
                key = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s + np.uint64(1)))])
                rows.append((len(s), key.tobytes(), band_keys(minhash(s)).view(np.int64) if len(s) else []))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], **dict(zip(("n_shingles", "set_key", "bands"), zip(*rows)))
            } if rows else {"doc_id": [], "n_shingles": [], "set_key": [], "bands": []})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _candidates(firsts: DataFrame) -> DataFrame:
    """``(node, component)``: documents that share bands, directly or through others."""
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(
        F.min("doc_id").alias("dst"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).hint("merge")
    return connected_components(
        banded.join(lowest, "band").select(F.col("doc_id").alias("src"), "dst"))


def _confirmed(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """``(src, dst)`` links found by comparing the full sets inside each component."""
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).hint("merge")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Block b meets every block: it goes to the parts (b, b), (b, other) and (other, b).
    parts = (
        candidates.join(blocks, "component").withColumn("own", own)
        .select("node", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )

    def prepare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // SENT_CHARS):
                sets = [shingle_set(t, width) for t in part["text"]]
                yield pd.DataFrame({
                    "node": part["doc_id"], "sketch": [odd_sketch(minhash(s)).tobytes() for s in sets],
                    "shingles": [s.tobytes() for s in sets]})

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, members in groupby(rows, key=lambda row: row[0]):
            found = list(_links(list(members), percent))
            if found:
                yield pd.DataFrame(found, columns=["src", "dst"])

    sets = (
        docs.select("doc_id", "text")
        .join(candidates.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
        .mapInPandas(prepare, "node long, sketch binary, shingles binary")
    )
    return (
        sets.join(parts.hint("merge"), "node").select("part", "node", "sketch", "shingles")
        .repartition("part").sortWithinPartitions("part")
        .mapInPandas(compare, "src long, dst long")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` reachable over links,
    and that document alone is ``kept``. Null, empty and blank texts have no shingles and are
    linked with nothing. ``doc_id`` must be unique; rows without one are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    signed, _ = materialize(_signatures(docs, width), "shingle-signatures")
    classes = signed.where(F.col("n_shingles") > 0).groupBy("n_shingles", "set_key").agg(
        F.min("doc_id").alias("first"))
    classes, _ = materialize(classes, "shingle-classes")
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    candidates, _ = materialize(_candidates(firsts), "near-candidates")
    groups = connected_components(_confirmed(docs, candidates, width, percent))
    component = F.coalesce("component", "first", "doc_id")
    return (
        signed.drop("bands").join(classes.hint("merge"), ["n_shingles", "set_key"], "left")
        .join(groups.hint("merge"), F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
