"""Removal of byte strings that were seen before, found by a hash-compared suffix sort.

A byte goes when a string of ``length`` bytes around it also starts earlier in the corpus. Strings
are looked for where they can be: every window of that length has an anchor, the gram inside it with
the smallest hash, so equal windows have equal anchors at equal offsets. Neighbouring windows with
one anchor form a run.

1. Runs that are equal as a whole are found by key; all but the earliest go.
2. Of runs that share only their anchor, the windows are sorted as suffixes: a mergesort whose
   comparisons find the common extension of two suffixes by binary search over prefix polynomial
   hashes. Neighbours that agree over the full length are checked byte by byte.
3. The strings found are cut out of their documents.

No task gathers what many documents share: copies of the commonest runs are settled before runs are
shuffled, and the windows of an anchor with too many of them to sort are grouped by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.shingles import mixed
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

GRAM = 32
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 31) - 1)
#: Windows that are sorted together: one anchor's, and further anchors' until there are so many.
SORTED = 300_000
#: Runs settled before the shuffle, and the share of documents read to find the commonest ones.
COMMONEST, SAMPLED = 1000, 0.02


class PrefixHashes:
    """Polynomial hashes of every prefix, from which that of any substring follows."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self._up) <= len(data):
            size = 2 * len(data) + 1
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(PrefixHashes, name, np.cumprod(powers))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * self._down[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self._up[start]


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(seed, block, start, windows)`` of each run: hash of its anchor, hash of all its bytes,
    first window, and number of windows."""
    hashes = PrefixHashes(data)
    grams = mixed(hashes.of(np.arange(len(data) - GRAM + 1), GRAM))
    # Hash above, position below: the smallest value is the leftmost gram with the smallest hash.
    lowest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, done = length - GRAM + 1, 1
    while 2 * done <= span:
        lowest = np.minimum(lowest[:-done], lowest[done:])
        done *= 2
    if span > done:
        lowest = np.minimum(lowest[:done - span], lowest[span - done:])
    anchor = (lowest & _PLACE).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    windows = np.diff(np.append(start, len(anchor)))
    block = mixed(hashes.of(start, windows + length - 1) + windows.astype(np.uint64))
    return grams[anchor[start]], block, start, windows


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``length``, by binary search."""
    low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), length)
    for _ in range(int(length).bit_length()):
        half = (low + high + 1) // 2
        same = hashes.of(a, half) == hashes.of(b, half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray,
                  length: int) -> np.ndarray:
    """``starts`` with each group's suffixes sorted by their first ``length`` bytes, equal ones in
    their given order. ``group`` must be sorted. All merges of a level run at once: an element's
    new place is its own rank plus the number of elements before it in the neighbouring run."""
    starts = starts.copy()
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, side="right") - first
    rank = np.arange(len(starts)) - first
    width = 1
    while len(at := np.flatnonzero(size > width)):
        run = rank[at] // width
        low = np.minimum((run ^ 1) * width, size[at])
        begin, high = low.copy(), np.minimum(low + width, size[at])
        mine, later = starts[at], run % 2 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other, own = starts[first[at[open_]] + middle], mine[open_]
            shared = common_extension(hashes, other, own, length)
            step = np.minimum(shared, length - 1)
            before = np.where(shared == length, later[open_], data[other + step] < data[own + step])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        starts[first[at] + (run // 2) * 2 * width + rank[at] % width + low - begin] = mine
        width *= 2
    return starts


def repeated_windows(rows: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """``(doc_id, start, windows)`` of the windows that an earlier row of the same anchor has too.

    Rows are ``(seed, doc_id, start, offset, bytes)``, with ``offset`` the anchor's place in the run.
    """
    rows.sort(key=lambda row: (row[0], row[1], row[2]))
    data = np.frombuffer(b"".join(row[4] for row in rows), dtype=np.uint8)
    sizes = np.array([len(row[4]) for row in rows])
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(sizes) - sizes)[owner] + inside
    # Equal windows have the anchor at the same offset.
    seed = np.cumsum([0] + [a[0] != b[0] for a, b in zip(rows, rows[1:])])
    group = seed[owner] * length + np.array([row[3] for row in rows])[owner] - inside
    order = np.argsort(group, kind="stable")
    hashes = PrefixHashes(data)
    ordered = sort_suffixes(data, hashes, starts[order], group[order], length)
    a, b = ordered[:-1], ordered[1:]
    same = (group[order][1:] == group[order][:-1]) & (hashes.of(a, length) == hashes.of(b, length))
    at = np.flatnonzero(same)
    for k in range(0, len(at), 50_000):
        part, reach = at[k:k + 50_000], np.arange(length)
        same[part] = (data[a[part][:, None] + reach] == data[b[part][:, None] + reach]).all(axis=1)
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[b[same]] = True
    flags = repeated[starts].astype(np.int8)
    edge = np.flatnonzero(np.diff(flags, prepend=0) | np.diff(owner, prepend=-1))
    for k, end in zip(edge, np.append(edge[1:], len(flags))):
        if flags[k]:
            yield rows[owner[k]][1], int(rows[owner[k]][2] + inside[k]), int(end - k)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owner = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                if len(data) >= length:
                    found.append(anchored_runs(data, length))
                    owner.append(np.full(len(found[-1][0]), doc_id))
            if found:
                seed, block, start, windows = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"seed": seed.view(np.int64), "block": block.view(np.int64),
                                    "doc_id": np.concatenate(owner), "start": start, "windows": windows})

    return docs.mapInPandas(find, "seed long, block long, doc_id long, start int, windows int")


def _without_common_copies(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """All runs but the later copies of the commonest ones, and those copies.

    A sample tells which runs are common. It only decides where a copy is found, here or after the
    shuffle, never whether.
    """
    runs, place = _runs(docs, length), F.struct("doc_id", "start")
    common, _ = materialize(
        _runs(docs.sample(SAMPLED, seed=0), length).groupBy("seed", "block").count().where("count > 1")
        .orderBy(F.desc("count"), "seed", "block").limit(COMMONEST).select("seed", "block"), "common-runs")
    first, _ = materialize(
        runs.join(F.broadcast(common), ["seed", "block"]).groupBy("seed", "block").agg(F.min(place).alias("first")),
        "first-common-runs")
    marked = runs.join(F.broadcast(first), ["seed", "block"], "left").withColumn(
        "copy", F.coalesce(place > F.col("first"), F.lit(False))).drop("first")
    return marked.where(~F.col("copy")).drop("copy"), marked.where("copy").drop("copy")


def _repeated_by_hash(rows: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, windows)`` of the single windows in ``rows`` that also start earlier."""
    windows = rows.select("doc_id", "start", "bytes", F.explode(
        F.sequence(F.lit(0), F.length("bytes") - length)).alias("i")).select(
        F.unhex(F.md5(F.substring(F.col("bytes"), F.col("i") + 1, F.lit(length)))).alias("window"),
        F.struct("doc_id", (F.col("start") + F.col("i")).alias("start")).alias("place"))
    first = windows.groupBy("window").agg(F.min("place").alias("first"))
    return windows.join(first, "window").where(F.col("place") > F.col("first")).select(
        "place.doc_id", "place.start", F.lit(1).alias("windows"))


def _partly_repeated(docs: DataFrame, runs: DataFrame, length: int, most: int) -> DataFrame:
    """``(doc_id, start, windows)`` repeated inside runs that are not repeated as a whole."""
    crowded, _ = materialize(
        runs.groupBy("seed").agg(F.sum("windows").alias("n")).where(F.col("n") > most).select("seed"), "crowded-anchors")
    context = F.substring(F.col("text").cast("binary"), F.col("r.start") + 1, F.col("r.windows") + length - 1)

    def with_bytes(runs: DataFrame) -> DataFrame:
        lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "windows")).alias("runs"))
        return docs.join(lists, "doc_id").select("doc_id", "text", F.explode("runs").alias("r")).select(
            F.col("r.seed").alias("seed"), "doc_id", F.col("r.start").alias("start"), context.alias("bytes"))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(list(repeated_windows(rows, length)), columns=["doc_id", "start", "windows"])

        waiting: list[tuple] = []
        windows = 0
        every = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, members in groupby(every, key=lambda row: row[0]):
            for seed, doc_id, start, text in members:
                anchor = int(anchored_at(np.frombuffer(text, dtype=np.uint8), seed))
                waiting.append((seed, doc_id, start, anchor, text))
                windows += len(text) - length + 1
            if windows >= SORTED:
                yield found(waiting)
                waiting, windows = [], 0
        if waiting:
            yield found(waiting)

    sorted_ = with_bytes(runs.join(crowded, "seed", "left_anti")).repartition("seed").sortWithinPartitions(
        "seed").mapInPandas(compare, "doc_id long, start int, windows int")
    return sorted_.unionByName(_repeated_by_hash(with_bytes(runs.join(crowded, "seed", "left_semi")), length))


def anchored_at(data: np.ndarray, seed: int) -> int:
    """Place of the gram with the hash ``seed``, which all windows of a run hold."""
    grams = mixed(PrefixHashes(data).of(np.arange(len(data) - GRAM + 1), GRAM))
    return np.flatnonzero(grams.view(np.int64) == seed)[0]


def drop_repeated_strings(docs: DataFrame, length: int = 100, most: int = SORTED) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document: its UTF-8 bytes without
    those covered by a string of ``length`` bytes that also starts earlier, in a document with a
    smaller ``doc_id`` or further ahead in the same one.

    Strings don't cross documents, may overlap, and are judged on the input, not on what is left.
    ``kept`` is binary, since a cut may fall inside a character. Null texts count as empty.
    ``doc_id`` must be unique; rows without one are left out. An anchor with over ``most`` windows
    has them compared by hash, spread over tasks, instead of sorted in one; the result is the same.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    runs, copies = _without_common_copies(docs, length)
    same_run, same_seed = Window.partitionBy("seed", "block"), Window.partitionBy("seed")
    place = F.struct("doc_id", "start")
    judged = (
        runs.repartition("seed")
        .withColumn("whole", F.min(place).over(same_run) < place)
        .withColumn("several", F.min("block").over(same_seed) < F.max("block").over(same_seed))
        .where(F.col("whole") | F.col("several")).select("seed", "doc_id", "start", "windows", "whole")
        .unionByName(copies.select("seed", "doc_id", "start", "windows", F.lit(True).alias("whole")))
    )
    judged, _ = materialize(judged, "repeated-runs")
    spans = judged.where("whole").select("doc_id", "start", "windows").unionByName(
        _partly_repeated(docs, judged.where(~F.col("whole")), length, most))
    spans = spans.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, windows in zip(batch["text"], batch["starts"], batch["windows"]):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + windows + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *out.columns]]

    return docs.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated strings does to every document, with a hash of what stays."""
    docs = read_table(spark, tables_dir, "documents")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
