"""Removal of word sequences that were seen before, found by recompression of the texts.

Recompression (Jez, JACM 2016) shortens a sequence in rounds: a run of equal symbols gets one new name,
then pairs of neighbours do. Here a name is a hash of what it stands for, so every task gives the same
name to the same words without sharing a table, and equal passages are named alike except at their ends.

1. Of the symbols that lie safely inside a window, the neighbouring three with the smallest hash are its
   anchor. It depends on the window's words alone, so equal windows have equal anchors. Neighbouring
   windows with one anchor form a stretch.
2. Stretches whose anchor occurs once in the corpus hold no repeated window. Of stretches that are equal
   as a whole, all but the earliest are repeats.
3. Where different stretches share an anchor, their windows are compared one by one.

Anchors and windows are compared by two 64-bit hashes of different make together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.hot_keys import join_counted
from clicktrail.llm.shingles import mixed
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

#: Words that are compressed together; longer texts are taken in overlapping pieces.
PIECE = 200_000
_BASE = 0x9E3779B97F4A7C15
_SALTS = mixed(np.arange(1, 100, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)
#: Rows without an id come after all others.
LAST = (1 << 63) - 1
#: Anchor of windows that equal the one right before them, as in a text of one word: repeats for sure.
SETTLED = 0


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the runs of anything but ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def span_hashes(words: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Polynomial hashes of the ``size`` words from each ``start`` on."""
    up, down = (np.cumprod(np.full(len(words) + 1, base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mixed(words) * down[:-1])))
    return mixed((sums[start + size] - sums[start]) * up[start] + np.asarray(size).astype(np.uint64))


def name_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the runs of equal symbols, and whether each old symbol begins one."""
    heads = np.concatenate(([True], names[1:] != names[:-1]))
    at = np.flatnonzero(heads)
    size = np.diff(np.append(at, len(names))).astype(np.uint64)
    return np.where(size > 1, mixed(names[at] * _SALTS[0] + size), names[at]), heads


def name_pairs(names: np.ndarray, opens: np.ndarray, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Names after every opening symbol has been joined to a closing one behind it, and whether each
    old symbol begins one."""
    joined = np.flatnonzero(opens[:-1] & ~opens[1:])
    heads = np.ones(len(names), dtype=bool)
    heads[joined + 1] = False
    names = names.copy()
    names[joined] = mixed(names[joined] * salt + mixed(names[joined + 1] + salt))
    return names[heads], heads


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(name, place)`` of the anchor of each window of ``width`` words.

    After each round a window keeps the symbols that nothing outside it can have changed. A window
    too uniform to keep three of them is its own anchor.
    """
    windows = np.arange(len(words) - width + 1)
    first, last, start = windows, windows + width - 1, np.arange(len(words))
    names, heads = name_runs(words)
    new = np.cumsum(heads) - 1
    # The runs at both ends may go on outside.
    first, last, start = new[first] + 1, np.maximum(new[last] - 1, 0), start[heads]
    for salt in _SALTS[1:2 + max(0, int(math.log(width / 15, 4 / 3)))]:
        opens = (names * salt) >> np.uint64(63) == 0
        # A closing symbol in front may be joined to one before the window, an opening one at the end to
        # one behind it.
        first = np.minimum(first + ~opens[np.minimum(first, len(names) - 1)], len(names) - 1)
        last = np.maximum(last - opens[last], 0)
        names, heads = name_pairs(names, opens, salt)
        new = np.cumsum(heads) - 1
        first, last, start = new[first], new[last], start[heads]
    three = mixed(mixed(names[:-2] * _SALTS[-1] + names[1:-1]) * _SALTS[-3] + names[2:])
    own = first + 2 > last
    name, place = np.empty(len(windows), dtype=np.uint64), windows.copy()
    name[own] = span_hashes(words ^ _SALTS[-2], windows[own], width)
    first, size = first[~own], (last - first)[~own] - 1
    if len(first):
        # Hash above, position below: the smallest value is the leftmost of the smallest hashes. Two
        # spans of a power of two cover any range.
        lowest, reach = (mixed(three) & ~_PLACE) | np.arange(len(three), dtype=np.uint64), 1
        best = np.empty(len(first), dtype=np.uint64)
        while True:
            at = np.flatnonzero((size >= reach) & (size < 2 * reach))
            best[at] = np.minimum(lowest[first[at]], lowest[first[at] + size[at] - reach])
            if 2 * reach > size.max():
                break
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        best = (best & _PLACE).astype(np.int64)
        name[~own], place[~own] = three[best], start[best]
    return name, place


def anchored_stretches(pieces: list[np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """``(piece, start, windows, anchor, whole)`` of the stretches of each piece: first window, number
    of windows, name of their anchor, and hash of all their words."""
    words = np.concatenate(pieces)
    sizes = np.array([len(p) for p in pieces])
    begin, windows = np.cumsum(sizes) - sizes, sizes - width + 1
    owner = np.repeat(np.arange(len(pieces)), windows)
    at = np.arange(len(owner)) + np.repeat(begin - np.cumsum(windows) + windows, windows)
    name, place = (x[at] for x in window_anchors(words, width))
    window = span_hashes(words, at, width)
    again = 1 + np.flatnonzero((window[1:] == window[:-1]) & (owner[1:] == owner[:-1]))
    name[again], place[again] = SETTLED, -1
    edge = (name[1:] != name[:-1]) | (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(np.concatenate(([True], edge)))
    count = np.diff(np.append(head, len(at)))
    return (owner[head], at[head] - begin[owner[head]], count, name[head],
            span_hashes(words, at[head], count + width - 1))


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    def table(batch: pd.DataFrame, waiting: list[tuple[int, int, np.ndarray]]) -> pd.DataFrame:
        rows, offsets, pieces = zip(*waiting)
        piece, start, windows, anchor, whole = anchored_stretches(list(pieces), width)
        row = np.array(rows)[piece]
        return pd.DataFrame({
            "anchor": anchor.view(np.int64), "whole": whole.view(np.int64), "id": batch["id"].to_numpy()[row],
            "digest": batch["digest"].to_numpy()[row], "start": start + np.array(offsets)[piece], "windows": windows})

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for row, text in enumerate(batch["text"]):
                words = word_hashes(text)
                for at in range(0, len(words) - width + 1, PIECE):
                    waiting.append((row, at, words[at:at + PIECE + width - 1]))
                    size += len(waiting[-1][2])
                    if size >= PIECE:
                        yield table(batch, waiting)
                        waiting, size = [], 0
            if waiting:
                yield table(batch, waiting)

    return docs.mapInPandas(find, "anchor long, whole long, id long, digest long, start int, windows int")


def _windows(docs: DataFrame, stretches: DataFrame, width: int) -> DataFrame:
    """``(anchor, whole, place, windows)``: every window of ``stretches`` on its own."""
    def expand(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, starts, windows, anchors in zip(*(batch[c] for c in ("text", "starts", "windows", "anchors"))):
                inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                start = np.repeat(starts, windows) + inside
                found.append((np.repeat(anchors, windows), span_hashes(word_hashes(text), start, width), start))
            if found:
                row = np.repeat(np.arange(len(batch)), [len(f[0]) for f in found])
                anchor, whole, start = map(np.concatenate, zip(*found))
                yield pd.DataFrame({
                    "anchor": anchor, "whole": whole.view(np.int64), "id": batch["id"].to_numpy()[row],
                    "digest": batch["digest"].to_numpy()[row], "start": start, "windows": 1, "differ": False})

    lists = stretches.groupBy("id", "digest").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"),
        F.collect_list("anchor").alias("anchors"))
    return docs.join(lists, ["id", "digest"]).mapInPandas(
        expand, "anchor long, whole long, id long, digest long, start int, windows int, differ boolean")


def _repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that an earlier one equals in ``anchor`` and ``whole``, and the earliest of each whose
    anchor other stretches share."""
    place = F.struct("id", "digest", "start")
    firsts, _ = materialize(
        rows.groupBy("anchor", "whole").agg(
            F.min(place).alias("first"), F.first("windows").alias("windows"), F.first("differ").alias("differ"),
            F.count(F.lit(1)).alias("n")),
        "first-word-stretches")
    several = firsts.where(F.col("n") > 1).select("anchor", "whole", "first", "n")
    later = join_counted(rows, several, ["anchor", "whole"]).where(place > F.col("first"))
    return (later.select("id", "digest", "start", "windows"),
            firsts.where("differ").select("anchor", "first.*", "windows"))


def drop_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row: its words without those covered by a
    window of ``width`` words that also starts earlier, in a document with a smaller ``doc_id`` or
    further ahead in the same one. ``kept`` holds the other words joined by single spaces.

    Words are runs of anything but ASCII white space, compared exactly. Windows don't cross documents,
    may overlap, and are judged on the input, not on what is left. A null text has no words. Rows
    without ``doc_id`` come after all others; where ids are equal or missing, a hash of the text
    decides, and rows equal in id and text count as one document, returned for each of them. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("id"), F.coalesce(
        F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn("digest", F.xxhash64("text"))
    keyed = docs.select("id", "digest", "text")
    stretches, _ = materialize(_stretches(keyed, width), "word-stretches")
    settled, found = (stretches.where(c) for c in (F.col("anchor") == SETTLED, F.col("anchor") != SETTLED))
    shared, _ = materialize(
        found.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), (F.min("whole") < F.max("whole")).alias("differ")).where(F.col("n") > 1),
        "shared-anchors")
    suspects, _ = materialize(join_counted(found, shared, ["anchor"]), "word-stretches-with-shared-anchors")
    whole, unlike = _repeats(suspects)
    single, _ = materialize(_windows(keyed, unlike, width), "single-word-windows")
    spans = whole.unionByName(_repeats(single)[0]).unionByName(settled.select(*whole.columns)).groupBy("id", "digest").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, windows in zip(*batch):
                words = text.split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + windows + width - 1, -1)
                stays = np.cumsum(change)[:-1] == 0
                rows.append((len(words), len(words) - int(stays.sum()), b" ".join([w for w, s in zip(words, stays) if s])))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return docs.join(spans, ["id", "digest"], "left").select(
        "doc_id", cut("text", "starts", "windows").alias("cut")).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.col("cut.kept").cast("string").alias("kept"))


def repeated_words_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated word sequences does to every document, with a hash of what stays."""
    return drop_repeated_words(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
