"""Document fingerprints from spot signatures.

Common words (the, of, der, que, ...) are anchors that prose has everywhere and menus, tables and
lists hardly have. The chain of content words that follows an anchor is a signature, and a text's
fingerprint is the set of its signatures (Theobald et al., "SpotSigs", SIGIR 2008). Where anchors are
missing for a while, chains start at words chosen by hash instead, so that no part of a text goes
unseen. Sets are compared by their Jaccard likeness. To find the like ones in a corpus, sets are partitioned by
length, meet over their rarest signatures, and are compared in full only if lengths and places leave
enough room for a match. Everything is built-in column functions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.workspace import materialize

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that for "
    "le la les de des et un une "
    "der die das und den zu ein von "
    "el los que en y se con por"
).split()
CHAIN = 2
#: So many content words without an anchor before them, and the next chain may start without one: at a
#: word whose hash is the smallest of ``CHOICE`` words from there on.
GAP, CHOICE = 4, 4
_MARK = "\x01"
_SYMBOLS = r"[^\p{L}\p{M}\p{N}\s]*+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, as a lambda's argument, instead of in each use."""
    return F.element_at(F.transform(F.array(value), use), 1)


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct signatures of a text, each a number below 2**32.

    A signature hashes up to ``chain`` content words after a run of anchors, which may have symbols
    around them. The start of a text counts as an anchor, so every text with a content word has a
    signature; null, empty and blank texts have none. Stretches without anchors have signatures at
    words chosen by hash, which depend on the nearby words only: an edit leaves the others alone.
    """
    # Anchors become marks in front of the content word behind them: all words left are content.
    anchor = rf"(?<!\S){_SYMBOLS}(?:{'|'.join(ANCHORS)}){_SYMBOLS}\s+"
    marked = F.concat(F.lit(_MARK), F.regexp_replace(F.trim(F.lower(text)), anchor, _MARK))

    def is_marked(word: Column) -> Column:
        return F.startswith(word, F.lit(_MARK))

    def chains(words: Column, hashes: Column) -> Column:
        def starts(word: Column, i: Column) -> Column:
            chosen = F.get(hashes, i) == F.array_min(F.slice(hashes, i + 1, CHOICE))
            before = F.slice(words, F.greatest(i - GAP, F.lit(0)) + 1, GAP)
            return is_marked(word) | (chosen & ~F.exists(before, is_marked))

        hashed = F.transform(words, lambda word, i: F.when(
            starts(word, i),
            F.shiftrightunsigned(F.xxhash64(F.translate(
                F.array_join(F.slice(words, i + 1, chain), " "), _MARK, "")), 32)))
        return F.array_sort(F.array_distinct(F.array_compact(hashed)))

    bound = _bound(F.split(marked, r"\s+"), lambda words: _bound(
        F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: chains(words, hashes)))
    return F.when(F.coalesce(F.trim(text), F.lit("")) == "", F.array().cast("array<bigint>")).otherwise(bound)


def as_text(found: Column) -> Column:
    """A signature set as text, eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets, 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def _rarest(classes: DataFrame, percent: int) -> DataFrame:
    """``(id, size, part, place, signature)``: the signatures of each set over which it must meet any
    set that is like it, ``place`` counting from its rarest, and the set's length partition."""
    marks = classes.select("id", F.size("found").alias("size"), F.explode("found").alias("signature"))
    holders = marks.groupBy("signature").agg(F.count(F.lit(1)).alias("holders"))
    ordered = marks.join(holders, "signature").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "signature"))).alias("marks"))
    # Like sets share ceil(percent * size / 100) signatures, so one at least is among these.
    needed = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    # Lengths of like sets differ by the factor 100 / percent at most: by one partition.
    part = F.floor(F.log(F.col("size")) / math.log(100 / percent) + 1e-9)
    return (
        ordered.select("id", "size", part.alias("part"), F.posexplode(F.slice("marks", F.lit(1), needed)).alias("place", "mark"))
        .where(F.col("mark.holders") > 1)
        .select("id", "size", "part", "place", "mark.signature")
    )


def like_fingerprints(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """All documents whose fingerprints have a likeness of at least ``percent`` / 100 (1 to 99).

    Returns ``members (doc_id, class_id)``, where documents with equal fingerprints share the class
    named by their smallest ``doc_id``, and ``links (a, b, likeness)`` with ``a < b`` between classes
    whose fingerprints differ but are like. Copies are never expanded into pairs; the links have one
    row for each two different fingerprints that are like. Texts without signatures (null, empty,
    blank) and rows without ``doc_id`` are in neither; other columns are ignored.
    """
    if not 1 <= percent <= 99:
        raise ValueError("percent must be from 1 to 99")
    signed, _ = materialize(
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", signatures(F.col("text")).alias("found"))
        .where(F.size("found") > 0), "fingerprints")
    classes, _ = materialize(signed.groupBy("found").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    members = signed.join(classes, "found").select("doc_id", F.col("id").alias("class_id"))

    rarest, _ = materialize(_rarest(classes, percent), "rarest-signatures")
    short = rarest.select(
        F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"), "signature",
        F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    long = rarest.select(
        F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), "signature", "part")
    # The first signature that two sets share leaves at most the rest of either for the others.
    room = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    pairs = (
        short.join(long, ["part", "signature"])
        .where((F.struct("size_a", "a") < F.struct("size_b", "b")) & (100 * F.col("size_a") >= percent * F.col("size_b")))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b"))
        .where(100 * room >= percent * (F.col("size_a") + F.col("size_b") - room))
    )
    links = (
        pairs.join(classes.select(F.col("id").alias("a"), F.col("found").alias("found_a")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("found").alias("found_b")), "b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                likeness(F.col("found_a"), F.col("found_b")).alias("likeness"))
        .where(F.col("likeness") >= percent / 100)
    )
    return members, links
