"""SentencePiece encoding and decoding of whole text columns.

A text is cut between any two characters that stand side by side in no piece, at the latest at spaces,
and each distinct word between cuts is encoded once. Words of equal length go through the lattice together: hashes of all their substrings probe the
sorted hashes of the pieces, and the best way to reach each place is kept with a pointer back.

In a model trained as a unigram model the best way has the highest sum of scores. In one trained by
byte-pair merges it is the only way in which no two neighbouring pieces would have been merged
differently, so the result equals that of applying the merges one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(1 << 40)
#: Characters of texts that are encoded together, and encoded words remembered, of about 30 bytes each.
CHUNK_CHARS, REMEMBERED = 1_000_000, 1_000_000


def _codes(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """22-bit hashes of every two neighbouring code points."""
    return (((codes[:-1].astype(np.uint64) << np.uint64(21)) | codes[1:]) * _BASE) >> np.uint64(42)


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key of its own for every two piece ids."""
    return (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    h = np.zeros((len(codes), codes.shape[1] + 1), dtype=np.uint64)
    for k in range(codes.shape[1]):
        h[:, k + 1] = h[:, k] * _BASE + codes[:, k] + np.uint64(1)
    return h


class SortedKeys:
    """Values of sorted 64-bit keys. Where keys with the same 20 leading bits begin is kept beside them,
    so a probe looks at the few keys that can match. Keys are multiplied by an odd number first, which
    spreads small ones and loses nothing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        keys = keys * _BASE
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], values[order], missing
        self.begin = np.searchsorted(self.keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.some = np.diff(self.begin) > 0

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        keys = keys * _BASE
        found = np.full(len(keys), self.missing, dtype=np.int64)
        leading = keys >> np.uint64(44)
        row = np.flatnonzero(self.some[leading])
        at, end = self.begin[leading[row]], self.begin[leading[row] + np.uint64(1)]
        while len(row):
            hit = self.keys[at] == keys[row]
            found[row[hit]] = self.values[at[hit]]
            more = ~hit & (at + 1 < end)
            row, at, end = row[more], at[more] + 1, end[more]
        return found


@dataclass
class PieceModel:
    """Arrays of a vocabulary. ``pieces`` gives the id of a piece's hash; ``rank``, ``left`` and
    ``right`` describe each piece's last merge, and ``pairs`` has the ranks of the merges of two
    pieces; these are empty for a unigram model. ``inside`` marks the
    hashes of the character pairs that some piece holds."""

    texts: list[bytes]
    scores: np.ndarray
    pieces: SortedKeys
    longest: int
    byte_ids: np.ndarray
    unknown: int
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: SortedKeys
    inside: np.ndarray

    def __post_init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Empty the memory of encoded words: their sorted hashes, where each one's ids begin, how many
        there are, and the ids."""
        self.words, self.learnt = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
        self.offset, self.count = np.empty((2, 0), dtype=np.int64)

    def _stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of ``a`` and ``b`` side by side ends in these two pieces.

        Walks back through the merges next to the border, latest first. A merge across the border
        that would have come before the next merge beside it breaks the pair.
        """
        stays = np.ones(len(a), dtype=bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[at], b[at], np.full(len(at), _NEVER)
        while len(at):
            across = self.pairs.find(_pair_keys(a, b))
            broken = across < limit
            stays[at[broken]] = False
            ra, rb = self.rank[a], self.rank[b]
            more = ~broken & ((ra >= 0) | (rb >= 0))
            undo_b = rb >= ra
            limit = np.where(undo_b, rb + 1, ra)[more]
            a, b = np.where(undo_b, a, self.right[a])[more], np.where(undo_b, self.left[b], b)[more]
            at = at[more]
        return stays

    def _encode_equal(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words of equal length, one row of ``codes`` each, and their number for each word."""
        n, length = codes.shape
        h = _prefix_hashes(codes)
        power = np.cumprod(np.full(self.longest + 1, _BASE, dtype=np.uint64))
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back, piece = np.zeros((n, length + 1), dtype=np.int64), np.full((n, length + 1), -1, dtype=np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(end, self.longest) + 1):
                start = end - size
                found = self.pieces.find(h[:, end] - h[:, start] * power[size - 1])
                row = np.flatnonzero((found >= 0) & (best[:, start] > -np.inf))
                if len(self.pairs) and len(row):
                    row = row[self._stays(piece[row, start], found[row])]
                total = best[row, start] + self.scores[found[row]]
                better = total > best[row, end]
                row, total = row[better], total[better]
                best[row, end], back[row, end], piece[row, end] = total, start, found[row]
                if size == 1:
                    row = np.flatnonzero((found < 0) & (best[:, start] > -np.inf))
                    best[row, end] = best[row, start] + self.scores.min() - 10
                    # No piece: -1 - code point stands for the character until its bytes replace it.
                    back[row, end], piece[row, end] = start, -1 - codes[row, start].astype(np.int64)
        steps, place, every = [], np.full(n, length), np.arange(n)
        while place.any():
            steps.append(np.where(place > 0, piece[every, place], _NEVER))
            place = np.where(place > 0, back[every, place], 0)
        table = np.array(steps[::-1]).T
        used = table != _NEVER
        flat, counts = table[used], used.sum(axis=1)
        unknown = np.flatnonzero(flat < 0)
        if len(unknown):
            spelt = [self._spelt(-1 - code) for code in flat[unknown].tolist()]
            sizes, owner = np.ones(len(flat), dtype=np.int64), np.repeat(np.arange(n), counts)
            sizes[unknown] = [len(ids) for ids in spelt]
            known, flat = flat >= 0, np.repeat(flat, sizes)
            flat[~np.repeat(known, sizes)] = np.concatenate(spelt)
            counts = np.bincount(owner, weights=sizes, minlength=n).astype(np.int64)
        return flat.astype(np.int32), counts

    def _spelt(self, code: int) -> np.ndarray:
        """Ids for a character that no piece holds."""
        return self.byte_ids[list(chr(code).encode("utf-8", "replace"))] if len(self.byte_ids) else np.array([self.unknown])

    def _words(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """``(keys, codes, start, length, ends)``: hash, place and length of each word of the texts
        laid end to end, their characters, and where each text ends."""
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends, codes = np.cumsum([len(t) for t in texts]), _codes("".join(texts))
        cut = np.ones(len(codes) + 1, dtype=bool)
        cut[1:-1] = ~self.inside[_pairs(codes)]
        cut[ends] = True
        start = np.flatnonzero(cut)
        length, start = np.diff(start), start[:-1]
        # Differences of prefix sums give the hash of any word.
        up, down = (np.cumprod(np.full(len(codes) + 1, b, dtype=np.uint64)) for b in (_BASE, pow(int(_BASE), -1, 1 << 64)))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((codes + np.uint64(1)) * down[:-1])))
        return (sums[start + length] - sums[start]) * up[start] + length.astype(np.uint64), codes, start, length, ends

    def learn(self, chunks: Iterable[list[str | None]]) -> None:
        """Encode and remember the words that are new in ``chunks`` of texts, all of one length together."""
        if len(self.words) > REMEMBERED:
            self.forget()
        new: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for texts in chunks:
            keys, codes, start, length, _ = self._words(texts)
            keys, first = np.unique(keys, return_index=True)
            unknown = ~np.isin(keys, self.words, assume_unique=True)
            keys, start, length = keys[unknown], start[first[unknown]], length[first[unknown]]
            for size in np.unique(length).tolist():
                at = np.flatnonzero(length == size)
                new.setdefault(size, []).append((keys[at], codes[start[at][:, None] + np.arange(size)]))
        words, counts, found = [self.words], [self.count], [self.learnt]
        for size, parts in new.items():
            keys, codes = map(np.concatenate, zip(*parts))
            keys, first = np.unique(keys, return_index=True)
            step = max(1, CHUNK_CHARS // size)
            for k in range(0, len(keys), step):
                ids, count = self._encode_equal(codes[first[k:k + step]])
                words.append(keys[k:k + step])
                counts.append(count)
                found.append(ids)
        self.learnt, counts, words = map(np.concatenate, (found, counts, words))
        # Ids stay where they are, and new ones follow.
        known = len(self.words)
        offset = np.concatenate((self.offset, len(found[0]) + np.cumsum(counts[known:]) - counts[known:]))
        order = np.argsort(words)
        self.words, self.offset, self.count = words[order], offset[order], counts[order]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none. Words not yet learnt are."""
        keys, _, start, _, ends = self._words(texts)
        keys, word = np.unique(keys, return_inverse=True)
        if not np.isin(keys, self.words, assume_unique=True).all():
            self.learn([texts])
        word = np.searchsorted(self.words, keys)[word]
        n = self.count[word]
        after = np.concatenate(([0], np.cumsum(n)))
        ids = self.learnt[np.repeat(self.offset[word] - after[:-1], n) + np.arange(after[-1])]
        return np.split(ids, after[np.searchsorted(start, ends)][:-1])

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        if ids is None:
            return ""
        text = b"".join([self.texts[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _last_merge(word: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last of the merges that make ``word`` from its characters; None if they don't."""
    parts = list(word)
    while len(parts) > 2:
        order = [(rank.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
        first, k = min(order)
        if first == _NEVER:
            return None
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return (parts[0], parts[1])


def load_pieces(model_file: str, merges: bool = True) -> PieceModel:
    """Read a SentencePiece model file; ``merges`` tells a byte-pair model from a unigram one.

    The model must keep texts as they are apart from spaces (no normalisation, one space put in
    front), as models with byte fallback usually do.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_file)
    size = sp.get_piece_size()
    names = [sp.id_to_piece(i) for i in range(size)]
    texts = [b"" if sp.is_control(i) else bytes([int(p[3:5], 16)]) if sp.is_byte(i)
             else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    plain = {p: i for i, p in enumerate(names)
             if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))}
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in plain):
        raise ValueError("pieces that go on over a space are not supported")
    scores = np.array([sp.get_score(i) for i in range(size)])
    rank, left, right = (np.full(size, -1, dtype=np.int64) for _ in range(3))
    pairs: list[tuple[int, int, int]] = []
    if merges:
        order = {p: k for k, p in enumerate(sorted(plain, key=lambda p: -scores[plain[p]]))}
        made = {p: _last_merge(p, order) for p in plain if len(p) > 1}
        plain = {p: i for p, i in plain.items() if len(p) == 1 or made[p]}
        for p, i in plain.items():
            if len(p) > 1 and all(part in plain for part in made[p]):
                rank[i], left[i], right[i] = order[p], *(plain[part] for part in made[p])
                for k in range(1, len(p)):
                    if p[:k] in plain and p[k:] in plain:
                        pairs.append((plain[p[:k]], plain[p[k:]], order[p]))
    hashes, ids = np.empty(len(plain), dtype=np.uint64), np.fromiter(plain.values(), dtype=np.int64)
    for k, p in enumerate(plain):
        hashes[k] = _prefix_hashes(_codes(p)[None, :])[0, -1]
    inside = np.zeros(1 << 22, dtype=bool)
    inside[_pairs(_codes("\0".join(plain)))] = True
    first, second, merge = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
    return PieceModel(
        texts, scores, SortedKeys(hashes, ids, -1), max(map(len, plain)),
        np.array([i for i in range(size) if sp.is_byte(i)]), sp.unk_id(), rank, left, right,
        SortedKeys(_pair_keys(first, second), merge, int(_NEVER)), inside)


def _encoded(batches: Iterable[pd.Series], model: PieceModel) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    """Texts and their ids, a bounded number of characters at a time."""
    for batch in batches:
        chunks = [part.tolist() for _, part in batch.groupby(batch.fillna("").str.len().cumsum() // CHUNK_CHARS)]
        model.learn(chunks)
        for texts in chunks:
            yield texts, model.encode(texts)


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of ``text``, replacing a column of that name. Null and
    empty texts have no ids."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, ids in _encoded(batches, model):
            yield pd.Series(ids, dtype=object)

    return docs.withColumn("ids", encode("text"))


def decoded(ids: Column, model: PieceModel) -> Column:
    """The texts of a column of piece ids; NULL gives an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([model.decode(None if r is None else r.tolist()) for r in rows], dtype=object)

    return decode(ids)


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` without ``text`` but with ``n_tokens``, ``ids`` and ``round_trip``."""

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts, ids in _encoded(batches, model):
            yield pd.DataFrame({
                "ids": pd.Series(ids, dtype=object),
                "round_trip": [model.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]})

    rest = [c for c in docs.columns if c not in ("text", "ids", "n_tokens", "round_trip")]
    return docs.select(*rest, encode("text").alias("_encoded")).select(
        *rest, F.size("_encoded.ids").cast("long").alias("n_tokens"), "_encoded.ids", "_encoded.round_trip")


def default_model_file() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the text again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_round_trip(docs, load_pieces(model_file or default_model_file()))
