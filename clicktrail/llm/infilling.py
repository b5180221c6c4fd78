"""Fill-in-the-middle training texts, cut from seekable compressed documents.

A document is stored as independent Zstandard frames with running counts of its line breaks and
characters. A cut at any line then opens only the frame that holds it. All other frames move to their
new place as they are, and texts are hashed and rebuilt frame by frame, never as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import materialize

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16
#: What stands in front of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Which of prefix (0), suffix (1) and middle (2) comes when.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
STORED = ("breaks", "chars", "frames", "n_lines", "marked")


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80))


def frame_text(data: bytes, size: int = FRAME_BYTES) -> tuple[list[int], list[int], list[bytes]]:
    """``(breaks, chars, frames)``: line breaks and characters up to the end of each frame, and the
    frames. No frame begins inside a character."""
    breaks, chars, frames, start = [0], [0], [], 0
    pack = zstandard.ZstdCompressor(level=3).compress
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        part = data[start:end]
        breaks.append(breaks[-1] + part.count(b"\n"))
        chars.append(chars[-1] + _characters(part))
        frames.append(pack(part))
        start = end
    return breaks[1:], chars[1:], frames


class FramedText:
    """A stored text. Frames are only opened where a cut falls."""

    def __init__(self, breaks: np.ndarray, chars: np.ndarray, frames: Iterable[bytes]) -> None:
        self.breaks, self.chars, self.frames = breaks, chars, list(frames)
        self.open = zstandard.ZstdDecompressor().decompress

    def place(self, line: int) -> tuple[int, int, int]:
        """Where the first ``line`` lines end: frame, byte inside it, and characters before."""
        k = int(np.searchsorted(self.breaks, line))
        if line == 0:
            return 0, 0, 0
        if k == len(self.frames):
            return k, 0, int(self.chars[-1])
        before = (int(self.breaks[k - 1]), int(self.chars[k - 1])) if k else (0, 0)
        part = self.open(self.frames[k])
        end = int(np.flatnonzero(np.frombuffer(part, dtype=np.uint8) == 10)[line - before[0] - 1]) + 1
        return k, end, before[1] + _characters(part[:end])

    def between(self, low: tuple[int, int, int], high: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text between two places."""
        pack = zstandard.ZstdCompressor(level=3).compress
        (first, start, _), (last, end, _) = low, high
        if first == last:
            return [pack(self.open(self.frames[first])[start:end])] if start < end else []
        whole = self.frames[first + 1 if start else first:last]
        head = [pack(self.open(self.frames[first])[start:])] if start else []
        return head + whole + ([pack(self.open(self.frames[last])[:end])] if end else [])


def join_frames(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text of frames, one after the other."""
    return map(zstandard.ZstdDecompressor().decompress, frames)


def restored_frames(frames: list[bytes], form: str, markers: tuple[str, ...] = MARKERS) -> list[bytes]:
    """The frames of the text that a rearranged one was made from, in their first order. Markers have
    frames of their own."""
    if form == "plain":
        return frames
    marks, parts = {m.encode() for m in markers}, []
    for frame in frames:
        # A longer frame holds more than a marker: no need to open it.
        if len(frame) < 64 and next(join_frames([frame])) in marks:
            parts.append([])
        else:
            parts[-1].append(frame)
    prefix, suffix, middle = (parts[ORDERS[form].index(k)] for k in range(3))
    return prefix + middle + suffix


def _sha256(frames: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in join_frames(frames):
        digest.update(part)
    return digest.hexdigest()


def pack_texts(docs: DataFrame, markers: tuple[str, ...] = MARKERS, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with its ``text`` stored as frames: ``breaks``, ``chars``, ``frames``, ``n_lines`` and
    ``marked``, whether the text holds one of ``markers``. Columns of these names are replaced. A null
    text counts as empty and has no frames."""

    @F.pandas_udf("breaks array<long>, chars array<long>, frames array<binary>, n_lines long")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                breaks, chars, frames = frame_text(text, frame_bytes)
                n = breaks[-1] + (text[-1:] != b"\n") if breaks else 0
                rows.append((breaks, chars, frames, n))
            yield pd.DataFrame(rows, columns=["breaks", "chars", "frames", "n_lines"])

    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | text.contains(marker)
    rest = [c for c in docs.columns if c not in ("text", *STORED)]
    return docs.select(*rest, pack(text.cast("binary")).alias("_packed"), marked.alias("marked")).select(
        *rest, "_packed.*", "marked")


def fill_in_middle(packed: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
                   markers: tuple[str, ...] = MARKERS) -> DataFrame:
    """Rearrange packed texts so that a model learns to write the lines between two given parts.

    Two cuts drawn from ``seed`` and ``doc_id`` divide a text's lines into prefix, middle and suffix;
    any of them may be empty. ``suffix_first`` percent of the texts become suffix, prefix, middle
    (``form`` 'spm'), the others prefix, suffix, middle ('psm'), each part behind its marker. Texts
    that are empty or hold a marker stay as they are ('plain'), and so do all but ``percent`` percent.

    Adds ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` (the new text's
    frames, which read one after the other are one valid Zstandard stream), ``output_sha256``, and
    ``restored_sha256``, the digest of the text rebuilt from ``output``. Columns of these names are
    replaced. Rows are independent: repeated ids draw the same numbers, a null id those of an empty one.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    h = [F.conv(F.substring("_drawn", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    cuts = [h[k] % (F.col("n_lines") + 1) for k in range(2)]
    plain = (F.col("n_lines") == 0) | F.col("marked") | (h[2] % 100 >= percent)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    marks = [frame_text(m.encode())[2] for m in markers]

    @F.pandas_udf("prefix_chars long, middle_chars long, output array<binary>, output_sha256 string, restored_sha256 string")
    def rearrange(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for breaks, chars, frames, first, last, form in zip(*batch):
                sizes, output = (None, None), list(frames)
                if form != "plain":
                    text = FramedText(breaks, chars, frames)
                    low, high = text.place(first), text.place(last)
                    parts = [text.between((0, 0, 0), low), text.between(high, (len(frames), 0, 0)), text.between(low, high)]
                    output = [frame for k in ORDERS[form] for frame in marks[k] + parts[k]]
                    sizes = low[2], high[2] - low[2]
                rows.append((*sizes, output, _sha256(output), _sha256(restored_frames(output, form, markers))))
            out = pd.DataFrame(rows, columns=["prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    added = ("form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256")
    rest = [c for c in packed.columns if c not in (*added, *STORED)]
    return (
        packed.withColumn("_drawn", drawn)
        .select(*rest, "n_lines", "breaks", "chars", "frames", form.alias("form"),
                F.least(*cuts).alias("_first"), F.greatest(*cuts).alias("_last"))
        .select(*rest, "n_lines", "form", rearrange("breaks", "chars", "frames", "_first", "_last", "form").alias("_new"))
        .select(*rest, "n_lines", "form", "_new.*")
    )


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cut sizes and digests of every document's fill-in-the-middle text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    packed, _ = materialize(pack_texts(docs), "packed-texts")
    return fill_in_middle(packed).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
