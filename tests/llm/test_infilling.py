"""Fill-in-the-middle texts against the same rearrangement of whole strings, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from clicktrail.llm.infilling import MARKERS, fill_in_middle, infilled_documents, pack_texts, restored_frames

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "one\ntwo\nthree", "é\n𝔘𝔘\n\nlast é\n", "has <P> inside\nx", "<S>", "ends with <\nS>\nmore",
    "long line " * 40, "\n".join("word é" * (k % 7) for k in range(300)), "\r\nmixed\r\n\r", "same\ntext\nhere", "same\ntext\nhere",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text, percent=100, suffix_first=50):
    """``(n_lines, form, prefix_chars, middle_chars, output)`` by cutting the whole string."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in MARKERS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted(h[k] % (len(lines) + 1) for k in range(2))
    prefix, middle, suffix = ("".join(p) for p in (lines[:low], lines[low:high], lines[high:]))
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


def read(frames):
    return b"".join(map(zstandard.ZstdDecompressor().decompress, frames)).decode()


@pytest.mark.parametrize("frame_bytes, percent, suffix_first", [(7, 100, 50), (64, 40, 0), (1 << 16, 100, 100)])
def test_texts_are_cut_like_whole_strings_and_restored(spark, frame_bytes, percent, suffix_first):
    rows = [(k % 40 if k % 9 else None, k, TEXTS[k % len(TEXTS)]) for k in range(160)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, row long, text string, frames string, output string")
    done = fill_in_middle(pack_texts(docs, frame_bytes=frame_bytes), percent=percent, suffix_first=suffix_first).collect()
    assert len(done) == len(rows)
    texts = {row: (i, text) for i, row, text in rows}
    for r in done:
        i, text = texts[r.row]
        want = expected(i, text, percent, suffix_first)
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, read(r.output)) == want
        assert read(restored_frames(list(r.output), r.form)) == (text or "")
        assert (r.output_sha256, r.restored_sha256) == (sha(want[4]), sha(text or ""))
    assert len({r.form for r in done}) == (3 if suffix_first == 50 else 2)


def test_frames_read_in_order_are_one_stream(spark):
    docs = spark.createDataFrame([(1, TEXTS[12])], "doc_id long, text string")
    done = fill_in_middle(pack_texts(docs, frame_bytes=50)).first()
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(done.output), read_across_frames=True)
    assert stream.read().decode() == expected(1, TEXTS[12])[4]


def test_an_empty_table(spark):
    assert fill_in_middle(pack_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_all_documents(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in infilled_documents(spark, f"{tables_root}/sf0.001").collect()}
    want = {}
    for i, text in docs:
        *sizes, output = expected(i, text)
        want[i] = (*sizes, sha(output), sha(text or ""))
    assert got == want
