"""Stages of the corpus pipeline on rows built here."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 1, 0)], [(8, 1, 0), (9, 0, 0)]])
def test_all_documents_stay_without_labels_of_both_classes(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some text"), (2, "more text"), (3, None)], "doc_id long, text string")
    with pytest.warns(UserWarning, match="all documents are kept"):
        kept = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_text(spark, tmp_path):
    texts = [" ".join(f"w{part}x{k}" for k in range(40)) for part in range(5)]
    rows = [(5, texts[0]), (3, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]),
            (7, texts[2]), (7, texts[3]), (8, ""), (8, ""), (9, ""), (None, None), (1, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    want = [(3, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, ""), (9, ""), (None, None), (1, texts[4])]
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))
