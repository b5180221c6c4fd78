"""Document-collection operators on made-up posts, and the JSON-lines round trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.operators import documents as Doc
from clicktrail.sources import schemas
from clicktrail.sources.documents import read_documents, split_misfits, write_documents
from clicktrail.plans.posts import run_post_upsert

POSTS = [(1, "fly", 100, None, None, None, None), (2, "fly", 200, None, None, None, None),
         (3, "bee", 200, None, None, None, None), (4, "ant", None, None, None, None, None)]


def posts(spark):
    return spark.createDataFrame(POSTS, schemas.POSTS)


def ids(df):
    return sorted(r._id for r in df.collect())


def test_find_update_delete(spark):
    assert ids(Doc.find(posts(spark), "author", "fly")) == [1, 2]
    assert ids(Doc.find(posts(spark), "likes", None)) == [4]
    updated = {r._id: r.likes for r in Doc.update_many(posts(spark), "likes", 100, 200).collect()}
    assert updated == {1: 200, 2: 200, 3: 200, 4: None}
    assert ids(Doc.delete_one(posts(spark), "likes", 200)) == [1, 3, 4]
    assert ids(Doc.delete_many(posts(spark), "likes", 200)) == [1, 4]
    assert ids(Doc.delete_one(posts(spark), "likes", 999)) == [1, 2, 3, 4]


def test_increment_first(spark):
    coll, before = Doc.increment_first(posts(spark), "author", "fly")
    assert {r._id: r.likes for r in coll.collect()}[1] == 101
    assert [(r._id, r.likes) for r in before.collect()] == [(1, 100)]
    coll, _ = Doc.increment_first(posts(spark), "author", "ant")
    assert {r._id: r.likes for r in coll.collect()}[4] == 1
    coll, before = Doc.increment_first(posts(spark), "author", "nobody")
    assert sorted(map(tuple, coll.collect()), key=repr) == sorted(map(tuple, posts(spark).collect()), key=repr)
    assert before.count() == 0


def test_insert_with_other_fields(spark):
    new = spark.createDataFrame([(71, 4, ["a"]), (72, None, None)], "_id long, likes int, tags array<string>")
    old = posts(spark)
    out = Doc.insert(old, new)
    assert out.count() == old.count() + 2 and set(out.columns) == {*old.columns, "tags"}
    assert {(r._id, r.author, r.likes) for r in out.where("_id > 70").collect()} == {(71, None, 4), (72, None, None)}
    assert out.where("_id <= 70 AND tags IS NOT NULL").count() == 0


BATCH = [
    (1, "fly", 7, None, None, ["promo"], ("en", True), dt.datetime(2024, 3, 2)),
    (1, "fly", 9, None, None, ["promo"], ("en", True), dt.datetime(2024, 3, 1)),
    (9, "new", None, "u9", "g1", [], None, dt.datetime(2024, 3, 5)),
    (9, "new", 3, "u9", "g1", [], None, dt.datetime(2024, 3, 5)),
    (None, "orphan", 1, None, None, None, None, None),
]


def test_upsert_latest_version_and_idempotence(spark, tmp_path):
    batch = spark.createDataFrame(BATCH, schemas.POST_BATCH)
    merged = {r._id: r for r in Doc.upsert(posts(spark), batch).collect()}
    assert sorted(merged) == [1, 2, 3, 4, 9]
    assert merged[1].likes == 7 and merged[1].tags == ["promo"]
    assert merged[9].likes == 3  # equal updated_at: the greater likes wins, NULL lowest
    assert merged[2].tags is None and merged[2].updated_at is None
    path, first = run_post_upsert(posts(spark), batch, str(tmp_path / "posts"))
    _, second = run_post_upsert(first, batch, str(tmp_path / "posts"))
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, second.collect()), key=repr)
    rejects = spark.read.parquet(str(tmp_path / "posts" / "rejects"))
    assert [r.author for r in rejects.collect()] == ["orphan", "orphan"]


def test_json_lines_round_trip_and_misfits(spark, tmp_path):
    # Made-up posts with quotes, backslashes, non-ASCII text and microsecond timestamps.
    rows = [(1, 'say "hi" \\ 你好', 5, None, None, "t", dt.datetime(2024, 3, 1, 1, 2, 3, 456789)),
            (2, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.POSTS)
    path = str(tmp_path / "docs")
    write_documents(df, path)
    with open(f"{path}/extra.json", "w", encoding="utf-8") as f:
        f.write('{"_id": "not a number", "author": "x"}\n{broken\n')
    fitting, misfits = split_misfits(read_documents(spark, path, schemas.POSTS))
    assert sorted(map(tuple, fitting.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert misfits.count() == 2


def _model_upsert(posts_rows, batch_rows):
    """Direct model: per non-NULL batch _id, the greatest version by (updated_at, author, likes,
    uid, group_id, tags, extra) with NULL lowest; merged onto the posts by _id."""
    def key(row):
        _, author, likes, uid, group_id, tags, extra, updated_at = row
        def k(v):
            return (0,) if v is None else (1, v)
        return (k(updated_at), k(author), k(likes), k(uid), k(group_id),
                k(tuple(tags) if tags is not None else None),
                k(tuple(k(x) for x in extra) if extra is not None else None))
    best = {}
    for row in batch_rows:
        if row[0] is None:
            continue
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    out = {}
    for p in posts_rows:
        out[p[0]] = (p[0], p[1], p[2], p[3], p[4], p[5], p[6], None, None, None)
    for _id, b in best.items():
        title, created = (out[_id][5], out[_id][6]) if _id in out else (None, None)
        out[_id] = (_id, b[1], b[2], b[3], b[4], title, created, b[5], b[6], b[7])
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["fly", "bee"])),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.sampled_from([[], ["a"], ["a", "b"], ["B"]])),
    st.one_of(st.none(), st.tuples(st.sampled_from(["en", "fr"]), st.one_of(st.none(), st.booleans()))),
    st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)])),
), max_size=12))
def test_upsert_matches_model(spark, versions):
    batch_rows = [(i, a, lk, None, None, tags, extra, ts) for i, a, lk, tags, extra, ts in versions]
    batch = spark.createDataFrame(batch_rows, schemas.POST_BATCH)
    got = {r._id: (r._id, r.author, r.likes, r.uid, r.group_id, r.title, r.created_at, r.tags,
                   tuple(r.extra) if r.extra is not None else None, r.updated_at)
           for r in Doc.upsert(posts(spark), batch).collect()}
    want = _model_upsert(POSTS, batch_rows)
    assert got == want
