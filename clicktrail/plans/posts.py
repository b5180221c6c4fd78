"""Jobs over the post collection (``posts``) and batches of new or changed posts (``post_batch``).

Queries take ``(spark, tables_dir)``; ``run_*`` jobs write new collection versions. ``*_SQL``
constants restate each query for DuckDB.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import documents as Doc
from clicktrail.sources import schemas
from clicktrail.sources.documents import read_documents, split_misfits, write_documents
from clicktrail.sources.tables import read_table
from clicktrail.sources.workspace import fresh_dir

POST_COLUMNS = "_id, author, likes, uid, group_id, title, created_at"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_batch")


def post_collection_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts merged with the batch by ``_id``, latest version winning."""
    return Doc.upsert(_posts(spark, tables_dir), _batch(spark, tables_dir))


POST_COLLECTION_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY
    updated_at DESC NULLS LAST, author DESC NULLS LAST, likes DESC NULLS LAST, uid DESC NULLS LAST,
    group_id DESC NULLS LAST, tags DESC NULLS LAST, extra IS NULL, extra.lang DESC NULLS LAST,
    extra.pinned DESC NULLS LAST) AS rn
  FROM post_batch WHERE _id IS NOT NULL),
b AS (SELECT * FROM ranked WHERE rn = 1)
SELECT coalesce(b._id, p._id) AS _id,
  CASE WHEN b._id IS NOT NULL THEN b.author ELSE p.author END AS author,
  CASE WHEN b._id IS NOT NULL THEN b.likes ELSE p.likes END AS likes,
  CASE WHEN b._id IS NOT NULL THEN b.uid ELSE p.uid END AS uid,
  CASE WHEN b._id IS NOT NULL THEN b.group_id ELSE p.group_id END AS group_id,
  p.title, p.created_at, b.tags, b.extra, b.updated_at
FROM posts p FULL OUTER JOIN b ON p._id = b._id
"""


def run_post_upsert(collection: DataFrame, batch: DataFrame, collection_root: str) -> tuple[str, DataFrame]:
    """Merge ``batch`` into ``collection`` and write the result as a new version.

    The new version goes to ``collection_root/version=<id>``, never over the folder being read;
    batch rows with a NULL ``_id`` go to ``collection_root/rejects/version=<id>``. Returns the
    new version's path and the merged collection read back from it.
    """
    spark = collection.sparkSession
    version = uuid.uuid4().hex
    path = f"{collection_root}/version={version}"
    Doc.null_id_rows(batch).write.mode("error").parquet(f"{collection_root}/rejects/version={version}")
    Doc.upsert(collection, batch).write.mode("error").parquet(path)
    return path, spark.read.parquet(path)


def run_post_history(collection: DataFrame, batch: DataFrame, history_root: str) -> DataFrame:
    """Write every state the posts have been in as a new table ``history_root/version=<id>`` and return it.

    Batch rows without ``_id`` or ``updated_at`` go to ``history_root/rejects/version=<id>`` first.
    """
    version = uuid.uuid4().hex
    path = f"{history_root}/version={version}"
    Doc.unversioned_rows(batch).write.mode("error").parquet(f"{history_root}/rejects/version={version}")
    Doc.version_history(collection, batch).write.mode("error").parquet(path)
    return collection.sparkSession.read.parquet(path)


def post_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state a post has been in and the time it held, to match actions with posts as they were."""
    return run_post_history(_posts(spark, tables_dir), _batch(spark, tables_dir), fresh_dir(spark, "post-history"))


POST_VERSION_HISTORY_SQL = """
WITH b AS (
  SELECT * FROM post_batch WHERE _id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id, updated_at ORDER BY
    author DESC NULLS LAST, likes DESC NULLS LAST, uid DESC NULLS LAST, group_id DESC NULLS LAST,
    tags DESC NULLS LAST, extra IS NULL, extra.lang DESC NULLS LAST, extra.pinned DESC NULLS LAST) = 1),
v AS (
  SELECT _id, NULL::TIMESTAMP AS valid_from, author, likes, uid, group_id, NULL::VARCHAR[] AS tags,
         NULL::STRUCT(lang VARCHAR, pinned BOOLEAN) AS extra FROM posts
  UNION ALL SELECT _id, updated_at, author, likes, uid, group_id, tags, extra FROM b),
t AS (SELECT *, to_json([author, likes::VARCHAR, uid, group_id, to_json(tags)::VARCHAR, to_json(extra)::VARCHAR]) AS state FROM v),
c AS (
  SELECT * FROM t QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY _id ORDER BY valid_from NULLS FIRST))
SELECT _id, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY valid_from NULLS FIRST) AS valid_to,
       author, likes, uid, group_id, tags, extra
FROM c
"""


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts written as JSON-lines documents to a fresh folder and read back with the schema."""
    path = fresh_dir(spark, "posts-documents")
    write_documents(_posts(spark, tables_dir), path, mode="error")
    fitting, _ = split_misfits(read_documents(spark, path, schemas.POSTS))
    return fitting


SCAN_DOCUMENTS_SQL = f"SELECT {POST_COLUMNS} FROM posts"


def document_misfits(spark: SparkSession, path: str) -> DataFrame:
    """Documents under ``path`` that do not fit the posts schema, with their raw text."""
    _, misfits = split_misfits(read_documents(spark, path, schemas.POSTS))
    return misfits


def find_documents(spark: SparkSession, tables_dir: str, field: str = "author",
                   value: Any = "fly") -> DataFrame:
    """Posts whose ``field`` equals ``value`` exactly."""
    return Doc.find(_posts(spark, tables_dir), field, value)


FIND_DOCUMENTS_SQL = f"SELECT {POST_COLUMNS} FROM posts WHERE author = 'fly'"


def insert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post and every batch row, columns united by name."""
    return Doc.insert(_posts(spark, tables_dir), _batch(spark, tables_dir))


INSERT_DOCUMENTS_SQL = f"""
SELECT {POST_COLUMNS}, NULL::VARCHAR[] AS tags, NULL::STRUCT(lang VARCHAR, pinned BOOLEAN) AS extra,
       NULL::TIMESTAMP AS updated_at FROM posts
UNION ALL
SELECT _id, author, likes, uid, group_id, NULL AS title, NULL::TIMESTAMP AS created_at, tags, extra, updated_at
FROM post_batch
"""


def update_many(spark: SparkSession, tables_dir: str, match: int = 100, new_value: int = 200) -> DataFrame:
    """Posts with ``likes`` equal to ``match`` set to ``new_value``."""
    return Doc.update_many(_posts(spark, tables_dir), "likes", match, new_value)


UPDATE_MANY_SQL = """
SELECT _id, author, CASE WHEN likes = 100 THEN 200 ELSE likes END AS likes, uid, group_id, title, created_at
FROM posts
"""


def increment_first(spark: SparkSession, tables_dir: str, author: str = "fly", step: int = 1) -> DataFrame:
    """Posts with the first post by ``author`` (smallest ``_id``) having ``likes`` increased."""
    collection, _ = Doc.increment_first(_posts(spark, tables_dir), "author", author, "likes", step)
    return collection


INCREMENT_FIRST_SQL = """
SELECT _id, author,
  CASE WHEN _id = (SELECT min(_id) FROM posts WHERE author = 'fly') THEN coalesce(likes, 0) + 1
       ELSE likes END AS likes,
  uid, group_id, title, created_at
FROM posts
"""


def increment_first_before(spark: SparkSession, tables_dir: str, author: str = "fly") -> DataFrame:
    """The post ``increment_first`` changes, as it was before (no row without a match)."""
    _, before = Doc.increment_first(_posts(spark, tables_dir), "author", author)
    return before


INCREMENT_FIRST_BEFORE_SQL = f"""
SELECT {POST_COLUMNS} FROM posts WHERE _id = (SELECT min(_id) FROM posts WHERE author = 'fly')
"""


def delete_one(spark: SparkSession, tables_dir: str, likes: int = 200) -> DataFrame:
    """Posts without the first post whose ``likes`` equals ``likes``."""
    return Doc.delete_one(_posts(spark, tables_dir), "likes", likes)


DELETE_ONE_SQL = f"""
SELECT {POST_COLUMNS} FROM posts
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM posts WHERE likes = 200)
"""


def delete_many(spark: SparkSession, tables_dir: str, likes: int = 200) -> DataFrame:
    """Posts without every post whose ``likes`` equals ``likes``; NULL likes stay."""
    return Doc.delete_many(_posts(spark, tables_dir), "likes", likes)


DELETE_MANY_SQL = f"SELECT {POST_COLUMNS} FROM posts WHERE likes IS NULL OR likes <> 200"


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total likes per author (NULL author its own row)."""
    return _posts(spark, tables_dir).groupBy("author").agg(F.sum("likes").alias("likes_sum"))


SUM_BY_KEY_SQL = "SELECT author, CAST(sum(likes) AS BIGINT) AS likes_sum FROM posts GROUP BY author"


def group_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: posts, distinct posters and total likes."""
    return (
        _posts(spark, tables_dir).where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("uid").alias("posters"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes_sum"),
        )
    )


GROUP_ACTIVITY_SQL = """
SELECT group_id, count(*) AS posts, count(DISTINCT uid) AS posters,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes_sum
FROM posts WHERE group_id IS NOT NULL GROUP BY group_id
"""

# Example values appended to the author list by default.
APPENDED_VALUES = ("make", "jack", "howk")


def append_rows(spark: SparkSession, tables_dir: str,
                values: Sequence[str] = APPENDED_VALUES) -> DataFrame:
    """The author values of the posts followed by ``values``, duplicates kept."""
    extra = spark.createDataFrame([(v,) for v in values], "value string")
    return _posts(spark, tables_dir).select(F.col("author").alias("value")).unionByName(extra)


APPEND_ROWS_SQL = "SELECT author AS value FROM posts UNION ALL SELECT unnest(['make', 'jack', 'howk'])"
