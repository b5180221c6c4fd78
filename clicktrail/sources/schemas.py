"""Declared schemas of the behaviour-log tables.

Reading with a declared schema keeps jobs stable when a file is missing a column, and lets the
Parquet reader skip schema inference.
"""

from pyspark.sql import types as T

ACTION = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_position", T.StringType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("rec_type", T.IntegerType()),
    T.StructField("day", T.StringType()),
    T.StructField("action_ts", T.TimestampNTZType()),
])

CLICK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEQ_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

COMMENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("uid", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

POST_EXTRA = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("pinned", T.BooleanType()),
])

POST_BATCH = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("uid", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("extra", POST_EXTRA),
    T.StructField("updated_at", T.TimestampNTZType()),
])

KV_WRITES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("cmd", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ROSTERS = T.StructType([
    T.StructField("roster_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

PUPILS = T.StructType([
    T.StructField("pupil_id", T.LongType()),
    T.StructField("class", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])

# Member of a class roster document, every field read as text so that 18 and "18" agree.
ROSTER_MEMBER_TEXT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("score", T.StringType()),
])

# A document of the top-items collection.
TOP_ITEM_DOCUMENT = T.StructType([
    T.StructField("category", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("watch_duration", T.LongType()),
])

TABLES = {
    "action": ACTION,
    "click_lines": CLICK_LINES,
    "seq_lines": SEQ_LINES,
    "comment_lines": COMMENT_LINES,
    "posts": POSTS,
    "post_batch": POST_BATCH,
    "kv_writes": KV_WRITES,
    "rosters": ROSTERS,
    "pupils": PUPILS,
}
