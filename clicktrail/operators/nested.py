"""Nested JSON roster documents: reading fields, flattening members, and building documents.

A roster is ``{"class": ..., "total": ..., "members": [{"name", "age", "score"}, ...]}``. Values
are read as text, so ``18`` and ``"18"`` agree; a body is valid only when the whole text parses as
a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources.schemas import ROSTER_MEMBER_TEXT

ROSTER_TEXT = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("members", T.ArrayType(T.StringType())),
])
#: A body set between two fields of an object: text behind the body breaks what follows it.
WRAPPED = "d string, end long"
STRICT = {"allowSingleQuotes": "false"}


def is_json_object(body: Column | str) -> Column:
    """True when all of ``body`` is one JSON object under the strict grammar (never NULL).

    The wrapping object must come out with just its own two fields, the last one a hash of the
    body, so a body that closes the wrapping itself or brings in further fields fails too.
    """
    body = F.col(body) if isinstance(body, str) else body
    wrapped = F.concat(F.lit('{"d":'), body, F.lit(',"end":'), F.xxhash64(body), F.lit("}"))
    read = F.from_json(wrapped, WRAPPED, STRICT)
    own_fields = F.json_object_keys(wrapped) == F.array(F.lit("d"), F.lit("end"))
    return F.coalesce((read["end"] == F.xxhash64(body)) & read["d"].startswith("{") & own_fields, F.lit(False))


def _roster(body: Column | str) -> Column:
    """The roster with every field as text; a member that isn't an object has only NULL fields."""
    body = F.col(body) if isinstance(body, str) else body
    doc = F.from_json(body, ROSTER_TEXT, STRICT)
    # As text, a string that holds an object looks like one, so kinds are read from the values themselves.
    # Values that repeat a field have no kind: an array of texts tells them apart well enough.
    kinds = F.transform(F.from_json(body, "members array<variant>", STRICT)["members"], F.schema_of_variant)
    return doc.withField("members", F.zip_with(
        doc["members"], F.coalesce(kinds, F.array().cast("array<string>")),
        lambda m, kind: F.from_json(F.when(F.coalesce(kind.startswith("OBJECT"), F.lit(True)), m), ROSTER_MEMBER_TEXT, STRICT)))


def parse_rosters(rosters: DataFrame, body_col: str = "body") -> DataFrame:
    """Valid roster bodies with ``doc`` = the roster parsed with every field as text."""
    return (
        rosters.where(is_json_object(body_col))
        .withColumn("doc", _roster(body_col))
    )


def invalid_rosters(rosters: DataFrame, body_col: str = "body") -> DataFrame:
    """Rows whose body is not a JSON object."""
    return rosters.where(~is_json_object(body_col))


def top_fields(rosters: DataFrame, body_col: str = "body") -> DataFrame:
    """``(roster_id, class, total)`` as text; NULL for bodies that are not valid JSON objects."""
    doc = F.when(is_json_object(body_col), F.from_json(F.col(body_col), ROSTER_TEXT, STRICT))
    return rosters.select("roster_id", doc["class"].alias("class"), doc["total"].alias("total"))


def flatten_members(parsed: DataFrame) -> DataFrame:
    """One row per member: ``(roster_id, class, idx, name, age, score)``, ``idx`` 0-based."""
    return (
        parsed.select("roster_id", F.col("doc.class").alias("class"),
                      F.posexplode(F.col("doc.members")).alias("idx", "m"))
        .select("roster_id", "class", F.col("idx").cast(T.IntegerType()),
                F.col("m.name").alias("name"), F.col("m.age").alias("age"),
                F.col("m.score").alias("score"))
    )


def total_mismatches(parsed: DataFrame) -> DataFrame:
    """Rosters whose stated total is missing or is not the decimal text of the member count."""
    count = F.coalesce(F.size(F.col("doc.members")), F.lit(0))
    # size() of a NULL array is -1 when legacy sizing is on; members missing counts as 0.
    count = F.when(F.col("doc.members").isNull(), F.lit(0)).otherwise(count).cast(T.IntegerType())
    stated = F.col("doc.total")
    return parsed.select(
        "roster_id", F.col("doc.class").alias("class"), stated.alias("stated_total"),
        count.alias("member_count"),
    ).where(F.col("stated_total").isNull()
            | (F.col("stated_total") != F.col("member_count").cast("string")))


def build_documents(members: DataFrame, group_col: str = "class") -> DataFrame:
    """One JSON roster per group: ``(class, total, doc)`` with members sorted, NULL fields omitted.

    Members sort by name, age, score ascending with NULL first. Each document holds its whole
    group, as a roster must; groups are classes, not unbounded keys.
    """
    member = F.struct("name", "age", "score")
    grouped = members.groupBy(group_col).agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("total"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )
    doc = F.to_json(F.struct(F.col(group_col).alias("class"), "total", "members"))
    return grouped.select(group_col, "total", doc.alias("doc"))


def score_stats(pupils: DataFrame, group_col: str = "class", score_col: str = "score") -> DataFrame:
    """Per group: rows, scored rows, mean, lowest and highest non-NULL score."""
    return pupils.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("pupils"),
        F.count(score_col).alias("scored"),
        F.avg(score_col).alias("mean_score"),
        F.min(score_col).alias("min_score"),
        F.max(score_col).alias("max_score"),
    )
