"""Bulk changes to a document collection held as a DataFrame keyed by ``_id``.

Each operator takes the collection and returns the new collection (and, where a document store
would return it, the affected document), keeping the data effect of the store's insert, find,
update and delete calls. "First match" means the matching document with the smallest ``_id``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _equals(col: str, value: Any) -> Column:
    """Field equals ``value`` exactly; ``None`` selects documents where the field is absent."""
    return F.col(col).eqNullSafe(F.lit(value)) if value is None else (F.col(col) == F.lit(value))


def find(docs: DataFrame, field: str, value: Any) -> DataFrame:
    """Documents whose ``field`` equals ``value``; an absent field never equals a value."""
    return docs.where(F.coalesce(_equals(field, value), F.lit(False)))


def insert(docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Every existing and new document; fields missing from either side are NULL (no merge)."""
    return docs.unionByName(new_docs, allowMissingColumns=True)


def update_many(docs: DataFrame, field: str, match: Any, new_value: Any) -> DataFrame:
    """Set ``field`` to ``new_value`` on every document whose ``field`` equals ``match``."""
    hit = F.coalesce(_equals(field, match), F.lit(False))
    return docs.withColumn(field, F.when(hit, F.lit(new_value)).otherwise(F.col(field))
                           .cast(docs.schema[field].dataType))


def first_match_id(docs: DataFrame, field: str, value: Any) -> Column:
    """Scalar subquery: the smallest ``_id`` among documents matching ``value`` (NULL if none).

    It is evaluated once, before the scan of the collection that uses it.
    """
    return find(docs, field, value).agg(F.min("_id")).scalar()


def increment_first(docs: DataFrame, field: str, value: Any, counter: str = "likes",
                    step: int = 1) -> tuple[DataFrame, DataFrame]:
    """Add ``step`` to ``counter`` of the first match (a NULL counter starts from 0).

    Returns ``(collection, before)``: the new collection, and the matched document as it was
    before the change (no row without a match).
    """
    first = first_match_id(docs, field, value)
    hit = F.coalesce(F.col("_id") == first, F.lit(False))
    counter_type = docs.schema[counter].dataType
    bumped = F.when(hit, (F.coalesce(F.col(counter), F.lit(0)) + F.lit(step)).cast(counter_type)) \
        .otherwise(F.col(counter))
    collection = docs.withColumn(counter, bumped)
    before = docs.where(hit)
    return collection, before


def delete_one(docs: DataFrame, field: str, value: Any) -> DataFrame:
    """The collection without its first document matching ``value``."""
    first = first_match_id(docs, field, value)
    return docs.where(~F.coalesce(F.col("_id") == first, F.lit(False)))


def delete_many(docs: DataFrame, field: str, value: Any) -> DataFrame:
    """The collection without every document matching ``value``; documents lacking it stay."""
    return docs.where(~F.coalesce(_equals(field, value), F.lit(False)))


VERSION_ORDER = ["updated_at", "author", "likes", "uid", "group_id", "tags", "extra"]
BATCH_FIELDS = ["author", "likes", "uid", "group_id", "tags", "extra", "updated_at"]


def latest_versions(batch: DataFrame, order: list[str] = VERSION_ORDER) -> DataFrame:
    """One row per non-NULL ``_id``: its greatest version by ``order`` (NULL lowest).

    ``max`` over a struct compares field by field, arrays and structs element by element, with
    NULL lowest, so equal ``updated_at`` values fall through to the later fields.
    """
    version = F.struct(*[F.col(c) for c in order])
    rest = [c for c in batch.columns if c not in order and c != "_id"]
    picked = (
        batch.where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.max(F.struct(version.alias("v"), *[F.col(c) for c in rest])).alias("_best"))
    )
    return picked.select("_id", *[F.col(f"_best.v.{c}").alias(c) for c in order],
                         *[F.col(f"_best.{c}").alias(c) for c in rest])


def upsert(collection: DataFrame, batch: DataFrame, batch_fields: list[str] = BATCH_FIELDS) -> DataFrame:
    """Merge ``batch`` into ``collection`` by ``_id``, the latest batch version winning.

    A batch ``_id`` takes every ``batch_fields`` value from its chosen version (NULLs included)
    and keeps the collection's other fields; collection-only ids keep their row with the batch
    fields NULL (or their earlier values when the collection already has them). Applying the
    same batch twice gives the same collection. Rows with NULL ``_id`` are not merged.
    """
    chosen = latest_versions(batch)
    coll_cols = collection.columns
    merged_cols = list(dict.fromkeys(coll_cols + batch_fields))
    c = collection.alias("c")
    b = chosen.select("_id", *batch_fields).withColumn("_in_batch", F.lit(True)).alias("b")
    joined = c.join(b, F.col("c._id") == F.col("b._id"), "full_outer")
    out = []
    for name in merged_cols:
        if name == "_id":
            out.append(F.coalesce(F.col("b._id"), F.col("c._id")).alias("_id"))
        elif name in batch_fields:
            old = F.col(f"c.{name}") if name in coll_cols else F.lit(None).cast(chosen.schema[name].dataType)
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{name}")).otherwise(old).alias(name))
        else:
            out.append(F.col(f"c.{name}").alias(name))
    return joined.select(*out)


def null_id_rows(batch: DataFrame) -> DataFrame:
    """Batch rows that cannot be merged because ``_id`` is NULL."""
    return batch.where(F.col("_id").isNull())


VERSION_FIELDS = ["author", "likes", "uid", "group_id", "tags", "extra"]


def unversioned_rows(batch: DataFrame) -> DataFrame:
    """Batch rows that belong to no point of a history: ``_id`` or ``updated_at`` is NULL."""
    return batch.where(F.col("_id").isNull() | F.col("updated_at").isNull())


def version_history(collection: DataFrame, batch: DataFrame) -> DataFrame:
    """Every state of each document and the time it held: ``(_id, valid_from, valid_to, *VERSION_FIELDS)``.

    The collection's row comes first, with ``valid_from`` NULL, then the batch versions by ``updated_at``; of
    several at one time the one :func:`upsert` would choose counts. A version that changes nothing has no row.
    ``valid_to`` is the next state's ``valid_from``, NULL for the last. Rows without ``_id`` or time are left out.
    """
    state = F.struct(*VERSION_FIELDS)
    changes = (
        batch.where(F.col("_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("_id", F.col("updated_at").alias("valid_from")).agg(F.max(state).alias("state"))
    )
    missing = {f: F.lit(None).cast(batch.schema[f].dataType) for f in VERSION_FIELDS if f not in collection.columns}
    first = collection.withColumns(missing).select(
        "_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), state.alias("state"))
    in_time = Window.partitionBy("_id").orderBy("valid_from")
    return (
        first.unionByName(changes)
        .withColumn("same", F.lag("state").over(in_time).eqNullSafe(F.col("state"))).where("NOT same")
        .select("_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")
    )
