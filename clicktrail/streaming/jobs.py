"""Streaming jobs that keep the batch reports current as logs arrive.

Every ``start_*`` job takes a streaming DataFrame of the raw table and an output folder, starts
its queries with checkpoints under ``out_dir/_checkpoints`` and returns them. Restarting a job
with the same ``out_dir`` resumes from the checkpoints: files already committed are not read
again, and state (distinct sets, counts, list heads) is restored, so nothing is lost or counted
twice. With ``available_now`` the queries process what is there and stop; otherwise they run
until stopped.

Each ``streaming_*`` function of ``(spark, tables_dir)`` runs its job once over a table into a
fresh folder and returns the final result table.

State grows with the distinct keys a job must remember (line ids, item-user pairs, rows for
exact deduplication); for large logs configure the RocksDB state store provider.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators import actions as A
from clicktrail.operators import clicks as C
from clicktrail.operators import keyed as K
from clicktrail.operators import sequences as S
from clicktrail.plans import actions as actions_plan
from clicktrail.plans import clicks as clicks_plan
from clicktrail.plans import kv as kv_plan
from clicktrail.plans import sequences as sequences_plan
from clicktrail.sources.schemas import ACTION
from clicktrail.sources.workspace import fresh_dir
from clicktrail.streaming.io import KeyedTable, run_available, stream_table


def _ck(out_dir: str, name: str) -> str:
    return f"{out_dir}/_checkpoints/{name}"


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _upsert_sink(table: KeyedTable):
    """``foreachBatch`` writer: upsert the batch's changed rows; the batch is read twice (its
    keys and its rows), so it is persisted for the duration of the write."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                table.upsert(batch, batch_id)
        finally:
            batch.unpersist()
    return write


# ---------------------------------------------------------------- click log

def start_click_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Parse click lines into ``out_dir/clean`` and append malformed ones to ``out_dir/rejects``, one
    row per ``line_id`` in both: repeats of a line id delivered later are dropped."""
    parsed = C.with_click_fields(lines)
    clean = (
        parsed.where("valid").select("line_id", "item_id", "uid").dropDuplicates(["line_id"])
        .writeStream.format("parquet").outputMode("append")
    )
    rejects = (
        parsed.where(~F.col("valid")).select("line_id", "line").dropDuplicates(["line_id"])
        .writeStream.format("parquet").outputMode("append")
    )
    return [
        run_available(clean.option("path", f"{out_dir}/clean"), _ck(out_dir, "clean"), available_now),
        run_available(rejects.option("path", f"{out_dir}/rejects"), _ck(out_dir, "rejects"), available_now),
    ]


def streaming_click_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines parsed continuously into a clean table (run over the whole log)."""
    out = fresh_dir(spark, "stream-click-ingest")
    _await(start_click_ingest(stream_table(spark, tables_dir, "click_lines"), out))
    return spark.read.parquet(f"{out}/clean")


def _item_users(lines: DataFrame) -> DataFrame:
    """Streaming distinct users per item: item-user pairs deduplicated in state, then counted."""
    clicks = C.parse_clicks(lines)
    return (
        clicks.select("item_id", "uid").dropDuplicates(["item_id", "uid"])
        .groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    )


def start_distinct_users_per_item(lines: DataFrame, out_dir: str,
                                  available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``out_dir/users`` (item_id, users) current; malformed lines go to ``out_dir/rejects``."""
    table = KeyedTable(f"{out_dir}/users", ["item_id"])
    counts = _item_users(lines).writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
    rejects = (
        C.click_rejects(lines).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/rejects")
    )
    return [
        run_available(counts, _ck(out_dir, "users"), available_now),
        run_available(rejects, _ck(out_dir, "rejects"), available_now),
    ]


def streaming_distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per item maintained over the streamed click log."""
    out = fresh_dir(spark, "stream-item-users")
    _await(start_distinct_users_per_item(stream_table(spark, tables_dir, "click_lines"), out))
    return KeyedTable(f"{out}/users", ["item_id"]).read(spark)


def start_top_item(lines: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the per-item audience in ``out_dir/users`` and the top-item document in
    ``out_dir/top``; the document is rewritten only when the winner or its count changes.

    Audiences only grow, so the winner after a batch is the best of the previous winner and the
    items the batch changed; the full table is never rescanned.
    """
    users = KeyedTable(f"{out_dir}/users", ["item_id"])
    top = KeyedTable(f"{out_dir}/top", ["category"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _write_top(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _write_top(spark, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        users.upsert(batch, batch_id)
        previous = top.read(spark, before=batch_id)
        candidates = batch.select("item_id", "users")
        if previous is not None:
            old = previous.select("item_id", F.col("watch_duration").alias("users"))
            # The previous winner's count may have grown in this batch; take the newest.
            candidates = candidates.unionByName(old.join(candidates, "item_id", "left_anti"))
        best = C.top_item_document(candidates)
        if previous is not None and best.exceptAll(previous.select(*best.columns)).isEmpty():
            return
        top.upsert(best, batch_id)

    counts = _item_users(lines).writeStream.outputMode("update").foreachBatch(write)
    return [run_available(counts, _ck(out_dir, "top"), available_now)]


def streaming_top_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-item document kept current over the streamed click log."""
    out = fresh_dir(spark, "stream-top-item")
    _await(start_top_item(stream_table(spark, tables_dir, "click_lines"), out))
    doc = KeyedTable(f"{out}/top", ["category"]).read(spark)
    if doc is None:
        return spark.createDataFrame([], "category int, item_id string, watch_duration bigint")
    return doc.select("category", "item_id", "watch_duration")


# ---------------------------------------------------------------- browse sequences

def start_adjacent_pair_counts(lines: DataFrame, out_dir: str,
                               available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``out_dir/pairs`` (pair, count) current as sequence lines arrive."""
    table = KeyedTable(f"{out_dir}/pairs", ["pair"])
    counts = S.adjacent_pair_counts(lines, ";", ",")
    q = counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
    return [run_available(q, _ck(out_dir, "pairs"), available_now)]


def streaming_adjacent_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour-pair counts maintained over the streamed sequence log."""
    out = fresh_dir(spark, "stream-pairs")
    _await(start_adjacent_pair_counts(stream_table(spark, tables_dir, "seq_lines"), out))
    result = KeyedTable(f"{out}/pairs", ["pair"]).read(spark)
    return result if result is not None else spark.createDataFrame([], "pair string, count bigint")


# ---------------------------------------------------------------- key/value write log

def _kv_summary(writes: DataFrame) -> DataFrame:
    """Order-free per-key facts of some writes: earliest SET seq, latest SET (seq and value),
    number of pushes and the three newest pushes as ``array<struct<seq, value>>`` (newest first).

    Computed with partial aggregation and a per-task top-3 limit, so a key with a large share of
    the writes never gathers its rows in one place.
    """
    is_set = K.is_cmd("set")
    facts = writes.groupBy("key").agg(
        F.min(F.when(is_set, F.col("seq"))).alias("min_set_seq"),
        F.max(F.when(is_set, F.struct("seq", "value"))).alias("_last_set"),
        F.count_if(K.is_cmd("lpush")).alias("pushes"),
    )
    heads = (
        K.newest_pushes(writes, 0, K.HEAD_SIZE - 1)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "value")), asc=False).alias("head_items"))
    )
    return facts.join(heads, "key", "left").select(
        "key", "min_set_seq", F.col("_last_set.seq").alias("set_seq"),
        F.col("_last_set.value").alias("set_value"), "pushes", "head_items")


def _kv_merge(previous: DataFrame, summary: DataFrame) -> DataFrame:
    """Combine stored per-key facts with those of new writes; every fact merges without order."""
    p, n = previous.alias("p"), summary.alias("n")
    empty = F.array().cast("array<struct<seq:bigint,value:string>>")
    newer_set = F.col("p.set_seq").isNull() | (F.col("n.set_seq") > F.col("p.set_seq"))
    return p.join(n, "key", "right").select(
        "key",
        F.least("p.min_set_seq", "n.min_set_seq").alias("min_set_seq"),
        F.when(newer_set, F.col("n.set_seq")).otherwise(F.col("p.set_seq")).alias("set_seq"),
        F.when(newer_set, F.col("n.set_value")).otherwise(F.col("p.set_value")).alias("set_value"),
        (F.coalesce(F.col("p.pushes"), F.lit(0)) + F.col("n.pushes")).alias("pushes"),
        F.slice(F.sort_array(F.concat(F.coalesce(F.col("p.head_items"), empty),
                                      F.coalesce(F.col("n.head_items"), empty)), asc=False),
                1, K.HEAD_SIZE).alias("head_items"),
    )


def _kv_view(state: DataFrame) -> DataFrame:
    """Store state per key as ``(key, kind, value, length, head)``."""
    is_string = F.col("min_set_seq").isNotNull()
    return state.where(is_string | (F.col("pushes") > 0)).select(
        "key",
        F.when(is_string, F.lit("string")).otherwise(F.lit("list")).alias("kind"),
        F.when(is_string, F.col("set_value")).alias("value"),
        F.when(~is_string, F.col("pushes").cast(T.LongType())).alias("length"),
        F.when(~is_string, F.transform("head_items", lambda e: e["value"])).alias("head"),
    )


def start_kv_snapshot(writes: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the store snapshot current in ``out_dir/snapshot``; :func:`rejected_pushes` reads the
    pushes that the store rejected.

    The seq order of writes, not their arrival, decides the result: the snapshot depends only on
    facts that merge in any order (see :func:`_kv_summary`). Each micro-batch is summarized in the
    JVM, merged with the stored facts of its keys and upserted as a version named by the batch id,
    so a replayed batch rewrites the same version. Every push is kept as ``(key, seq)`` in
    ``out_dir/pushes``, since a SET that arrives later can still turn out to precede it.
    """
    table = KeyedTable(f"{out_dir}/snapshot", ["key"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            previous = table.read(spark, before=batch_id)
            summary = _kv_summary(batch)
            merged = summary if previous is None else _kv_merge(
                previous.select(*summary.columns), summary)
            merged = merged.persist()
            table.upsert(merged.join(_kv_view(merged), "key", "left"), batch_id)
            (batch.where(K.is_cmd("lpush")).select("key", "seq")
             .write.mode("overwrite").parquet(f"{out_dir}/pushes/batch={batch_id:012d}"))
            merged.unpersist()
        finally:
            batch.unpersist()

    q = writes.select("seq", "cmd", "key", "value").writeStream.foreachBatch(write)
    return [run_available(q, _ck(out_dir, "snapshot"), available_now)]


def rejected_pushes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(key, seq)`` of the pushes that :func:`start_kv_snapshot` has seen so far and whose key was
    SET at a smaller ``seq``, whichever of the two arrived first."""
    state = KeyedTable(f"{out_dir}/snapshot", ["key"]).read(spark)
    if state is None:
        return spark.createDataFrame([], "key string, seq bigint")
    return (
        spark.read.parquet(f"{out_dir}/pushes").join(state.select("key", "min_set_seq"), "key")
        .where(F.col("seq") > F.col("min_set_seq")).select("key", "seq")
    )


def streaming_kv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value store snapshot kept current over the streamed write log."""
    out = fresh_dir(spark, "stream-kv")
    _await(start_kv_snapshot(stream_table(spark, tables_dir, "kv_writes"), out))
    result = KeyedTable(f"{out}/snapshot", ["key"]).read(spark)
    if result is None:
        return spark.createDataFrame([], "key string, kind string, value string, length bigint, head array<string>")
    return result.where(F.col("kind").isNotNull()).select("key", "kind", "value", "length", "head")


# ---------------------------------------------------------------- action table

def start_daily_order_counts(action: DataFrame, out_dir: str,
                             available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``out_dir/report`` (date, area_code, order_sum) current: plain orders per valid load
    day and position. The load day decides the group, so no row is ever too late."""
    table = KeyedTable(f"{out_dir}/report", ["date", "area_code"])
    counts = A.plain_order_counts_by_day(action)
    q = counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
    return [run_available(q, _ck(out_dir, "report"), available_now)]


def streaming_daily_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day, per-position plain-order counts maintained over the streamed action table."""
    out = fresh_dir(spark, "stream-daily-orders")
    _await(start_daily_order_counts(stream_table(spark, tables_dir, "action"), out))
    result = KeyedTable(f"{out}/report", ["date", "area_code"]).read(spark)
    if result is None:
        return spark.createDataFrame([], "date date, area_code string, order_sum bigint")
    return result.select("date", "area_code", "order_sum")


def start_action_dedup(action: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Stream valid actions into ``out_dir/clean`` partitioned by day, each distinct row once
    however late its repeat arrives; invalid rows go to ``out_dir/quarantine`` with a reason."""
    clean = (
        action.where(A.is_valid_action()).dropDuplicates()
        .writeStream.format("parquet").outputMode("append").partitionBy("day")
        .option("path", f"{out_dir}/clean")
    )
    quarantine = (
        action.where(~A.is_valid_action()).withColumn("reason", A.invalid_reason(action)).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/quarantine")
    )
    return [
        run_available(clean, _ck(out_dir, "clean"), available_now),
        run_available(quarantine, _ck(out_dir, "quarantine"), available_now),
    ]


def streaming_action_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed action table deduplicated into a clean table."""
    out = fresh_dir(spark, "stream-action-dedup")
    source = stream_table(spark, tables_dir, "action")
    _await(start_action_dedup(source, out))
    return spark.read.schema(ACTION).parquet(f"{out}/clean").select(*source.columns)


def start_daily_active_users(action: DataFrame, out_dir: str,
                             available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``out_dir/users`` (event_date, users) current; late rows count on their event date."""
    table = KeyedTable(f"{out_dir}/users", ["event_date"])
    counts = (
        action.where(F.col("action_ts").isNotNull() & F.col("uid").isNotNull())
        .select(A.event_date().alias("event_date"), "uid")
        .dropDuplicates(["event_date", "uid"])
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("users"))
    )
    q = counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
    return [run_available(q, _ck(out_dir, "users"), available_now)]


def streaming_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per event date maintained over the streamed action table."""
    out = fresh_dir(spark, "stream-dau")
    _await(start_daily_active_users(stream_table(spark, tables_dir, "action"), out))
    result = KeyedTable(f"{out}/users", ["event_date"]).read(spark)
    return result if result is not None else spark.createDataFrame([], "event_date date, users bigint")


def start_hourly_orders_watermarked(action: DataFrame, out_dir: str, delay: str = "2 hours",
                                    available_now: bool = True) -> list[StreamingQuery]:
    """Append finalized hourly order counts by event time to ``out_dir/hourly``.

    An hour is written once the watermark (largest event time seen minus ``delay``) passes its
    end and is never changed afterwards. An order is dropped as too late when its hour had
    already ended before the watermark of the previous micro-batch (Spark judges lateness by the
    previous batch's watermark); one arriving in the very batch that closes its hour still counts.
    Hours still open when the stream stops are not written.

    Watermarks need zoned timestamps, so the wall-clock event time is read in the session time
    zone and the hour bounds are turned back into wall-clock values; with a whole-hour zone
    offset (such as UTC) the windows are the wall-clock hours.
    """
    orders = (
        action.where((F.col("action_type") == A.ORDER) & F.col("action_ts").isNotNull())
        .withColumn("event_time", F.col("action_ts").cast(T.TimestampType()))
    )
    hourly = (
        orders.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("window.start").cast(T.TimestampNTZType()).alias("hour_start"),
                F.col("window.end").cast(T.TimestampNTZType()).alias("hour_end"),
                "orders")
    )
    q = hourly.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/hourly")
    return [run_available(q, _ck(out_dir, "hourly"), available_now)]


def streaming_hourly_orders_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalized hourly order counts of the streamed action table."""
    out = fresh_dir(spark, "stream-hourly")
    _await(start_hourly_orders_watermarked(stream_table(spark, tables_dir, "action"), out))
    return spark.read.parquet(f"{out}/hourly")


# Final results of the streams equal the batch reports over the whole table, so the batch SQL
# states them for DuckDB as well.
STREAMING_CLICK_INGEST_SQL = clicks_plan.CLICK_LOG_INGEST_SQL
STREAMING_DISTINCT_USERS_PER_ITEM_SQL = clicks_plan.DISTINCT_USERS_PER_ITEM_SQL
STREAMING_TOP_ITEM_SQL = clicks_plan.TOP_ITEM_REPORT_SQL
STREAMING_ADJACENT_PAIR_COUNTS_SQL = sequences_plan.ADJACENT_PAIR_COUNTS_SQL
STREAMING_KV_SNAPSHOT_SQL = kv_plan.KV_LOG_SNAPSHOT_SQL
STREAMING_DAILY_ORDER_COUNTS_SQL = actions_plan.DAILY_ORDER_BACKFILL_SQL
STREAMING_ACTION_DEDUP_SQL = actions_plan.ACTION_LOG_INGEST_SQL
STREAMING_DAILY_ACTIVE_USERS_SQL = actions_plan.DAILY_ACTIVE_USERS_SQL
