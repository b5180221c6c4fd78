"""Command-line runner for the batch and streaming jobs.

Run with ``spark-submit clicktrail/cli.py <job> ...`` (or ``python -m clicktrail.cli``). Every
job reads tables from ``--tables`` (one Parquet dataset per table) unless it reads a text log or, where
``--action-table`` is offered, a catalog table, and writes under ``--out``. The session's ``spark.checkpoint.dir`` must name a folder all
executors share.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.clicks import parse_clicks
from clicktrail.operators.erasure import COUNTS, inactive_users
from clicktrail.plans import actions, clicks, comments, erasure, kv, models, posts, rosters, sequences, trends, visits
from clicktrail.sources.tables import read_table
from clicktrail.streaming import jobs as streams
from clicktrail.streaming.io import stream_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clicktrail", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, tables: bool = True, catalog: bool = False) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        if catalog:
            source = j.add_mutually_exclusive_group(required=True)
            source.add_argument("--tables", help="folder of Parquet tables")
            source.add_argument("--action-table", help="catalog name of the action table")
        elif tables:
            j.add_argument("--tables", required=True, help="folder of Parquet tables")
        j.add_argument("--out", required=True, help="output folder owned by this job")
        return j

    def document_store(j: argparse.ArgumentParser) -> None:
        j.add_argument("--format", default="json", help="Spark data source that documents are saved with")
        j.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                       help="option of that data source; may be given several times")

    j = job("daily-order-report", "one day's plain orders per position, summary and smart branch", catalog=True)
    j.add_argument("--run-date", required=True, help="yyyy-MM-dd; the report covers the day before")
    document_store(j)
    j = job("orders-to-store", "one day's orders of both branches as dated documents", catalog=True)
    j.add_argument("--run-date", required=True, help="yyyy-MM-dd; the documents cover the day before")
    document_store(j)
    document_store(job("user-profiles", "one profile document per user, in place of earlier ones"))
    document_store(job("next-items", "the items to show each user next, in place of earlier lists"))
    j = job("erase-users", "write all tables with users' data anew, without some users, into a new --out folder")
    who = j.add_mutually_exclusive_group(required=True)
    who.add_argument("--users", help="text file or folder with one user id per line")
    who.add_argument("--inactive-days", type=int, help="erase users without an action for more than so many days")
    job("post-history", "every state of each post and the time it held, as a new table version")
    job("order-backfill", "the daily report for every load day, resumable", catalog=True) \
        .add_argument("--days-per-batch", type=int, default=7)
    job("action-ingest", "validate, deduplicate and partition the action table by day", catalog=True)
    job("click-ingest", "parse the click log into clean and quarantined lines")
    j = job("top-item-report", "top item by distinct users from a text click log", tables=False)
    j.add_argument("--log", required=True, help="folder or glob of click log text files")
    document_store(j)
    j = job("pair-counts", "neighbour-pair counts of a text sequence log", tables=False)
    j.add_argument("--log", required=True, help="folder or glob of sequence text files")
    job("post-upsert", "merge post_batch into posts as a new collection version")
    job("kv-snapshot", "bring the key/value snapshot up to date with kv_writes")
    job("roster-flatten", "flatten roster documents, quarantine unparsable ones")
    job("order-propensity", "fit and save the order propensity model")
    job("item-factors", "fit implicit-feedback factors and recommend unseen items")
    r = job("report", "run one table report and write it as Parquet into a new --out folder")
    r.add_argument("--name", required=True, choices=sorted(REPORTS))
    r.add_argument("--as-of-seq", type=int, default=None,
                   help="kv-snapshot-at: the last write to replay (default: middle of the log)")
    s = job("stream", "start a streaming job over a table folder and run until stopped")
    s.add_argument("--name", required=True, choices=sorted(STREAMS))
    s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    return p


# Reports over the tables, each a function of (spark, tables folder) returning a DataFrame.
REPORTS = {
    "cart-reminders": visits.cart_reminders,
    "click-to-order-latency": actions.click_to_order_latency,
    "comment-keywords": comments.comment_keywords,
    "daily-active-users": actions.daily_active_users,
    "daily-branch-share": actions.daily_branch_share,
    "daily-order-trend": trends.daily_order_trend,
    "daily-orders-by-event-date": actions.daily_orders_by_event_date,
    "frequent-browse-paths": sequences.frequent_browse_paths,
    "hourly-order-profile": actions.hourly_order_profile,
    "key-write-activity": kv.key_write_activity,
    "kv-rejected-writes": kv.kv_rejected_writes,
    "kv-snapshot-at": kv.kv_snapshot_at,
    "late-arrival-report": actions.late_arrival_report,
    "new-and-returning-users": actions.new_and_returning_users,
    "next-item-backtest": sequences.next_item_backtest,
    "order-attribution": visits.order_attribution,
    "order-funnel-by-item": actions.order_funnel_by_item,
    "order-rate-by-position": actions.order_rate_by_position,
    "peak-concurrent-visits": visits.peak_concurrent_visits,
    "reorder-intervals": actions.reorder_intervals,
    "repeat-orders": actions.repeat_orders,
    "smart-recommendation-lift": trends.smart_recommendation_lift,
    "top-items-per-day": actions.top_items_per_day,
    "user-busiest-hour": visits.user_busiest_hour,
    "user-return-rates": actions.user_return_rates,
    "user-sessions": visits.user_sessions,
    "weekly-cohort-retention": trends.weekly_cohort_retention,
}

STREAMS = {
    "click-ingest": ("click_lines", streams.start_click_ingest),
    "distinct-users-per-item": ("click_lines", streams.start_distinct_users_per_item),
    "top-item": ("click_lines", streams.start_top_item),
    "adjacent-pair-counts": ("seq_lines", streams.start_adjacent_pair_counts),
    "kv-snapshot": ("kv_writes", streams.start_kv_snapshot),
    "daily-order-counts": ("action", streams.start_daily_order_counts),
    "action-dedup": ("action", streams.start_action_dedup),
    "daily-active-users": ("action", streams.start_daily_active_users),
    "hourly-orders": ("action", streams.start_hourly_orders_watermarked),
}


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one job; returns a small summary for the log."""
    t = getattr(args, "tables", None)
    options = dict(pair.split("=", 1) for pair in getattr(args, "option", []))

    def action() -> DataFrame:
        name = getattr(args, "action_table", None)
        return spark.table(name) if name else read_table(spark, t, "action")

    if args.job == "daily-order-report":
        rows = actions.run_daily_order_report(action(), args.run_date, args.out, fmt=args.format, options=options)
        return {"rows": rows.count()}
    if args.job == "orders-to-store":
        name = args.action_table or "clicktrail_action"
        if args.tables:
            action().createOrReplaceTempView(name)
        return {"rows": actions.run_daily_orders_to_store(
            spark, name, args.run_date, args.out, args.format, options).count()}
    if args.job == "user-profiles":
        saved = visits.run_user_profiles(
            action(), parse_clicks(read_table(spark, t, "click_lines")), read_table(spark, t, "posts"),
            read_table(spark, t, "kv_writes"), args.out, args.format, options)
        return {"profiles": saved.count()}
    if args.job == "next-items":
        return {"items": sequences.run_user_next_items(action(), read_table(spark, t, "seq_lines"), args.out,
                                                       fmt=args.format, options=options).count()}
    if args.job == "erase-users":
        users = spark.read.text(args.users) if args.users else inactive_users(action(), args.inactive_days)
        return {"users": erasure.run_erase_users({n: read_table(spark, t, n) for n in COUNTS}, users, args.out).count()}
    if args.job == "post-history":
        return {"states": posts.run_post_history(read_table(spark, t, "posts"), read_table(spark, t, "post_batch"),
                                                 args.out).count()}
    if args.job == "order-backfill":
        return {"rows": actions.run_order_backfill(action(), args.out,
                                                   args.days_per_batch).count()}
    if args.job == "action-ingest":
        return {"rows": actions.run_action_ingest(action(), args.out).count()}
    if args.job == "click-ingest":
        return {"rows": clicks.run_click_log_ingest(read_table(spark, t, "click_lines"), args.out).count()}
    if args.job == "top-item-report":
        doc = clicks.run_top_item_report(spark, args.log, args.out, fmt=args.format, options=options)
        return {"document": [r.asDict() for r in doc.collect()]}
    if args.job == "pair-counts":
        sequences.run_adjacent_pair_counts(spark, args.log, args.out)
        return {"written": args.out}
    if args.job == "post-upsert":
        path, _ = posts.run_post_upsert(read_table(spark, t, "posts"), read_table(spark, t, "post_batch"), args.out)
        return {"version": path}
    if args.job == "kv-snapshot":
        path, _ = kv.run_kv_snapshot(read_table(spark, t, "kv_writes"), args.out)
        return {"version": path}
    if args.job == "roster-flatten":
        return {"members": rosters.run_roster_flatten(read_table(spark, t, "rosters"), args.out).count()}
    if args.job == "order-propensity":
        _, loss = models.run_order_propensity(read_table(spark, t, "action"), args.out)
        return {"log_loss": loss}
    if args.job == "item-factors":
        recs = models.run_item_factor_model(parse_clicks(read_table(spark, t, "click_lines")),
                                            read_table(spark, t, "action"), args.out)
        return {"recommendations": recs.count()}
    if args.job == "report":
        extra = {"as_of_seq": args.as_of_seq} if args.name == "kv-snapshot-at" else {}
        REPORTS[args.name](spark, t, **extra).write.mode("error").parquet(args.out)
        return {"rows": spark.read.parquet(args.out).count()}
    if args.job == "stream":
        table, start = STREAMS[args.name]
        queries = start(stream_table(spark, t, table), args.out, available_now=args.available_now)
        for q in queries:
            q.awaitTermination()
        return {"stopped": [q.name or q.id for q in queries]}
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clicktrail-{args.job}").getOrCreate()
    print(json.dumps(run(args, spark), default=str))


if __name__ == "__main__":
    main()
