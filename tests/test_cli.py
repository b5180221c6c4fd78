"""The command-line runner drives a job end to end."""

from __future__ import annotations

import argparse
import glob

from clicktrail import cli
from clicktrail.plans.sequences import adjacent_pair_counts
from clicktrail.streaming.io import KeyedTable


def test_daily_report_from_the_command_line(spark, tables_root, out_dir):
    args = cli._parser().parse_args(["daily-order-report", "--tables", f"{tables_root}/sf0.001",
                                     "--out", out_dir, "--run-date", "2024-03-15"])
    assert isinstance(args, argparse.Namespace)
    summary = cli.run(args, spark)
    assert summary["rows"] == spark.read.parquet(f"{out_dir}/report").count() > 0


def test_stream_job_from_the_command_line(spark, tables_root, out_dir):
    args = cli._parser().parse_args(["stream", "--name", "adjacent-pair-counts", "--tables",
                                     f"{tables_root}/sf0.001", "--out", out_dir, "--available-now"])
    cli.run(args, spark)
    want = adjacent_pair_counts(spark, f"{tables_root}/sf0.001")
    got = KeyedTable(f"{out_dir}/pairs", ["pair"]).read(spark)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_daily_report_of_a_catalog_table_into_another_document_format(spark, tables_root, out_dir):
    spark.read.parquet(f"{tables_root}/sf0.001/action.parquet").createOrReplaceTempView("logged_actions")
    cli.run(cli._parser().parse_args([
        "daily-order-report", "--action-table", "logged_actions", "--out", out_dir, "--run-date", "2024-03-15",
        "--format", "orc", "--option", "compression=zlib"]), spark)
    assert [str(r.date) for r in spark.read.orc(f"{out_dir}/summary").collect()] == ["2024-03-14"]
    assert glob.glob(f"{out_dir}/summary/*.zlib.orc")


def test_report_from_the_command_line(spark, tables_root, out_dir):
    from clicktrail.plans.actions import user_return_rates

    target = f"{out_dir}/returns"
    args = cli._parser().parse_args(["report", "--name", "user-return-rates", "--tables",
                                     f"{tables_root}/sf0.001", "--out", target])
    summary = cli.run(args, spark)
    written = spark.read.parquet(target)
    assert summary["rows"] == written.count() > 0
    assert sorted(written.collect()) == sorted(user_return_rates(spark, f"{tables_root}/sf0.001").collect())


def test_snapshot_at_report_from_the_command_line(spark, tables_root, out_dir):
    from clicktrail.plans.kv import kv_snapshot_at

    tables = f"{tables_root}/sf0.001"
    bound = spark.read.parquet(f"{tables}/kv_writes.parquet").agg({"seq": "min"}).first()[0] + 1000
    target = f"{out_dir}/snapshot"
    cli.run(cli._parser().parse_args(["report", "--name", "kv-snapshot-at", "--as-of-seq", str(bound),
                                      "--tables", tables, "--out", target]), spark)
    written = spark.read.parquet(target)
    assert {r.as_of_seq for r in written.collect()} == {bound}
    assert sorted(written.collect()) == sorted(kv_snapshot_at(spark, tables, bound).collect())


def test_orders_and_profiles_saved_from_the_command_line(spark, tables_root, out_dir):
    def run(*args):
        return cli.run(cli._parser().parse_args([*args, "--tables", f"{tables_root}/sf0.001"]), spark)

    orders = run("orders-to-store", "--run-date", "2024-03-15", "--out", f"{out_dir}/orders", "--format", "parquet")
    assert orders["rows"] == spark.read.parquet(f"{out_dir}/orders").count() > 0
    profiles = run("user-profiles", "--out", f"{out_dir}/profiles")
    assert profiles["profiles"] == spark.read.json(f"{out_dir}/profiles").select("uid").distinct().count() > 0


def test_next_items_histories_and_erasure_from_the_command_line(spark, tables_root, out_dir):
    def run(*args):
        return cli.run(cli._parser().parse_args([*args, "--tables", f"{tables_root}/sf0.001"]), spark)

    assert run("next-items", "--out", f"{out_dir}/next")["items"] > 0
    assert run("post-history", "--out", f"{out_dir}/history")["states"] > 0
    assert run("erase-users", "--inactive-days", "7", "--out", f"{out_dir}/kept")["users"] > 0
    # The users erased can be listed in a text file, too.
    spark.read.parquet(f"{out_dir}/kept/erased_users").coalesce(1).write.text(f"{out_dir}/listed")
    run("erase-users", "--users", f"{out_dir}/listed", "--out", f"{out_dir}/same")
    receipts = [sorted(spark.read.parquet(f"{out_dir}/{d}/receipt").collect()) for d in ("kept", "same")]
    assert receipts[0] == receipts[1]
