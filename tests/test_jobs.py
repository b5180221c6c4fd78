"""Jobs that write their outputs: rosters, propensity model and item factors."""

from __future__ import annotations

import json
import math

from clicktrail.operators.clicks import parse_clicks
from clicktrail.plans.rosters import run_roster_flatten
from clicktrail.sources.tables import read_table


def test_roster_job_writes_members_quarantine_and_mismatches(spark, tables_root, out_dir):
    rosters = read_table(spark, f"{tables_root}/odd", "rosters")
    members = run_roster_flatten(rosters, out_dir)
    assert members.count() > 0
    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except (TypeError, ValueError):
            return False

    bad = sorted(r.roster_id for r in rosters.collect() if not is_object(r.body))
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert sorted(r.roster_id for r in quarantined.collect()) == bad
    assert bad
    assert spark.read.parquet(f"{out_dir}/total_mismatch").columns == [
        "roster_id", "class", "stated_total", "member_count"]
