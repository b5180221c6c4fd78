"""Roster JSON operators and date expressions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clicktrail.functions import dates as D
from clicktrail.operators import nested as N
from clicktrail.sources.schemas import PUPILS

ROSTERS = [
    (1, '{"members":[{"score":7.5,"name":"Ünal"},5,null,{"age":"11","club":"chess"}],"class":"4c","total":4}'),
    (2, '{"class":"B","total":"3","members":[{"name":"x","age":"7"},{"name":null,"age":8,"score":1}]}'),
    (3, '{"class":"C","total":1,"members":[{"na'),
    (4, '{"class":"D","school":"s"}'),
]


def rosters(spark):
    return spark.createDataFrame(ROSTERS, "roster_id long, body string")


def test_top_fields(spark):
    got = {r.roster_id: (r["class"], r.total) for r in N.top_fields(rosters(spark)).collect()}
    assert got == {1: ("4c", "4"), 2: ("B", "3"), 3: (None, None), 4: ("D", None)}


def test_flatten_and_mismatch(spark):
    parsed = N.parse_rosters(rosters(spark))
    members = N.flatten_members(parsed).orderBy("roster_id", "idx").collect()
    assert [(r.roster_id, r.idx, r.name, r.age, r.score) for r in members] == [
        (1, 0, "Ünal", None, "7.5"), (1, 1, None, None, None), (1, 2, None, None, None), (1, 3, None, "11", None),
        (2, 0, "x", "7", None), (2, 1, None, "8", "1")]
    mism = {r.roster_id: (r.stated_total, r.member_count) for r in N.total_mismatches(parsed).collect()}
    assert mism == {2: ("3", 2), 4: (None, 0)}
    assert [r.roster_id for r in N.invalid_rosters(rosters(spark)).collect()] == [3]


# Made up for the test and broken on purpose.
@pytest.mark.parametrize("body", [
    '{"class":"x"} trailing', '{"class":"x"}}', '{"class":"x"}{"class":"y"}', "{'class':'x'}", '{"class":"a\tb"}',
    '[{"class":"x"}]', '"text"', "", None, '{"class":"x"},"end":1,"more":{}', '{"class":"x"},"end":1}',
])
def test_bodies_that_are_no_json_object(spark, body):
    rows = spark.createDataFrame([(1, body)], "roster_id long, body string")
    assert N.parse_rosters(rows).count() == 0 and N.invalid_rosters(rows).count() == 1


def test_days_and_times_in_a_zone_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), "2024-03-05\n")], "ts timestamp_ntz, day string")
        assert tuple(df.select(D.short_text("ts"), D.long_text("ts"), D.is_valid_day("day")).first()) == (
            "2024-03-10 02:30:00", "Sun Mar 10 02:30:00 UTC 2024", False)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_build_documents(spark):
    pupils = spark.createDataFrame(
        [(1, "c", "b", 9, None), (2, "c", "a", None, 3), (3, "c", None, 5, 5), (4, "c", "a", 1, 2),
         (5, "d", 'q"\\', 1, 1)], PUPILS)
    docs = {r["class"]: (r.total, r.doc) for r in N.build_documents(pupils).collect()}
    assert docs["c"][0] == 4
    assert docs["c"][1] == ('{"class":"c","total":4,"members":[{"age":5,"score":5},'
                            '{"name":"a","score":3},{"name":"a","age":1,"score":2},{"name":"b","age":9}]}')
    assert json.loads(docs["d"][1])["members"][0]["name"] == 'q"\\'


def test_score_stats(spark):
    pupils = spark.createDataFrame([(1, "c", "a", 9, None), (2, "c", "b", 1, 4), (3, "c", "e", 1, 6)], PUPILS)
    r = N.score_stats(pupils).first()
    assert (r.pupils, r.scored, r.mean_score, r.min_score, r.max_score) == (3, 2, 5.0, 4, 6)


def test_timestamp_layouts_and_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2009, 6, 12, 15, 4, 5, 120000),), (dt.datetime(2024, 1, 7, 0, 30),),
                                (None,)], "ts timestamp_ntz")
    rows = df.select(D.short_text("ts"), D.long_text("ts"), *D.calendar_fields("ts").values()).collect()
    assert tuple(rows[0]) == ("2009-06-12 03:04:05", "Fri Jun 12 15:04:05 UTC 2009", 2009, 6, 12, 15, 4, 5, 6)
    assert tuple(rows[1])[:2] == ("2024-01-07 12:30:00", "Sun Jan 07 00:30:00 UTC 2024")
    assert tuple(rows[1])[-1] == 1
    assert all(v is None for v in rows[2])


def test_set_date_keeps_time_and_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 57, 71944),)], "ts timestamp_ntz")
    assert df.select(D.with_date("ts", 2009, 6, 12)).first()[0] == dt.datetime(2009, 6, 12, 23, 59, 57, 71944)
    with pytest.raises(Exception):
        df.select(D.with_date("ts", 2009, 2, 30)).collect()


def test_previous_day(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-01-01",), ("2024/03/05",), ("2024-02-30",)], "day string")
    prev_date, prev_day = D.previous_day("day")
    got = [tuple(r) for r in df.select(prev_date, prev_day).collect()]
    assert got == [(dt.date(2024, 2, 29), "2024-02-29"), (dt.date(2023, 12, 31), "2023-12-31"), (None, None), (None, None)]
    assert D.report_day("2024-03-01") == dt.date(2024, 2, 29)
