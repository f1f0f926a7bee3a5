"""Match report analyses against their SQL statements, on clean and odd tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchlens import catalog
from matchlens.plans import reports
from matchlens.plans.tables import GameTables
from matchlens.streaming import report_feed
from tests.helpers import GAME_TABLES, assert_same

TABLES = (*GAME_TABLES, "match_reports")

PICKS_SQL = f"WITH {reports._CURRENT} SELECT count(*) AS count FROM rp"


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
@pytest.mark.parametrize(
    "query,sql",
    [(catalog.daily_hero_trends, reports.DAILY_HERO_TRENDS_SQL), (catalog.cluster_peak_load, reports.CLUSTER_PEAK_LOAD_SQL)],
)
def test_batch_results(spark, request, folder, query, sql):
    folder = request.getfixturevalue(folder)
    assert_same(query(spark, folder), sql, folder, tables=TABLES)


def test_feed_survives_a_restart(spark, small_folder, scratch):
    tables = GameTables.from_parquet(spark, small_folder)
    rows = spark.read.parquet(f"{small_folder}/match_reports.parquet")
    for i, part in enumerate(["report_id % 2 = 0", "report_id % 2 = 1"]):  # the second half corrects and precedes the first
        rows.where(part).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        report_feed.ingest_reports(spark, tables, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/state")
    got = report_feed.read_reported(spark, f"{scratch}/out", "matches").drop("radiant", "dire", "part")
    assert_same(got, reports.CURRENT_MATCH_REPORTS_SQL, small_folder, tables=TABLES)
    unusable = rows.where("match_key IS NULL OR started_at IS NULL").count()
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == unusable


def test_a_few_new_reports_rewrite_only_their_parts(spark, small_folder, scratch, monkeypatch):
    tables = GameTables.from_parquet(spark, small_folder)
    rows, out = spark.read.parquet(f"{small_folder}/match_reports.parquet"), f"{scratch}/out"
    take = lambda: report_feed.ingest_reports(spark, tables, f"{scratch}/in/*", out, f"{scratch}/state", parts=16)
    matches = lambda: report_feed.read_reported(spark, out, "matches")
    rows.coalesce(1).write.parquet(f"{scratch}/in/0")
    take()
    before = matches().orderBy("match_key").collect()
    one = before[0]
    # A made-up correction of one match.
    later = rows.where(F.col("report_id") == one["report_id"]).withColumns({"report_id": F.lit(10**9), "winner": F.lit("?")})
    later.coalesce(1).write.parquet(f"{scratch}/in/1")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # a stop before the last table is written changes nothing for readers
        patch.setattr(report_feed, "report_picks", stop)
        with pytest.raises(KeyboardInterrupt):
            take()
    assert matches().orderBy("match_key").collect() == before
    take()
    after = matches().orderBy("match_key").collect()
    assert after[1:] == before[1:] and (after[0]["report_id"], after[0]["reports"], after[0]["winner"]) == (10**9, one["reports"] + 1, "draw")
    written = spark.read.parquet(f"{out}/matches").where("run = 1").select("part").distinct().collect()
    assert [r["part"] for r in written] == [one["part"]]
    picks = report_feed.read_reported(spark, out, "picks")
    assert_same(picks.groupBy().count(), PICKS_SQL, small_folder, tables=TABLES)


def test_hourly_plays_survive_a_restart(spark, small_folder, scratch):
    tables = GameTables.from_parquet(spark, small_folder)
    rows = spark.read.parquet(f"{small_folder}/match_reports.parquet")
    middle = rows.agg({"report_id": "avg"}).first()[0]
    for i, part in enumerate([f"report_id <= {middle}", f"report_id > {middle}"]):
        rows.where(part).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        got = report_feed.hourly_region_plays(spark, tables, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/state")
    assert_same(got, report_feed.HOURLY_REGION_PLAYS_SQL, small_folder, tables=TABLES)


def test_hourly_plays_go_by_each_report_s_own_times(spark, small_folder, scratch):
    # Made-up reports: some come long before the match they tell of, or after one with a clock far ahead.
    tables = GameTables.from_parquet(spark, small_folder)
    mode = tables.lobbies.agg(F.max("id")).first()[0] + 1
    cluster = tables.clusters.agg(F.min("id")).first()[0]
    hour = datetime(2024, 5, 20, 18)
    times = [
        (1, hour - timedelta(days=9), hour),  # nine days early
        (2, hour + timedelta(days=60), hour + timedelta(days=59)),  # a clock two months ahead
        (1, hour + timedelta(hours=1), hour),  # the first match again
        (3, hour + timedelta(hours=2), hour + timedelta(minutes=59)),  # in time by its own start
        (4, hour + timedelta(days=3, seconds=1), hour),  # a second too late
        (1, hour + timedelta(days=3), hour),
    ]
    rows = [(i, key, at, start, 60, "1", str(cluster), str(mode), None, None) for i, (key, at, start) in enumerate(times)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], report_feed.REPORT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        got = report_feed.hourly_region_plays(spark, tables, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/state")
    assert {r["hour_start"]: r["matches"] for r in got.collect()} == {hour: 2, hour + timedelta(days=59): 1}
