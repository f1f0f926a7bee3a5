"""Alarms of silent clusters over reports made up for these tests, in batches and after restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from matchlens.plans.tables import GameTables
from matchlens.streaming import silences
from matchlens.streaming.report_feed import REPORT_SCHEMA

START = datetime(2024, 3, 31, 0, 30)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def test_alarms_are_raised_while_the_silence_lasts(spark, scratch):
    clusters = spark.createDataFrame([(1, "North"), (2, "South")], "id bigint, name string")
    tables = GameTables(clusters, clusters, clusters, clusters)
    waves = [
        [(0, " 1 "), (0, "2"), (60, "1"), (59, "x")],  # exactly an hour is no silence
        [(120.5, None)],  # no cluster, but time passes
        [(121, "9"), (300, "2"), (300, "2")],
        [],
        [(301, "1"), (361, "1"), (361, "2")],
    ]
    expected = [
        set(),
        {(1, "North", at(60), None), (2, "South", at(0), None)},
        {(1, "North", at(60), None), (2, "South", at(0), at(300))},
        {(1, "North", at(60), None), (2, "South", at(0), at(300))},
        {(1, "North", at(60), at(301)), (2, "South", at(0), at(300)), (2, "South", at(300), at(361))},
    ]
    for n, (wave, want) in enumerate(zip(waves, expected)):
        reports = spark.createDataFrame([(at(m), c) for m, c in wave], "received_at timestamp_ntz, cluster_id string")
        names = [f.split()[0] for f in REPORT_SCHEMA.split(", ")]
        kinds = dict(f.split() for f in REPORT_SCHEMA.split(", "))
        full = reports.select(*[F.col(c) if c in reports.columns else F.lit(None).cast(kinds[c]).alias(c) for c in names])
        full.write.parquet(f"{scratch}/reports/{n}")
        got = silences.watch_clusters(spark, tables, f"{scratch}/reports/*", f"{scratch}/out", f"{scratch}/progress")
        assert {tuple(r) for r in got.collect()} == want, n
