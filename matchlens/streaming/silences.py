"""Alarms for server clusters that stop reporting, while they are still silent.

A silence is a time of more than an hour between one report of a cluster and its
next. Two reports within the same clock hour are never that far apart, so a batch
is first reduced to each cluster's first and last report per hour, which costs no
more for a cluster with a third of all reports, and only those are put in order.

Between batches only the time of each cluster's last report is kept. Every batch
writes its own ``batch_id=<n>`` folders, so a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.codes import parse_base10
from matchlens.plans.tables import GameTables
from matchlens.sources.storage import exists
from matchlens.streaming.report_feed import catch_up, read_report_stream

LONGEST_PAUSE = "INTERVAL '60' MINUTE"
LAST_SCHEMA = "cluster_id bigint, last timestamp_ntz, now timestamp_ntz"
ALARM_SCHEMA = "cluster_id bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz"


def _silent(since: Column, until: Column) -> Column:
    return until > since + F.expr(LONGEST_PAUSE)


def _hourly_spans(reports: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each known cluster's first and last report per hour."""
    known = reports.join(clusters, parse_base10("cluster_id") == clusters["__cluster_key"])
    hour = [F.to_date("received_at").alias("_day"), F.hour("received_at").alias("_hour")]
    spans = known.groupBy(F.col("__cluster_key").alias("cluster_id"), *hour)
    return spans.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("_day", "_hour")


def read_silences(spark: SparkSession, tables: GameTables, out: str) -> DataFrame:
    """Every silence so far: cluster_id, region, silent_from and resumed_at, null while it lasts."""
    path = f"{out}/alarms"
    alarms = spark.read.schema(ALARM_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], ALARM_SCHEMA)
    silences = alarms.groupBy("cluster_id", "silent_from").agg(F.max("resumed_at").alias("resumed_at"))
    clusters = tables.cluster_lookup()
    named = silences.join(clusters, silences["cluster_id"] == clusters["__cluster_key"])
    return named.select("cluster_id", "region", "silent_from", "resumed_at")


def watch_clusters(spark: SparkSession, tables: GameTables, source: str, out: str, checkpoint: str) -> DataFrame:
    """Take all new reports, raise and end alarms, and return every silence so far (see ``read_silences``).

    Reports arrive in order of ``received_at``; within a batch their order doesn't
    matter. Time passes with every report, also with those of unknown clusters. An
    alarm is written by the first batch that reaches more than an hour past a
    cluster's last report, and once more, with its end, when the cluster reports again.
    """
    clusters = tables.cluster_lookup()

    def add(batch: DataFrame, batch_id: int) -> None:
        before = spark.createDataFrame([], LAST_SCHEMA)
        if batch_id:
            before = spark.read.schema(LAST_SCHEMA).parquet(f"{out}/last/batch_id={batch_id - 1}")
        reached = before.agg(F.max("now")).first()[0]
        now = max((t for t in (reached, batch.agg(F.max("received_at")).first()[0]) if t is not None), default=None)
        moment = lambda t: F.lit(t).cast("timestamp_ntz")

        known = before.where("cluster_id IS NOT NULL").select("cluster_id", F.col("last").alias("first"), "last")
        own = f"{out}/spans/batch_id={batch_id}"
        _hourly_spans(batch, clusters).unionByName(known).write.mode("overwrite").parquet(own)
        spans = spark.read.schema("cluster_id bigint, first timestamp_ntz, last timestamp_ntz").parquet(own)

        in_order = Window.partitionBy("cluster_id").orderBy("first", "last")
        ended = spans.select("cluster_id", F.lag("last").over(in_order).alias("silent_from"), F.col("first").alias("resumed_at"))
        last = spans.groupBy("cluster_id").agg(F.max("last").alias("last"))
        already = F.coalesce(_silent(F.col("last"), moment(reached)), F.lit(False))
        begun = last.where(_silent(F.col("last"), moment(now)) & ~already)
        alarms = ended.where(_silent(F.col("silent_from"), F.col("resumed_at"))).unionByName(
            begun.select("cluster_id", F.col("last").alias("silent_from"), moment(None).alias("resumed_at"))
        )
        alarms.coalesce(1).write.mode("overwrite").parquet(f"{out}/alarms/batch_id={batch_id}")
        # A row without a cluster keeps the time when no known cluster has reported yet.
        clock = spark.range(1).select(F.lit(None).cast("bigint").alias("cluster_id"), moment(None).alias("last"))
        state = last.unionByName(clock).withColumn("now", moment(now))
        state.coalesce(1).write.mode("overwrite").parquet(f"{out}/last/batch_id={batch_id}")

    catch_up(read_report_stream(spark, source), checkpoint, add)
    return read_silences(spark, tables, out)


SILENT_CLUSTERS_SQL = r"""
WITH told AS (
  SELECT c.id AS cluster_id, c.name AS region, received_at AS silent_from,
         lead(received_at) OVER (PARTITION BY c.id ORDER BY received_at) AS resumed_at
  FROM match_reports
  JOIN cluster_regions c ON TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = c.id
)
SELECT * FROM told
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM match_reports)) > silent_from + INTERVAL 60 MINUTE"""
