"""The live feed of match reports: one current record per match, and plays per hour and region.

Every micro-batch writes only its own ``batch_id=<n>`` partitions, so a replayed
batch replaces what it wrote before and a stop at any point changes nothing. Files of
earlier runs stay where they are until the owner of the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.codes import parse_base10
from matchlens.plans.reports import current_reports, report_matches, report_picks, usable
from matchlens.plans.tables import GameTables
from matchlens.sources.storage import exists

REPORT_SCHEMA = (
    "report_id bigint, match_key bigint, received_at timestamp_ntz, started_at timestamp_ntz, duration_s bigint, "
    "winner string, cluster_id string, game_mode string, radiant array<string>, dire array<string>"
)
TABLES = {
    "records": "match_key bigint, reports bigint, " + REPORT_SCHEMA.replace("match_key bigint, ", ""),
    "matches": "match_key bigint, report_id bigint, started_at timestamp_ntz, reports bigint, cluster_id bigint, winner string, lobby string, "
    "radiant array<string>, dire array<string>",
    "picks": "match_key bigint, hero string, team string",
}
PUBLISHED_SCHEMA = "run int, part int, batch_id bigint, parts int"
COUNTED_SCHEMA = "hour_start timestamp_ntz, region string, match_key bigint"
# Reports count until three days after the match began.
LATEST_DAYS = 3


def read_report_stream(spark: SparkSession, source: str) -> DataFrame:
    """Streaming scan of report files."""
    return spark.readStream.schema(REPORT_SCHEMA).parquet(source)


def catch_up(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived to ``batch``, from where the last run with this checkpoint ended."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _published(spark: SparkSession, out: str) -> DataFrame:
    """Which run last wrote each part of the tables, and the batches merged so far."""
    path = f"{out}/published"
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], PUBLISHED_SCHEMA)


def read_reported(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The published rows of ``records`` (current reports), ``matches`` or ``picks``, with their ``part``."""
    schema = f"{TABLES[name]}, run int, part int"
    latest = _published(spark, out).where("part IS NOT NULL").groupBy("part").agg(F.max("run").alias("run"))
    if latest.isEmpty():
        return spark.createDataFrame([], schema).drop("run")
    rows = spark.read.schema(schema).parquet(f"{out}/{name}")
    return rows.join(F.broadcast(latest), ["run", "part"], "left_semi").drop("run")


def _publish(spark: SparkSession, tables: GameTables, out: str, parts: int) -> None:
    """Merge new batches into the parts of the tables that hold their matches.

    A run writes changed parts beside the old ones and names them last, so readers see
    either all of its changes or none; what a stopped run left is overwritten.
    """
    run, batch, first_parts = _published(spark, out).agg(F.max("run"), F.max("batch_id"), F.max("parts")).first()
    run, batch, parts = (0, -1, parts) if run is None else (run + 1, batch, first_parts)
    part = F.pmod(F.xxhash64("match_key"), F.lit(parts)).cast("int")
    arrived = spark.read.schema(f"{TABLES['records']}, batch_id bigint").parquet(f"{out}/reports").where(F.col("batch_id") > batch)
    newest = arrived.agg(F.max("batch_id")).first()[0]
    new = arrived.drop("batch_id").withColumn("part", part)
    changed = [r["part"] for r in new.select("part").distinct().collect()]
    if changed:
        old = read_reported(spark, out, "records").where(F.col("part").isin(changed))
        merged = current_reports(old.unionByName(new))
        _write_parts(merged, f"{out}/records/run={run}")
        records = spark.read.schema(f"{TABLES['records']}, part int").parquet(f"{out}/records/run={run}")
        matches = report_matches(tables, records, "part")
        _write_parts(matches, f"{out}/matches/run={run}")
        _write_parts(report_picks(tables, matches, ("match_key", "part")), f"{out}/picks/run={run}")
        done = spark.createDataFrame([(run, p, newest, parts) for p in changed], PUBLISHED_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{out}/published")


def _write_parts(rows: DataFrame, path: str) -> None:
    rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)


def ingest_reports(spark: SparkSession, tables: GameTables, source: str, out: str, checkpoint: str, parts: int = 64) -> None:
    """Take all new reports, then publish the matches and their picks (see ``read_reported``).

    A batch adds each match's newest report and their number to ``reports``, and
    unusable reports, unchanged, to ``quarantine``. A newer report replaces a match's
    record and picks. The tables are kept in ``parts`` by a hash of the match, as set
    by the first run; a run rewrites only those with new reports.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        current_reports(batch).write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")
        unusable = batch.where(F.col("match_key").isNull() | F.col("started_at").isNull())
        unusable.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    catch_up(read_report_stream(spark, source), checkpoint, add)
    if exists(spark, f"{out}/reports"):
        _publish(spark, tables, out, parts)


def hourly_region_plays(spark: SparkSession, tables: GameTables, source: str, out: str, checkpoint: str) -> DataFrame:
    """Matches per hour of play and region over all reports so far.

    Whether a report counts follows from its own times alone, in whatever order
    reports arrive. A batch stores the matches it is the first to count by day of
    play, and their number. It compares only with the days it has reports for, so
    days that are over cost nothing, and no state grows in memory. The result sums
    the small numbers of all batches.
    """
    lobbies, clusters = tables.lobby_lookup(), tables.cluster_lookup()
    in_time = F.col("received_at") <= F.col("started_at") + F.expr(f"INTERVAL '{LATEST_DAYS}' DAY")
    hour = F.date_trunc("hour", "started_at").cast("timestamp_ntz")
    keys = ["hour_start", "region", "match_key"]

    def add(batch: DataFrame, batch_id: int) -> None:
        counted = (
            usable(batch)
            .where(in_time)
            .join(lobbies, parse_base10("game_mode") == lobbies["__mode_key"])
            .join(clusters, parse_base10("cluster_id") == clusters["__cluster_key"])
            .select(hour.alias("hour_start"), "region", "match_key", F.to_date("started_at").alias("day"))
            .distinct()
        )
        own = f"{out}/counted/batch_id={batch_id}"
        if batch_id:
            days = [r["day"] for r in counted.select("day").distinct().collect()]
            earlier = spark.read.schema(f"{COUNTED_SCHEMA}, day date, batch_id bigint").parquet(f"{out}/counted")
            known = earlier.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            counted = counted.join(known.select(*keys), keys, "left_anti")
        counted.write.mode("overwrite").partitionBy("day").parquet(own)
        added = spark.read.schema(f"{COUNTED_SCHEMA}, day date").parquet(own)
        counts = added.groupBy("hour_start", "region").agg(F.count(F.lit(1)).alias("matches"))
        counts.write.mode("overwrite").parquet(f"{out}/added/batch_id={batch_id}")

    catch_up(read_report_stream(spark, source), checkpoint, add)
    return spark.read.parquet(f"{out}/added").groupBy("hour_start", "region").agg(F.sum("matches").alias("matches"))


HOURLY_REGION_PLAYS_SQL = r"""
SELECT date_trunc('hour', started_at) AS hour_start, c.name AS region, count(DISTINCT match_key) AS matches
FROM match_reports
JOIN lobbies l ON TRY_CAST(NULLIF(regexp_extract(game_mode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = l.id + 1
JOIN cluster_regions c ON TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = c.id
WHERE match_key IS NOT NULL AND received_at <= started_at + INTERVAL 3 DAY
GROUP BY 1, 2"""
