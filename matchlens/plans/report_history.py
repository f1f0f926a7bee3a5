"""What match reports tell about the past: form before a match, versions of a record, breaks in trends, durations.

Histories are cut into hours or days first. Totals of whole slices are small, so only
they run through time in one window; rows are then placed within their own slice, and a
hero or match with a great share of all rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.codes import decode_winner, parse_base10, win_rate
from matchlens.plans.reports import LONGEST_S, current_reports, report_matches, report_picks, usable
from matchlens.plans.tables import GameTables

QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
#: Size of a duration sketch: its quantiles are then off by about 0.3% of the matches.
SKETCH_K = 1000
BREAK_COST = 1.5


def _ended_at() -> Column:
    """When a match ended; null if its length is unknown or not above 0."""
    length = F.expr(f"least(duration_s, {LONGEST_S}L) * INTERVAL '1' SECOND")
    return F.when(F.col("duration_s") > 0, F.col("started_at") + length)


def hero_form_before_match(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Per pick: the hero's picks, wins and win rate in all matches that had ended when this one began.

    Each pick is a question at its match's start, and an answer to later ones at its
    end. Both are summed by hour; within an hour of a hero they are put in order.
    """
    matches = report_matches(tables, current_reports(reports), "duration_s").withColumn("ended_at", _ended_at())
    picks = report_picks(tables, matches, ("match_key", "started_at", "ended_at", "winner"))
    won = (F.col("team") == F.col("winner")).cast("long")
    begun, ended = F.lit(None).cast("timestamp_ntz"), F.col("ended_at")
    events = picks.select(
        "hero",
        F.inline(
            F.array(
                F.struct(F.col("started_at").alias("at"), F.lit(1).alias("asks"), "match_key", "team", F.lit(0).alias("n"), F.lit(0).cast("long").alias("won"), begun.alias("ended")),
                F.struct(ended.alias("at"), F.lit(0).alias("asks"), "match_key", "team", F.lit(1).alias("n"), won.alias("won"), ended.alias("ended")),
            )
        ),
    ).where("at IS NOT NULL")
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    totals = {"n": F.sum, "won": F.sum, "ended": F.max}
    hours = events.groupBy("hero", "hour").agg(*[f(c).alias(c) for c, f in totals.items()])
    earlier = Window.partitionBy("hero").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hero", "hour", *[f(c).over(earlier).alias(f"{c}_before") for c, f in totals.items()])
    upto = Window.partitionBy("hero", "hour").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.select("hero", "hour", "match_key", "team", "asks", *[f(c).over(upto).alias(c) for c, f in totals.items()])
    both = lambda c: (F.coalesce(f"{c}_before", F.lit(0)) + F.col(c)).cast("long")
    return (
        placed.where("asks = 1")
        .join(hours, ["hero", "hour"])
        .select("match_key", "hero", "team", both("n").alias("earlier_picks"), both("won").alias("earlier_wins"), F.greatest("ended", "ended_before").alias("last_ended_at"))
        .select("match_key", "hero", "team", "earlier_picks", "earlier_wins", win_rate("earlier_wins", "earlier_picks").alias("earlier_win_rate"), "last_ended_at")
    )


def _leading(reports: DataFrame, within: list[str]) -> DataFrame:
    """Reports with a higher ``report_id`` than all received before them in their group."""
    before = Window.partitionBy(*within).orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    return reports.withColumn("_top", F.max("report_id").over(before)).where("_top IS NULL OR report_id > _top").drop("_top")


def match_record_history(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Every version of each match's record, and from when to when it was the known one.

    At any moment the known record is that of the highest ``report_id`` received so far.
    """
    lobbies = tables.lobby_lookup()
    record = ["started_at", "cluster_id", "winner", "lobby"]
    told = usable(reports).withColumn("_mode", parse_base10("game_mode"))
    told = told.join(lobbies, told["_mode"] == lobbies["__mode_key"], "left").select(
        "match_key", "report_id", "received_at", "started_at", parse_base10("cluster_id").alias("cluster_id"), decode_winner("winner").alias("winner"), "lobby"
    )
    moments = told.groupBy("match_key", "received_at").agg(F.max_by(F.struct("report_id", *record), "report_id").alias("_r"))
    moments = moments.select("match_key", "received_at", F.to_date("received_at").alias("_day"), "_r.*")
    known = _leading(_leading(moments, ["match_key", "_day"]), ["match_key"])
    in_turn = Window.partitionBy("match_key").orderBy("received_at")
    now = F.struct(*record)
    changed = known.withColumn("_before", F.lag(now).over(in_turn)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now))
    return changed.select("match_key", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_turn).alias("valid_to"), *record)


def duration_summaries(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Number of matches and a sketch of their durations per region, lobby and day.

    Store these by day: the sketches of new days are added to the old ones, whose reports are not needed again.
    """
    clusters = tables.cluster_lookup()
    timed = report_matches(tables, current_reports(reports), "duration_s").where("duration_s > 0")
    placed = timed.join(clusters, timed["cluster_id"] == clusters["__cluster_key"])
    return placed.groupBy("region", "lobby", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.kll_sketch_agg_bigint("duration_s", F.lit(SKETCH_K)).alias("durations")
    )


def duration_quantiles(summaries: DataFrame) -> DataFrame:
    """Durations that half, 90% and 99% of matches do not exceed: per region, lobby and day, and for each total over them.

    Every total is merged from the sketches of the level below. A null ``day``,
    ``lobby`` or ``region`` stands for all of them.
    """
    levels, keys = [summaries.select("region", "lobby", "day", "matches", "durations")], ["region", "lobby", "day"]
    while keys:
        gone = keys.pop()
        merged = levels[-1].groupBy(*keys).agg(F.sum("matches").alias("matches"), F.kll_merge_agg_bigint("durations", F.lit(SKETCH_K)).alias("durations"))
        missing = {c: F.lit(None).cast(summaries.schema[c].dataType) for c in ("region", "lobby", "day") if c not in keys}
        levels.append(merged.where("matches > 0").withColumns(missing))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    values = [F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()]
    return every.select("region", "lobby", "day", "matches", *values)


def best_periods(counts: np.ndarray, cost: float) -> list[int]:
    """Where to cut a series of outcome counts (one row per day) into periods that describe it best.

    The value of a period is the log likelihood of its outcomes at their own rates, less
    ``cost``. The best cut up to each day follows from the best cuts up to the days before.
    """
    upto = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, 0)])
    best, came = np.zeros(len(upto)), np.zeros(len(upto), int)
    for end in range(1, len(upto)):
        c = upto[end] - upto[:end]
        sides = c.sum(1, keepdims=True)
        value = best[:end] + (c * np.log(np.where(c > 0, c, 1) / np.where(sides > 0, sides, 1))).sum(1) - cost
        came[end] = int(value.argmax())
        best[end] = value[came[end]]
    cuts, at = [], len(upto) - 1
    while at > 0:
        at = int(came[at])
        cuts.append(at)
    return cuts[::-1]


def hero_trend_breaks(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Periods of days in which a hero's popularity and success held, and its figures in each.

    Daily counts are summed by Spark; one task then cuts the days of a hero, of which
    there are only as many as the calendar has.
    """
    matches = report_matches(tables, current_reports(reports)).withColumn("day", F.to_date("started_at"))
    days = {r["day"]: r["n"] for r in matches.groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()}
    won = F.sum((F.col("team") == F.col("winner")).cast("long"))
    daily = report_picks(tables, matches, ("day", "winner")).groupBy("hero", "day").agg(F.count(F.lit(1)).alias("picks"), won.alias("wins"))
    never = tables.heroes.select(F.col("name").alias("hero"), F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("picks"), F.lit(0).cast("long").alias("wins"))
    index, played = pd.Index(list(days)), np.array(list(days.values()), np.int64)

    def cut(hero: pd.DataFrame) -> pd.DataFrame:
        own = hero[hero["day"].notna()].set_index("day")[["picks", "wins"]].reindex(index, fill_value=0).to_numpy(np.int64)
        picks, wins = own[:, 0], own[:, 1]
        starts = best_periods(np.stack([2 * played - picks, wins, picks - wins], 1), BREAK_COST * math.log(2 * played.sum()))
        total = lambda v: np.add.reduceat(v, starts)
        ends = [*(s - 1 for s in starts[1:]), len(index) - 1]
        return pd.DataFrame(
            {"hero": hero["hero"].iloc[0], "first_day": index[starts], "last_day": index[ends], "matches": total(played), "picks": total(picks), "wins": total(wins)}
        )

    schema = "hero string, first_day date, last_day date, matches bigint, picks bigint, wins bigint"
    if not days:
        return tables.heroes.sparkSession.createDataFrame([], f"{schema}, pick_rate double, win_rate double")
    periods = daily.unionByName(never).groupBy("hero").applyInPandas(cut, schema)
    return periods.withColumns({"pick_rate": win_rate("picks", "matches"), "win_rate": win_rate("wins", "picks")})


# ---- DuckDB statements of the same results, over the tables as views ---------

_DECODED = r"""
u AS (
  SELECT r.*, TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS cluster,
    CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS won, l.name AS lobby
  FROM match_reports r LEFT JOIN lobbies l
    ON TRY_CAST(NULLIF(regexp_extract(game_mode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = l.id + 1
  WHERE match_key IS NOT NULL AND started_at IS NOT NULL
),
m AS (SELECT *, CASE WHEN duration_s > 0 THEN started_at + to_seconds(duration_s) END AS ended_at
      FROM (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY report_id DESC) = 1) WHERE lobby IS NOT NULL)"""

HERO_FORM_BEFORE_MATCH_SQL = f"""WITH {_DECODED},
p AS (SELECT DISTINCT match_key, started_at, ended_at, won, h.name AS hero, team
      FROM (SELECT *, 'radiant' AS team, unnest(radiant) AS n FROM m UNION ALL SELECT *, 'dire' AS team, unnest(dire) AS n FROM m) m
      JOIN heroes h ON h.name = n)
SELECT p.match_key, p.hero, p.team, count(e.hero) AS earlier_picks, count(e.hero) FILTER (WHERE e.team = e.won) AS earlier_wins,
       100.0::DOUBLE * count(e.hero) FILTER (WHERE e.team = e.won) / NULLIF(count(e.hero), 0) AS earlier_win_rate, max(e.ended_at) AS last_ended_at
FROM p LEFT JOIN p e ON e.hero = p.hero AND e.ended_at <= p.started_at
GROUP BY ALL"""

MATCH_RECORD_HISTORY_SQL = f"""WITH {_DECODED},
t AS (SELECT DISTINCT match_key, received_at AS moment FROM u),
k AS (SELECT t.match_key, t.moment, arg_max({{'s': started_at, 'c': cluster, 'w': won, 'l': lobby}}, report_id) AS r
      FROM t JOIN u ON u.match_key = t.match_key AND u.received_at <= t.moment GROUP BY ALL),
c AS (SELECT *, lag(r) OVER w AS prior, row_number() OVER w AS n FROM k WINDOW w AS (PARTITION BY match_key ORDER BY moment))
SELECT match_key, moment AS valid_from, lead(moment) OVER (PARTITION BY match_key ORDER BY moment) AS valid_to,
       r.s AS started_at, r.c AS cluster_id, r.w AS winner, r.l AS lobby
FROM c WHERE n = 1 OR prior IS DISTINCT FROM r"""
