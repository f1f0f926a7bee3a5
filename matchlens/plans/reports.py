"""Timed match reports: the current record of each match, daily trends and cluster load.

Servers report finished matches late, twice or corrected. A report is usable if
it names its match and its start; of a match's usable reports the one with the
highest ``report_id`` is current. Reducing to current reports combines in each
task before its one shuffle, so a match reported very often is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.codes import DIRE, RADIANT, decode_winner, parse_base10, win_rate
from matchlens.plans.tables import GameTables

TREND_DAYS = 7
# No match lasts longer; keeps the end of a match with an absurd length a valid time.
LONGEST_S = 10**10


def usable(reports: DataFrame) -> DataFrame:
    """Reports that name their match and when it started."""
    return reports.where(F.col("match_key").isNotNull() & F.col("started_at").isNotNull())


def current_reports(reports: DataFrame, count: str = "reports") -> DataFrame:
    """The usable report with the highest ``report_id`` of each match, and the number of usable ones.

    ``reports`` may already hold such counts in the column ``count``; they are then added up.
    """
    fields = [c for c in reports.columns if c not in ("match_key", count)]
    seen = F.sum(count) if count in reports.columns else F.count(F.lit(1))
    newest = F.max_by(F.struct(*fields), "report_id").alias("_newest")
    return usable(reports).groupBy("match_key").agg(seen.alias(count), newest).select("match_key", count, "_newest.*")


def report_matches(tables: GameTables, current: DataFrame, *more: str) -> DataFrame:
    """One row per match whose current report has a lobby, decoded as in the curated details, with ``more`` of its columns."""
    lobbies = tables.lobby_lookup()
    return current.join(lobbies, parse_base10("game_mode") == lobbies["__mode_key"]).select(
        "match_key",
        "report_id",
        "started_at",
        "reports",
        parse_base10("cluster_id").alias("cluster_id"),
        decode_winner("winner").alias("winner"),
        "lobby",
        "radiant",
        "dire",
        *more,
    )


def report_picks(tables: GameTables, matches: DataFrame, keep: tuple[str, ...] = ("match_key",)) -> DataFrame:
    """One row per hero record named in a side's list; null lists and unknown names give none."""
    known = F.array(*[F.lit(n) for n in tables.hero_names]).cast("array<string>")
    sides = F.array(*[F.struct(F.lit(s).alias("team"), F.array_intersect(s, known).alias("heroes")) for s in (RADIANT, DIRE)])
    return matches.select(*keep, F.inline(sides)).select(*keep, F.explode("heroes").alias("hero"), "team")


def _week_before(daily: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Sums of ``measures`` over the days before each day, by adding every day to those that follow it."""
    ahead = daily.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(TREND_DAYS))))
    return ahead.groupBy(F.date_add("day", F.col("_ahead")).alias("day"), *keys).agg(
        *[F.sum(c).alias(out) for c, out in measures.items()]
    )


def daily_hero_trends(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Picks, wins and rates of each hero and day, beside the rates of the seven days before.

    Everything after the two daily counts is bounded by days times heroes.
    """
    matches = report_matches(tables, current_reports(reports)).withColumn("day", F.to_date("started_at"))
    days = matches.groupBy("day").agg(F.count(F.lit(1)).alias("matches"))
    heroes = (
        report_picks(tables, matches, ("day", "winner"))
        .groupBy("day", "hero")
        .agg(F.count(F.lit(1)).alias("picks"), F.sum((F.col("team") == F.col("winner")).cast("long")).alias("wins"))
    )
    before = _week_before(heroes, ["hero"], {"picks": "week_picks", "wins": "week_wins"})
    days_before = _week_before(days, [], {"matches": "week_matches"})
    joined = heroes.join(days, "day").join(days_before, "day", "left").join(before, ["day", "hero"], "left")
    return joined.select(
        "day",
        "hero",
        "picks",
        "wins",
        win_rate("picks", "matches").alias("pick_rate"),
        win_rate("wins", "picks").alias("win_rate"),
        win_rate(F.coalesce("week_picks", F.lit(0)), "week_matches").alias("week_pick_rate"),
        win_rate("week_wins", "week_picks").alias("week_win_rate"),
    )


def cluster_peak_load(tables: GameTables, reports: DataFrame) -> DataFrame:
    """Per cluster record: matches, the most that ran at once, and the earliest moment they did.

    Starts and ends become changes of the running number. They are summed within
    each hour of a cluster, starting from the net change of all earlier hours, so
    the busiest cluster is spread over as many tasks as it has hours.
    """
    timed = current_reports(reports.where("duration_s > 0").select("match_key", "report_id", "started_at", "duration_s", "cluster_id"))
    clusters = tables.cluster_lookup()
    played = timed.join(clusters, parse_base10("cluster_id") == clusters["__cluster_key"]).select(
        F.col("__cluster_key").alias("cluster"),
        "started_at",
        (F.col("started_at") + F.expr(f"least(duration_s, {LONGEST_S}L) * INTERVAL '1' SECOND")).alias("ended_at"),
    )
    edges = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    moments = (
        played.select("cluster", F.inline(edges))
        .groupBy("cluster", F.date_trunc("hour", "at").alias("hour"), "at")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    )
    earlier = Window.partitionBy("cluster").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("cluster", "hour").agg(F.sum("change").alias("net"))
    hours = hours.select("cluster", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("cluster", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(hours, ["cluster", "hour"]).withColumn("running", F.col("before") + F.sum("change").over(upto))
    peaks = running.groupBy("cluster").agg(
        F.sum("started").alias("matches"), F.min(F.struct((-F.col("running")).alias("down"), "at")).alias("top")
    )
    records = tables.curated_regions()
    return records.join(peaks, records["cluster_id"] == peaks["cluster"], "left").select(
        "cluster_id",
        "region",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce(-F.col("top.down"), F.lit(0)).cast("long").alias("peak"),
        F.col("top.at").alias("peak_at"),
    )


# ---- DuckDB statements of the same results, over the tables as views ---------

_CURRENT = r"""
u AS (SELECT * FROM match_reports WHERE match_key IS NOT NULL AND started_at IS NOT NULL),
cur AS (
  SELECT u.*, count(*) OVER (PARTITION BY match_key) AS reports FROM u
  QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY report_id DESC) = 1
),
rm AS (
  SELECT match_key, report_id, started_at, reports,
    TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS cluster_id,
    CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS winner,
    l.name AS lobby, radiant, dire
  FROM cur JOIN lobbies l
    ON TRY_CAST(NULLIF(regexp_extract(game_mode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = l.id + 1
),
rp AS (
  SELECT DISTINCT match_key, started_at, rm.winner, h.name AS hero, team
  FROM (SELECT *, 'radiant' AS team, unnest(radiant) AS n FROM rm
        UNION ALL SELECT *, 'dire' AS team, unnest(dire) AS n FROM rm) rm JOIN heroes h ON h.name = n
)"""

CURRENT_MATCH_REPORTS_SQL = f"""WITH {_CURRENT}
SELECT match_key, report_id, started_at, reports, cluster_id, winner, lobby FROM rm"""

DAILY_HERO_TRENDS_SQL = f"""WITH {_CURRENT},
d AS (SELECT started_at::DATE AS day, count(*) AS matches FROM rm GROUP BY 1),
h AS (SELECT started_at::DATE AS day, hero, count(*) AS picks, count(*) FILTER (WHERE team = winner) AS wins
      FROM rp GROUP BY 1, 2),
w AS (
  SELECT h.*, d.matches,
    (SELECT sum(matches) FROM d e WHERE e.day < h.day AND e.day >= h.day - 7) AS wm,
    (SELECT sum(picks) FROM h e WHERE e.hero = h.hero AND e.day < h.day AND e.day >= h.day - 7) AS wp,
    (SELECT sum(wins) FROM h e WHERE e.hero = h.hero AND e.day < h.day AND e.day >= h.day - 7) AS ww
  FROM h JOIN d USING (day)
)
SELECT day, hero, picks, wins, 100.0::DOUBLE * picks / matches AS pick_rate, 100.0::DOUBLE * wins / picks AS win_rate,
       100.0::DOUBLE * coalesce(wp, 0) / wm AS week_pick_rate, 100.0::DOUBLE * ww / wp AS week_win_rate
FROM w"""

CLUSTER_PEAK_LOAD_SQL = r"""WITH
t AS (
  SELECT c.id, started_at AS s, started_at + to_seconds(duration_s) AS e
  FROM (SELECT * FROM match_reports WHERE match_key IS NOT NULL AND started_at IS NOT NULL AND duration_s > 0
        QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY report_id DESC) = 1)
  JOIN cluster_regions c ON TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) = c.id
),
n AS (SELECT a.id, a.s, count(*) AS k FROM (SELECT DISTINCT id, s FROM t) a JOIN t b ON a.id = b.id AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
p AS (SELECT id, k, s FROM n QUALIFY row_number() OVER (PARTITION BY id ORDER BY k DESC, s) = 1)
SELECT c.id AS cluster_id, c.name AS region, (SELECT count(*) FROM t WHERE t.id = c.id) AS matches,
       coalesce(p.k, 0) AS peak, p.s AS peak_at
FROM cluster_regions c LEFT JOIN p ON p.id = c.id"""
