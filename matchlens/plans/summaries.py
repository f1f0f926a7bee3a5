"""Uncut figures per hero, skill, region, lobby and cluster.

These are the full aggregates behind the rankings, plus breakdowns the
rankings cannot show (sides, lobbies, regions, never-picked heroes). Every one
is built from the raw match rows in a single scan: pick-level figures from
the pick cube (``matchlens.plans.outcomes.pick_cube``), match-level figures
from a match cube grouped by dimension-bounded keys, so every shuffle carries
already-reduced groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.codes import DIRE, DRAW, RADIANT, win_rate
from matchlens.operators.ranking import top_k, top_k_per_group
from matchlens.plans.curation import match_rows
from matchlens.plans.outcomes import match_outcomes, with_team_sizes
from matchlens.plans.tables import GameTables


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _sum_if(cond, value: str = "n") -> F.Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0))).cast("bigint")


def match_cube(tables: GameTables) -> DataFrame:
    """Match rows counted by (cluster text, game mode text, winner, lobby, region, sizes).

    Keys are the raw texts of two fields plus dimension-bounded values, so
    the result stays small for any number of matches; picks are carried as
    sums of team sizes.
    """
    o = with_team_sizes(match_outcomes(tables), tables)
    return o.groupBy(
        "cluster_text", "cluster_key", "game_mode_text", "winner", "has_details", "lobby_id", "lobby", "region"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("radiant_size") + F.col("dire_size")).cast("bigint").alias("picks"),
    )


def hero_summary(tables: GameTables, cube: DataFrame) -> DataFrame:
    """Every hero record: picks, per-side picks, detail picks, wins and win rate."""
    per_hero = cube.groupBy("hero").agg(
        F.sum("n").cast("bigint").alias("picks"),
        _sum_if(F.col("team") == RADIANT).alias("radiant_picks"),
        _sum_if(F.col("team") == DIRE).alias("dire_picks"),
        _sum_if(F.col("has_details")).alias("detail_picks"),
        _sum_if(F.col("won")).alias("wins"),
    )
    heroes = tables.heroes.select(F.col("name").alias("hero"))
    out = heroes.join(per_hero, "hero", "left").select(
        "hero", _zero("picks"), _zero("radiant_picks"), _zero("dire_picks"), _zero("detail_picks"), _zero("wins")
    )
    return out.select("*", win_rate("wins", "detail_picks").alias("win_rate"))


def skill_summary(totals: DataFrame) -> DataFrame:
    """Per skill tag: picks, detail picks, wins and win rate (from ``insights.skill_totals``)."""
    return totals.select("skill", "picks", "detail_picks", "wins", win_rate("wins", "detail_picks").alias("win_rate"))


def region_summary(tables: GameTables, mcube: DataFrame) -> DataFrame:
    """Every region name of the cluster records: clusters, matches by outcome, picks."""
    clusters = tables.clusters.groupBy(F.col("name").alias("region")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clusters")
    )
    played = (
        mcube.where(F.col("has_details") & F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.sum("n").cast("bigint").alias("matches"),
            _sum_if(F.col("winner") == RADIANT).alias("radiant_wins"),
            _sum_if(F.col("winner") == DIRE).alias("dire_wins"),
            _sum_if(F.col("winner") == DRAW).alias("draws"),
            F.sum("picks").cast("bigint").alias("picks"),
        )
    )
    return clusters.join(played, "region", "left").select(
        "region", "clusters", _zero("matches"), _zero("radiant_wins"), _zero("dire_wins"), _zero("draws"), _zero("picks")
    )


def matches_per_cluster(mcube: DataFrame) -> DataFrame:
    """Per raw cluster text: parsed key, region if known, match rows and share of all rows."""
    per = mcube.groupBy("cluster_text").agg(
        F.first("cluster_key", ignorenulls=True).alias("cluster_key"),
        F.first("region", ignorenulls=True).alias("region"),
        F.sum("n").cast("bigint").alias("matches"),
    )
    # Cluster text is free input, so the total is a subquery and not a window over all of it.
    total = per.agg(F.sum("matches")).scalar()
    return per.select(
        F.col("cluster_text").alias("cluster_id"),
        "cluster_key",
        "region",
        "matches",
        (F.col("matches") / total).cast("double").alias("share"),
    )


def lobby_summary(tables: GameTables, mcube: DataFrame) -> DataFrame:
    """Every lobby record: matches played in it and how they ended."""
    played = (
        mcube.where(F.col("has_details"))
        .groupBy("lobby_id")
        .agg(
            F.sum("n").cast("bigint").alias("matches"),
            _sum_if(F.col("winner") == RADIANT).alias("radiant_wins"),
            _sum_if(F.col("winner") == DIRE).alias("dire_wins"),
            _sum_if(F.col("winner") == DRAW).alias("draws"),
        )
    )
    lob = tables.lobbies.select(F.col("id").alias("lobby_id"), F.col("name").alias("lobby"))
    return lob.join(played, "lobby_id", "left").select(
        "lobby_id", "lobby", _zero("matches"), _zero("radiant_wins"), _zero("dire_wins"), _zero("draws")
    )


def lobby_region_matches(mcube: DataFrame) -> DataFrame:
    """Matches with a lobby and a known cluster per (lobby kind, region), by outcome.

    Shows where each kind of game is played and whether side advantage
    differs between places; the counts add up to region_summary's matches.
    """
    return (
        mcube.where(F.col("has_details") & F.col("region").isNotNull())
        .groupBy("lobby", "region")
        .agg(
            F.sum("n").cast("bigint").alias("matches"),
            _sum_if(F.col("winner") == RADIANT).alias("radiant_wins"),
            _sum_if(F.col("winner") == DIRE).alias("dire_wins"),
            _sum_if(F.col("winner") == DRAW).alias("draws"),
        )
    )


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("picks"), _sum_if(F.col("won")).alias("wins")).select(
        *keys, "picks", "wins", win_rate("wins", "picks").alias("win_rate")
    )


def region_hero_pick_counts(cube: DataFrame) -> DataFrame:
    return (
        cube.where(F.col("has_details") & F.col("region").isNotNull())
        .groupBy("region", "hero")
        .agg(F.sum("n").cast("bigint").alias("picks"))
    )


def hero_side_win_rates(cube: DataFrame) -> DataFrame:
    return _rates(cube.where(F.col("has_details")), ["hero", "team"])


def hero_win_rates_by_region(cube: DataFrame) -> DataFrame:
    return _rates(cube.where(F.col("has_details") & F.col("region").isNotNull()), ["region", "hero"])


def hero_win_rates_by_lobby(cube: DataFrame) -> DataFrame:
    return _rates(cube.where(F.col("has_details")), ["lobby", "hero"])


def least_picked_heroes(tables: GameTables, cube: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heroes with the fewest picks, never-picked heroes included (0)."""
    per = cube.groupBy("hero").agg(F.sum("n").cast("bigint").alias("picks"))
    heroes = tables.heroes.select("id", F.col("name").alias("hero"))
    full = heroes.join(per, "hero", "left").select(
        "id", "hero", F.coalesce(F.col("picks"), F.lit(0)).cast("bigint").alias("picks")
    )
    return top_k(full, "picks", ["hero"], k, ascending=True).select("id", "hero", "picks")


def top_hero_per_skill(cube: DataFrame, bridge: DataFrame) -> DataFrame:
    """For each skill tag, the most-picked carrier hero(es), ties kept."""
    per = cube.groupBy("hero").agg(F.sum("n").cast("bigint").alias("picks"))
    carriers = bridge.join(per, "hero", "inner")
    best = top_k_per_group(carriers, ["skill"], "picks", 1)
    return best.select("skill", "hero", "picks")


def skill_win_rates_by_region(cube: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per (region, skill): picks of carrier heroes, wins and win rate."""
    per = (
        cube.where(F.col("has_details") & F.col("region").isNotNull())
        .groupBy("region", "hero")
        .agg(F.sum("n").cast("bigint").alias("n"), _sum_if(F.col("won")).alias("w"))
    )
    joined = per.join(bridge, "hero", "inner")
    return joined.groupBy("region", "skill").agg(
        F.sum("n").cast("bigint").alias("picks"), F.sum("w").cast("bigint").alias("wins")
    ).select("region", "skill", "picks", "wins", win_rate("wins", "picks").alias("win_rate"))


def team_size_distribution(tables: GameTables) -> DataFrame:
    """Match rows per (radiant size, dire size), sizes counting exact '1' / '-1' cells."""
    return with_team_sizes(tables.checked_matches(), tables).groupBy("radiant_size", "dire_size").agg(F.count(F.lit(1)).alias("matches"))


def unknown_cluster_matches(mcube: DataFrame) -> DataFrame:
    """Detail rows whose cluster has no record, by raw cluster text."""
    return (
        mcube.where(F.col("has_details") & F.col("region").isNull())
        .groupBy(F.col("cluster_text").alias("cluster_id"))
        .agg(F.sum("n").cast("bigint").alias("matches"))
    )


def dropped_match_summary(mcube: DataFrame) -> DataFrame:
    """Match rows without a lobby, by raw game mode text, with the picks they still add."""
    return (
        mcube.where(~F.col("has_details"))
        .groupBy(F.col("game_mode_text").alias("game_mode"))
        .agg(F.sum("n").cast("bigint").alias("matches"), F.sum("picks").cast("bigint").alias("picks"))
    )


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def sampled_hero_win_rates(tables: GameTables, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Hero win rates over a Bernoulli sample of match rows.

    A match is chosen by a hash of its id and ``seed``, so the sample is the same
    however the table is partitioned. Matches are chosen before their hero cells
    are decoded. Besides the sampled picks, wins and win
    rate, each hero gets a 95% Wilson score interval for its true win rate
    and the sampling fraction used.
    """
    from matchlens.plans.outcomes import outcome_picks, pick_cube

    draw = F.pmod(F.xxhash64("match_id", F.lit(seed)), F.lit(1 << 30))
    sample = match_rows(tables).where(draw < F.lit(fraction * (1 << 30)))
    cube = pick_cube(outcome_picks(tables, match_outcomes(tables, matches=sample)))
    rates = _rates(cube.where(F.col("has_details")), ["hero"])
    z = 1.959963984540054
    n = F.col("picks").cast("double")
    phat = F.col("wins") / n
    centre = (phat + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(phat * (1 - phat) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return rates.select(
        "hero",
        F.col("picks").alias("sampled_picks"),
        F.col("wins").alias("sampled_wins"),
        "win_rate",
        (100 * (centre - half)).alias("win_rate_low"),
        (100 * (centre + half)).alias("win_rate_high"),
        F.lit(fraction).alias("fraction"),
    )
