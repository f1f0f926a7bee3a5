"""Named analyses over a folder of game tables.

Each function takes a ``SparkSession`` and a folder holding ``heroes``,
``lobbies``, ``cluster_regions`` and ``matches`` Parquet tables, and returns a
lazy DataFrame. They are thin compositions of the plans in ``matchlens.plans``;
use those directly to run on other sources (CSV match files, JSON dimensions,
curated tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.codes import decode_winner as _decode_winner
from matchlens.operators.reshape import decode_packed, explode_keep_parent, vocabulary
from matchlens.plans import curation, drafting, graph, insights, jobs, lineups, quality, report_history, reports, summaries, win_model
from matchlens.plans.validation import dimension_problems
from matchlens.sources.storage import scratch_location, stored
from matchlens.plans.outcomes import match_outcomes, pick_counts, raw_pick_cube
from matchlens.plans.tables import GameTables


def _tables(spark: SparkSession, folder: str) -> GameTables:
    return GameTables.from_parquet(spark, folder)


def _region_matches(t: GameTables) -> DataFrame:
    o = match_outcomes(t)
    return (
        o.where(F.col("has_details") & F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


# ---- the ten ranked results, straight from the raw tables -------------------


def most_picked_heroes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most-picked heroes over all match rows; ties to the lower name."""
    return insights.most_picked_heroes(pick_counts(_tables(spark, folder)))


def most_picked_heroes_radiant(spark: SparkSession, folder: str) -> DataFrame:
    """Ten heroes most picked by the radiant team."""
    return insights.most_picked_heroes(pick_counts(_tables(spark, folder)), team="radiant")


def most_picked_heroes_dire(spark: SparkSession, folder: str) -> DataFrame:
    """Ten heroes most picked by the dire team."""
    return insights.most_picked_heroes(pick_counts(_tables(spark, folder)), team="dire")


def heroes_in_most_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten heroes most often on the winning team of a match with a lobby."""
    return insights.heroes_in_most_wins(raw_pick_cube(_tables(spark, folder)))


def hero_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ten heroes with the highest win rate over matches with a lobby."""
    return insights.hero_win_rates(raw_pick_cube(_tables(spark, folder)))


def _skill_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    t.skill_vocabulary  # checks tag clashes before planning
    return insights.skill_totals(raw_pick_cube(t), t.hero_skills())


def most_picked_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Five skill tags picked most often (each pick counts once per tag of its hero)."""
    t = _tables(spark, folder)
    t.skill_vocabulary  # checks tag clashes before planning
    return insights.most_picked_skills(insights.skill_pick_counts(pick_counts(t), t.hero_skills()))


def skills_in_most_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Five skill tags most often on the winning team."""
    return insights.skills_in_most_wins(_skill_totals(spark, folder))


def skill_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ten skill tags with the highest win rate (ratio of sums), nulls last."""
    return insights.skill_win_rates(_skill_totals(spark, folder))


def regions_with_most_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Five regions hosting the most matches with a lobby and a known cluster."""
    return insights.regions_with_most_plays(_region_matches(_tables(spark, folder)))


def top_heroes_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Most-picked hero or heroes within each region, ties kept."""
    return insights.top_heroes_per_region(raw_pick_cube(_tables(spark, folder)))


# ---- curated tables and their building blocks -------------------------------


def hero_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """(position, id, name): heroes by id, naming match columns five onwards."""
    return curation.hero_column_order(_tables(spark, folder))


def skill_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """(skill, position): distinct skill tags in binary order."""
    t = _tables(spark, folder)
    t.skill_vocabulary  # fails on tags that differ only by case
    return vocabulary(t.heroes, "skills", "skill")


def hero_skill_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The curated hero table with one 0/1 column per skill tag."""
    return curation.hero_skill_columns(_tables(spark, folder))


def hero_skill_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Heroes with their skills as a 0/1 array over the sorted vocabulary."""
    return curation.hero_skill_vector(_tables(spark, folder))


def explode_hero_skills(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each hero's skill list, hero columns kept."""
    t = _tables(spark, folder)
    return explode_keep_parent(t.heroes, "skills", "skill", ["id", "name", "localized_name"])


def match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each match row with its position in the table as match_id."""
    return curation.match_id_rows(_tables(spark, folder))


def decode_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's winner code and its team label (anything unrecognised is a draw)."""
    rows = curation.match_rows(_tables(spark, folder))
    return rows.select("match_id", F.col("winner").alias("winner_code"), _decode_winner("winner").alias("winner"))


def pack_hero_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """match_id with the hero cells packed into one array in hero id order."""
    return curation.pack_hero_indicators(_tables(spark, folder))


def decode_match_picks(spark: SparkSession, folder: str) -> DataFrame:
    """The curated pick table: one row per hero cell '1' (radiant) or '-1' (dire)."""
    return curation.decode_match_picks(_tables(spark, folder))


def decode_pick_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Every (match, position) of the packed cells with its hero and decoded team."""
    t = _tables(spark, folder)
    packed = curation.pack_hero_indicators(t)
    return decode_packed(packed, "codes", t.hero_names, ["match_id"])


def curated_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The curated cluster table (cluster_id, region)."""
    return curation.curated_regions(_tables(spark, folder))


def curated_match_details(spark: SparkSession, folder: str) -> DataFrame:
    """The curated match table for matches whose game mode names a lobby."""
    return curation.curated_match_details(_tables(spark, folder))


# ---- uncut summaries and breakdowns ------------------------------------------


def hero_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every hero's picks (all, per side, with details), wins and win rate."""
    t = _tables(spark, folder)
    return summaries.hero_summary(t, raw_pick_cube(t))


def skill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill tag's picks, detail picks, wins and win rate."""
    return summaries.skill_summary(_skill_totals(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per region name: clusters, matches by outcome and their picks."""
    t = _tables(spark, folder)
    return summaries.region_summary(t, summaries.match_cube(t))


def matches_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw cluster text: parsed key, region, match rows and share."""
    return summaries.matches_per_cluster(summaries.match_cube(_tables(spark, folder)))


def lobby_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lobby record: matches and how they ended."""
    t = _tables(spark, folder)
    return summaries.lobby_summary(t, summaries.match_cube(t))


def lobby_region_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per (lobby kind, region) with radiant wins, dire wins and draws."""
    return summaries.lobby_region_matches(summaries.match_cube(_tables(spark, folder)))


def region_hero_pick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Picks per (region, hero) before any ranking."""
    return summaries.region_hero_pick_counts(raw_pick_cube(_tables(spark, folder)))


def hero_side_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each hero's picks, wins and win rate on each side."""
    return summaries.hero_side_win_rates(raw_pick_cube(_tables(spark, folder)))


def hero_win_rates_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each hero's picks, wins and win rate within each region."""
    return summaries.hero_win_rates_by_region(raw_pick_cube(_tables(spark, folder)))


def hero_win_rates_by_lobby(spark: SparkSession, folder: str) -> DataFrame:
    """Each hero's picks, wins and win rate within each lobby kind."""
    return summaries.hero_win_rates_by_lobby(raw_pick_cube(_tables(spark, folder)))


def least_picked_heroes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten least-picked heroes, never-picked heroes included."""
    t = _tables(spark, folder)
    return summaries.least_picked_heroes(t, pick_counts(t))


def top_hero_per_skill(spark: SparkSession, folder: str) -> DataFrame:
    """For each skill tag, its most-picked carrier hero(es), ties kept."""
    t = _tables(spark, folder)
    return summaries.top_hero_per_skill(pick_counts(t), t.hero_skills())


def skill_win_rates_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, each skill tag's picks, wins and win rate."""
    t = _tables(spark, folder)
    return summaries.skill_win_rates_by_region(raw_pick_cube(t), t.hero_skills())


def team_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows per (radiant size, dire size)."""
    return summaries.team_size_distribution(_tables(spark, folder))


def unknown_cluster_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows lost to region analyses, by raw cluster text."""
    return summaries.unknown_cluster_matches(summaries.match_cube(_tables(spark, folder)))


def dropped_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows without a lobby, by raw game mode text, with their picks."""
    return summaries.dropped_match_summary(summaries.match_cube(_tables(spark, folder)))


# ---- timed match reports -------------------------------------------------------


def daily_hero_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each hero's pick and win rate per day, beside those of the week before."""
    return reports.daily_hero_trends(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))


def cluster_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most matches each server cluster ran at once, and when."""
    return reports.cluster_peak_load(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))


def hero_form_before_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each pick with the hero's record as it stood when that match began, to train models without knowing the future."""
    return report_history.hero_form_before_match(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))


def match_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each match's record with the time it was valid, to reproduce any past report."""
    return report_history.match_record_history(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How long matches last per region, lobby and day, with all totals, from stored daily summaries."""
    summaries = report_history.duration_summaries(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))
    return report_history.duration_quantiles(stored(summaries, "duration-summaries"))


def hero_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which a hero's popularity or success changed for good, and its figures in between."""
    return report_history.hero_trend_breaks(_tables(spark, folder), spark.read.parquet(f"{folder}/match_reports.parquet"))


# ---- data quality ------------------------------------------------------------


def validate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem in the hero, lobby and cluster records (errors and warnings)."""
    return dimension_problems(_tables(spark, folder))


def match_cell_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that are not a recognised code: the quarantine table that curation writes."""
    curated = scratch_location(spark, "curated")
    jobs.curate_job(spark, _tables(spark, folder), curated)
    return spark.read.parquet(f"{curated}/{curation.QUARANTINE}")


def repeated_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical match rows: first match_id and number of copies."""
    t = _tables(spark, folder)
    rows = curation.match_rows(t)
    return quality.repeated_match_lines(rows, [c for c in rows.columns if c != "match_id"])


# ---- lineups, pairs and matchups ---------------------------------------------


def most_common_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent team lineups over all match rows."""
    return lineups.most_common_lineups(_tables(spark, folder))


def frequent_hero_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more heroes fielded together by at least one team in a thousand."""
    return lineups.frequent_hero_combos(_tables(spark, folder))


def approx_distinct_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct lineups per region."""
    return lineups.approx_distinct_lineups(_tables(spark, folder))


def approx_distinct_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drafts per lobby kind."""
    return lineups.approx_distinct_drafts(_tables(spark, folder))


def skill_count_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Side win rate by the number of the side's heroes carrying each skill tag."""
    return lineups.skill_count_win_rates(_tables(spark, folder))


def hero_pair_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Same-team hero pairs: games, wins and win rate."""
    return lineups.hero_pair_synergy(lineups.hero_pairs(_tables(spark, folder)))


def hero_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Opposing hero pairs: games, wins of the first and win rate."""
    return lineups.hero_matchups(lineups.hero_pairs(_tables(spark, folder)))


# ---- jobs and source-layout round trips --------------------------------------
# These write to fresh folders under the session's checkpoint directory.


def curate_match_data(spark: SparkSession, folder: str) -> DataFrame:
    """Run curation into a fresh location; (table, rows) of the four tables written."""
    return jobs.curate_job(spark, _tables(spark, folder), scratch_location(spark, "curated"))


def insight_report(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, then compute the ten results from the stored curated tables, stacked."""
    curated = scratch_location(spark, "curated")
    jobs.curate_job(spark, _tables(spark, folder), curated)
    return jobs.insight_job(spark, curated, out=scratch_location(spark, "insights"))


def raw_to_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs end to end: raw tables, curated Parquet, the ten stacked results."""
    return jobs.raw_to_insights(spark, _tables(spark, folder), scratch_location(spark, "workspace"))


def dimension_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions written as wrapped JSON documents and read back with a declared schema."""
    return jobs.dimension_json_round_trip(spark, _tables(spark, folder), scratch_location(spark, "dimensions"))


def matches_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows written as headerless CSV files and read back with the all-text schema."""
    return jobs.matches_csv_round_trip(spark, _tables(spark, folder), scratch_location(spark, "match-csv"))


def parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded picks stored as a Parquet folder and read back."""
    return jobs.parquet_round_trip(spark, _tables(spark, folder), scratch_location(spark, "picks"))


# ---- win model ----------------------------------------------------------------


def _split_rows(t: GameTables) -> DataFrame:
    rows = stored(win_model.feature_rows(t, curation.match_rows(t), keep=("match_id",)), "win-features")
    return rows.withColumn("__test", (F.col("match_id") % win_model.HOLD_OUT_MODULUS) == 0)


def win_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the win model on every decided match with a lobby; the saved (term, weight) table."""
    t = _tables(spark, folder)
    model = win_model.fit(stored(win_model.decided(win_model.feature_rows(t)), "win-features"))
    path = scratch_location(spark, "win-model")
    win_model.save_model(model, f"{path}/model")
    win_model.save_weights(win_model.weights_table(spark, model, t.hero_names), f"{path}/weights")
    return spark.read.parquet(f"{path}/weights")


def win_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on matches whose id is not a multiple of 5, measure on the rest."""
    rows = _split_rows(_tables(spark, folder))
    decided = win_model.decided(rows)
    train = decided.where(~F.col("__test"))
    model = win_model.fit(train)
    metrics = win_model.evaluate(win_model.probability(model, decided.where(F.col("__test"))))
    return metrics.select(
        F.lit(train.count()).cast("bigint").alias("train_matches"),
        F.col("test_matches").cast("bigint"),
        "log_loss",
        "accuracy",
        "auc",
    )


def win_probability_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Radiant win probability of every held-out match with a lobby, from the saved model."""
    rows = _split_rows(_tables(spark, folder))
    model = win_model.fit(win_model.decided(rows).where(~F.col("__test")))
    path = scratch_location(spark, "win-model")
    win_model.save_model(model, path)
    scored = win_model.probability(win_model.load_model(path), rows.where(F.col("__test")))
    return scored.select("match_id", F.col("p").alias("radiant_win_probability"))


def hero_matchup_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every hero over the losing-to-winning hero graph."""
    t = _tables(spark, folder)
    nodes = t.heroes.select(F.col("name").alias("node"))
    ranks = graph.pagerank(nodes, graph.transition_edges(lineups.hero_pairs(t)))
    return ranks.select(F.col("node").alias("hero"), "score")


def hero_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A learned vector per hero from same-team co-picks and their wins."""
    t = _tables(spark, folder)
    # The embeddings read the pair counts several times; they are few, but come from all matches.
    return drafting.hero_embeddings(spark, lineups.hero_pairs(t).checkpoint(), t.hero_names)


def draft_pick_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """The five best available heroes for the side to pick in every unfinished draft.

    The win model and the pair tables are learned from all matches with a lobby.
    """
    t = _tables(spark, folder)
    model = win_model.fit(stored(win_model.decided(win_model.feature_rows(t)), "win-features"))
    synergy, matchup = drafting.pair_tables(lineups.hero_pairs(t), len(t.hero_names))
    drafts = drafting.open_drafts(spark.read.parquet(f"{folder}/drafts.parquet"), t.hero_names)
    return drafting.recommend_next_pick(drafts, t.hero_names, model.coefficients.toArray(), synergy, matchup)


def sampled_hero_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hero win rates from a 10% Bernoulli sample of match rows, with 95% Wilson intervals."""
    return summaries.sampled_hero_win_rates(_tables(spark, folder))


# ---- DuckDB statements of the same results ----------------------------------
# Each constant states one result above in SQL over the raw tables registered
# as views named heroes, lobbies, cluster_regions and matches. They are used
# to check the Spark plans; match ids come from the scan order of the table.

_MATCHES = r"""
m AS (
  SELECT *,
    CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS w,
    TRY_CAST(NULLIF(regexp_extract(game_mode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS mode_key,
    TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ckey
  FROM matches
),
o AS (
  SELECT m.*, l.name AS lobby, l.id IS NOT NULL AS has_details, c.name AS region
  FROM m LEFT JOIN lobbies l ON m.mode_key = l.id + 1
         LEFT JOIN cluster_regions c ON m.ckey = c.id
),
p AS (
  SELECT hero, CASE code WHEN '1' THEN 'radiant' ELSE 'dire' END AS team, w, lobby, has_details, region,
         has_details AND (CASE code WHEN '1' THEN 'radiant' ELSE 'dire' END) = w AS won
  FROM (UNPIVOT o ON COLUMNS(* EXCLUDE (winner, cluster_id, game_mode, game_type, w, mode_key, ckey,
                                        lobby, has_details, region))
        INTO NAME hero VALUE code)
  WHERE code IN ('1', '-1')
),
bridge AS (
  SELECT DISTINCT name AS hero, s AS skill FROM (SELECT name, unnest(skills) AS s FROM heroes) WHERE s IS NOT NULL
)"""

_IDS = r"""
ids AS (SELECT row_number() OVER () - 1 AS match_id, * FROM matches),
"""

MOST_PICKED_HEROES_SQL = f"""WITH {_MATCHES}
SELECT hero, count(*)::BIGINT AS count FROM p GROUP BY hero ORDER BY count DESC, hero LIMIT 10"""

MOST_PICKED_HEROES_RADIANT_SQL = f"""WITH {_MATCHES}
SELECT hero, count(*)::BIGINT AS count FROM p WHERE team = 'radiant' GROUP BY hero
ORDER BY count DESC, hero LIMIT 10"""

MOST_PICKED_HEROES_DIRE_SQL = f"""WITH {_MATCHES}
SELECT hero, count(*)::BIGINT AS count FROM p WHERE team = 'dire' GROUP BY hero
ORDER BY count DESC, hero LIMIT 10"""

HEROES_IN_MOST_WINS_SQL = f"""WITH {_MATCHES}
SELECT hero, count(*)::BIGINT AS count FROM p WHERE won GROUP BY hero ORDER BY count DESC, hero LIMIT 10"""

HERO_WIN_RATES_SQL = f"""WITH {_MATCHES},
r AS (SELECT hero, count(*)::BIGINT AS total_picks, count(*) FILTER (WHERE won)::BIGINT AS total_wins
      FROM p WHERE has_details GROUP BY hero)
SELECT hero, total_picks, total_wins, CAST(100 * total_wins AS DOUBLE) / total_picks AS win_rate
FROM r ORDER BY win_rate DESC, hero LIMIT 10"""

_SKILL_TOTALS = f"""WITH {_MATCHES},
h AS (SELECT hero, count(*) AS picks, count(*) FILTER (WHERE has_details) AS detail_picks,
             count(*) FILTER (WHERE won) AS wins FROM p GROUP BY hero),
s AS (SELECT b.skill, coalesce(sum(h.picks), 0)::BIGINT AS picks,
             coalesce(sum(h.detail_picks), 0)::BIGINT AS detail_picks,
             coalesce(sum(h.wins), 0)::BIGINT AS wins
      FROM bridge b LEFT JOIN h ON b.hero = h.hero GROUP BY b.skill)"""

MOST_PICKED_SKILLS_SQL = f"""{_SKILL_TOTALS}
SELECT skill, picks AS num_picks FROM s ORDER BY num_picks DESC, skill LIMIT 5"""

SKILLS_IN_MOST_WINS_SQL = f"""{_SKILL_TOTALS}
SELECT skill, wins AS num_picks FROM s ORDER BY num_picks DESC, skill LIMIT 5"""

SKILL_WIN_RATES_SQL = f"""{_SKILL_TOTALS}
SELECT skill, detail_picks AS total_picks, wins AS total_wins,
       CAST(100 * wins AS DOUBLE) / NULLIF(detail_picks, 0) AS win_rate
FROM s ORDER BY win_rate DESC NULLS LAST, skill LIMIT 10"""

REGIONS_WITH_MOST_PLAYS_SQL = f"""WITH {_MATCHES}
SELECT region, count(*)::BIGINT AS matches FROM o WHERE has_details AND region IS NOT NULL
GROUP BY region ORDER BY matches DESC, region LIMIT 5"""

TOP_HEROES_PER_REGION_SQL = f"""WITH {_MATCHES},
c AS (SELECT region, hero, count(*)::BIGINT AS count FROM p
      WHERE has_details AND region IS NOT NULL GROUP BY region, hero),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT region, hero, count, rank FROM r WHERE rank <= 1 ORDER BY count DESC, region, hero"""

HERO_COLUMN_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS position, id, name FROM heroes"""

SKILL_VOCABULARY_SQL = """
SELECT skill, CAST(row_number() OVER (ORDER BY skill) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT s AS skill FROM (SELECT unnest(skills) AS s FROM heroes) WHERE s IS NOT NULL)"""

EXPLODE_HERO_SKILLS_SQL = """
SELECT id, name, localized_name, unnest(skills) AS skill FROM heroes"""

MATCH_IDS_SQL = f"""WITH {_IDS} x AS (SELECT 1)
SELECT match_id, winner, cluster_id, game_mode, game_type FROM ids"""

DECODE_WINNER_SQL = f"""WITH {_IDS} x AS (SELECT 1)
SELECT match_id, winner AS winner_code,
       CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS winner
FROM ids"""

DECODE_MATCH_PICKS_SQL = f"""WITH {_IDS} x AS (SELECT 1)
SELECT match_id, hero, CASE code WHEN '1' THEN 'radiant' ELSE 'dire' END AS team
FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode, game_type))
      INTO NAME hero VALUE code)
WHERE code IN ('1', '-1')"""

DECODE_PICK_VECTOR_SQL = f"""WITH {_IDS}
pos AS (SELECT name, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS position FROM heroes),
filled AS (SELECT match_id, coalesce(COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode, game_type)), '')
           FROM ids)
SELECT u.match_id, pos.position, u.hero,
       CASE u.code WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' END AS team
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (match_id)) INTO NAME hero VALUE code) u
JOIN pos ON pos.name = u.hero"""

CURATED_REGIONS_SQL = """SELECT id AS cluster_id, name AS region FROM cluster_regions"""

CURATED_MATCH_DETAILS_SQL = f"""WITH {_IDS}
d AS (
  SELECT match_id,
         TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS cluster_id,
         CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS winner,
         TRY_CAST(NULLIF(regexp_extract(game_mode, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS mode_key
  FROM ids)
SELECT d.match_id, d.cluster_id, d.winner, l.name AS lobby FROM d JOIN lobbies l ON d.mode_key = l.id + 1"""

HERO_SUMMARY_SQL = f"""WITH {_MATCHES},
h AS (SELECT hero, count(*) AS picks, count(*) FILTER (WHERE team = 'radiant') AS radiant_picks,
             count(*) FILTER (WHERE team = 'dire') AS dire_picks,
             count(*) FILTER (WHERE has_details) AS detail_picks, count(*) FILTER (WHERE won) AS wins
      FROM p GROUP BY hero)
SELECT x.name AS hero, coalesce(picks, 0)::BIGINT AS picks, coalesce(radiant_picks, 0)::BIGINT AS radiant_picks,
       coalesce(dire_picks, 0)::BIGINT AS dire_picks, coalesce(detail_picks, 0)::BIGINT AS detail_picks,
       coalesce(wins, 0)::BIGINT AS wins,
       CAST(100 * coalesce(wins, 0) AS DOUBLE) / NULLIF(coalesce(detail_picks, 0), 0) AS win_rate
FROM heroes x LEFT JOIN h ON h.hero = x.name"""

SKILL_SUMMARY_SQL = f"""{_SKILL_TOTALS}
SELECT skill, picks, detail_picks, wins, CAST(100 * wins AS DOUBLE) / NULLIF(detail_picks, 0) AS win_rate FROM s"""

REGION_SUMMARY_SQL = f"""WITH {_MATCHES},
picks_per_region AS (SELECT region, count(*) AS picks FROM p WHERE has_details AND region IS NOT NULL GROUP BY region),
played AS (SELECT region, count(*) AS matches, count(*) FILTER (WHERE w = 'radiant') AS radiant_wins,
                  count(*) FILTER (WHERE w = 'dire') AS dire_wins, count(*) FILTER (WHERE w = 'draw') AS draws
           FROM o WHERE has_details AND region IS NOT NULL GROUP BY region),
cl AS (SELECT name AS region, count(*)::BIGINT AS clusters FROM cluster_regions GROUP BY name)
SELECT cl.region, cl.clusters, coalesce(matches, 0)::BIGINT AS matches,
       coalesce(radiant_wins, 0)::BIGINT AS radiant_wins, coalesce(dire_wins, 0)::BIGINT AS dire_wins,
       coalesce(draws, 0)::BIGINT AS draws, coalesce(pp.picks, 0)::BIGINT AS picks
FROM cl LEFT JOIN played USING (region) LEFT JOIN picks_per_region pp USING (region)"""

MATCHES_PER_CLUSTER_SQL = f"""WITH {_MATCHES}
SELECT cluster_id, any_value(ckey) AS cluster_key, any_value(region) AS region, count(*)::BIGINT AS matches,
       count(*) / (SELECT count(*) FROM matches)::DOUBLE AS share
FROM o GROUP BY cluster_id"""

LOBBY_SUMMARY_SQL = f"""WITH {_MATCHES},
played AS (SELECT lobby_id, count(*) AS matches, count(*) FILTER (WHERE w = 'radiant') AS radiant_wins,
                  count(*) FILTER (WHERE w = 'dire') AS dire_wins, count(*) FILTER (WHERE w = 'draw') AS draws
           FROM (SELECT o.*, l.id AS lobby_id FROM o JOIN lobbies l ON o.mode_key = l.id + 1) GROUP BY lobby_id)
SELECT l.id AS lobby_id, l.name AS lobby, coalesce(matches, 0)::BIGINT AS matches,
       coalesce(radiant_wins, 0)::BIGINT AS radiant_wins, coalesce(dire_wins, 0)::BIGINT AS dire_wins,
       coalesce(draws, 0)::BIGINT AS draws
FROM lobbies l LEFT JOIN played ON played.lobby_id = l.id"""

LOBBY_REGION_MATCHES_SQL = f"""WITH {_MATCHES}
SELECT lobby, region, count(*)::BIGINT AS matches, count(*) FILTER (WHERE w = 'radiant')::BIGINT AS radiant_wins,
       count(*) FILTER (WHERE w = 'dire')::BIGINT AS dire_wins, count(*) FILTER (WHERE w = 'draw')::BIGINT AS draws
FROM o WHERE has_details AND region IS NOT NULL GROUP BY lobby, region"""

REGION_HERO_PICK_COUNTS_SQL = f"""WITH {_MATCHES}
SELECT region, hero, count(*)::BIGINT AS picks FROM p WHERE has_details AND region IS NOT NULL GROUP BY region, hero"""

HERO_SIDE_WIN_RATES_SQL = f"""WITH {_MATCHES}
SELECT hero, team, count(*)::BIGINT AS picks, count(*) FILTER (WHERE won)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate
FROM p WHERE has_details GROUP BY hero, team"""

HERO_WIN_RATES_BY_REGION_SQL = f"""WITH {_MATCHES}
SELECT region, hero, count(*)::BIGINT AS picks, count(*) FILTER (WHERE won)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate
FROM p WHERE has_details AND region IS NOT NULL GROUP BY region, hero"""

HERO_WIN_RATES_BY_LOBBY_SQL = f"""WITH {_MATCHES}
SELECT lobby, hero, count(*)::BIGINT AS picks, count(*) FILTER (WHERE won)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate
FROM p WHERE has_details GROUP BY lobby, hero"""

LEAST_PICKED_HEROES_SQL = f"""WITH {_MATCHES},
h AS (SELECT hero, count(*) AS picks FROM p GROUP BY hero)
SELECT x.id, x.name AS hero, coalesce(h.picks, 0)::BIGINT AS picks
FROM heroes x LEFT JOIN h ON h.hero = x.name ORDER BY picks, hero LIMIT 10"""

TOP_HERO_PER_SKILL_SQL = f"""WITH {_MATCHES},
h AS (SELECT hero, count(*)::BIGINT AS picks FROM p GROUP BY hero),
c AS (SELECT b.skill, b.hero, h.picks, max(h.picks) OVER (PARTITION BY b.skill) AS best
      FROM bridge b JOIN h ON h.hero = b.hero)
SELECT skill, hero, picks FROM c WHERE picks = best"""

SKILL_WIN_RATES_BY_REGION_SQL = f"""WITH {_MATCHES}
SELECT region, skill, count(*)::BIGINT AS picks, count(*) FILTER (WHERE won)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate
FROM p JOIN bridge USING (hero) WHERE has_details AND region IS NOT NULL GROUP BY region, skill"""

_SIDES = f"""WITH {_IDS}
cells AS (SELECT match_id, code FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode,
          game_type)) INTO NAME hero VALUE code)),
sz AS (SELECT match_id, count(*) FILTER (WHERE code = '1') AS r, count(*) FILTER (WHERE code = '-1') AS d
       FROM cells GROUP BY match_id)"""

TEAM_SIZE_DISTRIBUTION_SQL = f"""{_SIDES}
SELECT coalesce(r, 0)::INTEGER AS radiant_size, coalesce(d, 0)::INTEGER AS dire_size, count(*)::BIGINT AS matches
FROM ids LEFT JOIN sz USING (match_id) GROUP BY 1, 2"""

UNKNOWN_CLUSTER_MATCHES_SQL = f"""WITH {_MATCHES}
SELECT cluster_id, count(*)::BIGINT AS matches FROM o WHERE has_details AND region IS NULL GROUP BY cluster_id"""

DROPPED_MATCH_SUMMARY_SQL = f"""WITH {_MATCHES},
dropped AS (SELECT game_mode, count(*) AS matches FROM o WHERE NOT has_details GROUP BY game_mode),
dp AS (SELECT game_mode, count(*) AS picks FROM (
         SELECT game_mode, has_details, code FROM (UNPIVOT o ON COLUMNS(* EXCLUDE (winner, cluster_id, game_mode,
           game_type, w, mode_key, ckey, lobby, has_details, region)) INTO NAME hero VALUE code))
       WHERE NOT has_details AND code IN ('1', '-1') GROUP BY game_mode)
SELECT d.game_mode, d.matches::BIGINT AS matches, coalesce(dp.picks, 0)::BIGINT AS picks
FROM dropped d LEFT JOIN dp ON d.game_mode IS NOT DISTINCT FROM dp.game_mode"""

REPEATED_MATCH_LINES_SQL = """
WITH rows AS (SELECT row_number() OVER () - 1 AS match_id, m AS r FROM matches m),
g AS (SELECT min(match_id) AS first_match_id, count(*)::BIGINT AS copies FROM rows GROUP BY r)
SELECT first_match_id, copies FROM g WHERE copies > 1"""

_TEAMS = f"""WITH {_IDS}
picks AS (SELECT match_id, hero, CASE code WHEN '1' THEN 'radiant' ELSE 'dire' END AS team
          FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode, game_type))
                INTO NAME hero VALUE code) WHERE code IN ('1', '-1')),
lineups AS (SELECT match_id, team, string_agg(hero, ',' ORDER BY hero) AS lineup, count(*) AS team_size
            FROM picks GROUP BY match_id, team)"""

MOST_COMMON_LINEUPS_SQL = f"""{_TEAMS}
SELECT lineup, any_value(team_size)::INTEGER AS team_size, count(*)::BIGINT AS occurrences
FROM lineups GROUP BY lineup ORDER BY occurrences DESC, lineup LIMIT 10"""

_DETAIL_PICKS = f"""WITH {_IDS}
d AS (SELECT ids.match_id, CASE winner WHEN '1' THEN 'radiant' WHEN '-1' THEN 'dire' ELSE 'draw' END AS w
      FROM ids JOIN lobbies l
        ON TRY_CAST(NULLIF(regexp_extract(game_mode, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) = l.id + 1),
picks AS (SELECT match_id, hero, CASE code WHEN '1' THEN 'radiant' ELSE 'dire' END AS team
          FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode, game_type))
                INTO NAME hero VALUE code) WHERE code IN ('1', '-1')),
dp AS (SELECT picks.*, d.w FROM picks JOIN d USING (match_id)),
bridge0 AS (SELECT DISTINCT name AS hero, s AS skill FROM (SELECT name, unnest(skills) AS s FROM heroes)
            WHERE s IS NOT NULL)"""

HERO_PAIR_SYNERGY_SQL = f"""{_DETAIL_PICKS}
SELECT a.hero AS hero_a, b.hero AS hero_b, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE a.team = a.w)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE a.team = a.w) AS DOUBLE) / count(*) AS win_rate
FROM dp a JOIN dp b ON a.match_id = b.match_id AND a.team = b.team AND a.hero < b.hero
GROUP BY 1, 2"""

HERO_MATCHUPS_SQL = f"""{_DETAIL_PICKS}
SELECT a.hero AS hero, b.hero AS opponent, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE a.team = a.w)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE a.team = a.w) AS DOUBLE) / count(*) AS win_rate
FROM dp a JOIN dp b ON a.match_id = b.match_id AND a.team <> b.team
GROUP BY 1, 2"""

SKILL_COUNT_WIN_RATES_SQL = f"""{_DETAIL_PICKS},
sides AS (SELECT d.match_id, d.w, t.team FROM d, (VALUES ('radiant'), ('dire')) t(team)),
vocab AS (SELECT DISTINCT skill FROM bridge0),
carried AS (SELECT dp.match_id, dp.team, b.skill, count(*) AS n FROM dp JOIN bridge0 b USING (hero)
            GROUP BY 1, 2, 3),
grid AS (SELECT s.match_id, s.team, s.w, v.skill FROM sides s, vocab v)
SELECT g.skill, coalesce(c.n, 0)::INTEGER AS carriers, count(*)::BIGINT AS sides,
       count(*) FILTER (WHERE g.team = g.w)::BIGINT AS wins,
       CAST(100 * count(*) FILTER (WHERE g.team = g.w) AS DOUBLE) / count(*) AS win_rate
FROM grid g LEFT JOIN carried c USING (match_id, team, skill)
GROUP BY 1, 2"""

def _stack(name: str, sql: str, label: str, amount: str, wins: str | None, rate: str | None, order: str) -> str:
    return f"""SELECT '{name}' AS result, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
       {'region' if name.endswith('region_wise') else 'CAST(NULL AS VARCHAR)'} AS region,
       CAST({label} AS VARCHAR) AS label, CAST({amount} AS BIGINT) AS amount,
       CAST({wins or 'NULL'} AS BIGINT) AS wins, CAST({rate or 'NULL'} AS DOUBLE) AS win_rate
FROM ({sql}) x"""


INSIGHT_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _stack("insight_most_picked_heroes", MOST_PICKED_HEROES_SQL, "hero", "count", None, None, "count DESC, hero"),
        _stack("insight_most_picked_heroes_radiant", MOST_PICKED_HEROES_RADIANT_SQL, "hero", "count", None, None,
               "count DESC, hero"),
        _stack("insight_most_picked_heroes_dire", MOST_PICKED_HEROES_DIRE_SQL, "hero", "count", None, None,
               "count DESC, hero"),
        _stack("insight_heroes_in_most_wins", HEROES_IN_MOST_WINS_SQL, "hero", "count", None, None, "count DESC, hero"),
        _stack("insight_heroes_with_highest_wr", HERO_WIN_RATES_SQL, "hero", "total_picks", "total_wins", "win_rate",
               "win_rate DESC, hero"),
        _stack("insight_most_picked_skills", MOST_PICKED_SKILLS_SQL, "skill", "num_picks", None, None,
               "num_picks DESC, skill"),
        _stack("insight_skills_in_most_wins", SKILLS_IN_MOST_WINS_SQL, "skill", "num_picks", None, None,
               "num_picks DESC, skill"),
        _stack("insight_skills_with_highest_wr", SKILL_WIN_RATES_SQL, "skill", "total_picks", "total_wins", "win_rate",
               "win_rate DESC NULLS LAST, skill"),
        _stack("insight_regions_with_most_plays", REGIONS_WITH_MOST_PLAYS_SQL, "region", "matches", None, None,
               "matches DESC, region"),
        _stack("insight_most_picked_heroes_region_wise", TOP_HEROES_PER_REGION_SQL, "hero", "count", None, None,
               "count DESC, region, hero"),
    ]
)

RAW_TO_INSIGHTS_SQL = INSIGHT_REPORT_SQL

CURATE_MATCH_DATA_SQL = f"""
SELECT 'ohe_heroes' AS "table", (SELECT count(*) FROM heroes)::BIGINT AS rows
UNION ALL SELECT 'match_details', (SELECT count(*) FROM ({CURATED_MATCH_DETAILS_SQL}))::BIGINT
UNION ALL SELECT 'match_hero_names', (SELECT count(*) FROM ({DECODE_MATCH_PICKS_SQL}))::BIGINT
UNION ALL SELECT 'regions', (SELECT count(*) FROM cluster_regions)::BIGINT"""

PARQUET_ROUND_TRIP_SQL = DECODE_MATCH_PICKS_SQL

DIMENSION_JSON_ROUND_TRIP_SQL = """
SELECT 'heroes' AS entity, id, name, CAST(len(skills) AS INTEGER) AS skill_count FROM heroes
UNION ALL SELECT 'lobbies', id, name, CAST(NULL AS INTEGER) FROM lobbies
UNION ALL SELECT 'regions', id, name, CAST(NULL AS INTEGER) FROM cluster_regions"""

MATCHES_CSV_ROUND_TRIP_SQL = f"""{_SIDES}
SELECT match_id, NULLIF(winner, '') AS winner, NULLIF(cluster_id, '') AS cluster_id,
       NULLIF(game_mode, '') AS game_mode, NULLIF(game_type, '') AS game_type,
       coalesce(r, 0)::INTEGER AS radiant_cells, coalesce(d, 0)::INTEGER AS dire_cells
FROM ids LEFT JOIN sz USING (match_id)"""

MATCH_CELL_ANOMALIES_SQL = rf"""WITH {_IDS}
k AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ck,
             TRY_CAST(NULLIF(regexp_extract(game_mode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS mk
      FROM ids),
hdr AS (
  SELECT match_id, 'winner' AS "column",
         CASE WHEN winner IN ('1', '-1') THEN NULL ELSE 'not_a_code' END AS problem, winner AS value FROM k
  UNION ALL
  SELECT match_id, 'cluster_id', CASE WHEN ck IS NULL THEN 'not_a_number' WHEN c.id IS NULL THEN 'no_record' END,
         cluster_id FROM k LEFT JOIN cluster_regions c ON k.ck = c.id
  UNION ALL
  SELECT match_id, 'game_mode', CASE WHEN mk IS NULL THEN 'not_a_number' WHEN l.id IS NULL THEN 'no_record' END,
         game_mode FROM k LEFT JOIN lobbies l ON k.mk = l.id + 1),
filled AS (SELECT match_id, coalesce(COLUMNS(* EXCLUDE (match_id, winner, cluster_id, game_mode, game_type)), chr(0))
           FROM ids),
cells AS (SELECT match_id, hero AS "column", 'not_a_code' AS problem, NULLIF(code, chr(0)) AS value
          FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (match_id)) INTO NAME hero VALUE code)
          WHERE code NOT IN ('0', '1', '-1'))
SELECT * FROM hdr WHERE problem IS NOT NULL
UNION ALL SELECT * FROM cells"""

VALIDATE_DIMENSIONS_SQL = """
WITH dims AS (
  SELECT 'heroes' AS entity, id, name FROM heroes
  UNION ALL SELECT 'lobbies', id, name FROM lobbies
  UNION ALL SELECT 'cluster_regions', id, name FROM cluster_regions),
tags AS (SELECT DISTINCT s AS skill FROM (SELECT unnest(skills) AS s FROM heroes) WHERE s IS NOT NULL),
cols AS (SELECT column_name, row_number() OVER () - 1 AS pos FROM (DESCRIBE matches)),
order_ok AS (
  SELECT (SELECT count(*) FROM cols) = (SELECT count(*) FROM heroes) + 4
     AND NOT EXISTS (
       SELECT 1 FROM (SELECT name, row_number() OVER (ORDER BY id) + 3 AS pos FROM heroes WHERE id IS NOT NULL) h
       LEFT JOIN cols c ON c.pos = h.pos WHERE c.column_name IS DISTINCT FROM h.name)
     AND (SELECT string_agg(column_name, ',' ORDER BY pos) FROM cols WHERE pos < 4)
         = 'winner,cluster_id,game_mode,game_type' AS ok)
SELECT entity, 'duplicate_id' AS "check", 'error' AS severity, CAST(id AS VARCHAR) AS value
FROM dims WHERE id IS NOT NULL GROUP BY entity, id HAVING count(*) > 1
UNION ALL SELECT entity, 'null_id', 'error', name FROM dims WHERE id IS NULL
UNION ALL SELECT 'heroes', 'duplicate_name', 'error', name FROM heroes WHERE name IS NOT NULL
  GROUP BY name HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'heroes', 'reserved_name', 'error', name FROM heroes
  WHERE name IN ('winner', 'cluster_id', 'game_mode', 'game_type')
UNION ALL SELECT 'heroes', 'reserved_name', 'error', skill FROM tags WHERE skill IN ('id', 'name', 'localized_name')
UNION ALL SELECT 'heroes', 'case_collision', 'error', skill FROM tags
  WHERE lower(skill) IN (SELECT lower(skill) FROM tags GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'heroes', 'null_skills', 'warning', name FROM heroes WHERE skills IS NULL
UNION ALL SELECT 'heroes', 'empty_skills', 'warning', name FROM heroes WHERE len(skills) = 0
UNION ALL SELECT 'heroes', 'null_skill_element', 'warning', name FROM heroes WHERE list_count(skills) < len(skills)
UNION ALL SELECT 'heroes', 'repeated_skill', 'warning', name FROM heroes
  WHERE len(list_distinct(list_filter(skills, lambda x: x IS NOT NULL))) < list_count(skills)
UNION ALL SELECT 'heroes', 'column_mismatch', 'error', NULL FROM order_ok WHERE NOT ok"""

SQL_STATEMENTS = {
    "most_picked_heroes": MOST_PICKED_HEROES_SQL,
    "most_picked_heroes_radiant": MOST_PICKED_HEROES_RADIANT_SQL,
    "most_picked_heroes_dire": MOST_PICKED_HEROES_DIRE_SQL,
    "heroes_in_most_wins": HEROES_IN_MOST_WINS_SQL,
    "hero_win_rates": HERO_WIN_RATES_SQL,
    "most_picked_skills": MOST_PICKED_SKILLS_SQL,
    "skills_in_most_wins": SKILLS_IN_MOST_WINS_SQL,
    "skill_win_rates": SKILL_WIN_RATES_SQL,
    "regions_with_most_plays": REGIONS_WITH_MOST_PLAYS_SQL,
    "top_heroes_per_region": TOP_HEROES_PER_REGION_SQL,
    "hero_column_order": HERO_COLUMN_ORDER_SQL,
    "skill_vocabulary": SKILL_VOCABULARY_SQL,
    "explode_hero_skills": EXPLODE_HERO_SKILLS_SQL,
    "match_ids": MATCH_IDS_SQL,
    "decode_winner": DECODE_WINNER_SQL,
    "decode_match_picks": DECODE_MATCH_PICKS_SQL,
    "decode_pick_vector": DECODE_PICK_VECTOR_SQL,
    "curated_regions": CURATED_REGIONS_SQL,
    "curated_match_details": CURATED_MATCH_DETAILS_SQL,
    "hero_summary": HERO_SUMMARY_SQL,
    "skill_summary": SKILL_SUMMARY_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "matches_per_cluster": MATCHES_PER_CLUSTER_SQL,
    "lobby_summary": LOBBY_SUMMARY_SQL,
    "region_hero_pick_counts": REGION_HERO_PICK_COUNTS_SQL,
    "lobby_region_matches": LOBBY_REGION_MATCHES_SQL,
    "validate_dimensions": VALIDATE_DIMENSIONS_SQL,
    "hero_side_win_rates": HERO_SIDE_WIN_RATES_SQL,
    "hero_win_rates_by_region": HERO_WIN_RATES_BY_REGION_SQL,
    "hero_win_rates_by_lobby": HERO_WIN_RATES_BY_LOBBY_SQL,
    "least_picked_heroes": LEAST_PICKED_HEROES_SQL,
    "top_hero_per_skill": TOP_HERO_PER_SKILL_SQL,
    "skill_win_rates_by_region": SKILL_WIN_RATES_BY_REGION_SQL,
    "team_size_distribution": TEAM_SIZE_DISTRIBUTION_SQL,
    "unknown_cluster_matches": UNKNOWN_CLUSTER_MATCHES_SQL,
    "dropped_match_summary": DROPPED_MATCH_SUMMARY_SQL,
    "repeated_match_lines": REPEATED_MATCH_LINES_SQL,
    "most_common_lineups": MOST_COMMON_LINEUPS_SQL,
    "hero_pair_synergy": HERO_PAIR_SYNERGY_SQL,
    "hero_matchups": HERO_MATCHUPS_SQL,
    "skill_count_win_rates": SKILL_COUNT_WIN_RATES_SQL,
    "insight_report": INSIGHT_REPORT_SQL,
    "raw_to_insights": RAW_TO_INSIGHTS_SQL,
    "curate_match_data": CURATE_MATCH_DATA_SQL,
    "parquet_round_trip": PARQUET_ROUND_TRIP_SQL,
    "dimension_json_round_trip": DIMENSION_JSON_ROUND_TRIP_SQL,
    "matches_csv_round_trip": MATCHES_CSV_ROUND_TRIP_SQL,
    "match_cell_anomalies": MATCH_CELL_ANOMALIES_SQL,
}
