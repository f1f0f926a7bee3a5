"""Brute-force checks of the queries without a SQL statement."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens import catalog
from matchlens.plans import drafting, graph, lineups, summaries
from matchlens.plans.tables import GameTables
from matchlens.plans.curation import curated_match_details, match_rows
from tests.helpers import duck_rows


def test_pagerank_matches_dense_power_iteration(spark, small_folder):
    t = GameTables.from_parquet(spark, small_folder)
    pairs = lineups.hero_pairs(t)
    got = {r["hero"]: r["score"] for r in catalog.hero_matchup_pagerank(spark, small_folder).collect()}
    names = sorted(r["name"] for r in t.heroes.collect())
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    W = np.zeros((n, n))
    for r in pairs.collect():
        # Opposite-team wins of hero_a over hero_b are edges hero_b -> hero_a.
        W[index[r["hero_b"]], index[r["hero_a"]]] += r["cross_wins"]
    out = W.sum(axis=1)
    T = np.where(out[:, None] > 0, W / np.maximum(out, 1)[:, None], 1.0 / n)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = (1 - graph.DAMPING) / n + graph.DAMPING * (T.T @ s)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in index.items():
        assert abs(got[name] - s[i]) / s[i] < 1e-6


def test_sample_does_not_depend_on_partitions(spark, small_folder):
    read = lambda: sorted(map(tuple, summaries.sampled_hero_win_rates(GameTables.from_parquet(spark, small_folder), fraction=0.3).collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = read()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert read() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_sampling_everything_equals_exact_rates(spark, small_folder):
    t = GameTables.from_parquet(spark, small_folder)
    full = summaries.sampled_hero_win_rates(t, fraction=1.0)
    exact = {r["hero"]: (r["detail_picks"], r["wins"]) for r in catalog.hero_summary(spark, small_folder).collect()}
    for r in full.collect():
        assert (r["sampled_picks"], r["sampled_wins"]) == exact[r["hero"]]
        assert r["win_rate_low"] <= r["win_rate"] <= r["win_rate_high"]


def test_distinct_estimates_within_five_percent(spark, small_folder):
    got = {r["region"]: r["distinct_lineups"] for r in catalog.approx_distinct_lineups(spark, small_folder).collect()}
    sql = f"""WITH {catalog._IDS}
    picks AS (SELECT match_id, hero, code FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (match_id, winner, cluster_id,
              game_mode, game_type)) INTO NAME hero VALUE code) WHERE code IN ('1', '-1')),
    teams AS (SELECT match_id, code, string_agg(hero, ',' ORDER BY hero) AS lineup FROM picks GROUP BY 1, 2),
    info AS (SELECT ids.match_id, c.name AS region FROM ids
             JOIN lobbies l ON TRY_CAST(NULLIF(regexp_extract(game_mode, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) = l.id + 1
             JOIN cluster_regions c ON TRY_CAST(NULLIF(regexp_extract(cluster_id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) = c.id)
    SELECT region, count(DISTINCT lineup) FROM teams JOIN info USING (match_id) GROUP BY region"""
    _, exact = duck_rows(sql, small_folder)
    assert len(exact) == len(got)
    for region, n in exact:
        assert abs(got[region] - n) <= 0.05 * n


def test_draft_estimates_within_five_percent(spark, small_folder):
    tables = GameTables.from_parquet(spark, small_folder)
    lobbies = {r["match_id"]: r["lobby"] for r in curated_match_details(tables).collect()}
    drafts = defaultdict(set)
    for r in match_rows(tables).collect():
        if r["match_id"] in lobbies:
            drafts[lobbies[r["match_id"]]].add(tuple(c if c in ("1", "-1") else "0" for c in r[5:]))
    got = {r["lobby"]: r["distinct_drafts"] for r in catalog.approx_distinct_drafts(spark, small_folder).collect()}
    assert got.keys() == drafts.keys()
    assert all(abs(got[lobby] - len(own)) <= 0.05 * len(own) for lobby, own in drafts.items())


def test_recommendations_skip_taken_heroes_and_follow_scores(spark):
    names = ["a", "b", "c", "d", "e"]
    w = np.array([0.5, -0.2, 0.1, 0.0, 0.3])
    syn = np.zeros((5, 5))
    syn[0, 3] = 2.0
    mat = np.zeros((5, 5))
    drafts = spark.createDataFrame(
        [(1, "radiant", [0], [1]), (2, "dire", [], [0, 4])], "draft_id bigint, side string, own array<int>, enemy array<int>"
    )
    got = drafting.recommend_next_pick(drafts, names, w, syn, mat, k=2).collect()
    by_draft = {}
    for r in got:
        by_draft.setdefault(r["draft_id"], []).append((r["rank"], r["hero"]))
    # Draft 1 (radiant, own a, enemy b): d gains synergy 2.0 with a, then e (0.3).
    assert sorted(by_draft[1]) == [(1, "d"), (2, "e")]
    # Draft 2 (dire): the lowest radiant weights among b, c, d are best for dire.
    assert sorted(by_draft[2]) == [(1, "b"), (2, "d")]


def test_embeddings_cover_every_hero(spark, small_folder):
    emb = catalog.hero_embeddings(spark, small_folder)
    rows = emb.collect()
    assert len(rows) == spark.read.parquet(f"{small_folder}/heroes.parquet").count()
    assert {len(r["embedding"]) for r in rows} == {drafting.EMBEDDING_RANK}


def test_draft_recommendations_are_available_heroes(spark, small_folder):
    recs = catalog.draft_pick_recommendation(spark, small_folder)
    assert recs.where(F.col("rank") > drafting.RECOMMENDATIONS).count() == 0
    per = recs.groupBy("draft_id").agg(F.count_distinct("hero").alias("n"), F.count(F.lit(1)).alias("m"))
    assert per.where(F.col("n") != F.col("m")).count() == 0


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_every_draft_gets_suggestions_not_yet_chosen(spark, request, folder):
    folder = request.getfixturevalue(folder)
    chosen = {r["draft_id"]: {*(r["radiant"] or []), *(r["dire"] or [])} for r in spark.read.parquet(f"{folder}/drafts.parquet").collect()}
    suggested = {}
    for r in catalog.draft_pick_recommendation(spark, folder).collect():
        suggested.setdefault(r["draft_id"], set()).add(r["hero"])
    assert suggested.keys() == chosen.keys()
    assert all(len(heroes) == drafting.RECOMMENDATIONS and not heroes & chosen[d] for d, heroes in suggested.items())


def test_embeddings_count_the_hero_pairs_once(spark, small_folder, monkeypatch):
    read = []
    monkeypatch.setattr(drafting, "hero_embeddings", lambda spark, pairs, names: read.append(pairs))
    catalog.hero_embeddings(spark, small_folder)
    assert "MapInArrow" not in read[0]._jdf.queryExecution().toString()
