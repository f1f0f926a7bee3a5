"""Histories of match reports: against SQL, full scans and exhaustive search, on clean and odd tables."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens import catalog
from matchlens.plans import report_history
from matchlens.plans.reports import current_reports, report_matches, report_picks
from matchlens.plans.tables import GameTables
from tests.helpers import GAME_TABLES, assert_same

TABLES = (*GAME_TABLES, "match_reports")
FOLDERS = pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])


@FOLDERS
@pytest.mark.parametrize(
    "query,sql",
    [
        (catalog.hero_form_before_match, report_history.HERO_FORM_BEFORE_MATCH_SQL),
        (catalog.match_record_history, report_history.MATCH_RECORD_HISTORY_SQL),
    ],
)
def test_results_equal_their_statements(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), sql, folder, tables=TABLES)


@FOLDERS
def test_quantiles_are_within_a_hundredth_of_the_ranks(spark, request, tables):
    folder = request.getfixturevalue(tables)
    game = GameTables.from_parquet(spark, folder)
    clusters = {r["id"]: r["name"] for r in game.clusters.collect()}
    groups = defaultdict(list)
    for r in report_matches(game, current_reports(spark.read.parquet(f"{folder}/match_reports.parquet")), "duration_s").where("duration_s > 0").collect():
        if r["cluster_id"] in clusters:
            key = (clusters[r["cluster_id"]], r["lobby"], r["started_at"].date())
            for level in range(4):
                groups[key[:level] + (None,) * (3 - level)].append(r["duration_s"])
    got = {(r["region"], r["lobby"], r["day"]): r for r in catalog.duration_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, durations in groups.items():
        own, n = np.array(durations), len(durations)
        assert got[key]["matches"] == n
        for name, q in report_history.QUANTILES.items():
            assert (own < got[key][name]).sum() <= (q + 0.01) * n + 1e-9 and (own <= got[key][name]).sum() >= (q - 0.01) * n - 1e-9


def _value(counts, cuts, cost):
    total = 0.0
    for start, end in zip(cuts, [*cuts[1:], len(counts)]):
        c = counts[start:end].sum(0)
        total += sum(x * math.log(x / c.sum()) for x in c.tolist() if x) - cost
    return total


def test_periods_are_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(20):
        rates = rng.dirichlet([1, 1, 1], 2)
        counts = np.vstack([rng.multinomial(rng.integers(1, 40), rates[int(day > 4)]) for day in range(9)])
        every = [[0, *c] for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        best = max(_value(counts, cuts, 3.0) for cuts in every)
        assert math.isclose(_value(counts, report_history.best_periods(counts, 3.0), 3.0), best, abs_tol=1e-9)


@FOLDERS
def test_periods_cover_all_days_of_every_hero(spark, request, tables):
    folder = request.getfixturevalue(tables)
    game = GameTables.from_parquet(spark, folder)
    matches = report_matches(game, current_reports(spark.read.parquet(f"{folder}/match_reports.parquet"))).withColumn("day", F.to_date("started_at"))
    played = {r["day"]: r["count"] for r in matches.groupBy("day").count().collect()}
    picked = {r["hero"]: r["count"] for r in report_picks(game, matches).groupBy("hero").count().collect()}
    periods = defaultdict(list)
    for r in catalog.hero_trend_breaks(spark, folder).collect():
        periods[r["hero"]].append(r)
    assert periods.keys() == set(game.hero_names)
    for hero, own in periods.items():
        days = [d for r in own for d in played if r["first_day"] <= d <= r["last_day"]]
        assert sorted(days) == sorted(played) and sum(r["picks"] for r in own) == picked.get(hero, 0)
        assert all(r["matches"] == sum(n for d, n in played.items() if r["first_day"] <= d <= r["last_day"]) for r in own)


def test_no_reports_give_no_history(spark, small_folder):
    game, none = GameTables.from_parquet(spark, small_folder), spark.read.parquet(f"{small_folder}/match_reports.parquet").limit(0)
    assert report_history.hero_form_before_match(game, none).count() == report_history.match_record_history(game, none).count() == 0
    assert report_history.hero_trend_breaks(game, none).count() == 0
    assert report_history.duration_quantiles(report_history.duration_summaries(game, none)).count() == 0
