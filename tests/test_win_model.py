"""The win model equals a brute-force Newton solution of the same objective."""

from __future__ import annotations

import numpy as np

from pyspark.ml.linalg import SparseVector

from matchlens import catalog
from matchlens.plans import win_model
from matchlens.plans.curation import curated_match_details, match_rows
from matchlens.plans.tables import GameTables


def newton_logistic(X: np.ndarray, y: np.ndarray, lam: float, iters: int = 50) -> tuple[np.ndarray, float]:
    """Minimise mean log loss + lam/2 * |w|^2 (intercept free) by Newton's method."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.full(d + 1, lam)
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(A @ theta)))
        grad = A.T @ (p - y) / n + reg * theta
        H = (A * (p * (1 - p))[:, None]).T @ A / n + np.diag(reg)
        step = np.linalg.solve(H, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta[:-1], theta[-1]


def test_weights_match_newton(spark, small_folder):
    t = GameTables.from_parquet(spark, small_folder)
    rows = win_model.decided(win_model.feature_rows(t))
    model = win_model.fit(rows)
    data = rows.select("features", "label").collect()
    X = np.array([r["features"].toArray() for r in data])
    y = np.array([r["label"] for r in data])
    w, b = newton_logistic(X, y, win_model.REG_PARAM)
    got = model.coefficients.toArray()
    assert np.max(np.abs(got - w)) < 1e-4
    assert abs(model.intercept - b) < 1e-4


def test_held_out_scores_and_metrics_match_newton(spark, small_folder):
    t = GameTables.from_parquet(spark, small_folder)
    details = {r["match_id"]: r["winner"] for r in curated_match_details(t).collect()}
    cells = {r[0]: np.array([{"1": 1.0, "-1": -1.0}.get(c, 0.0) for c in r[5:]]) for r in match_rows(t).collect() if r[0] in details}
    decided = [i for i in details if details[i] != "draw"]
    train, test = [i for i in decided if i % 5], [i for i in decided if i % 5 == 0]
    radiant_won = lambda ids: np.array([details[i] == "radiant" for i in ids])
    w, b = newton_logistic(np.array([cells[i] for i in train]), radiant_won(train).astype(float), 0.001)
    chance = {i: 1 / (1 + np.exp(-(b + w @ cells[i]))) for i in details if i % 5 == 0}

    got = {r["match_id"]: r["radiant_win_probability"] for r in catalog.win_probability_scoring(spark, small_folder).collect()}
    assert got.keys() == chance.keys()
    assert max(abs(got[i] / chance[i] - 1) for i in got) < 1e-3

    p, won = np.array([chance[i] for i in test]), radiant_won(test)
    ahead = p[won][:, None] - p[~won][None, :]
    metrics = catalog.win_model_evaluation(spark, small_folder).first()
    assert (metrics["train_matches"], metrics["test_matches"]) == (len(train), len(test))
    expected = [-np.log(np.where(won, p, 1 - p)).mean(), ((p >= 0.5) == won).mean(), (ahead > 0).mean() + (ahead == 0).mean() / 2]
    np.testing.assert_allclose([metrics["log_loss"], metrics["accuracy"], metrics["auc"]], expected, rtol=0.005)


def test_features_hold_only_the_picks(spark, small_folder):
    tables = GameTables.from_parquet(spark, small_folder)
    row = win_model.feature_rows(tables).first()
    assert isinstance(row["features"], SparseVector)
    assert row["features"].size == len(tables.hero_names)
