"""Reports that explain the podium model, compared with exact minimisers found by Newton's method."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

import paddock.operators.models as models
import paddock.plans.explain as explain
import paddock.plans.features as features
import paddock.plans.history as history
from paddock.operators.models import fixed_logistic, logistic_standard_errors


def minimiser(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights (intercept last) and standard errors of the penalised logistic regression; NaN errors for constant slots."""
    s2 = x.var(axis=0, ddof=1) if x.shape[1] else np.zeros(0)
    varies = np.append(s2 > 1e-12, True)
    z, ridge = np.column_stack([x, np.ones(len(x))])[:, varies], np.diag(np.append(s2, 0.0)[varies]) * penalty
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        second = (z * (p * (1 - p))[:, None]).T @ z / len(z) + ridge
        w -= np.linalg.solve(second, z.T @ (p - y) / len(z) + ridge @ w)
    weights, errors = np.zeros(x.shape[1] + 1), np.full(x.shape[1] + 1, np.nan)
    weights[varies], errors[varies] = w, np.sqrt(np.diag(np.linalg.inv(second * len(z))))
    return weights, errors


def log_loss(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.log1p(np.exp(-(2 * y - 1) * (x @ weights[:-1] + weights[-1])))))


def auc(scores: np.ndarray, y: np.ndarray) -> float:
    won, lost = scores[y == 1][:, None], scores[y == 0][None, :]
    return float(np.mean((won > lost + 1e-9) + 0.5 * (abs(won - lost) <= 1e-9)))


def split_arrays(spark, folder: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rows = features.feature_rows(spark, folder).select("split", "label", vector_to_array("features").alias("x")).collect()
    return {
        side: (np.array([r["x"] for r in rows if r["split"] == side]), np.array([r["label"] for r in rows if r["split"] == side]))
        for side in ("train", "test")
    }


def test_standard_errors_of_sparse_dense_and_constant_slots(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 2, 300), np.full(300, 7.0), rng.normal(5, 2, 300), np.zeros(300)])
    y = (rng.random(300) < 1 / (1 + np.exp(2 - x[:, 0] - 0.2 * x[:, 2]))).astype(float)
    sparse = [Vectors.sparse(4, [(i, v) for i, v in enumerate(r) if v]) if n % 2 else Vectors.dense(r) for n, r in enumerate(x)]
    rows = spark.createDataFrame(list(zip(sparse, y.tolist())), ["features", "label"])
    found = logistic_standard_errors(fixed_logistic().fit(rows), rows)
    _, errors = minimiser(x, y)
    assert [e is None for e in found] == [False, True, False, True]
    assert found[0] == pytest.approx(errors[0], rel=1e-3) and found[2] == pytest.approx(errors[2], rel=1e-3)


@pytest.mark.parametrize("values", [1, 8, 1000])
def test_standard_errors_do_not_depend_on_how_rows_are_cut(spark, monkeypatch, values):
    rng = np.random.default_rng(3)
    x, y = rng.normal(5, 2, (60, 2)), (rng.random(60) < 0.4).astype(float)
    rows = spark.createDataFrame(list(zip(map(Vectors.dense, x), y.tolist())), ["features", "label"])
    monkeypatch.setattr(models, "DENSE_VALUES", values)
    found = logistic_standard_errors(fixed_logistic().fit(rows), rows)
    assert found == pytest.approx(minimiser(x, y)[1][:2].tolist(), rel=1e-3)


def test_odds_equal_those_of_the_exact_minimiser(spark, tiny_dir):
    weights, errors = minimiser(*split_arrays(spark, tiny_dir)["train"])
    names = features.fitted_featurizer(spark, tiny_dir).slot_names()
    rows = {r["term"]: r for r in explain.podium_odds_report(spark, tiny_dir).collect()}
    assert set(rows) == set(names)
    for name, w, e in zip(names, weights, errors):
        r = rows[name]
        assert r["coefficient"] == pytest.approx(w, rel=1e-3, abs=1e-4)
        if math.isnan(e):
            assert (r["odds_ratio"], r["std_error"], r["odds_low"], r["odds_high"]) == (1, None, None, None)
        else:
            assert r["std_error"] == pytest.approx(e, rel=1e-3)
            assert r["odds_low"] < r["odds_ratio"] < r["odds_high"]


def test_slots_of_a_column_follow_its_exact_name():
    places = explain.slot_numbers({"country": ["a", "b", "c"], "count": ["x"]}, ["country", "count"], ["alt", "altitude"])
    assert places == {"country": (0, 1), "count": (), "alt": (2,), "altitude": (3,)}


def test_columns_contribute_as_much_as_the_exact_minimisers_say(spark, tiny_dir):
    data = split_arrays(spark, tiny_dir)
    (x, y), (tx, ty) = data["train"], data["test"]
    names = features.fitted_featurizer(spark, tiny_dir).slot_names()
    rows = explain.feature_column_contribution(spark, tiny_dir).collect()
    assert sum(r["slots"] for r in rows) == len(names) and len(rows) == 6
    for r in rows:
        own = np.array([n.split("=", 1)[0] == r["column_name"] for n in names])
        for ending, chosen in (("all", own | True), ("without", ~own), ("alone", own)):
            weights, _ = minimiser(x[:, chosen], y)
            assert r[f"log_loss_{ending}"] == pytest.approx(log_loss(weights, tx[:, chosen], ty), rel=1e-3)
            assert r[f"roc_auc_{ending}"] == pytest.approx(auc(tx[:, chosen] @ weights[:-1], ty), abs=5e-3)


def test_seasons_are_predicted_from_the_seasons_before(spark, tiny_dir):
    def share(won, starts):
        return won / starts if starts else 0.0

    rows = history.pre_race_history(spark, tiny_dir).collect()
    season, y = np.array([r["race_date"].year for r in rows]), np.array([float(r["podium"]) for r in rows])
    x = np.array([
        (1 / r["grid"] if r["grid"] >= 1 else 0.0, share(r["driver_podiums"], r["driver_starts"]),
         share(r["constructor_podiums"], r["constructor_starts"])) for r in rows
    ])
    report = history.season_retraining_report(spark, tiny_dir).orderBy("season").collect()
    assert [r["season"] for r in report] == sorted({int(s) for s in season if s >= 2020})
    assert report[0]["kept_log_loss"] == report[0]["refit_log_loss"]
    kept, _ = minimiser(x[season < 2020], y[season < 2020])
    for r in report:
        own, before = season == r["season"], season < r["season"]
        refitted, _ = minimiser(x[before], y[before])
        assert (r["entries"], r["fitted_rows"]) == (own.sum(), before.sum())
        assert r["kept_log_loss"] == pytest.approx(log_loss(kept, x[own], y[own]), rel=1e-3)
        assert r["refit_log_loss"] == pytest.approx(log_loss(refitted, x[own], y[own]), rel=1e-3)
