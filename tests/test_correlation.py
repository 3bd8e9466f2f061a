"""Correlations and variance inflation against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

import paddock.plans.evaluation as evaluation
from paddock.operators.correlation import correlation_matrix, variance_inflation


@pytest.fixture(scope="module")
def features() -> np.ndarray:
    pick = np.random.default_rng(3)
    category = pick.integers(0, 4, 300)
    x = np.c_[category == 0, category == 1, category == 2, pick.normal(50, 2, 300), pick.normal(0, 1, 300), np.full(300, 7.0)].astype(float)
    x[:, 4] += 0.5 * x[:, 3] + 3 * x[:, 0]
    return x


def matrix(spark, x: np.ndarray):
    # Every other row is stored sparse.
    rows = [
        (Vectors.sparse(len(r), [(i, v) for i, v in enumerate(r.tolist()) if v]) if n % 2 else Vectors.dense(r.tolist()),)
        for n, r in enumerate(x)
    ]
    return correlation_matrix(spark.createDataFrame(rows, ["features"]), [f"s{i}" for i in range(x.shape[1])])


def test_correlations_equal_numpy(spark, features):
    found = {(r["slot_a"], r["slot_b"]): r["r"] for r in matrix(spark, features).collect()}
    wanted = np.corrcoef(features[:, :5], rowvar=False)
    assert len(found) == 36 and all(found[f"s{i}", "s5"] is None for i in range(6))
    for i in range(5):
        for j in range(5):
            assert found[f"s{i}", f"s{j}"] == pytest.approx(wanted[i, j], abs=1e-9)


def test_inflation_follows_from_a_least_squares_fit(spark, features):
    groups = {"c": ["s0", "s1", "s2"], "x": ["s3"], "y": ["s4"], "constant": ["s5"]}
    found = {r["column_name"]: r for r in variance_inflation(matrix(spark, features), groups).collect()}
    for name, slot in (("x", 3), ("y", 4)):
        others = np.c_[np.ones(300), np.delete(features[:, :5], slot, axis=1)]
        own = features[:, slot]
        left = own - others @ np.linalg.lstsq(others, own, rcond=None)[0]
        assert found[name]["inflation"] == pytest.approx(own.var() / left.var(), rel=1e-6)
        assert found[name]["inflation_per_slot"] == pytest.approx(found[name]["inflation"] ** 0.5)
    assert found["c"]["slots"] == 3 and found["c"]["inflation"] > 1
    assert tuple(found["constant"])[1:] == (0, None, None)
    # The dropped category does not matter, and a slot that others determine leaves nothing defined.
    other = features.copy()
    other[:, 0] = 1 - features[:, :3].sum(axis=1)
    assert variance_inflation(matrix(spark, other), groups).first()["inflation"] == pytest.approx(found["c"]["inflation"], rel=1e-6)
    other[:, 5] = features[:, 0]
    assert {r["inflation"] for r in variance_inflation(matrix(spark, other), groups).collect()} == {None}


def test_report_has_every_column_once(spark, tiny_dir):
    rows = evaluation.feature_collinearity_report(spark, tiny_dir).collect()
    assert [r["column_name"] for r in rows] == [
        "driver_nationality", "constructor_nationality", "country", "alt", "q1_millsec", "race_month"]
    assert all(r["inflation"] is None or r["inflation"] >= 1 for r in rows)
