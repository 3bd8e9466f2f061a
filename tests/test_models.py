"""Model operators: grid search rules, fitted weights and scores checked against recomputation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from paddock.operators.models import (
    LOGISTIC,
    SEARCH_PARALLELISM,
    TASK_BYTES,
    Family,
    dealt_for_fitting,
    fits_at_once,
    grid_search,
    grid_table,
    score,
)
from paddock.plans.models import logistic_fit_fixed, training_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows whose label follows the first feature, with noise, and a constant feature."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        x0, x1 = rng.gauss(0, 1), rng.gauss(0, 1)
        y = 1.0 if x0 + 0.3 * rng.gauss(0, 1) > 0.6 else 0.0
        rows.append((i, [x0, x1, 2.0], y, i % 5))
    df = spark.createDataFrame(rows, "resultId bigint, f array<double>, label double, fold int")
    return df.select("resultId", array_to_vector("f").alias("features"), "label", "fold").cache()


SMALL_LOGISTIC = Family(LOGISTIC.name, LOGISTIC.grid_params, ((0.01, 0.0), (1.0, 1.0), (0.01, 0.0)), True)


def test_grid_search_picks_first_best(spark, planted):
    result = grid_search(planted, SMALL_LOGISTIC, parallelism=2)
    table = grid_table(spark, result).orderBy("grid_order").collect()
    assert [r["grid_order"] for r in table] == [1, 2, 3]
    best = max(r["mean_cv_accuracy"] for r in table)
    assert [r["is_best"] for r in table].index(True) == [r["mean_cv_accuracy"] for r in table].index(best)
    assert sum(r["is_best"] for r in table) == 1


def test_search_keeps_no_second_copy_of_its_rows(planted, monkeypatch):
    monkeypatch.setattr(type(planted), "cache", lambda _: pytest.fail("rows were cached beside those of the fits"))
    assert len(grid_search(planted, SMALL_LOGISTIC).mean_accuracy) == 3


def test_search_refuses_folds_without_rows(planted):
    with pytest.raises(ValueError, match="fold"):
        grid_search(planted.where("fold < 4"), SMALL_LOGISTIC)


def test_fits_share_memory_and_tasks_stay_small(spark):
    assert fits_at_once(spark, 1000) == SEARCH_PARALLELISM
    assert fits_at_once(spark, 1 << 60) == 1
    rows = spark.range(0, 100, numPartitions=3)
    assert dealt_for_fitting(rows, 1000).rdd.getNumPartitions() <= 3
    assert dealt_for_fitting(rows, 10 * TASK_BYTES).rdd.getNumPartitions() == 10


def test_fixed_logistic_fit_minimises_its_objective(spark, tiny_dir):
    terms = {r["term"]: r["coefficient"] for r in logistic_fit_fixed(spark, tiny_dir).collect()}
    rows = training_rows(spark, tiny_dir).select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([1.0 if r["label"] == 1.0 else -1.0 for r in rows])
    b = terms.pop("(intercept)")
    w = np.array(list(terms.values()))
    s = x.std(axis=0, ddof=1)
    margin = y * (x @ w + b)
    sig = 1.0 / (1.0 + np.exp(margin))
    grad_w = -(x * (y * sig)[:, None]).mean(axis=0) + 0.01 * s**2 * w
    grad_b = -(y * sig).mean()
    assert np.all(np.abs(grad_w[s > 0]) < 1e-4)
    assert abs(grad_b) < 1e-4
    assert np.all(w[s == 0] == 0.0)
