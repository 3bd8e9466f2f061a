"""Jobs built on tuned models: the laws that hold whatever the models learn."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import paddock.plans.features as features
import paddock.plans.history as history
import paddock.plans.models as models
from paddock.functions.hashing import keyed_split
from paddock.operators.models import FAMILIES
from paddock.plans.entries import median_imputed_entries, merge_race_sources


def _auc(rows) -> float | None:
    won, lost = [r[0] for r in rows if r[1]], [r[0] for r in rows if not r[1]]
    if not won or not lost:
        return None
    return sum((w > x) + 0.5 * (w == x) for w in won for x in lost) / (len(won) * len(lost))


def test_each_search_has_one_winner_that_the_reports_repeat(spark, tiny_dir):
    searches = {
        "logistic_regression": models.logistic_grid_search,
        "random_forest": models.forest_grid_search,
        "linear_svm": models.svm_grid_search,
    }
    best = {(r["family"], r["param"]): r["value"] for r in models.best_model_params(spark, tiny_dir).collect()}
    for name, job in searches.items():
        grid = job(spark, tiny_dir).orderBy("grid_order").collect()
        assert [r["grid_order"] for r in grid] == list(range(1, 10))
        top = max(r["mean_cv_accuracy"] for r in grid)
        winner = next(r for r in grid if r["mean_cv_accuracy"] == top)
        assert [r["grid_order"] for r in grid if r["is_best"]] == [winner["grid_order"]]
        for param, column, _ in FAMILIES[name].grid_params:
            assert best[name, column] == winner[column], param


def test_metrics_and_predictions_follow_from_the_scored_rows(spark, tiny_dir):
    scored = models.scored_test_rows(spark, tiny_dir).collect()
    compared = {r["family"]: r for r in models.podium_model_comparison(spark, tiny_dir).collect()}
    jobs = {
        "logistic_regression": models.logistic_podium_model,
        "random_forest": models.forest_podium_model,
        "linear_svm": models.svm_podium_model,
    }
    for name, job in jobs.items():
        rows = [r for r in scored if r["family"] == name]
        metrics = {r["metric"]: r["value"] for r in job(spark, tiny_dir).collect()}
        right = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
        assert metrics["accuracy"] == pytest.approx(right) == compared[name]["accuracy"]
        assert metrics["weighted_recall"] == pytest.approx(right)
        assert metrics["roc_auc"] == pytest.approx(_auc([(r["raw_score"], r["label"]) for r in rows]))
        for r in rows:
            above = r["raw_score"] > 0 if name == "linear_svm" else r["probability"] > 0.5
            assert (r["prediction"] == 1.0) == above
            assert (r["probability"] is None) == (name == "linear_svm")


def test_weights_name_every_slot_and_importances_sum_to_one(spark, tiny_dir):
    slots = set(features.fitted_featurizer(spark, tiny_dir).slot_names())
    for job in (models.logistic_coefficients, models.forest_importances, models.svm_coefficients, models.forest_fit):
        rows = job(spark, tiny_dir).orderBy("rank").collect()
        assert {r["slot"] for r in rows} == slots
        sizes = [abs(r["value"]) for r in rows]
        assert sizes == sorted(sizes, reverse=True)
        if job in (models.forest_importances, models.forest_fit) and any(sizes):
            assert sum(sizes) == pytest.approx(1.0)
    assert {r["term"] for r in models.svm_fit(spark, tiny_dir).collect()} == slots | {"(intercept)"}


def test_threshold_report_counts_calls(spark, tiny_dir):
    report = models.podium_threshold_report(spark, tiny_dir).orderBy("threshold_pct").collect()
    rows = [r for r in models.scored_test_rows(spark, tiny_dir).collect() if r["family"] == "logistic_regression"]
    assert [r["threshold_pct"] for r in report] == list(range(5, 100, 5))
    positives = sum(r["label"] for r in rows)
    for r in report:
        called = [x for x in rows if x["probability"] > r["threshold_pct"] / 100]
        hits = sum(x["label"] for x in called)
        assert (r["called"], r["hits"], r["positives"]) == (len(called), hits, positives)
        assert r["precision"] == (pytest.approx(hits / len(called)) if called else None)
        assert r["f1"] == pytest.approx(2 * hits / (len(called) + positives))


def test_leak_free_comparison_accounts_for_every_test_row(spark, tiny_dir, monkeypatch):
    for name in ("FOREST", "SVM"):  # one grid point each: the search itself is tested above
        family = getattr(models, name)
        monkeypatch.setattr(models, name, replace(family, grid_values=family.grid_values[:1]))
    test_rows = features.majority_class_baseline(spark, tiny_dir).first()["test_rows"]
    rows = models.leak_free_model_comparison(spark, tiny_dir).collect()
    assert [r["family"] for r in rows] == ["logistic_regression", "random_forest", "linear_svm"]
    assert {r["scored_rows"] + r["skipped_rows"] for r in rows} == {test_rows}
    assert all(r["fit_seconds"] > 0 and 0 <= r["accuracy"] <= 1 for r in rows)


def test_changed_test_rows_change_nothing_that_models_learn_from(spark, tiny_dir, tmp_path):
    changed = tmp_path / "changed"
    shutil.copytree(tiny_dir, changed, copy_function=shutil.copyfile)
    # Every held-out entry now belongs to one driver and ends on the podium.
    held_out = keyed_split("result_id") == "test"
    results = spark.read.parquet(f"{tiny_dir}/race_results.parquet")
    other = {"driver_id": F.lit(1), "position_order": F.lit(1)}
    edited = results.withColumns({c: F.when(held_out, v.cast(results.schema[c].dataType)).otherwise(F.col(c)) for c, v in other.items()})
    pq.write_table(edited.toArrow(), changed / "race_results.parquet")

    def learned_from(folder: str):
        folds, featurizer = models._leak_free_folds(spark, folder)
        rows = [sorted(map(repr, part.select("label", "features").collect())) for fold in folds for part in fold[:2]]
        return featurizer.vocab(), featurizer.fill_values(), featurizer.iqr(), rows

    assert learned_from(str(changed)) == learned_from(tiny_dir)
    labels = [models._unfilled_training_split(spark, d).where("split = 'test' AND top_3 = 'yes'").count() for d in (str(changed), tiny_dir)]
    assert labels[0] > labels[1]


def test_repeats_are_removed_once_for_all_histories(spark, tiny_dir):
    plan = history.pre_race_history(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "result_id" in plan and "fastest_lap" not in plan  # only whole result rows have the lap


def test_predictions_from_history(spark, tiny_dir):
    entries = history.pre_race_history(spark, tiny_dir).where("race_date >= '2020-01-01'").collect()
    seasons = {r["season"]: r for r in history.pre_race_podium_model(spark, tiny_dir).collect()}
    assert set(seasons) == {e["race_date"].year for e in entries}
    scored = history._predicted_entries(spark, tiny_dir).collect()
    for season, row in seasons.items():
        rows = [(r["probability"], r["podium"]) for r in scored if r["race_date"].year == season]
        assert (row["entries"], row["podiums"]) == (len(rows), sum(won for _, won in rows))
        assert row["accuracy"] == pytest.approx(sum((p > 0.5) == won for p, won in rows) / len(rows))
        assert row["roc_auc"] == pytest.approx(_auc(rows))
    best: dict[int, dict[int, tuple[float, bool]]] = {}
    for r in scored:
        p, won = best.setdefault(r["race_id"], {}).get(r["driver_id"], (0.0, False))
        best[r["race_id"]][r["driver_id"]] = max(p, r["probability"]), won or r["podium"]
    expected = {
        (race, place, driver, won)
        for race, drivers in best.items()
        for place, (driver, (_, won)) in enumerate(sorted(drivers.items(), key=lambda d: (-d[1][0], d[0]))[:3], start=1)
    }
    found = history.predicted_race_podiums(spark, tiny_dir).collect()
    assert {(r["race_id"], r["predicted_place"], r["driver_id"], r["on_podium"]) for r in found} == expected
