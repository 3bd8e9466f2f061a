"""Statistics without each fold equal those fitted on the rows outside it, and never see test rows."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import paddock.plans.models as models
from paddock.operators.features import keyed_split
from paddock.plans.entries import merged_entries


def statistics(model) -> tuple:
    return model.fill_values(), model.vocab(), model.iqr()


def test_changed_test_rows_change_no_fold_and_no_winner(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "LOGISTIC", replace(models.LOGISTIC, grid_values=models.LOGISTIC.grid_values[:2]))
    archive = tmp_path / "archive"
    archive.mkdir()
    for file in Path(tiny_dir).glob("*.parquet"):
        if file.name != "race_results.parquet":
            shutil.copyfile(file, archive / file.name)
    results = spark.read.parquet(f"{tiny_dir}/race_results.parquet")
    test = keyed_split("result_id") == "test"
    changed = results.withColumn("position_order", F.when(test, 1).otherwise(F.col("position_order")))
    changed.write.parquet(f"{archive}/race_results.parquet")
    before, after = (models.nested_fold_evaluation(spark, d).orderBy("grid_order", "fold").collect() for d in (tiny_dir, str(archive)))
    assert [r[:-1] for r in before] == [r[:-1] for r in after]
    assert [r["accuracy"] for r in before] == pytest.approx([r["accuracy"] for r in after], abs=1e-9)
    old, new = (models.leak_free_logistic_model(spark, d).first() for d in (tiny_dir, str(archive)))
    assert old["best_params"] == new["best_params"]
