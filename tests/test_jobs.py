"""Jobs without reference SQL, checked against brute force, recomputation or their stated laws."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators.cleaning import parsed_entries
from paddock.operators.models import LOGISTIC
from paddock.operators.quantiles import exact_lower_quantiles
from paddock.plans import entries, evaluation, features, models


def test_clean_entries_fill_within_rank_band(spark, tiny_dir):
    cleaned = {r["resultId"]: r for r in entries.clean_race_entries(spark, tiny_dir).collect()}
    parsed = parsed_entries(entries.merged_entries(spark, tiny_dir)).collect()
    assert len(cleaned) == len({r["resultId"] for r in parsed})
    for col in ("alt", "q1_millsec"):
        observed = sorted(r[col] for r in parsed if r[col] is not None)
        fills = {cleaned[r["resultId"]][col] for r in parsed if r[col] is None}
        assert len(fills) <= 1
        for v in fills:
            n = len(observed)
            assert bisect.bisect_left(observed, v) <= 0.6 * n and bisect.bisect_right(observed, v) >= 0.4 * n


def test_feature_roles_of_modelling_table(spark, tiny_dir):
    roles = {r["column_name"]: (r["role"], r["data_type"]) for r in features.feature_role_columns(spark, tiny_dir).collect()}
    assert roles == {
        "alt": ("numeric", "double"), "q1_millsec": ("numeric", "double"), "race_month": ("numeric", "int"),
        "driver_nationality": ("categorical", "string"), "constructor_nationality": ("categorical", "string"),
        "country": ("categorical", "string"),
    }


def test_correlations_match_numpy(spark, tiny_dir):
    table = features.model_feature_table(spark, tiny_dir).collect()
    names = table[0]["slot_names"]
    x = np.array([r["features"] for r in table])
    got = {(r["slot_a"], r["slot_b"]): r["r"] for r in evaluation.correlation_matrix_long(spark, tiny_dir).collect()}
    assert len(got) == len(names) ** 2
    std = x.std(axis=0)
    for i in range(0, len(names), 7):
        for j in range(0, len(names), 5):
            r = got[(names[i], names[j])]
            if std[i] == 0 or std[j] == 0:
                assert r is None
            else:
                assert r == pytest.approx(float(np.corrcoef(x[:, i], x[:, j])[0, 1]), abs=1e-9)
    pairs = evaluation.correlation_pairs_report(spark, tiny_dir).collect()
    assert len(pairs) == len(names) * (len(names) - 1) // 2 and all(p["slot_a"] < p["slot_b"] for p in pairs)
    top = evaluation.feature_correlation_top_pairs(spark, tiny_dir).orderBy("rank").collect()
    strongest = sorted((abs(p["r"]) for p in pairs if p["r"] is not None), reverse=True)[:10]
    assert [abs(t["r"]) for t in top] == pytest.approx(strongest)


def test_binned_auc_equals_exact_for_few_scores(spark, tiny_dir):
    binned = evaluation.grid_rule_roc_auc_binned(spark, tiny_dir).first()
    exact = evaluation.grid_rule_roc_auc_exact(spark, tiny_dir).first()
    assert binned["roc_auc"] == pytest.approx(exact["roc_auc"], abs=1e-9)
    assert (binned["positives"], binned["negatives"]) == (exact["positives"], exact["negatives"])


def test_nested_fold_evaluation_shape(spark, tiny_dir):
    rows = models.nested_fold_evaluation(spark, tiny_dir).collect()
    assert len(rows) == 45
    assert {(r["grid_order"], r["fold"]) for r in rows} == {(g, f) for g in range(1, 10) for f in range(5)}
    assert all(0.0 <= r["accuracy"] <= 1.0 and r["validation_rows"] > 0 for r in rows)


def test_random_split_is_whole_and_disjoint(spark, tiny_dir):
    rows = models.seeded_random_split(spark, tiny_dir).collect()
    table = features.keyed_train_test_split(spark, tiny_dir).collect()
    assert sorted(r["resultId"] for r in rows) == sorted(r["resultId"] for r in table)
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.6 < share < 0.8


def test_statistics_do_not_depend_on_partitioning(spark, tiny_dir):
    rows = entries.merged_entries(spark, tiny_dir)
    parsed = parsed_entries(rows)
    one = exact_lower_quantiles(parsed.repartition(1), ["alt", "q1_millsec"], [0.25, 0.5, 0.75], partitions=5)
    many = exact_lower_quantiles(parsed.repartition(8), ["alt", "q1_millsec"], [0.25, 0.5, 0.75], partitions=5)
    assert one == many
    split = features.feature_rows(spark, tiny_dir)
    a = {r["resultId"]: (r["split"], r["fold"]) for r in split.repartition(1).collect()}
    b = {r["resultId"]: (r["split"], r["fold"]) for r in split.repartition(8).collect()}
    assert a == b
    assert all(not math.isnan(v) for _, vals in one.values() for v in vals)


def test_leak_free_logistic_model(spark, tiny_dir):
    rows = {r["metric"]: r for r in models.leak_free_logistic_model(spark, tiny_dir).collect()}
    assert set(rows) == {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "roc_auc"}
    first = rows["accuracy"]
    assert 0.0 <= first["value"] <= 1.0 and first["value"] == pytest.approx(rows["weighted_recall"]["value"])
    test_rows = features.keyed_train_test_split(spark, tiny_dir).where("split = 'test'").count()
    assert first["test_rows"] + first["skipped_test_rows"] >= test_rows


def test_modelling_table_is_merged_from_its_own_columns(spark, tiny_dir, monkeypatch):
    whole = parsed_entries(entries.merged_entries(spark, tiny_dir))
    narrow = entries.unfilled_entries(spark, tiny_dir).select(*whole.columns)
    assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()
    monkeypatch.setattr(entries, "merged_entries", lambda *_: pytest.fail("all columns were merged"))
    assert entries.imputed_entries(spark, tiny_dir).count() == whole.count()
