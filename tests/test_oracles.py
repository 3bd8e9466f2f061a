"""Every job that has reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

import paddock.plans.entries as entries
import paddock.plans.evaluation as evaluation
import paddock.plans.features as features
import paddock.plans.history as history
import paddock.plans.reports as reports
from oracle import assert_matches_sql

CASES = [
    (entries.merge_race_sources, entries.MERGED_ENTRIES_SQL),
    (entries.missing_value_profile, entries.MISSING_VALUE_PROFILE_SQL),
    (entries.sparse_column_report, entries.SPARSE_COLUMN_REPORT_SQL),
    (entries.drop_ignored_columns, entries.DROP_IGNORED_COLUMNS_SQL),
    (entries.altitude_lenient_cast, entries.ALTITUDE_LENIENT_CAST_SQL),
    (entries.qualifying_times_millis, entries.QUALIFYING_TIMES_MILLIS_SQL),
    (entries.exact_median_fill_values, entries.EXACT_MEDIAN_FILL_VALUES_SQL),
    (entries.median_imputed_entries, entries.MEDIAN_IMPUTED_ENTRIES_SQL),
    (entries.race_month_extract, entries.RACE_MONTH_EXTRACT_SQL),
    (entries.podium_label, entries.PODIUM_LABEL_SQL),
    (entries.export_cleaned_entries_csv, entries.MEDIAN_IMPUTED_ENTRIES_SQL),
    (reports.podium_rate_by_driver_nationality, reports.PODIUM_RATE_BY_DRIVER_NATIONALITY_SQL),
    (reports.podium_rate_by_constructor, reports.PODIUM_RATE_BY_CONSTRUCTOR_SQL),
    (reports.podium_rate_by_grid_position, reports.PODIUM_RATE_BY_GRID_POSITION_SQL),
    (reports.podium_rate_by_race_month, reports.PODIUM_RATE_BY_RACE_MONTH_SQL),
    (reports.podium_rate_by_qualifying_position, reports.PODIUM_RATE_BY_QUALIFYING_POSITION_SQL),
    (reports.podium_count_by_host_country, reports.PODIUM_COUNT_BY_HOST_COUNTRY_SQL),
    (reports.median_q1_by_circuit, reports.MEDIAN_Q1_BY_CIRCUIT_SQL),
    (reports.missing_profile_by_year, reports.MISSING_PROFILE_BY_YEAR_SQL),
    (reports.duplicate_result_report, reports.DUPLICATE_RESULT_REPORT_SQL),
    (reports.orphan_reference_report, reports.ORPHAN_REFERENCE_REPORT_SQL),
    (reports.entries_per_year, reports.ENTRIES_PER_YEAR_SQL),
    (reports.top_podium_drivers, reports.TOP_PODIUM_DRIVERS_SQL),
    (reports.driver_nationality_frequency, reports.DRIVER_NATIONALITY_FREQUENCY_SQL),
    (reports.constructor_nationality_frequency, reports.CONSTRUCTOR_NATIONALITY_FREQUENCY_SQL),
    (reports.host_country_frequency, reports.HOST_COUNTRY_FREQUENCY_SQL),
    (reports.podium_driver_nationality_frequency, reports.PODIUM_DRIVER_NATIONALITY_FREQUENCY_SQL),
    (reports.podium_constructor_nationality_frequency, reports.PODIUM_CONSTRUCTOR_NATIONALITY_FREQUENCY_SQL),
    (features.category_cardinality_report, features.CATEGORY_CARDINALITY_REPORT_SQL),
    (features.unseen_test_categories, features.UNSEEN_TEST_CATEGORIES_SQL),
    (features.robust_scaled_features, features.ROBUST_SCALED_FEATURES_SQL),
    (features.category_index, features.CATEGORY_INDEX_SQL),
    (features.one_hot_slots, features.ONE_HOT_SLOTS_SQL),
    (features.label_index, features.LABEL_INDEX_SQL),
    (features.model_feature_table, features.MODEL_FEATURE_TABLE_SQL),
    (features.keyed_train_test_split, features.KEYED_TRAIN_TEST_SPLIT_SQL),
    (features.cross_validation_folds, features.CROSS_VALIDATION_FOLDS_SQL),
    (features.split_class_balance, features.SPLIT_CLASS_BALANCE_SQL),
    (features.majority_class_baseline, features.MAJORITY_CLASS_BASELINE_SQL),
    (history.pre_race_history, history.PRE_RACE_HISTORY_SQL),
    (evaluation.grid_rule_confusion, evaluation.GRID_RULE_CONFUSION_SQL),
    (evaluation.grid_rule_metrics, evaluation.GRID_RULE_METRICS_SQL),
    (evaluation.grid_rule_roc_auc_exact, evaluation.GRID_RULE_ROC_AUC_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_smallest_tables(spark, tiny_dir, job, sql):
    assert_matches_sql(job(spark, tiny_dir), tiny_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
