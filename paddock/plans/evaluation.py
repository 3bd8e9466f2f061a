"""Evaluation and screening jobs: a fixed starting-slot rule scored like a model, and correlations.

The starting-slot rule (a car starting in the front three is predicted to finish
on the podium, with score 1/grid) needs no training, so the evaluation operators
can be checked against exact SQL on every distinct result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.parse import in_range
from paddock.operators.cleaning import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from paddock.operators.correlation import correlation_matrix, correlation_pairs, top_correlated_pairs, variance_inflation
from paddock.operators.evaluation import class_counts, classification_metrics, confusion, roc_auc_binned, roc_auc_exact
from paddock.plans.entries import MERGED_ENTRIES_SQL, merged_entries
from paddock.plans.features import feature_rows, fitted_featurizer
from paddock.sources.tables import read_table

_SCORED_SQL = """
SELECT CASE WHEN position_order BETWEEN 1 AND 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
       CASE WHEN grid BETWEEN 1 AND 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS prediction,
       CASE WHEN grid >= 1 THEN 1.0 / grid ELSE 0.0 END::DOUBLE AS score
FROM (SELECT DISTINCT * FROM race_results)
"""


def grid_rule_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct result rows scored by the starting-slot rule: ``label``, ``prediction``, ``score``."""
    results = read_table(spark, source_dir, "race_results", distinct=True)
    grid = F.col("grid")
    return results.select(
        F.when(in_range("position_order"), 1.0).otherwise(0.0).alias("label"),
        F.when(in_range("grid"), 1.0).otherwise(0.0).alias("prediction"),
        F.when(grid >= 1, F.lit(1.0) / grid).otherwise(0.0).alias("score"),
    )


def grid_rule_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (label, prediction) pair of the starting-slot rule."""
    return confusion(grid_rule_scores(spark, source_dir))


GRID_RULE_CONFUSION_SQL = f"SELECT label, prediction, count(*) AS count FROM ({_SCORED_SQL}) GROUP BY 1, 2"


def grid_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the starting-slot rule."""
    return classification_metrics(grid_rule_scores(spark, source_dir))


GRID_RULE_METRICS_SQL = f"""
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS DOUBLE) AS tn
  FROM ({_SCORED_SQL})
),
m AS (
  SELECT tp + fn + fp + tn AS n, tp, tn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         (tp + fn) / (tp + fn + fp + tn) AS w1, (tn + fp) / (tp + fn + fp + tn) AS w0
  FROM c
)
SELECT CAST(n AS BIGINT) AS rows, (tp + tn) / n AS accuracy,
       w0 * p0 + w1 * p1 AS weighted_precision,
       w0 * r0 + w1 * r1 AS weighted_recall,
       w0 * (CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END)
         + w1 * (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END) AS weighted_f1
FROM m
"""


def grid_rule_roc_auc_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC area of the starting-slot score, ties counting one half."""
    return roc_auc_exact(grid_rule_scores(spark, source_dir), score="score")


GRID_RULE_ROC_AUC_EXACT_SQL = f"""
WITH s AS (SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
           FROM ({_SCORED_SQL}) GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
t AS (SELECT sum(pos) AS p, sum(neg) AS q, sum(pos * (below + 0.5 * neg)) AS u FROM r)
SELECT CAST(p AS BIGINT) AS positives, CAST(q AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND q > 0 THEN CAST(u AS DOUBLE) / (CAST(p AS DOUBLE) * CAST(q AS DOUBLE)) END AS roc_auc
FROM t
"""


def grid_rule_roc_auc_binned(spark: SparkSession, source_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC area of the starting-slot score as MLlib's evaluator computes it (at most ``num_bins`` thresholds)."""
    scored = grid_rule_scores(spark, source_dir)
    area = roc_auc_binned(scored, score="score", num_bins=num_bins)
    return class_counts(scored).select("positives", "negatives", F.lit(area).cast("double").alias("roc_auc"))


def approx_distinct_drivers_by_nationality(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per driver nationality: exact distinct drivers and a HyperLogLog++ estimate (relative error ``rsd``)."""
    entries = merged_entries(spark, source_dir)
    return entries.groupBy("driver_nationality").agg(
        F.countDistinct("driverId").alias("exact_drivers"),
        F.approx_count_distinct("driverId", rsd).alias("approx_drivers"),
    )


APPROX_DISTINCT_DRIVERS_EXACT_SQL = f"""
SELECT driver_nationality, count(DISTINCT driverId) AS exact_drivers FROM ({MERGED_ENTRIES_SQL}) GROUP BY 1
"""


def _correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    names = fitted_featurizer(spark, source_dir).slot_names()
    return correlation_matrix(feature_rows(spark, source_dir), names)


def correlation_matrix_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of feature slots over all feature rows."""
    return _correlations(spark, source_dir)


def correlation_pairs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unordered pair of distinct feature slots once with its Pearson correlation."""
    return correlation_pairs(_correlations(spark, source_dir))


def feature_correlation_top_pairs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The multicollinearity screen: the ``k`` most strongly correlated slot pairs, sign kept."""
    return top_correlated_pairs(correlation_pairs(_correlations(spark, source_dir)), k)


def feature_collinearity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature column how far all other columns together explain it, which slot pairs cannot show."""
    columns = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    groups: dict[str, list[str]] = {c: [] for c in columns}
    for slot in fitted_featurizer(spark, source_dir).slot_names():
        groups[slot if slot in groups else slot.split("=", 1)[0]].append(slot)
    return variance_inflation(_correlations(spark, source_dir), groups)
