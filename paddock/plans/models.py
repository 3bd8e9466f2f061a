"""Jobs that tune, score, explain and compare the three podium classifiers.

All families share one keyed train/test split and one fold assignment (see
:mod:`paddock.plans.features`).  Each family's grid search runs once per
application and source folder; every report on that family reuses it.  The tuned
logistic model is saved, feature statistics included, so that scoring jobs load it
from storage.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.cleaning import CATEGORICAL_COLUMNS, ID_COLUMN
from paddock.operators.evaluation import classification_metrics, majority_baseline, roc_auc_exact
from paddock.operators.features import EntryFeaturizer, EntryFeaturizerModel, no_null, with_fold, with_split
from paddock.operators.fold_statistics import fit_without_each_fold
from paddock.operators.models import (
    FOLDS,
    FOREST,
    FOREST_SEED,
    LOGISTIC,
    SVM,
    Family,
    SearchResult,
    best_params_text,
    dealt_for_fitting,
    fit_bytes,
    fits_at_once,
    fixed_logistic,
    fold_accuracies,
    grid_search,
    grid_table,
    score,
    slot_weights,
)
from paddock.plans.entries import unfilled_entries
from paddock.plans.features import feature_rows, fitted_featurizer, modelling_rows
from paddock.plans.memo import remembered
from paddock.session import run_folder
from paddock.sources.store import save_run_table

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "roc_auc")


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_rows(spark, source_dir).where(F.col("split") == "train")


def test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_rows(spark, source_dir).where(F.col("split") == "test")


def linear_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training rows in partitions of Spark's advisory size, for models that run a short job per iteration.

    Such jobs mostly wait for their tasks to be scheduled, so few well-filled partitions fit them faster.
    """
    return remembered(
        spark, source_dir, "linear_training_rows",
        lambda: save_run_table(spark, training_rows(spark, source_dir).hint("rebalance"), "linear_training_rows"),
    )


def tuned(spark: SparkSession, source_dir: str, family: Family) -> SearchResult:
    """The family's grid search on the training rows (run once per application and source)."""

    def build() -> SearchResult:
        rows = training_rows if family is FOREST else linear_training_rows
        result = grid_search(rows(spark, source_dir), family)
        if family is LOGISTIC:
            path = run_folder(spark, "logistic_podium_model")
            PipelineModel(stages=[fitted_featurizer(spark, source_dir), result.best_model]).write().save(path)
            result.extra["model_path"] = path
        return result

    return remembered(spark, source_dir, f"tuned:{family}", build)


def scored_test(spark: SparkSession, source_dir: str, family: Family) -> DataFrame:
    """The held-out rows scored by the family's refitted winner, written once."""
    return remembered(
        spark, source_dir, f"scored:{family}",
        lambda: save_run_table(
            spark, score(tuned(spark, source_dir, family).best_model, test_rows(spark, source_dir), family),
            f"scored_{family.name}",
        ),
    )


def family_metrics(spark: SparkSession, source_dir: str, family: Family) -> dict[str, float]:
    """Held-out metrics of the family's refitted winner as Python numbers."""

    def build() -> dict[str, float]:
        scored = scored_test(spark, source_dir, family)
        counts = classification_metrics(scored).first().asDict()
        counts["roc_auc"] = roc_auc_exact(scored, score="raw_score").first()["roc_auc"]
        return counts

    return remembered(spark, source_dir, f"metrics:{family}", build)


def logistic_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the nine logistic regression settings, and the winner."""
    return grid_table(spark, tuned(spark, source_dir, LOGISTIC))


def forest_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the nine random forest settings, and the winner."""
    return grid_table(spark, tuned(spark, source_dir, FOREST))


def svm_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the nine linear SVM settings, and the winner."""
    return grid_table(spark, tuned(spark, source_dir, SVM))


def best_model_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning values of the two tuned parameters of each family."""
    rows = []
    for family in (LOGISTIC, FOREST, SVM):
        result = tuned(spark, source_dir, family)
        for (_, name, _), value in zip(family.grid_params, result.best_point):
            rows.append((family.name, name, float(value)))
    return spark.createDataFrame(rows, "family string, param string, value double")


def scored_test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows scored by each family's winner: raw score, class-1 probability and prediction."""
    parts = [
        scored_test(spark, source_dir, family).select(F.lit(family.name).alias("family"), "*")
        for family in (LOGISTIC, FOREST, SVM)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("family", ID_COLUMN, "label", "raw_score", "probability", "prediction")


def podium_threshold_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and F1 of the tuned logistic model when a podium is called above 5%, 10%, ... 95%.

    Podiums are rare, so the model hardly ever calls one at 50%; a lower threshold trades
    precision for recall.
    """
    called, hit = F.col("probability"), F.col("label") == 1.0
    levels = range(5, 100, 5)
    counts = scored_test(spark, source_dir, LOGISTIC).agg(
        F.count_if(hit).alias("positives"),
        *[F.count_if(called > p / 100).alias(f"called_{p}") for p in levels],
        *[F.count_if((called > p / 100) & hit).alias(f"hits_{p}") for p in levels],
    )
    rows = F.array(*[
        F.struct(F.lit(p).alias("threshold_pct"), F.col(f"called_{p}").alias("called"), F.col(f"hits_{p}").alias("hits"))
        for p in levels
    ])
    return counts.select("positives", F.inline(rows)).select(
        "threshold_pct", "called", "hits", "positives",
        F.try_divide("hits", "called").alias("precision"),
        F.try_divide("hits", "positives").alias("recall"),
        F.try_divide(2 * F.col("hits"), F.col("called") + F.col("positives")).alias("f1"),
    )


def metric_table(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    """One row per held-out metric, each with the number of rows it was measured on."""
    rows = [(m, values[m], values["rows"]) for m in METRICS]
    return spark.createDataFrame(rows, "metric string, value double, test_rows bigint")


def _podium_model(spark: SparkSession, source_dir: str, family: Family) -> DataFrame:
    return metric_table(spark, family_metrics(spark, source_dir, family))


def logistic_podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tuned logistic regression: held-out accuracy, weighted precision, recall, F1 and exact ROC area."""
    return _podium_model(spark, source_dir, LOGISTIC)


def forest_podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tuned random forest: held-out accuracy, weighted precision, recall, F1 and exact ROC area."""
    return _podium_model(spark, source_dir, FOREST)


def svm_podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tuned linear SVM: held-out accuracy, weighted precision, recall, F1 and exact ROC area."""
    return _podium_model(spark, source_dir, SVM)


def _weights(spark: SparkSession, source_dir: str, family: Family) -> DataFrame:
    names = fitted_featurizer(spark, source_dir).slot_names()
    return slot_weights(spark, tuned(spark, source_dir, family).best_model, names)


def logistic_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed coefficients of the tuned logistic model per named slot, ranked by magnitude."""
    return _weights(spark, source_dir, LOGISTIC)


def forest_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importances of the tuned random forest per named slot, ranked."""
    return _weights(spark, source_dir, FOREST)


def svm_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed hyperplane weights of the tuned linear SVM per named slot, ranked by magnitude."""
    return _weights(spark, source_dir, SVM)


def podium_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three tuned families side by side on one split: winning settings, metrics, fit time, majority bar."""
    majority = majority_baseline(test_rows(spark, source_dir)).first()["majority_accuracy"]
    rows = []
    for family in (LOGISTIC, FOREST, SVM):
        result = tuned(spark, source_dir, family)
        m = family_metrics(spark, source_dir, family)
        rows.append((
            family.name, best_params_text(result), m["accuracy"], m["weighted_f1"], m["roc_auc"],
            result.fit_seconds, majority,
        ))
    return spark.createDataFrame(
        rows,
        "family string, best_params string, accuracy double, weighted_f1 double, roc_auc double, "
        "fit_seconds double, majority_accuracy double",
    )


def podium_probability_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium probability of every entry of the latest season from the saved tuned logistic model.

    The model, feature statistics included, is loaded from where the tuning job
    saved it; the scored rows are written as a table.
    """
    path = tuned(spark, source_dir, LOGISTIC).extra["model_path"]
    model = PipelineModel.load(path)
    rows = modelling_rows(spark, source_dir)
    latest = rows.agg(F.max("race_year").alias("y")).first()["y"]
    season = rows.where(F.col("race_year") == F.lit(latest))
    out = model.transform(season).select(
        ID_COLUMN,
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return save_run_table(spark, out, "podium_probabilities")


def logistic_fit_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One L2-penalised logistic regression (regParam 0.01) on the training rows: weight per slot and intercept."""
    model = fixed_logistic().fit(training_rows(spark, source_dir))
    return _linear_terms(spark, source_dir, model)


def svm_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One linear SVM (hinge loss, L2 penalty 0.01, at most 100 iterations): weight per slot and intercept."""
    model = LinearSVC(regParam=0.01, maxIter=100, tol=1e-6).fit(linear_training_rows(spark, source_dir))
    return _linear_terms(spark, source_dir, model)


def _linear_terms(spark: SparkSession, source_dir: str, model) -> DataFrame:
    names = fitted_featurizer(spark, source_dir).slot_names()
    weights = model.coefficients.toArray().tolist()
    rows = [(n, float(w)) for n, w in zip(names, weights)] + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def forest_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One random forest (depth 5, 20 Gini trees, fixed seed) on the training rows: importance per slot."""
    names = fitted_featurizer(spark, source_dir).slot_names()
    rows = training_rows(spark, source_dir)
    model = RandomForestClassifier(maxDepth=5, numTrees=20, seed=FOREST_SEED, cacheNodeIds=True).fit(
        dealt_for_fitting(rows, fit_bytes(FOREST, rows.count(), len(names)))
    )
    return slot_weights(spark, model, names)


def seeded_random_split(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    """A seeded 70/30 random split of the feature rows with Spark's ``randomSplit``.

    Unlike the keyed split, which rows fall on which side depends on how the rows
    are partitioned.
    """
    rows = feature_rows(spark, source_dir).select(ID_COLUMN, "label")
    train, test = rows.randomSplit([0.7, 0.3], seed=seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def _unfilled_training_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed entries before any filling, with keyed split and fold, written once per application."""
    return remembered(
        spark, source_dir, "unfilled_split",
        lambda: save_run_table(
            spark, with_fold(with_split(unfilled_entries(spark, source_dir).drop("race_year"))), "unfilled_split"
        ),
    )


def _leak_free_folds(spark: SparkSession, source_dir: str) -> tuple[list[tuple], EntryFeaturizerModel]:
    """Per fold its ``(training rows, validation rows, their numbers)``, and the featurizer of all training rows.

    Each fold's rows are encoded with statistics from outside the fold.  All families share them.
    """

    def build() -> tuple[list[tuple], EntryFeaturizerModel]:
        rows = _unfilled_training_split(spark, source_dir).where(F.col("split") == "train")
        *without, whole = fit_without_each_fold(EntryFeaturizer(), rows, FOLDS)
        folds = []
        for fold, featurizer in enumerate(without):
            encoded = featurizer.transform(rows).select("label", "features", (F.col("fold") == fold).alias("held_out"))
            encoded = save_run_table(spark, encoded, "leak_free_fold")
            train, valid = encoded.where("NOT held_out"), encoded.where("held_out")
            folds.append((train, valid, train.count(), valid.count()))
        return folds, whole

    return remembered(spark, source_dir, "leak_free_folds", build)


def _fold_accuracies(folds: list[tuple], family: Family) -> list[tuple]:
    """Every grid point fitted on each fold's training rows and scored on its validation rows.

    Returns ``(grid_order, *params, fold, train_rows, validation_rows, accuracy)`` tuples.
    """
    estimator = family.estimator()
    spark = folds[0][0].sparkSession
    sizes = [fit_bytes(family, n_train, train.first()["features"].size if n_train else 0) for train, _, n_train, _ in folds]
    at_once = fits_at_once(spark, max(sizes))
    parts = [(dealt_for_fitting(train, size, at_once), valid) for (train, valid, _, _), size in zip(folds, sizes)]
    found = fold_accuracies(parts, estimator, family.param_maps(estimator), at_once)
    return [
        (order, *params, fold, n_train, n_valid, accuracy)
        for fold, ((_, _, n_train, n_valid), accuracies) in enumerate(zip(folds, found))
        for order, (params, accuracy) in enumerate(zip(family.grid_values, accuracies), start=1)
    ]


def _leak_free_search(spark: SparkSession, source_dir: str, family: Family) -> SearchResult:
    """The family's grid search with every statistic refitted per fold, then on all training rows for the winner.

    The winner is the first grid point with the best mean fold accuracy.  Run once per
    application; ``extra["folds"]`` keeps the accuracy of every grid point in every fold.
    """

    def build() -> SearchResult:
        train = _unfilled_training_split(spark, source_dir).where(F.col("split") == "train")
        encoded, featurizer = _leak_free_folds(spark, source_dir)
        start = time.perf_counter()
        folds = _fold_accuracies(encoded, family)
        means = [
            sum(r[-1] for r in folds if r[0] == order) / FOLDS for order in range(1, len(family.grid_values) + 1)
        ]
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        classifier = family.estimator()
        for (param, _, _), value in zip(family.grid_params, family.grid_values[best]):
            classifier.set(classifier.getParam(param), value)
        model = Pipeline(stages=[featurizer, classifier]).fit(train)
        return SearchResult(family, means, best, model, time.perf_counter() - start, {"folds": folds})

    return remembered(spark, source_dir, f"leak_free:{family}", build)


def _leak_free_metrics(spark: SparkSession, source_dir: str, family: Family) -> dict[str, float]:
    """Held-out metrics of the leak-free winner; ``skipped`` counts test rows with a category it never saw."""

    def build() -> dict[str, float]:
        test = _unfilled_training_split(spark, source_dir).where((F.col("split") == "test") & no_null(CATEGORICAL_COLUMNS))
        model = _leak_free_search(spark, source_dir, family).best_model
        scored = save_run_table(spark, score(model, test, family), f"leak_free_{family.name}")
        values = classification_metrics(scored).first().asDict()
        values["roc_auc"] = roc_auc_exact(scored, score="raw_score").first()["roc_auc"]
        values["majority_accuracy"] = majority_baseline(scored).first()["majority_accuracy"]
        values["skipped"] = test.count() - values["rows"]
        return values

    return remembered(spark, source_dir, f"leak_free_metrics:{family}", build)


def nested_fold_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leak-free fold accuracies of the logistic grid: fill values, ranges and vocabularies refitted per fold.

    Starts from the parsed, unfilled training entries.  For each fold, the
    featurizer is fitted on the other training folds only, then every grid point
    is fitted on them and scored on the held-out fold.  Rows whose category the
    fold's vocabulary has never seen are skipped from its validation rows.
    """
    return spark.createDataFrame(
        _leak_free_search(spark, source_dir, LOGISTIC).extra["folds"],
        "grid_order int, reg_param double, elastic_net_param double, fold int, train_rows bigint, "
        "validation_rows bigint, accuracy double",
    )


def leak_free_logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic regression tuned and evaluated with every statistic fitted on training rows only.

    One row per held-out metric, as in the podium model jobs.  Held-out rows whose category
    the training rows never show cannot be encoded and are counted in ``skipped_test_rows``.
    """
    values = _leak_free_metrics(spark, source_dir, LOGISTIC)
    best = best_params_text(_leak_free_search(spark, source_dir, LOGISTIC))
    return metric_table(spark, values).select(
        "*", F.lit(values["skipped"]).cast("bigint").alias("skipped_test_rows"), F.lit(best).alias("best_params")
    )


def leak_free_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three families side by side, with fill values, ranges and vocabularies fitted on training rows only.

    Inside the search those statistics come from the rows outside the fold.  Held-out rows with
    a category that the training rows never show are skipped and counted.
    """
    rows = []
    for family in (LOGISTIC, FOREST, SVM):
        result = _leak_free_search(spark, source_dir, family)
        m = _leak_free_metrics(spark, source_dir, family)
        rows.append((
            family.name, best_params_text(result), m["accuracy"], m["weighted_f1"], m["roc_auc"],
            result.fit_seconds, m["majority_accuracy"], m["rows"], m["skipped"],
        ))
    return spark.createDataFrame(
        rows,
        "family string, best_params string, accuracy double, weighted_f1 double, roc_auc double, "
        "fit_seconds double, majority_accuracy double, scored_rows bigint, skipped_rows bigint",
    )
