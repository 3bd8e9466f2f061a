"""Classifier families, their tuning grids, cross-validated search and read-back of fitted models.

The three families are stock MLlib estimators.  Grid search cross-validates over a
precomputed fold column, so folds are reproducible and do not depend on partitioning.
Fold models are fitted in parallel threads that share the cluster.  MLlib keeps the rows
of every running fit in memory in its own form, so only as many fits run at the same time
as fit there together, and the rows themselves are read from storage instead of cached a
second time.  The winner is the first grid point with the highest mean fold accuracy,
refitted on all training rows.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.correlation import nonzero_entries

# Seed of the random forest's bootstrap samples and feature subsets.
FOREST_SEED = 1
# Grid points fitted at the same time during a search.
SEARCH_PARALLELISM = 4
FOLDS = 5
# What MLlib keeps of a training row while it fits: a sparse row for the linear models, a dense one for forests.
LINEAR_ROW_BYTES = 200
FOREST_SLOT_BYTES = 12
# The most that one task of a fit should keep.
TASK_BYTES = 512 << 20
# Values of rows written out with their zeros at a time.
DENSE_VALUES = 1 << 20


@dataclass(frozen=True)
class Family:
    """A classifier family: its estimator and its tuning grid in search order."""

    name: str
    grid_params: tuple[tuple[str, str, str], ...]  # (estimator param, report name, SQL type)
    grid_values: tuple[tuple[Any, ...], ...]  # one tuple per grid point, in search order
    has_probability: bool

    def estimator(self, features: str = "features", label: str = "label") -> Estimator:
        if self.name == "logistic_regression":
            return LogisticRegression(featuresCol=features, labelCol=label, maxIter=100, tol=1e-6)
        if self.name == "random_forest":
            # Caching each row's node ids avoids walking every tree again at each level;
            # the fitted forest is the same, deep trees train several times faster.
            return RandomForestClassifier(featuresCol=features, labelCol=label, seed=FOREST_SEED, cacheNodeIds=True)
        if self.name == "linear_svm":
            return LinearSVC(featuresCol=features, labelCol=label, tol=1e-6)
        raise ValueError(f"unknown family {self.name!r}")

    def param_maps(self, estimator: Estimator) -> list[dict]:
        return [
            {estimator.getParam(p): v for (p, _, _), v in zip(self.grid_params, point)}
            for point in self.grid_values
        ]


def _product(first: list[Any], second: list[Any]) -> tuple[tuple[Any, Any], ...]:
    """Grid points with the second parameter varying fastest."""
    return tuple((a, b) for a in first for b in second)


# The tuning grids, nine points each, in search order.
LOGISTIC = Family(
    "logistic_regression",
    (("regParam", "reg_param", "double"), ("elasticNetParam", "elastic_net_param", "double")),
    _product([0.01, 0.1, 1.0], [0.0, 0.5, 1.0]),
    True,
)
FOREST = Family(
    "random_forest",
    (("maxDepth", "max_depth", "int"), ("numTrees", "num_trees", "int")),
    _product([5, 10, 15], [20, 50, 100]),
    True,
)
SVM = Family(
    "linear_svm",
    (("maxIter", "max_iter", "int"), ("regParam", "reg_param", "double")),
    _product([10, 50, 100], [0.1, 0.01, 1.0]),
    False,
)
FAMILIES = {f.name: f for f in (LOGISTIC, FOREST, SVM)}


@dataclass
class SearchResult:
    """Outcome of one family's grid search."""

    family: Family
    mean_accuracy: list[float]
    best_index: int
    best_model: Model
    fit_seconds: float
    extra: dict[str, Any] = field(default_factory=dict)

    @property
    def best_point(self) -> tuple[Any, ...]:
        return self.family.grid_values[self.best_index]


def fit_bytes(family: Family, rows: int, slots: int) -> int:
    """About how much memory MLlib needs to keep ``rows`` training rows of ``slots`` features during a fit."""
    return rows * (FOREST_SLOT_BYTES * slots if family.name == "random_forest" else LINEAR_ROW_BYTES)


def fits_at_once(spark: SparkSession, size: int, most: int = SEARCH_PARALLELISM) -> int:
    """How many fits of ``size`` bytes may run together in half the memory that the executors have for data."""
    executors = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    memory = 0
    while executors.hasNext():
        memory += executors.next()._1()
    return max(1, min(most, memory // 2 // max(size, 1)))


def dealt_for_fitting(rows: DataFrame, size: int, at_once: int = 1) -> DataFrame:
    """``rows`` in as many partitions as a fit's share of the cores, but in more if a task would keep too much.

    Every pass of a fit sends one set of sums per partition, so partitions beyond its cores only cost time.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    needed = math.ceil(size / TASK_BYTES)
    if needed > rows.rdd.getNumPartitions():
        return rows.repartition(needed)
    return rows.coalesce(max(math.ceil(cores / at_once), needed))


def fold_accuracies(
    folds: Sequence[tuple[DataFrame, DataFrame]], estimator: Estimator, param_maps: list[dict], at_once: int
) -> list[list[float]]:
    """Per fold the accuracy of every grid point, fitted on the fold's training rows and scored on its validation rows."""
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))

    def accuracy(task: tuple[tuple[DataFrame, DataFrame], dict]) -> float:
        (train, valid), params = task
        return estimator.fit(train, params).transform(valid).agg(right).first()[0]

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        found = list(pool.map(accuracy, [(fold, params) for fold in folds for params in param_maps]))
    return [found[i : i + len(param_maps)] for i in range(0, len(found), len(param_maps))]


def grid_search(
    train: DataFrame,
    family: Family,
    fold_col: str = "fold",
    folds: int = FOLDS,
    parallelism: int = SEARCH_PARALLELISM,
    estimator: Estimator | None = None,
    param_maps: list[dict] | None = None,
) -> SearchResult:
    """Cross-validated accuracy of every grid point, then the winner refitted on all of ``train``.

    ``train`` carries the fold of each row in ``fold_col`` (0 .. folds-1) and should be a written
    table, since every fit reads it.  A different ``estimator`` (such as a pipeline that refits its
    feature statistics in every fold) can stand in for the family's own, with matching ``param_maps``.
    At most ``parallelism`` fits run at the same time.
    """
    est = estimator or family.estimator()
    maps = param_maps or family.param_maps(est)
    start = time.perf_counter()
    sizes = {r[0]: r[1] for r in train.groupBy(fold_col).count().collect()}
    if set(sizes) != set(range(folds)) or folds < 2:
        raise ValueError(f"every fold from 0 to {folds - 1} needs rows, and no row may have another fold; found {list(sizes)}")
    slots = train.first()["features"].size if "features" in train.columns else 0
    size = fit_bytes(family, sum(sizes.values()), slots)
    at_once = fits_at_once(train.sparkSession, size, parallelism)
    parts = [
        (dealt_for_fitting(train.where(F.col(fold_col) != k), size, at_once), train.where(F.col(fold_col) == k))
        for k in range(folds)
    ]
    accuracies = fold_accuracies(parts, est, maps, at_once)
    means = [float(np.mean(point)) for point in zip(*accuracies)]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    model = est.fit(dealt_for_fitting(train, size), maps[best])
    return SearchResult(family, means, best, model, time.perf_counter() - start)


def grid_table(spark: SparkSession, result: SearchResult) -> DataFrame:
    """One row per grid point: order, parameter values, mean fold accuracy and the winner flag."""
    params = result.family.grid_params
    rows = [
        (i + 1, *point, result.mean_accuracy[i], i == result.best_index)
        for i, point in enumerate(result.family.grid_values)
    ]
    schema = ", ".join(
        ["grid_order int"] + [f"{name} {sql}" for _, name, sql in params] + ["mean_cv_accuracy double", "is_best boolean"]
    )
    return spark.createDataFrame(rows, schema)


def best_params_text(result: SearchResult) -> str:
    """The winning point as ``name=value`` pairs joined by ``, `` in grid order."""
    return ", ".join(f"{name}={value}" for (_, name, _), value in zip(result.family.grid_params, result.best_point))


def fixed_logistic(features: str = "features") -> LogisticRegression:
    """The untuned logistic regression of the single-fit reports: L2 penalty 0.01 on standardised slots."""
    return LogisticRegression(featuresCol=features, regParam=0.01, elasticNetParam=0.0, maxIter=100, tol=1e-6)


def logistic_standard_errors(model: LogisticRegressionModel, rows: DataFrame) -> list[float | None]:
    """Per slot the standard error of its weight in ``model``, fitted on ``rows`` with an L2 penalty; None for constant slots.

    They are the roots of the diagonal of the inverse of the summed loss's second derivatives, penalty
    included.  Each task adds up its rows' part of that matrix, and the parts are summed by slot pair.  The
    result has the size of the slots squared and is inverted on the driver.
    """
    spread = rows.agg(Summarizer.metrics("count", "variance").summary(F.col("features")).alias("s")).select("s.*").first()
    variance, size = spread["variance"].toArray(), model.numFeatures
    # The intercept is one more slot, which holds 1 in every row.
    probability = vector_to_array(F.col("probability"))
    held = F.concat(nonzero_entries("features"), F.array(F.struct(F.lit(size).alias("i"), F.lit(1.0).alias("x"))))
    weighted = model.transform(rows).select(held.alias("own"), (probability[0] * probability[1]).alias("w"))
    step = max(1, DENSE_VALUES // (size + 1))

    def second_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                own, weight = part.column("own"), part.column("w").to_numpy(zero_copy_only=False)
                slots, values = own.flatten().flatten()
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                dense = np.zeros((len(own), size + 1))
                dense[row, slots.to_numpy(zero_copy_only=False)] = values.to_numpy(zero_copy_only=False)
                total += dense.T @ (dense * weight[:, None])
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "h"])

    sums = weighted.mapInArrow(second_derivatives, "i long, j long, h double").groupBy("i", "j").agg(F.sum("h").alias("h"))
    second = np.zeros((size + 1, size + 1))
    for r in sums.collect():
        second[r["i"], r["j"]] = r["h"]
    penalty = model.getRegParam() * spread["count"] * variance
    second[np.arange(size), np.arange(size)] += penalty
    varies = [*np.flatnonzero(variance > 0), size]
    errors = np.sqrt(np.diag(np.linalg.inv(second[np.ix_(varies, varies)])))
    found = dict(zip(varies[:-1], errors.tolist()))
    return [found.get(i) for i in range(size)]


def slot_weights(spark: SparkSession, model: Model, names: list[str]) -> DataFrame:
    """One row per feature slot: ``slot``, its weight or importance, and ``rank`` by magnitude (ties by name)."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    else:
        values = model.coefficients.toArray().tolist()
    if len(values) != len(names):
        raise ValueError(f"{len(values)} model weights for {len(names)} slot names")
    ordered = sorted(zip(names, values), key=lambda nv: (-abs(nv[1]), nv[0]))
    return spark.createDataFrame(
        [(n, float(v), i + 1) for i, (n, v) in enumerate(ordered)], "slot string, value double, rank int"
    )


def score(model: Model, rows: DataFrame, family: Family, keep: tuple[str, ...] = ("resultId", "label")) -> DataFrame:
    """Scored rows: ``raw_score`` (class-1 margin), ``probability`` of class 1 (NULL without one), ``prediction``."""
    scored = model.transform(rows)
    raw = vector_to_array(F.col("rawPrediction"))[1]
    prob = vector_to_array(F.col("probability"))[1] if family.has_probability else F.lit(None).cast("double")
    return scored.select(
        *keep,
        raw.alias("raw_score"),
        prob.alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
