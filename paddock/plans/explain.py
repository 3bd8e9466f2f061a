"""What carries the podium model: odds per feature slot with their uncertainty, and the worth of each feature column.

Both reports fit the fixed logistic regression (L2 penalty, no search) on the training rows of the
shared split, so that their numbers can be set beside each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.evaluation import mean_log_loss, roc_auc_exact
from paddock.operators.models import (
    LOGISTIC,
    dealt_for_fitting,
    fit_bytes,
    fits_at_once,
    fixed_logistic,
    logistic_standard_errors,
)
from paddock.plans.features import fitted_featurizer
from paddock.plans.models import test_rows, training_rows
from paddock.sources.store import save_run_table

#: Standard errors on each side of a weight that hold 95% of a normal distribution.
NORMAL_95 = 1.96


def podium_odds_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature slot the factor by which it changes the podium odds, with a 95% interval.

    A one-hot slot is compared with its column's dropped (rarest) category.  A slot that never
    varies over the training rows has no interval and the factor 1.
    """
    train = training_rows(spark, source_dir)
    model = fixed_logistic().fit(train)
    names = fitted_featurizer(spark, source_dir).slot_names()
    errors = logistic_standard_errors(model, train)
    weights = [(n, float(w), e) for n, w, e in zip(names, model.coefficients.toArray(), errors, strict=True)]
    margin = NORMAL_95 * F.col("std_error")
    return spark.createDataFrame(weights, "term string, coefficient double, std_error double").select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio"), "std_error",
        F.exp(F.col("coefficient") - margin).alias("odds_low"), F.exp(F.col("coefficient") + margin).alias("odds_high"),
    )


def slot_numbers(vocabularies: dict[str, list[str]], categorical: Sequence[str], numeric: Sequence[str]) -> dict[str, tuple[int, ...]]:
    """Each feature column's places in the feature vector; a column with one category has none."""
    places, start = {}, 0
    for column in (*categorical, *numeric):
        width = max(len(vocabularies[column]) - 1, 0) if column in vocabularies else 1
        places[column] = tuple(range(start, start + width))
        start += width
    return places


def _fit_on(rows: DataFrame, slots: tuple[int, ...]):
    """A function that gives rows with a ``features`` vector their podium probability from ``slots`` alone."""
    if not slots:  # nothing to learn from but how common podiums are
        share = rows.agg(F.avg("label")).first()[0]
        return lambda scored: scored.select("label", F.lit(share).alias("probability"))
    slicer = VectorSlicer(inputCol="features", outputCol="chosen", indices=list(slots))
    model = fixed_logistic(features="chosen").fit(slicer.transform(rows))
    return lambda scored: model.transform(slicer.transform(scored)).select(
        "label", vector_to_array("probability")[1].alias("probability")
    )


def feature_column_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of the model on all feature columns, without each of them, and on each alone.

    A column whose loss hardly changes when it is left out carries nothing that the others lack;
    one that does well alone may still be replaceable.
    """
    featurizer = fitted_featurizer(spark, source_dir)
    get = featurizer.getOrDefault
    own = slot_numbers(featurizer.vocab(), get(featurizer.categoricalCols), get(featurizer.numericCols))
    every = tuple(sorted(i for slots in own.values() for i in slots))
    without = {column: tuple(i for i in every if i not in set(slots)) for column, slots in own.items()}
    choices = list(dict.fromkeys([every, *without.values(), *own.values()]))

    train = training_rows(spark, source_dir).select("label", "features")
    size = fit_bytes(LOGISTIC, train.count(), len(every))
    at_once = fits_at_once(spark, size)
    train = dealt_for_fitting(train, size, at_once)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        models = list(pool.map(lambda slots: _fit_on(train, slots), choices))
    test = test_rows(spark, source_dir)
    scored = [model(test).withColumn("model", F.lit(number)) for number, model in enumerate(models)]
    scored = save_run_table(spark, reduce(DataFrame.unionByName, scored), "column_contribution")
    areas = roc_auc_exact(scored, score="probability", by=("model",)).select("model", "roc_auc")
    losses = scored.groupBy("model").agg(mean_log_loss("label", "probability").alias("log_loss"))
    # One row per model.
    found = {choices[r["model"]]: (r["roc_auc"], r["log_loss"]) for r in areas.join(losses, "model").collect()}
    nothing = (None, None)  # there are no test rows
    rows = []
    for column, slots in own.items():
        (auc, loss), (auc_without, loss_without), (auc_alone, loss_alone) = (
            found.get(chosen, nothing) for chosen in (every, without[column], slots)
        )
        rows.append((column, len(slots), auc, auc_without, auc_alone, loss, loss_without, loss_alone))
    return spark.createDataFrame(
        rows,
        "column_name string, slots int, roc_auc_all double, roc_auc_without double, roc_auc_alone double, "
        "log_loss_all double, log_loss_without double, log_loss_alone double",
    )
