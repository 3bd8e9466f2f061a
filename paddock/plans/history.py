"""Predicting podiums from what is known before a race.

Every entry gets its starting slot and the earlier starts and podiums of its driver and team.
Starts are first counted per driver (or team) and day, and the running totals are taken over
those days, so a team with very many entries never passes through one task row by row.  A
logistic regression learns from the seasons before a date and scores the seasons after it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.parse import in_range, iso_date
from paddock.operators.evaluation import mean_log_loss, roc_auc_exact
from paddock.operators.models import SEARCH_PARALLELISM, fixed_logistic
from paddock.plans.entries import sql_date
from paddock.plans.memo import remembered
from paddock.sources.store import save_run_table
from paddock.sources.tables import read_table

#: Races before this day are learned from, the others are predicted.
FIRST_PREDICTED_DAY = "2020-01-01"


def entries_per_day(entries: DataFrame, who: str) -> DataFrame:
    """Entries (``n``) and podiums (``won``) of each ``<who>_id`` per race day."""
    return entries.groupBy(f"{who}_id", "race_date").agg(F.count("*").alias("n"), F.count_if("podium").alias("won"))


def _with_totals_before(rows: DataFrame, days: DataFrame, who: str) -> DataFrame:
    """Adds ``<who>_starts`` and ``<who>_podiums``, the sums of ``days`` before ``race_date``."""
    key = f"{who}_id"
    before = Window.partitionBy(key).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(
        key, "race_date",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{who}_starts"),
        F.coalesce(F.sum("won").over(before), F.lit(0)).alias(f"{who}_podiums"),
    )
    return rows.join(totals, [key, "race_date"], "left").fillna(0, [f"{who}_starts", f"{who}_podiums"])


def _with_earlier(entries: DataFrame, who: str) -> DataFrame:
    """Entries with the starts and podiums that ``<who>_id`` has among them on earlier days."""
    return _with_totals_before(entries, entries_per_day(entries, who), who)


def with_history(rows: DataFrame, days: DataFrame, who: str) -> DataFrame:
    """``rows`` with the starts and podiums of ``<who>_id`` on earlier ``days``, for races that may not be among them."""
    key = f"{who}_id"
    asked = rows.select(key, "race_date", F.lit(0).alias("n"), F.lit(0).alias("won")).distinct()
    known = days.join(asked.select(key).distinct(), key, "left_semi").unionByName(asked)
    return _with_totals_before(rows, known.groupBy(key, "race_date").agg(F.sum("n").alias("n"), F.sum("won").alias("won")), who)


def _dated_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct entries of dated races with the few columns that histories need.

    Written once per application: the rows and the totals of drivers and teams all start from them,
    and removing repeats compares whole result rows.
    """

    def build() -> DataFrame:
        races = read_table(spark, source_dir, "races").select("race_id", iso_date("date").alias("race_date"))
        results = read_table(spark, source_dir, "race_results", distinct=True)
        entries = results.join(races.where("race_date IS NOT NULL"), "race_id").select(
            "result_id", "race_id", "driver_id", "constructor_id", "race_date", "grid",
            F.coalesce(in_range("position_order"), F.lit(False)).alias("podium"),
        )
        return save_run_table(spark, entries, "dated_entries")

    return remembered(spark, source_dir, "dated_entries", build)


def pre_race_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct entry of a dated race: starting slot and the driver's and team's earlier starts and podiums.

    Entries of the same day, the own race included, never count as earlier.  Entries of unknown
    races and of races without a valid date are left out, as rows and in the counts.
    """
    entries = _dated_entries(spark, source_dir)
    return _with_earlier(_with_earlier(entries, "driver"), "constructor").select(
        *entries.columns, "driver_starts", "driver_podiums", "constructor_starts", "constructor_podiums"
    )


PRE_RACE_HISTORY_SQL = f"""
WITH e AS (
  SELECT rr.result_id, rr.race_id, rr.driver_id, rr.constructor_id, CAST({sql_date('ra.date')} AS DATE) AS race_date,
         rr.grid, coalesce(rr.position_order BETWEEN 1 AND 3, false) AS podium
  FROM (SELECT DISTINCT * FROM race_results) rr JOIN races ra ON ra.race_id = rr.race_id
)
SELECT *, count(*) OVER d AS driver_starts, count(*) FILTER (WHERE podium) OVER d AS driver_podiums,
       count(*) OVER c AS constructor_starts, count(*) FILTER (WHERE podium) OVER c AS constructor_podiums
FROM e WHERE race_date IS NOT NULL
WINDOW d AS (PARTITION BY driver_id ORDER BY race_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       c AS (PARTITION BY constructor_id ORDER BY race_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def _share(won: str, starts: str) -> Column:
    return F.coalesce(F.try_divide(F.col(won), F.col(starts)), F.lit(0.0))


def race_features(place: str) -> Column:
    """The model's feature vector: how far in front the car starts (``place``), and its driver's and team's podium shares."""
    return array_to_vector(F.array(
        F.when(F.col(place) >= 1, 1 / F.col(place)).otherwise(0.0),
        _share("driver_podiums", "driver_starts"),
        _share("constructor_podiums", "constructor_starts"),
    ))


def _feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry of a dated race with its label and features, written once per application."""
    rows = pre_race_history(spark, source_dir).select(
        "race_id", "driver_id", "race_date", "podium",
        F.col("podium").cast("double").alias("label"), race_features("grid").alias("features"),
    )
    return remembered(spark, source_dir, "pre_race_features", lambda: save_run_table(spark, rows, "pre_race_features"))


def pre_race_model(spark: SparkSession, source_dir: str) -> LogisticRegressionModel:
    """The logistic regression fitted on all races before :data:`FIRST_PREDICTED_DAY`."""
    earlier = F.col("race_date") < F.to_date(F.lit(FIRST_PREDICTED_DAY))
    rows = _feature_rows(spark, source_dir).where(earlier)
    return remembered(spark, source_dir, "pre_race_model", lambda: fixed_logistic().fit(rows))


def _predicted_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries from the first predicted day on, with the podium probability of a model fitted on the earlier ones."""

    def build() -> DataFrame:
        rows = _feature_rows(spark, source_dir).where(F.col("race_date") >= F.to_date(F.lit(FIRST_PREDICTED_DAY)))
        return save_run_table(spark, _scored(pre_race_model(spark, source_dir), rows), "pre_race_scores")

    return remembered(spark, source_dir, "pre_race_scores", build)


def _scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(rows).select("race_id", "driver_id", "race_date", "podium", "label", probability)


def pre_race_podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per predicted season: entries, podiums, the majority bar, accuracy and exact ROC area."""
    scored = _predicted_entries(spark, source_dir).withColumn("season", F.year("race_date"))
    right = (F.col("probability") > 0.5) == F.col("podium")
    seasons = scored.groupBy("season").agg(
        F.count("*").alias("entries"), F.count_if("podium").alias("podiums"), F.count_if(right).alias("right")
    )
    areas = roc_auc_exact(scored, score="probability", by=("season",)).select("season", "roc_auc")
    commoner = F.greatest(F.col("podiums"), F.col("entries") - F.col("podiums"))
    return seasons.join(areas, "season").select(
        "season", "entries", "podiums",
        (commoner / F.col("entries")).alias("majority_accuracy"),
        (F.col("right") / F.col("entries")).alias("accuracy"),
        "roc_auc",
    )


def predicted_race_podiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three drivers most likely on each predicted race's podium, and whether they got there.

    A driver with several entries in a race counts once, with the highest probability.  Equal
    probabilities rank by driver id.
    """
    drivers = _predicted_entries(spark, source_dir).groupBy("race_id", "driver_id").agg(
        F.max("probability").alias("probability"), F.bool_or("podium").alias("on_podium")
    )
    order = Window.partitionBy("race_id").orderBy(F.col("probability").desc(), "driver_id")
    return (
        drivers.withColumn("predicted_place", F.row_number().over(order))
        .where("predicted_place <= 3")
        .select("race_id", "predicted_place", "driver_id", "probability", "on_podium")
    )


def season_retraining_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per predicted season the log loss of the model fitted once and of one refitted on all seasons before it.

    If the refitted model is no better, retraining every winter is not worth its cost.
    """
    rows = _feature_rows(spark, source_dir).withColumn("season", F.year("race_date"))
    sizes = {r["season"]: r["count"] for r in rows.groupBy("season").count().collect()}  # one row per season
    seasons = sorted(s for s in sizes if s >= int(FIRST_PREDICTED_DAY[:4]))
    schema = "season int, entries bigint, fitted_rows bigint, kept_log_loss double, refit_log_loss double"
    if not seasons:
        return spark.createDataFrame([], schema)
    kept = pre_race_model(spark, source_dir)
    # Before the first season both models have seen the same races.
    with ThreadPoolExecutor(max_workers=SEARCH_PARALLELISM) as pool:
        refitted = [kept, *pool.map(lambda season: fixed_logistic().fit(rows.where(F.col("season") < season)), seasons[1:])]
    parts = [_scored(kept, rows.where(F.col("season") >= seasons[0])).withColumn("refitted", F.lit(False))]
    for season, model in zip(seasons, refitted):
        parts.append(_scored(model, rows.where(F.col("season") == season)).withColumn("refitted", F.lit(True)))
    scored = reduce(DataFrame.unionByName, parts).groupBy(F.year("race_date").alias("season"), "refitted")
    losses = {(r["season"], r["refitted"]): r["loss"] for r in scored.agg(mean_log_loss("label", "probability").alias("loss")).collect()}
    fitted = {season: sum(n for s, n in sizes.items() if s < season) for season in seasons}
    return spark.createDataFrame([(s, sizes[s], fitted[s], losses[s, False], losses[s, True]) for s in seasons], schema)
