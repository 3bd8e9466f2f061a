"""Structured Streaming jobs over arriving race results and qualifying sessions.

A feed is a folder that receives Parquet files of ``race_results`` or ``qualifying`` rows.  Every job:

* reads the folder as a stream with the declared schema, a bounded number of files
  per micro-batch;
* keeps its progress and state in a checkpoint folder, so a stopped job restarts
  where it left off without losing or repeating rows;
* where exact repeated rows must count once, removes them with streaming
  deduplication keyed by a SHA-256 digest of the whole row (32 bytes of state per
  distinct row instead of the row itself);
* joins each micro-batch with the static archive tables using the same merge as
  the batch jobs, so streamed and batch results agree.

Reports that are restated on every micro-batch (running counts) are written as
committed batches (see :mod:`paddock.sources.batches`); row outputs are appended
with Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.parse import MISSING_TOKEN, in_range, iso_date
from paddock.operators.cleaning import CLEANED_COLUMNS, impute, parsed_entries
from paddock.plans.history import FIRST_PREDICTED_DAY, entries_per_day, pre_race_history, race_features, with_history
from paddock.plans.memo import remembered
from paddock.sources.batches import commit_batch, committed, is_committed
from paddock.sources.merge import merge_entries
from paddock.sources.schemas import QUALIFYING, RACE_RESULTS
from paddock.sources.store import save_run_table
from paddock.sources.tables import read_table

FILES_PER_TRIGGER = 1


def results_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The results feed as a streaming DataFrame with the declared ``race_results`` schema."""
    return (
        spark.readStream.schema(RACE_RESULTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )


def distinct_rows(stream: DataFrame) -> DataFrame:
    """The stream with exact repeated rows dropped, however far apart the copies arrive."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in stream.columns])), 256))
    return stream.withColumn("__row_digest", digest).dropDuplicates(["__row_digest"]).drop("__row_digest")


def merged_stream(
    spark: SparkSession, results: DataFrame, source_dir: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Streamed result rows merged with the static archive tables in ``source_dir``, all columns or some.

    Repeated rows of those tables are removed once and not again for every micro-batch.
    """

    def distinct(name: str) -> DataFrame:
        return save_run_table(spark, read_table(spark, source_dir, name, distinct=True), f"distinct_{name}")

    t = {name: remembered(spark, source_dir, f"distinct:{name}", partial(distinct, name)) for name in (
        "races", "circuits", "drivers", "constructors", "finish_status", "qualifying")}
    return merge_entries(
        results, t["races"], t["circuits"], t["drivers"], t["constructors"], t["finish_status"], t["qualifying"],
        columns=columns,
    )


def _restated(table_root: str):
    """foreachBatch writer that commits each micro-batch's full restatement under its batch number."""

    def write(df: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id:012d}"
        if is_committed(df.sparkSession, table_root, batch_id):
            return
        commit_batch(df, table_root, batch_id, epoch_id)

    return write


def latest_restatement(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The newest committed restatement written by a streaming report (empty before the first batch)."""
    batches = committed(spark, table_root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[-1]["path"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_podium_nationality_counts(
    spark: SparkSession, feed_dir: str, source_dir: str, checkpoint_dir: str, table_root: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every file now in the feed: running podium counts per driver nationality.

    Exact repeated result rows count once across micro-batches.  The counts are
    restated in full after every micro-batch (one row per nationality, a small
    table) and committed under ``table_root``.
    """
    # Copies of a podium are podiums too, so only those need to be remembered and merged.
    podiums = distinct_rows(results_stream(spark, feed_dir, files_per_trigger).where(in_range("position_order")))
    merged = merged_stream(spark, podiums, source_dir, ("driver_nationality",))
    counts = merged.groupBy("driver_nationality").agg(F.count(F.lit(1)).alias("count"))
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_restated(table_root))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


PODIUM_COUNTS_SCHEMA = "driver_nationality string, count bigint"


def run_entry_cleaning(
    spark: SparkSession, feed_dir: str, source_dir: str, fills: Mapping[str, float], checkpoint_dir: str,
    table_dir: str, files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every file now in the feed: clean arriving results into modelling rows, appended exactly once.

    ``fills`` are the fill values fixed before the stream starts.  Rows go to a
    Parquet folder through Spark's file sink, whose log lists only committed files.
    """
    results = distinct_rows(results_stream(spark, feed_dir, files_per_trigger))
    cleaned = impute(parsed_entries(merged_stream(spark, results, source_dir)), fills).select(*CLEANED_COLUMNS)
    query = (
        cleaned.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def run_missing_profile(
    spark: SparkSession, feed_dir: str, checkpoint_dir: str, table_root: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every file now in the feed: running counts of rows, ``\\N`` cells and NULL cells per column.

    Counts include repeated rows.  A single running aggregate holds the totals, and
    each micro-batch commits the totals as one row per column.
    """
    stream = results_stream(spark, feed_dir, files_per_trigger)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(RACE_RESULTS.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            sentinel = F.count_if(c == F.lit(MISSING_TOKEN))
        else:
            sentinel = F.lit(0).cast("bigint")
        aggs += [sentinel.alias(f"__s{i}"), F.count_if(c.isNull()).alias(f"__n{i}")]
    totals = stream.agg(*aggs)

    def write(df: DataFrame, epoch_id: int) -> None:
        per_column = df.select(
            F.inline(F.array(*[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col("__rows").alias("rows"),
                    F.coalesce(F.col(f"__s{i}"), F.lit(0)).cast("bigint").alias("sentinel_count"),
                    F.col(f"__n{i}").cast("bigint").alias("null_count"),
                )
                for i, f in enumerate(RACE_RESULTS.fields)
            ]))
        )
        _restated(table_root)(per_column, epoch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


FORECAST_SCHEMA = "qualify_id bigint, race_id bigint, driver_id bigint, probability double"


def run_qualifying_forecast(
    spark: SparkSession, feed_dir: str, source_dir: str, model: LogisticRegressionModel, checkpoint_dir: str,
    table_root: str, files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every qualifying file now in the feed: a podium probability per qualified car, before its race has results.

    ``model`` is fitted beforehand (see :func:`paddock.plans.history.pre_race_model`); the qualifying
    position stands in for the starting slot.  Rows of one ``qualify_id`` are copies and count once.  Only
    races from :data:`~paddock.plans.history.FIRST_PREDICTED_DAY` on are forecast.  Each micro-batch
    is committed under ``table_root``; :func:`read_forecasts` returns them all.
    """
    dated = read_table(spark, source_dir, "races").select("race_id", iso_date("date").alias("race_date"))
    coming = dated.where(F.col("race_date") >= F.to_date(F.lit(FIRST_PREDICTED_DAY)))
    history = pre_race_history(spark, source_dir)
    days = {who: save_run_table(spark, entries_per_day(history, who), f"{who}_days") for who in ("driver", "constructor")}

    def write(cars: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id:012d}"
        if is_committed(cars.sparkSession, table_root, batch_id):
            return
        # Written first: the joins below read the cars several times, the stream's state should be read once.
        cars = save_run_table(cars.sparkSession, cars, "arrived_cars")
        for who, per_day in days.items():
            cars = with_history(cars, per_day, who)
        scored = model.transform(cars.withColumn("features", race_features("position")))
        probability = vector_to_array("probability")[1].alias("probability")
        commit_batch(scored.select("qualify_id", "race_id", "driver_id", probability), table_root, batch_id, epoch_id)

    stream = spark.readStream.schema(QUALIFYING).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)
    cars = stream.select("qualify_id", "race_id", "driver_id", "constructor_id", "position").dropDuplicates(["qualify_id"])
    query = (
        cars.join(coming, "race_id").writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_forecasts(spark: SparkSession, table_root: str) -> DataFrame:
    """All committed forecasts of :func:`run_qualifying_forecast`."""
    paths = [batch["path"] for batch in committed(spark, table_root)]
    return spark.read.schema(FORECAST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FORECAST_SCHEMA)


MISSING_PROFILE_SCHEMA = "column_name string, rows bigint, sentinel_count bigint, null_count bigint"
