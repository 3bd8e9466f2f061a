"""Approximate medians of the current entries, kept up to date without reading old batches again.

For every batch of the entries table (see :mod:`paddock.sources.incremental`) one small quantile
sketch per race and column is stored.  A race that is sent again replaces its sketches as it
replaces its rows, so merging the latest sketches of all races describes the table as it stands.
Fill values for a refreshed table then cost one pass over the newly arrived rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.parse import lap_time_millis, lenient_int
from paddock.sources.batches import all_committed, commit_batch, read_batches
from paddock.sources.incremental import RACE_KEY
from paddock.sources.schemas import ENTRIES

#: The columns whose missing values are filled with a median.
MEDIAN_COLUMNS = ("alt", "q1_millsec")

_SKETCHES = T.StructType([ENTRIES[RACE_KEY], *[T.StructField(c, T.BinaryType()) for c in MEDIAN_COLUMNS]])


def fillable_values(entries: DataFrame) -> DataFrame:
    """The race and the parsed :data:`MEDIAN_COLUMNS` of merged entries; text that is no number is NULL."""
    values = (lenient_int("alt"), lap_time_millis("q1"))
    return entries.select(RACE_KEY, *[v.cast("double").alias(c) for c, v in zip(MEDIAN_COLUMNS, values)])


def sketch_new_batches(spark: SparkSession, table_root: str, sketch_root: str) -> list[str]:
    """Store the sketches of every batch under ``table_root`` that has none yet; returns those batches' ids.

    Safe to run again after a stop.  A compacted batch counts as new and is read once.
    """
    known = {r["batch_id"] for r in all_committed(spark, sketch_root)}
    new = [(record, rows) for record, rows in read_batches(spark, table_root, ENTRIES) if record["batch_id"] not in known]
    for record, rows in new:
        sketches = fillable_values(rows).groupBy(RACE_KEY).agg(*[F.kll_sketch_agg_double(c).alias(c) for c in MEDIAN_COLUMNS])
        commit_batch(sketches, sketch_root, record["batch_id"], record["seq"], base=record["base"])
    return [record["batch_id"] for record, _ in new]


def current_medians(spark: SparkSession, table_root: str, sketch_root: str) -> DataFrame:
    """``column_name``, ``observed`` values and their approximate ``median`` over the current entries.

    Brings the sketches up to date first.  A median's rank is within about 2% of the middle; it is
    NULL for a column without any value.  An empty table gives no rows.
    """
    sketch_new_batches(spark, table_root, sketch_root)
    parts = [rows.withColumn("seq", F.lit(record["seq"])) for record, rows in read_batches(spark, sketch_root, _SKETCHES)]
    if not parts:
        return spark.createDataFrame([], "column_name string, observed bigint, median double")
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in MEDIAN_COLUMNS])
    latest = reduce(DataFrame.unionByName, parts).groupBy(RACE_KEY).agg(F.max_by(columns, "seq").alias("columns"))
    merged = latest.select(F.inline("columns")).groupBy("column_name").agg(F.expr("kll_merge_agg_double(sketch)").alias("sketch"))
    observed = F.kll_sketch_get_n_double("sketch")
    median = F.when(observed > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return merged.select("column_name", observed.alias("observed"), median.alias("median"))
