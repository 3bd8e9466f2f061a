"""Keeping the merged entries current as race weekends arrive.

The entries table is a folder of committed batches (see :mod:`paddock.sources.batches`).
The first batch is the initial load; each later batch holds the merged rows of the
races that arrived.  Reading resolves the upsert: for every race, only the rows of
the latest batch that carries that race are kept, so a race sent again replaces its
earlier rows, while races not in a batch keep theirs unchanged.  Applying the same
batch twice, or again after a stop, leaves the table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.batches import all_committed, batch_keys, commit_batch, read_batches
from paddock.sources.merge import merge_entries
from paddock.sources.schemas import ENTRIES

RACE_KEY = "raceId"


def apply_entries_batch(spark: SparkSession, table_root: str, batch_id: str, entries: DataFrame) -> bool:
    """Upsert merged ``entries`` as batch ``batch_id``; returns False when that batch was already applied."""
    batches = all_committed(spark, table_root)
    if any(r["batch_id"] == batch_id for r in batches):
        return False
    seq = max((r["seq"] for r in batches), default=-1) + 1
    commit_batch(entries.select(*ENTRIES.fieldNames()), table_root, batch_id, seq, key=RACE_KEY)
    return True


def compact_entries(spark: SparkSession, table_root: str) -> str:
    """Restate the current entries as one base batch, so later reads skip the earlier batches.

    Returns the id of the compacted batch.  Rerunning after a stop writes a fresh
    base; the earlier batches stay in place and the table reads the same.
    """
    batches = all_committed(spark, table_root)
    seq = max((r["seq"] for r in batches), default=-1) + 1
    batch_id = f"compacted-{seq:012d}"
    commit_batch(read_entries(spark, table_root), table_root, batch_id, seq, base=True, key=RACE_KEY)
    return batch_id


def merge_increment(
    results: DataFrame,
    qualifying: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    finish_status: DataFrame,
) -> DataFrame:
    """Merged entries of newly arrived result and qualifying rows against the current lookup tables."""
    return merge_entries(results, races, circuits, drivers, constructors, finish_status, qualifying)


def read_entries(spark: SparkSession, table_root: str) -> DataFrame:
    """The current entries: per race, the rows of the latest committed batch carrying it.

    Which races of a batch are superseded follows from the batches' key indexes alone.  The wide
    rows are only read, and joined with that short list.
    """
    parts = read_batches(spark, table_root, ENTRIES)
    if not parts:
        return spark.createDataFrame([], ENTRIES)
    if len(parts) == 1:
        return parts[0][1]
    numbered = [(F.lit(record["seq"]).alias("__seq"), batch_keys(record, rows, RACE_KEY), rows) for record, rows in parts]
    keys = reduce(DataFrame.unionByName, [keys.select(F.col(RACE_KEY).alias("__race"), seq) for seq, keys, _ in numbered])
    latest = F.max("__seq").over(Window.partitionBy("__race"))
    superseded = keys.withColumn("__latest", latest).where("__seq < __latest").select("__race", F.col("__seq").alias("__old"))
    tagged = reduce(DataFrame.unionByName, [rows.select("*", seq) for seq, _, rows in numbered])
    same = F.col(RACE_KEY).eqNullSafe(F.col("__race")) & (F.col("__seq") == F.col("__old"))
    return tagged.join(superseded, same, "left_anti").select(*ENTRIES.fieldNames())
