"""A folder of committed batches: the storage behind upserts and streamed reports.

Each batch is written to its own new sub-folder; once the write has finished, one
small row naming the batch and its folder is appended to the folder's commit log.
Readers only see batches that have a commit row.  A job stopped at any point
therefore leaves either a committed batch or an unreferenced folder, and a rerun
either finds the batch committed and skips it, or writes it again to a fresh
folder.  Nothing is ever deleted or overwritten.  A base batch restates all earlier
ones (a compaction), so readers start from the latest base instead of the first batch.
A batch can carry an index of its keys, so that an upsert is resolved without its wide rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.DoubleType(), False),
    T.StructField("base", T.BooleanType(), False),
    T.StructField("keys_path", T.StringType(), True),
])


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def all_committed(spark: SparkSession, root: str) -> list[Row]:
    """Every committed batch under ``root`` ordered by ``seq``: one row (the first commit) per batch id."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).parquet(_commits_path(root)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first: dict[str, Row] = {}
    for r in sorted(rows, key=lambda r: r["committed_at"]):
        first.setdefault(r["batch_id"], r)
    return sorted(first.values(), key=lambda r: (r["seq"], r["committed_at"]))


def committed(spark: SparkSession, root: str) -> list[Row]:
    """The batches a reader needs: the latest base batch (a full restatement) and every later one."""
    rows = all_committed(spark, root)
    bases = [i for i, r in enumerate(rows) if r["base"]]
    return rows[bases[-1]:] if bases else rows


def is_committed(spark: SparkSession, root: str, batch_id: str) -> bool:
    return any(r["batch_id"] == batch_id for r in all_committed(spark, root))


def commit_batch(df: DataFrame, root: str, batch_id: str, seq: int, base: bool = False, key: str | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` (ordering number ``seq``) under ``root``; returns its folder.

    A ``base`` batch restates everything before it, so readers start from it.  With ``key`` the
    distinct values of that column are written beside the batch, see :func:`batch_keys`.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/data/{batch_id}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    keys_path = f"{root.rstrip('/')}/keys/{batch_id}/{uuid.uuid4().hex}" if key else None
    if key:
        # Reads one column of the written batch, however its rows were made.
        spark.read.schema(df.schema).parquet(path).select(key).distinct().write.mode("errorifexists").parquet(keys_path)
    record = spark.createDataFrame([(batch_id, int(seq), path, time.time(), base, keys_path)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return path


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> list[tuple[Row, DataFrame]]:
    """Each committed batch with its rows, in ``seq`` order."""
    return [(r, spark.read.schema(schema).parquet(r["path"])) for r in committed(spark, root)]


def batch_keys(record: Row, rows: DataFrame, key: str) -> DataFrame:
    """The distinct keys of a committed batch: its index, or the key column where it was written without one."""
    if record["keys_path"]:
        return rows.sparkSession.read.schema(rows.select(key).schema).parquet(record["keys_path"])
    return rows.select(key).distinct()
