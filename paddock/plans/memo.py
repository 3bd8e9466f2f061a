"""Reuse of written intermediate tables and fitted state within one Spark application.

Several jobs start from the same modelling table or the same tuned models.  The
first job to need one builds and writes it; later jobs in the same application and
on the same source files reuse the written result instead of recomputing it.  When a
file of the folder is added, removed or rewritten, and in a new application (a new
SparkContext), the result is built again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import ARCHIVE_TABLES
from paddock.sources.tables import table_path

_built: dict[tuple[str, str, str, str], Any] = {}


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and modification times of the archive's files; no file is opened."""
    files = spark.read.format("binaryFile").load([table_path(source_dir, name) for name in ARCHIVE_TABLES])
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.count(F.lit(1)), F.sum(each)).first())


def remembered(spark: SparkSession, source_dir: str, name: str, build: Callable[[], Any]) -> Any:
    """``build()`` once per (application, source folder and its files, name); the stored result afterwards."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), source_state(spark, source_dir), name)
    if key not in _built:
        _built[key] = build()
    return _built[key]


def forget_all() -> None:
    """Drop every remembered result, so the next job rebuilds what it needs."""
    _built.clear()
