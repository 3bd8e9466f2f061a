"""Reading the archive tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import ARCHIVE_TABLES

#: Tables that arrive in parts and may repeat rows.
FEEDS = ("race_results", "qualifying")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, distinct: bool = False) -> DataFrame:
    """Read one archive table with its declared schema.

    ``distinct=True`` counts an exact repeated row once.  Spark removes copies with a
    partial aggregate before the shuffle, so a row copied many times is collapsed on
    the map side rather than sent to one task.
    """
    df = spark.read.schema(ARCHIVE_TABLES[name]).parquet(table_path(folder, name))
    return df.distinct() if distinct else df


def read_archive(spark: SparkSession, folder: str, *, distinct: bool = True) -> dict[str, DataFrame]:
    """All seven archive tables; exact repeated rows of the two feeds count once.

    The other tables hold one row per key, so looking for copies there would only cost a shuffle.
    """
    return {name: read_table(spark, folder, name, distinct=distinct and name in FEEDS) for name in ARCHIVE_TABLES}
