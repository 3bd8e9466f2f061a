"""Writing tables to the shared work folder and reading them back.

Writing a result and reading it back cuts the lineage: later stages start from the
files, so a lost executor costs a re-read rather than a recomputation of the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import run_folder


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_run_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh run folder of ``job`` under the work root; return the written table."""
    return save_table(df, run_folder(spark, job))
