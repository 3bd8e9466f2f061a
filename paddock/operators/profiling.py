"""Profiles and frequency reports over any table.

All reports are single aggregations: Spark combines partial counts on each
partition before the shuffle, so a category holding a large share of the rows
costs no more than any other.  Ranked reports number their groups with a window
over the already-grouped result, whose size is the number of categories, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.parse import MISSING_TOKEN
from paddock.session import work_root


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def missing_profile(df: DataFrame, token: str | None = MISSING_TOKEN) -> DataFrame:
    """Per column: rows, cells equal to ``token``, NULL cells and their shares.

    Only text columns can hold the token; a cell matches when its whole text equals
    it.  Computed in one pass for all columns, then turned into one row per column.
    Shares are 0.0 for an empty table.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = _q(field.name)
        if token is not None and isinstance(field.dataType, T.StringType):
            sentinel = F.count_if(c == F.lit(token))
        else:
            sentinel = F.lit(0).cast("bigint")
        aggs += [sentinel.alias(f"__s{i}"), F.count_if(c.isNull()).alias(f"__n{i}")]
    totals = df.agg(*aggs)
    rows = F.col("__rows")

    def share(num: Column) -> Column:
        return F.when(F.col("rows") > 0, num / F.col("rows")).otherwise(F.lit(0.0))

    per_column = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        rows.alias("rows"),
                        F.col(f"__s{i}").alias("sentinel_count"),
                        F.col(f"__n{i}").alias("null_count"),
                    )
                    for i, field in enumerate(df.schema.fields)
                ]
            )
        )
    )
    return per_column.select(
        "column_name",
        "rows",
        "sentinel_count",
        "null_count",
        share(F.col("sentinel_count")).alias("sentinel_share"),
        share(F.col("sentinel_count") + F.col("null_count")).alias("missing_share"),
    )


def sparse_columns(df: DataFrame, token: str | None = MISSING_TOKEN, max_share: float = 0.30) -> DataFrame:
    """Columns whose missing share (token or NULL) is strictly above ``max_share``."""
    return missing_profile(df, token).where(F.col("missing_share") > F.lit(max_share)).select(
        "column_name", "missing_share"
    )


def drop_sparse_columns(df: DataFrame, token: str | None = MISSING_TOKEN, max_share: float = 0.30) -> DataFrame:
    """``df`` without the columns that :func:`sparse_columns` lists (one small collect)."""
    names = [r["column_name"] for r in sparse_columns(df, token, max_share).collect()]
    return df.drop(*names)


def frequency(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows per value of ``col`` (NULL is its own group), optionally over rows matching ``where``."""
    src = df if where is None else df.where(where)
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order`` (which must be total) without moving all rows to one task.

    Rows are range-partitioned on ``order`` and checkpointed; each partition numbers
    its own rows, and adds the number of rows in all earlier partitions, taken from a
    table with one row per partition.
    """
    spark = df.sparkSession
    work_root(spark)  # the checkpoint below needs the shared checkpoint folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once, so the numbering and the partition sizes see the same range
    # bounds even if Spark would otherwise sample the bounds twice.
    ranged = df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the running sum and the broadcast are cheap.
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"))
    numbered = local.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__part", "__local", "__offset"
    )


def ranked_frequency(
    df: DataFrame, col: str, where: Column | None = None, k: int | None = None
) -> DataFrame:
    """:func:`frequency` with ``rank`` 1, 2, ... by count descending, ties by value, NULL last.

    With ``k`` only the top ``k`` groups are kept, found with a distributed top-k
    before numbering; without it every group is numbered by :func:`global_row_number`.
    """
    order = [F.col("count").desc(), F.col(col).asc_nulls_last()]
    grouped = frequency(df, col, where)
    if k is not None:
        top = grouped.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_row_number(grouped, order)


def rate_by(df: DataFrame, keys: list[str], positive: Column, extra: list[Column] | None = None) -> DataFrame:
    """Per group of ``keys``: ``entries`` rows, ``podiums`` rows where ``positive`` holds, and their ratio."""
    aggs = [
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(positive, F.lit(False))).alias("podiums"),
    ]
    grouped = df.groupBy(*keys).agg(*aggs, *(extra or []))
    return grouped.withColumn("podium_rate", F.col("podiums") / F.col("entries"))
