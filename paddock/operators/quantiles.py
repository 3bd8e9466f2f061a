"""Exact and approximate quantiles that scale with the data.

Spark's exact quantile (``approxQuantile`` with error 0, or ``percentile``) keeps
every value of a column in one place.  Here the values are first reduced to distinct
values with their counts, sorted over range partitions and written once.  The
partitions' totals tell which partition holds a wanted rank, and a running sum inside
that partition finds the value.  No task holds more than its own range of distinct
values, and only totals and the found values reach the driver.

The lower quantile at ``p`` over ``n`` values is the ``ceil(p * n)``-th smallest, an
observed value, never an interpolation: the lower median of 1, 2, 3, 10 is 2.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.store import save_run_table


def lower_rank(p: float, n: int) -> int:
    """The 1-based rank ``ceil(p * n)`` (at least 1) computed without rounding error."""
    return max(1, math.ceil(Fraction(str(p)) * n))


class RankedValues:
    """Distinct values of several columns with their counts, ready to look ranks up in.

    ``counters`` names what is counted: every counter is the number of a value's rows for which
    its condition holds, so quantiles over many subsets of the rows share one pass over them.
    """

    def __init__(self, df: DataFrame, cols: list[str], counters: dict[str, Column], partitions: int | None = None):
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols])
        flags = df.select(*[condition.alias(f"is_{name}") for name, condition in counters.items()], F.inline(pairs))
        counted = flags.groupBy("name", "v").agg(*[F.count_if(f"is_{name}").alias(name) for name in counters])
        order = ("name", "v")
        ranged = counted.repartitionByRange(partitions, *order) if partitions else counted.repartitionByRange(*order)
        self._counters = list(counters)
        self._values = save_run_table(df.sparkSession, ranged.withColumn("part", F.spark_partition_id()), "ranked_values")
        sums = [F.sum(F.when(F.col("v").isNotNull(), F.col(c))).alias(c) for c in counters]
        missing = [F.sum(F.when(F.col("v").isNull(), F.col(c))).alias(f"no_{c}") for c in counters]
        # One row per column and partition it reaches into.
        self._totals = sorted(self._values.groupBy("name", "part").agg(*sums, *missing).collect())

    def observed(self, col: str, counter: str) -> int:
        return sum(t[counter] or 0 for t in self._totals if t["name"] == col)

    def missing(self, col: str, counter: str) -> int:
        return sum(t[f"no_{counter}"] or 0 for t in self._totals if t["name"] == col)

    def at_ranks(self, wanted: Iterable[tuple[str, str, int]]) -> dict[tuple[str, str, int], float]:
        """The value at each ``(column, counter, rank)``; ranks count from 1 in ascending order."""
        places = []
        for col, counter, rank in set(wanted):
            left = rank
            for total in self._totals:
                if total["name"] == col:
                    if left <= (total[counter] or 0):
                        places.append((col, counter, rank, total["part"], left))
                        break
                    left -= total[counter] or 0
            else:
                raise ValueError(f"rank {rank} exceeds the number of values of {col!r}")
        if not places:
            return {}
        here = [(F.col("name") == col) & (F.col("part") == part) for col, _, _, part, _ in places]
        needed = here[0]
        for condition in here[1:]:
            needed = needed | condition
        order = Window.partitionBy("name", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = self._values.where(F.col("v").isNotNull() & needed).select(
            "name", "part", "v", *[F.sum(c).over(order).alias(c) for c in self._counters]
        )
        found = running.agg(
            *[
                F.min(F.when(condition & (F.col(counter) >= left), F.col("v"))).alias(f"v{i}")
                for i, (condition, (_, counter, _, _, left)) in enumerate(zip(here, places))
            ]
        ).first()
        return {place[:3]: found[f"v{i}"] for i, place in enumerate(places)}

    def around(self, values: dict[tuple[str, str], float]) -> dict[tuple[str, str], tuple[int, int]]:
        """Per ``(column, counter)``: how many values lie below the given one, and how many up to it."""
        if not values:
            return {}
        sums = []
        for i, ((col, counter), value) in enumerate(values.items()):
            own = F.when(F.col("name") == col, F.col(counter))
            sums += [F.sum(F.when(F.col("v") < value, own)).alias(f"b{i}"), F.sum(F.when(F.col("v") <= value, own)).alias(f"u{i}")]
        found = self._values.agg(*sums).first()
        return {key: (found[f"b{i}"] or 0, found[f"u{i}"] or 0) for i, key in enumerate(values)}


def exact_lower_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], partitions: int | None = None
) -> dict[str, tuple[int, list[float | None]]]:
    """Per column ``(n, [ceil(p*n)-th smallest value for p in probs])`` over non-NULL values.

    All columns and ranks share one pass over the rows.  ``partitions`` sets the number of value
    ranges.  Values are ``None`` for a column with no observed value.
    """
    columns = list(dict.fromkeys(cols))
    values = RankedValues(df, columns, {"rows": F.lit(True)}, partitions)
    sizes = {c: values.observed(c, "rows") for c in columns}
    found = values.at_ranks((c, "rows", lower_rank(p, sizes[c])) for c in columns if sizes[c] for p in probs)
    return {
        c: (sizes[c], [found[c, "rows", lower_rank(p, sizes[c])] if sizes[c] else None for p in probs]) for c in columns
    }


def approx_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], relative_error: float
) -> dict[str, tuple[int, list[float | None]]]:
    """Per column ``(n, values)`` from Spark's bounded-memory quantile sketch.

    Each value is an observed one whose rank is within ``relative_error * n`` of
    ``p * n``.  With ``relative_error == 0`` the exact distributed lookup is used
    instead of Spark's single-place exact mode.
    """
    if relative_error <= 0:
        return exact_lower_quantiles(df, cols, probs)
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sketches = doubles.approxQuantile(cols, probs, relative_error)
    out: dict[str, tuple[int, list[float | None]]] = {}
    for i, c in enumerate(cols):
        n = counts[f"n{i}"]
        vals = sketches[i] if n else []
        out[c] = (n, list(vals) if vals else [None] * len(probs))
    return out


def grouped_lower_quantiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float]
) -> DataFrame:
    """Per non-NULL ``group``: ``observed`` and, for each named ``p``, the ``ceil(p*n)``-th smallest value.

    Rows are first reduced to ``(group, value, count)`` with a partial aggregate,
    so a group's window holds its distinct values only; a hot group with many
    repeated values stays small.  Groups with no observed value get NULL quantiles.
    """
    v = F.col(value).cast("double")
    present = df.where(F.col(group).isNotNull())
    counted = (
        present.where(v.isNotNull())
        .groupBy(group, v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    running = Window.partitionBy(group).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    counted = counted.withColumn("__cum", F.sum("__c").over(running)).withColumn(
        "__n", F.sum("__c").over(whole)
    )
    picks = [
        F.min(F.when(F.col("__cum") >= F.greatest(F.ceil(F.col("__n") * F.lit(p)), F.lit(1)), F.col("__v"))).alias(name)
        for name, p in probs.items()
    ]
    per_group = counted.groupBy(group).agg(F.max("__n").alias("observed"), *picks)
    groups = present.select(group).distinct()
    joined = groups.join(per_group, group, "left")
    return joined.select(
        group,
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        *[F.col(name).cast("double").alias(name) for name in probs],
    )
