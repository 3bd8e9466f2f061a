"""Pearson correlation between feature slots, as long tables.

Most slots of a one-hot encoded row are zero, so a row adds to few of the sums that a
correlation needs: one per pair of its non-zero slots.  Two categories correlate through the
number of rows that hold both.  The sums are an ordinary grouped aggregate over slot pairs that
occur; no task and no driver holds a slots-by-slots matrix.  A slot with zero variance
correlates as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.store import save_run_table

# |r| values closer than this are ranked as equal.
TIE_TOLERANCE = 1e-9


def nonzero_entries(features: str) -> Column:
    """A vector's non-zero entries as an array of ``(i, x)``, whether it is stored sparse or dense."""
    vector = F.unwrap_udt(features)
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    entries = F.arrays_zip(places.alias("i"), vector["values"].alias("x"))
    return F.filter(F.transform(entries, lambda e: F.struct(e["i"].alias("i"), e["x"].alias("x"))), lambda e: e["x"] != 0)


def correlation_matrix(df: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """One row per ordered slot pair ``(slot_a, slot_b, r)``, diagonal included; NULL for constant slots."""
    spark = df.sparkSession
    size = F.coalesce(F.unwrap_udt(features)["size"], F.size(F.unwrap_udt(features)["values"]))
    entries = df.select(nonzero_entries(features).alias("own"), size.alias("size"))
    pair = F.transform("own", lambda b: F.struct(F.col("a.i").alias("i"), b["i"].alias("j"), (F.col("a.x") * b["x"]).alias("xy")))
    pairs = entries.select("own", F.explode("own").alias("a")).select(F.inline(pair))
    products = save_run_table(spark, pairs.groupBy("i", "j").agg(F.sum("xy").alias("xy")), "correlation")
    sums = entries.select(F.inline("own")).groupBy("i").agg(F.sum("x").alias("sum"), F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("held"))
    sums = {r["i"]: r for r in sums.collect()}  # one row per slot, as the names
    rows, least, most = entries.agg(F.count("*"), F.min("size"), F.max("size")).first()
    if rows and {least, most} != {len(names)}:
        raise ValueError(f"{most} feature slots for {len(names)} slot names")

    squares = {r["i"]: r["xy"] for r in products.where("i = j").collect()}
    slots = []
    for i, name in enumerate(names):
        own = sums.get(i)
        varies = own is not None and (own["low"] != own["high"] or own["held"] < rows)
        spread = rows * squares[i] - own["sum"] ** 2 if varies else None
        slots.append((i, name, float(own["sum"]) if own else 0.0, spread if varies and spread > 0 else None))
    table = spark.createDataFrame(slots, "i int, slot string, sum double, spread double")
    a, b = (table.select(*[F.col(c).alias(f"{c}_{side}") for c in table.columns]) for side in "ab")
    # The result has a row for every pair of slots, also for those that never occur together.
    every = a.withColumn("i_b", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))).join(b, "i_b")
    joined = every.join(products, (F.col("i_a") == F.col("i")) & (F.col("i_b") == F.col("j")), "left")
    shared = F.lit(float(rows)) * F.coalesce("xy", F.lit(0.0)) - F.col("sum_a") * F.col("sum_b")
    r = shared / (F.sqrt("spread_a") * F.sqrt("spread_b"))
    return joined.select("slot_a", "slot_b", F.when(F.col("i_a") == F.col("i_b"), r * 0 + 1).otherwise(r).alias("r"))


def correlation_pairs(matrix: DataFrame) -> DataFrame:
    """Each unordered pair of distinct slots once, ``slot_a`` first in code-point order."""
    return matrix.where(F.col("slot_a") < F.col("slot_b"))


def top_correlated_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest ``|r|`` (NULL left out), sign kept, ranked 1..k.

    Strengths closer than 1e-9 to the next count as tied; ties go by names.  Only the pairs down
    to the first gap below the ``k``-th strength are sorted together.
    """
    strength = F.abs("r")
    known = save_run_table(pairs.sparkSession, pairs.where(F.col("r").isNotNull()), "correlation")
    floor = known.select(strength.alias("s")).orderBy(F.desc("s")).limit(k).agg(F.min("s")).first()[0]
    while floor is not None:
        lower = known.where(strength >= floor - TIE_TOLERANCE).agg(F.min(strength)).first()[0]
        if lower == floor:
            break
        floor = lower
    down = Window.orderBy(strength.desc())
    gap = F.coalesce((F.lag(strength).over(down) - strength > TIE_TOLERANCE).cast("int"), F.lit(0))
    tied = known.where(strength >= F.lit(floor)).withColumn("gap", gap)
    tied = tied.withColumn("step", F.sum("gap").over(down.rowsBetween(Window.unboundedPreceding, 0)))
    order = [F.col("step").asc(), F.col("slot_a").asc(), F.col("slot_b").asc()]
    top = tied.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).drop("gap", "step")


def variance_inflation(matrix: DataFrame, groups: Mapping[str, Sequence[str]], least_eigenvalue: float = 1e-10) -> DataFrame:
    """How far the slots of all other groups explain each group's slots: the generalised variance inflation factor.

    ``groups`` names the slots of each column.  ``inflation`` is 1 if the others explain nothing and,
    for a column of one slot, ``1 / (1 - R^2)``; ``inflation_per_slot`` makes columns of different
    widths comparable.  Constant slots are left out.  Both are NULL for a column without any slot left,
    and everywhere if some slots determine another exactly.  The matrix is as large as the
    model's slots squared and is solved on the driver.
    """
    known = matrix.where(F.col("r").isNotNull()).collect()
    place = {slot: i for i, slot in enumerate(sorted({r["slot_a"] for r in known}))}
    r = np.eye(len(place))
    for row in known:
        r[place[row["slot_a"]], place[row["slot_b"]]] = row["r"]
    singular = len(place) > 0 and np.linalg.eigvalsh(r)[0] < least_eigenvalue

    def log_determinant(slots: list[int]) -> float:
        return float(np.linalg.slogdet(r[np.ix_(slots, slots)])[1]) if slots else 0.0

    whole, rows = log_determinant(list(place.values())), []
    for column, slots in groups.items():
        own = [place[s] for s in slots if s in place]
        others = sorted(set(place.values()) - set(own))
        inflation = per_slot = None
        if own and not singular:
            log = max(0.0, log_determinant(own) + log_determinant(others) - whole)
            inflation, per_slot = float(np.exp(log)), float(np.exp(log / (2 * len(own))))
        rows.append((column, len(own), inflation, per_slot))
    return matrix.sparkSession.createDataFrame(rows, "column_name string, slots int, inflation double, inflation_per_slot double")
