"""Connected components of a graph that lives in Spark tables.

Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014): every node hands its larger neighbours, then its smaller ones, the
smallest node it knows.  Each pass is an aggregate and a join, so no neighbourhood is ever
gathered in one place, and each pass is written to the shared folder before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.store import save_run_table


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star operation on links (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` has two columns of one orderable type; direction, repeats and self-links do not
    matter.  ``component`` is the smallest node that can be reached.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    spark = links.sparkSession
    ordered = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    state, seen = save_run_table(spark, ordered, "components"), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        state = save_run_table(spark, _star(_star(state, larger=True), larger=False), "components")
