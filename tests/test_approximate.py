"""Approximate results stay inside their stated error bounds, checked against exact ranks."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from paddock.functions.parse import lap_time_millis
from paddock.operators.quantiles import approx_quantiles
from paddock.plans.entries import merged_entries
from paddock.plans.evaluation import approx_distinct_drivers_by_nationality
from paddock.plans.reports import approx_q1_quartiles_by_circuit


def _rank_ok(sorted_values, v, p, error):
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, v)
    at_or_below = bisect.bisect_right(sorted_values, v)
    return v in sorted_values and below <= (p + error) * n and at_or_below >= (p - error) * n


def test_approximate_median_rank_error(spark):
    rng = random.Random(5)
    values = [float(rng.choice([7, 7, 7, rng.randint(0, 10_000)])) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(6)
    n, (median,) = approx_quantiles(df, ["x"], [0.5], 0.1)["x"]
    assert n == len(values) and _rank_ok(sorted(values), median, 0.5, 0.1)


def test_venue_quartiles_within_rank_error(spark, tiny_dir):
    got = approx_q1_quartiles_by_circuit(spark, tiny_dir).collect()
    laps = merged_entries(spark, tiny_dir).select("circuitId", lap_time_millis("q1").cast("double").alias("v"))
    per_venue: dict = {}
    for r in laps.where(F.col("v").isNotNull() & F.col("circuitId").isNotNull()).collect():
        per_venue.setdefault(r["circuitId"], []).append(r["v"])
    assert {r["circuitId"] for r in got} == set(per_venue)
    for r in got:
        values = sorted(per_venue[r["circuitId"]])
        assert r["observed"] == len(values)
        for col, p in (("q25_ms", 0.25), ("q50_ms", 0.5), ("q75_ms", 0.75)):
            assert _rank_ok(values, r[col], p, 0.01 + 1.0 / len(values))


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_approximate_distinct_drivers_within_15_percent(spark, folder, request):
    rows = approx_distinct_drivers_by_nationality(spark, request.getfixturevalue(folder)).collect()
    assert rows
    for r in rows:
        assert abs(r["approx_drivers"] - r["exact_drivers"]) <= 0.15 * r["exact_drivers"]
