"""Exact and grouped lower quantiles against a brute-force sort."""

from __future__ import annotations

import math
import random

import pytest

from paddock.operators.quantiles import exact_lower_quantiles, grouped_lower_quantiles, lower_rank


def _brute(values, p):
    s = sorted(v for v in values if v is not None)
    return s[max(1, math.ceil(p * len(s))) - 1] if s else None


def test_lower_median_is_never_interpolated(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    (n, (median,)) = exact_lower_quantiles(df, ["x"], [0.5])["x"]
    assert n == 4 and median == 2.0


@pytest.mark.parametrize("partitions", [None, 1, 23])
def test_ranked_values_match_sort_with_hot_values(spark, partitions):
    rng = random.Random(7)
    # One value holds a third of the rows; the rest are spread out, with NULLs.
    values = [42.0] * 3000 + [rng.uniform(-1e4, 1e4) for _ in range(6000)] + [None] * 200
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    n, got = exact_lower_quantiles(df, ["x", "x"], probs, partitions)["x"]
    assert n == 9000
    assert got == [_brute(values, p) for p in probs]


def test_lower_rank_exact_arithmetic():
    assert lower_rank(0.5, 4) == 2 and lower_rank(0.5, 5) == 3 and lower_rank(0.25, 8) == 2
    assert lower_rank(0.75, 2) == 2 and lower_rank(0.1, 10) == 1


def test_grouped_lower_median_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, 1.0, 2.0, rng.uniform(0, 100)])) for _ in range(800)]
    rows.append((9, None))  # a group with no observed value
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["observed"], r["m"]) for r in grouped_lower_quantiles(df, "g", "v", {"m": 0.5}).collect()}
    for g in {r[0] for r in rows if r[0] is not None}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(vals), _brute(vals, 0.5))
    assert None not in got
