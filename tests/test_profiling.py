"""Missing-value profile, sparse columns and ranked frequencies on hand-made tables."""

from __future__ import annotations

from paddock.operators.profiling import missing_profile, ranked_frequency, sparse_columns


def test_profile_counts_only_exact_token(spark):
    # Made-up cells: only the exact two-character text counts as the token.
    df = spark.createDataFrame([("\\N", 1), (" \\N", None), ("\\n", 2), ("N", 3), (None, 4)], "s string, n int")
    rows = {r["column_name"]: r for r in missing_profile(df).collect()}
    assert (rows["s"]["sentinel_count"], rows["s"]["null_count"]) == (1, 1)
    assert (rows["n"]["sentinel_count"], rows["n"]["null_count"]) == (0, 1)
    assert rows["s"]["missing_share"] == 0.4


def test_sparse_threshold_is_strict(spark):
    rows = [("\\N" if i < 3 else "v", "\\N" if i < 4 else "v") for i in range(10)]
    df = spark.createDataFrame(rows, "kept string, dropped string")
    assert [r["column_name"] for r in sparse_columns(df).collect()] == ["dropped"]


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "s string")
    row = missing_profile(df).first()
    assert (row["rows"], row["sentinel_share"], row["missing_share"]) == (0, 0.0, 0.0)


def test_ranked_frequency_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("British",), ("british",), ("a",), ("b",)], "k string")
    ranked = [(r["k"], r["count"], r["rank"]) for r in ranked_frequency(df, "k").orderBy("rank").collect()]
    assert ranked == [("a", 2, 1), ("b", 2, 2), ("British", 1, 3), ("british", 1, 4), (None, 1, 5)]


def test_column_selection_by_role(spark):
    from paddock.operators.columns import filter_equals, select_by_role

    df = spark.createDataFrame([(1.0, "a", "yes", 7), (2.0, None, "no", 8)], "x double, k string, t string, id bigint")
    assert select_by_role(df, "numeric", exclude=("id",)).columns == ["x"]
    assert select_by_role(df, "categorical", exclude=("t",)).columns == ["k"]
    assert filter_equals(df, "k", "a").count() == 1


def test_global_ranking_matches_sorted_order(spark):
    import random

    from paddock.operators.profiling import global_row_number
    from pyspark.sql import functions as F

    rng = random.Random(9)
    rows = [(f"k{rng.randint(0, 3000)}",) for _ in range(12_000)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "k string")
    ranked = ranked_frequency(df, "k").collect()
    counts: dict = {}
    for (k,) in rows:
        counts[k] = counts.get(k, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    got = sorted(((r["k"], r["count"], r["rank"]) for r in ranked), key=lambda t: t[2])
    assert got == [(k, c, i + 1) for i, (k, c) in enumerate(want)]
    numbered = global_row_number(spark.range(1000).select(F.col("id")), [F.col("id").desc()], partitions=7)
    assert sorted((r["id"], r["rank"]) for r in numbered.collect()) == [(i, 1000 - i) for i in range(1000)]


def test_work_root_is_stable_within_a_session(spark):
    from paddock.session import run_folder, work_root

    assert work_root(spark) == work_root(spark)
    assert run_folder(spark, "job") != run_folder(spark, "job")
