"""Jobs keep their promises when the data changes or turns out unusual."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from paddock import session
from paddock.operators.cleaning import clean_entries
from paddock.operators.correlation import correlation_matrix, top_correlated_pairs
from paddock.plans.entries import merge_race_sources
from paddock.sources.merge import merge_archive


def test_new_rows_reach_the_merge_in_the_same_session(spark, tiny_dir, tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()
    for file in Path(tiny_dir).glob("*.parquet"):
        shutil.copyfile(file, archive / file.name)  # contents only: the source may be read-only
    before = merge_race_sources(spark, str(archive)).count()
    results = spark.read.parquet(f"{tiny_dir}/race_results.parquet")
    later = results.withColumn("result_id", F.col("result_id") + 10_000_000)
    later.write.parquet(str(tmp_path / "later"))
    results.union(spark.read.parquet(str(tmp_path / "later"))).coalesce(1).write.parquet(str(tmp_path / "all"))
    (part,) = (tmp_path / "all").glob("part-*.parquet")
    shutil.copyfile(part, archive / "race_results.parquet")
    assert merge_race_sources(spark, str(archive)).count() == 2 * before


def test_cleaning_keeps_a_modelling_column_that_is_mostly_missing(spark, tiny_dir):
    entries = merge_archive(spark, tiny_dir)
    sparse = entries.withColumn("q1", F.when(F.col("resultId") % 4 == 0, F.col("q1")))
    cleaned = clean_entries(sparse, relative_error=0.0)
    assert cleaned.count() == entries.count()
    assert cleaned.where("q1_millsec IS NULL").count() == 0


def test_chosen_columns_equal_those_of_the_whole_merge(spark, tiny_dir):
    columns = ["driver_nationality", "race_position_order"]
    some, whole = merge_archive(spark, tiny_dir, columns=columns), merge_archive(spark, tiny_dir)
    assert sorted(some.columns) == sorted(columns)
    assert some.select(columns).exceptAll(whole.select(columns)).count() == 0
    assert some.count() == whole.count()


def test_a_constant_slot_correlates_with_nothing(spark):
    rows = spark.createDataFrame([([1.0, 5.0, 2.0],), ([2.0, 5.0, 1.0],), ([3.0, 5.0, 0.0],)], "f array<double>")
    matrix = correlation_matrix(rows.select(array_to_vector("f").alias("features")), ["a", "b", "c"])
    found = {(r["slot_a"], r["slot_b"]): r["r"] for r in matrix.collect()}
    assert all((value is None) == ("b" in pair) for pair, value in found.items())
    assert found["a", "c"] == pytest.approx(-1.0) and len(found) == 9


def test_nearly_equal_correlations_rank_by_name(spark):
    # Both lie within 1e-9, on two sides of a rounding step.
    pairs = spark.createDataFrame(
        [("b", "c", 0.5000000005004), ("a", "c", -0.5000000004996), ("a", "b", 0.9), ("a", "d", None)],
        "slot_a string, slot_b string, r double",
    )
    top = sorted(top_correlated_pairs(pairs).collect(), key=lambda r: r["rank"])
    assert [(r["slot_a"], r["slot_b"]) for r in top] == [("a", "b"), ("a", "c"), ("b", "c")]


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, name, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(Session())
