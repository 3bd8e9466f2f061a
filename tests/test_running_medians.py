"""Medians from stored sketches follow the table through re-sent races and compaction."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from paddock.sources.batches import all_committed
from paddock.sources.incremental import apply_entries_batch, compact_entries, read_entries
from paddock.sources.merge import merge_archive
from paddock.sources.running_medians import MEDIAN_COLUMNS, current_medians, fillable_values, sketch_new_batches


def check(spark, table: str, sketches: str) -> None:
    found = {r["column_name"]: r for r in current_medians(spark, table, sketches).collect()}
    rows = fillable_values(read_entries(spark, table)).collect()
    for column in MEDIAN_COLUMNS:
        values = sorted(r[column] for r in rows if r[column] is not None)
        assert found[column]["observed"] == len(values)
        median = found[column]["median"]
        if not values:
            assert median is None
            continue
        assert bisect.bisect_left(values, median) <= 0.53 * len(values)
        assert bisect.bisect_right(values, median) >= 0.47 * len(values)


def test_medians_follow_the_refreshed_table(spark, tiny_dir, tmp_path):
    merged = merge_archive(spark, tiny_dir).cache()
    table, sketches = str(tmp_path / "table"), str(tmp_path / "sketches")
    assert current_medians(spark, table, sketches).count() == 0
    apply_entries_batch(spark, table, "initial", merged)
    check(spark, table, sketches)
    # Most races are sent again with an altitude that moves the median, the rest keep their rows.
    races = sorted(r[0] for r in merged.select("raceId").distinct().collect())
    resent = merged.where(F.col("raceId") > races[len(races) // 5]).withColumn("alt", F.lit("5000"))
    apply_entries_batch(spark, table, "resent", resent)
    assert sketch_new_batches(spark, table, sketches) == ["resent"]
    check(spark, table, sketches)
    assert sketch_new_batches(spark, table, sketches) == []
    compact_entries(spark, table)
    check(spark, table, sketches)
    assert len(all_committed(spark, sketches)) == 3
    merged.unpersist()


def test_a_column_without_values_has_no_median(spark, tiny_dir, tmp_path):
    table, sketches = str(tmp_path / "table"), str(tmp_path / "sketches")
    apply_entries_batch(spark, table, "initial", merge_archive(spark, tiny_dir).withColumn("alt", F.lit("unknown")))
    check(spark, table, sketches)
