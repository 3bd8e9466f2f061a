"""CSV round trips, the batch-committed upsert table and rerun safety."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from paddock.sources import merge
from paddock.sources.batches import commit_batch, committed
from paddock.sources.incremental import apply_entries_batch, compact_entries, read_entries
from paddock.sources.merge import merge_archive
from paddock.sources.schemas import ENTRIES


def test_upsert_is_idempotent_and_replaces_races(spark, tiny_dir, tmp_path):
    merged = merge_archive(spark, tiny_dir).cache()
    races = sorted(r[0] for r in merged.select("raceId").distinct().collect())
    cut = races[len(races) // 2]
    early, late = merged.where(F.col("raceId") < cut), merged.where(F.col("raceId") >= cut)
    root = str(tmp_path / "table")
    assert apply_entries_batch(spark, root, "initial", early)
    assert apply_entries_batch(spark, root, "late", late)
    assert not apply_entries_batch(spark, root, "late", late)
    assert sorted(read_entries(spark, root).collect()) == sorted(merged.collect())
    # A race sent again replaces its earlier rows.
    resent = merged.where(F.col("raceId") == cut).withColumn("points", F.lit(99.0))
    apply_entries_batch(spark, root, "resend", resent)
    current = read_entries(spark, root)
    assert {r[0] for r in current.where(F.col("raceId") == cut).select("points").collect()} == {99.0}
    assert current.count() == merged.count()
    before = sorted(current.collect())
    compact_entries(spark, root)
    assert len(committed(spark, root)) == 1
    assert sorted(read_entries(spark, root).collect()) == before
    apply_entries_batch(spark, root, "after-compaction", resent.withColumn("points", F.lit(7.0)))
    assert {r[0] for r in read_entries(spark, root).where(F.col("raceId") == cut).select("points").collect()} == {7.0}
    merged.unpersist()


def test_unfinished_batch_is_invisible(spark, tmp_path):
    root = str(tmp_path / "batches")
    df = spark.createDataFrame([(1,)], "x int")
    # A folder written without its commit row, as after a stop mid-way, is ignored.
    df.write.parquet(f"{root}/data/lost/attempt")
    assert committed(spark, root) == []
    path = commit_batch(df, root, "kept", 0)
    assert [r["path"] for r in committed(spark, root)] == [path]
    assert os.path.isdir(f"{root}/data/lost/attempt")


def test_merge_keeps_every_result_row(spark, odd_dir):
    merged = merge_archive(spark, odd_dir)
    results = spark.read.parquet(f"{odd_dir}/race_results.parquet").distinct()
    assert merged.select("resultId").distinct().count() == results.select("result_id").distinct().count()
    assert merged.columns == ENTRIES.fieldNames()


def test_merge_on_keys_chains_lookups(spark):
    from paddock.sources.merge import merge_on_keys

    # Made-up fact and lookup rows; the second lookup joins on a column the first one added.
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 99)], "id int, a_id int")
    a = spark.createDataFrame([(10, "x", 5), (20, "y", 6)], "a_id int, name string, b_id int")
    b = spark.createDataFrame([(5, "five")], "b_id int, label string")
    out = merge_on_keys(fact, [(a, {"a_id": "a_id"}, {"name": "a_name", "b_id": "b_id"}),
                               (b, {"b_id": "b_id"}, {"label": "b_label"})])
    assert sorted(tuple(r) for r in out.select("id", "a_name", "b_label").collect()) == [
        (1, "x", "five"), (2, "y", None), (3, None, None)]


def test_superseded_races_are_found_from_the_key_index(spark, tiny_dir, tmp_path):
    merged = merge_archive(spark, tiny_dir)
    root = str(tmp_path / "table")
    first = merged.select("raceId").distinct().orderBy("raceId").limit(2).collect()
    apply_entries_batch(spark, root, "initial", merged)
    apply_entries_batch(spark, root, "again", merged.where(F.col("raceId") == first[0][0]))
    nameless = merged.where(F.col("raceId") == first[1][0]).withColumn("raceId", F.lit(None).cast("bigint"))
    apply_entries_batch(spark, root, "nameless", nameless)
    apply_entries_batch(spark, root, "nameless again", nameless)
    assert all(r["keys_path"] for r in committed(spark, root))
    found = read_entries(spark, root)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, merged.union(nameless).collect()))
    # A batch written without an index is resolved from its rows.
    commit_batch(merged.where(F.col("raceId") == first[0][0]).withColumn("points", F.lit(5.0)), root, "plain", 9)
    assert {r[0] for r in read_entries(spark, root).where(F.col("raceId") == first[0][0]).select("points").collect()} == {5.0}


def test_a_large_archive_is_merged_in_more_tasks(spark, tiny_dir, monkeypatch):
    usual = merge_archive(spark, tiny_dir)
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 100)
    dealt = merge_archive(spark, tiny_dir)
    assert dealt.rdd.getNumPartitions() >= usual.count() // 100 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, usual.collect()))
