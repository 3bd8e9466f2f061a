"""Streaming jobs over a feed folder: repeats across files, restarts, and agreement with batch results."""

from __future__ import annotations

import math
import re
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paddock.operators.profiling import missing_profile, ranked_frequency
from paddock.functions.parse import in_range
from paddock.plans.history import pre_race_history, pre_race_model
from paddock.sources.merge import merge_archive
from paddock.streaming.feeds import (
    MISSING_PROFILE_SCHEMA,
    PODIUM_COUNTS_SCHEMA,
    latest_restatement,
    read_forecasts,
    run_missing_profile,
    run_podium_nationality_counts,
    run_qualifying_forecast,
)


def _stage(tiny_dir, tmp_path, parts=4):
    table = pq.read_table(f"{tiny_dir}/race_results.parquet")
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = tmp_path / f"staged-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    # The first file arrives again at the end: its rows are exact repeats.
    again = tmp_path / "staged-again.parquet"
    shutil.copy(staged[0], again)
    return staged + [again]


def test_podium_counts_survive_restart_and_repeats(spark, tiny_dir, tmp_path):
    staged = _stage(tiny_dir, tmp_path)
    feed = tmp_path / "feed"
    feed.mkdir()
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for batch in (staged[:2], staged[2:]):
        for path in batch:
            shutil.copy(path, feed / path.name)
        run_podium_nationality_counts(spark, str(feed), tiny_dir, checkpoint, table)
    got = Counter(tuple(r) for r in latest_restatement(spark, table, PODIUM_COUNTS_SCHEMA).collect())
    batch = ranked_frequency(merge_archive(spark, tiny_dir), "driver_nationality", where=in_range("race_position_order"))
    assert got == Counter(tuple(r) for r in batch.select("driver_nationality", "count").collect())
    # Running again with nothing new changes nothing.
    run_podium_nationality_counts(spark, str(feed), tiny_dir, checkpoint, table)
    assert Counter(tuple(r) for r in latest_restatement(spark, table, PODIUM_COUNTS_SCHEMA).collect()) == got


def test_podium_counts_remember_podiums_only(spark, tiny_dir, tmp_path):
    feed, checkpoint = tmp_path / "feed", str(tmp_path / "ckpt")
    feed.mkdir()
    shutil.copyfile(f"{tiny_dir}/race_results.parquet", feed / "results.parquet")
    run_podium_nationality_counts(spark, str(feed), tiny_dir, checkpoint, str(tmp_path / "counts"))
    states = spark.read.format("state-metadata").load(checkpoint)
    (operator,) = [r["operatorId"] for r in states.collect() if r["operatorName"] == "dedupe"]
    remembered = spark.read.format("statestore").option("operatorId", operator).load(checkpoint).count()
    rows = spark.read.parquet(str(feed)).distinct()
    assert remembered == rows.where(in_range("position_order")).count() < rows.count()


def test_missing_profile_counts_every_arrival(spark, tiny_dir, tmp_path):
    staged = _stage(tiny_dir, tmp_path)
    feed = tmp_path / "feed"
    feed.mkdir()
    for path in staged:
        shutil.copy(path, feed / path.name)
    table = str(tmp_path / "profile")
    run_missing_profile(spark, str(feed), str(tmp_path / "ckpt"), table)
    got = {r["column_name"]: tuple(r)[1:] for r in latest_restatement(spark, table, MISSING_PROFILE_SCHEMA).collect()}
    everything = spark.read.parquet(*[str(p) for p in staged])
    want = {r["column_name"]: (r["rows"], r["sentinel_count"], r["null_count"]) for r in missing_profile(everything).collect()}
    assert got == want


def test_forecasts_use_earlier_days_only_and_survive_copies_and_restarts(spark, tiny_dir, tmp_path):
    cars = pq.read_table(f"{tiny_dir}/qualifying.parquet")
    unraced = cars.slice(cars.num_rows - 1, 1).to_pylist()[0] | {"qualify_id": 10**9, "driver_id": 10**9}  # has never raced
    parts = [cars.slice(0, 300), cars.slice(300), cars.slice(200, 200), pa.Table.from_pylist([unraced], cars.schema)]
    feed = tmp_path / "feed"
    feed.mkdir()
    model = pre_race_model(spark, tiny_dir)
    for i, part in enumerate(parts):
        pq.write_table(part, feed / f"{i}.parquet")
        if i in (1, 3):
            run_qualifying_forecast(spark, str(feed), tiny_dir, model, str(tmp_path / "ckpt"), str(tmp_path / "table"))

    dates = {r["race_id"]: r["date"] for r in pq.read_table(f"{tiny_dir}/races.parquet").to_pylist()}
    past = [(r["driver_id"], r["constructor_id"], str(r["race_date"]), r["podium"]) for r in pre_race_history(spark, tiny_dir).collect()]

    def podium_share(place, who, day):
        won = [r[3] for r in past if r[place] == who and r[2] < day]
        return sum(won) / len(won) if won else 0.0

    expected = {}
    for r in cars.to_pylist() + [unraced]:
        day = dates.get(r["race_id"], "")
        if re.fullmatch(r"\d{4}-\d\d-\d\d", day) and day >= "2020-01-01":
            front = 1 / r["position"] if r["position"] >= 1 else 0.0
            x = [front, podium_share(0, r["driver_id"], day), podium_share(1, r["constructor_id"], day)]
            margin = float(model.coefficients.toArray() @ x + model.intercept)
            expected[r["qualify_id"]] = (r["race_id"], r["driver_id"], pytest.approx(1 / (1 + math.exp(-margin))))
    found = read_forecasts(spark, str(tmp_path / "table")).collect()
    assert len(found) == len(expected) > 1
    assert {r["qualify_id"]: tuple(r)[1:] for r in found} == expected
