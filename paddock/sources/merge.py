"""Denormalising the archive: race results joined with every table they reference.

The merge is declared as a chain of equi-joins and left to Catalyst and adaptive
execution: the fixed-size lookup tables (venues, teams, finish statuses) fall under
the broadcast threshold, which Spark checks against their measured size, while the
tables that grow with the archive (races, drivers, qualifying) are joined by
shuffle, with skewed keys split by adaptive skew-join handling.  Joins that add few
columns come first, so the wide race and venue columns are shuffled only once.  Spark shuffles
into a fixed number of partitions; a larger archive is dealt into more of them, so that no
task's share grows with it.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import ENTRIES
from paddock.sources.tables import read_archive, read_table

#: About how many result rows one task should merge.
ROWS_PER_TASK = 250_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: Mapping[str, str],
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``dim`` to ``fact`` on ``fact[k] == dim[v]`` for each ``k, v`` in ``keys``.

    ``columns`` maps dimension columns to the names they take in the result, which
    resolves clashes such as several tables having a ``name`` column.  The key
    columns of ``fact`` are kept; with ``how="left"`` every fact row survives and an
    unmatched row gets NULL in the added columns, with one row per matching
    dimension row otherwise.
    """
    alias = {v: f"__dim_{i}" for i, v in enumerate(keys.values())}
    picked = dim.select(
        *[F.col(v).alias(alias[v]) for v in keys.values()],
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    cond = None
    for fact_col, dim_col in keys.items():
        term = fact[fact_col] == picked[alias[dim_col]]
        cond = term if cond is None else cond & term
    joined = fact.join(picked, cond, how)
    return joined.drop(*alias.values())


def merge_on_keys(
    fact: DataFrame,
    dims: list[tuple[DataFrame, Mapping[str, str], Mapping[str, str]]],
    how: str = "left",
) -> DataFrame:
    """Denormalise ``fact`` through foreign-key joins, one ``(dim, keys, columns)`` triple per table.

    Each triple is applied in order with :func:`join_dimension`; later keys may refer
    to columns that earlier joins added.
    """
    out = fact
    for dim, keys, columns in dims:
        out = join_dimension(out, dim, keys, columns, how)
    return out


def merge_entries(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    finish_status: DataFrame,
    qualifying: DataFrame,
    how: str = "left",
    columns: Collection[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per result row, joined with its race, venue, driver, team, status and qualifying.

    ``columns`` asks for some of the merged columns only.  A left join then leaves out the
    tables that none of them comes from; their keys are unique, so no row depends on them.
    ``partitions`` deals the rows into that many tasks before the races are joined.

    Key columns (``raceId``, ``driverId``, ...) come from the referencing row, as a
    merge on foreign keys keeps them; the referenced tables contribute their other
    columns, NULL when no row matches under ``how="left"``.  A result with several
    qualifying rows of equal race and driver gives one row per match.
    """

    def join(fact: DataFrame, dim: DataFrame, keys: Mapping[str, str], taken: Mapping[str, str]) -> DataFrame:
        if columns is not None and how == "left" and dim is not qualifying and not set(taken.values()) & set(columns):
            return fact
        return join_dimension(fact, dim, keys, taken, how)

    fact = results.select(
        F.col("race_id").alias("raceId"),
        F.col("result_id").alias("resultId"),
        F.col("driver_id").alias("driverId"),
        F.col("constructor_id").alias("constructorId"),
        F.col("status_id").alias("statusId"),
        "points",
        "rank",
        F.col("fastest_lap").alias("fastestLap"),
        F.col("fastest_lap_time").alias("fastestLapTime"),
        F.col("fastest_lap_speed").alias("fastestLapSpeed"),
        F.col("position_order").alias("race_position_order"),
    )
    fact = join(
        fact,
        qualifying,
        {"raceId": "race_id", "driverId": "driver_id"},
        {"qualify_id": "qualifyId", "position": "quali_position", "q1": "q1", "q2": "q2", "q3": "q3"},
    )
    fact = join(
        fact,
        drivers,
        {"driverId": "driver_id"},
        {
            "driver_ref": "driverRef", "code": "code", "forename": "forename",
            "surname": "surname", "dob": "dob", "url": "driver_url",
            "nationality": "driver_nationality", "number": "driver_number",
        },
    )
    fact = join(
        fact,
        constructors,
        {"constructorId": "constructor_id"},
        {
            "constructor_ref": "constructorRef", "name": "constructor_name",
            "url": "constructor_url", "nationality": "constructor_nationality",
        },
    )
    fact = join(fact, finish_status, {"statusId": "status_id"}, {"status": "status"})
    venues = join_dimension(
        races.withColumnRenamed("circuit_id", "circuitId"),
        circuits,
        {"circuitId": "circuit_id"},
        {
            "circuit_ref": "circuitRef", "name": "circuit_name", "url": "circuit_url",
            "location": "location", "lat": "lat", "lng": "lng", "country": "country", "alt": "alt",
        },
        how,
    )
    if partitions:
        fact = fact.repartition(partitions, "raceId")
    fact = join(
        fact,
        venues,
        {"raceId": "race_id"},
        {
            "round": "round", "circuitId": "circuitId", "name": "race_name", "url": "race_url",
            "date": "date", "fp1_date": "fp1_date", "fp1_time": "fp1_time", "fp2_date": "fp2_date",
            "fp2_time": "fp2_time", "fp3_date": "fp3_date", "fp3_time": "fp3_time",
            "quali_date": "quali_date", "quali_time": "quali_time", "sprint_date": "sprint_date",
            "sprint_time": "sprint_time", "circuitRef": "circuitRef", "circuit_name": "circuit_name",
            "circuit_url": "circuit_url", "location": "location", "lat": "lat", "lng": "lng",
            "country": "country", "alt": "alt",
        },
    )
    return fact.select(*[F.col(f.name).cast(f.dataType) for f in ENTRIES.fields if columns is None or f.name in columns])


def merge_archive(
    spark: SparkSession, source_dir: str, how: str = "left", columns: Collection[str] | None = None
) -> DataFrame:
    """Merged entries of the archive in ``source_dir``, all columns or some; exact repeated feed rows count once."""
    t = read_archive(spark, source_dir, distinct=True)
    needed = math.ceil(read_table(spark, source_dir, "race_results").count() / ROWS_PER_TASK)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return merge_entries(
        t["race_results"], t["races"], t["circuits"], t["drivers"], t["constructors"],
        t["finish_status"], t["qualifying"], how, columns, needed if needed > usual else None,
    )
