"""Frequency, podium-rate and validation reports over the archive.

The frequency reports are the tables behind the bar charts of nationalities and
host countries; the rate reports give the podium share per category; the
validation reports check the feed before merging.  Every report is one grouped
aggregation with map-side partial counts, so a hot category (one team holds a
tenth of all results) is no costlier than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.parse import date_year, lap_time_millis, lenient_int, in_range
from paddock.operators.cleaning import parsed_entries
from paddock.operators.profiling import ranked_frequency, rate_by
from paddock.operators.quantiles import grouped_lower_quantiles
from paddock.plans.entries import (
    MERGED_ENTRIES_SQL,
    PARSED_ENTRIES_SQL,
    merged_entries,
    sql_date,
    sql_lap_millis,
    sql_whole_number,
)
from paddock.sources.merge import merge_archive
from paddock.sources.tables import read_table

# Relative rank error of the per-venue quartile sketch (well inside the 1% asked of it).
QUARTILE_SKETCH_ACCURACY = 10_000


def _podium(col: str = "race_position_order"):
    return in_range(col, 1, 3)


def _with_place(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The merged entries' finishing order and ``columns``, joined from the tables that hold them."""
    return merge_archive(spark, source_dir, columns=[*columns, "race_position_order"])


def _ranked_sql(col: str, where: str = "TRUE") -> str:
    return f"""
SELECT {col}, count, CAST(row_number() OVER (ORDER BY count DESC, {col} ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {col}, count(*) AS count FROM ({MERGED_ENTRIES_SQL}) WHERE {where} GROUP BY {col})
"""


_SQL_PODIUM = "race_position_order BETWEEN 1 AND 3"


def driver_nationality_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged entries per driver nationality, ranked by count (ties by value, NULL last)."""
    return ranked_frequency(merge_archive(spark, source_dir, columns=["driver_nationality"]), "driver_nationality")


DRIVER_NATIONALITY_FREQUENCY_SQL = _ranked_sql("driver_nationality")


def constructor_nationality_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged entries per team nationality, ranked by count (ties by value, NULL last)."""
    return ranked_frequency(merge_archive(spark, source_dir, columns=["constructor_nationality"]), "constructor_nationality")


CONSTRUCTOR_NATIONALITY_FREQUENCY_SQL = _ranked_sql("constructor_nationality")


def host_country_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged entries per host country, ranked by count (ties by value, NULL last)."""
    return ranked_frequency(merge_archive(spark, source_dir, columns=["country"]), "country")


HOST_COUNTRY_FREQUENCY_SQL = _ranked_sql("country")


def podium_driver_nationality_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium finishes per driver nationality, ranked."""
    return ranked_frequency(_with_place(spark, source_dir, "driver_nationality"), "driver_nationality", where=_podium())


PODIUM_DRIVER_NATIONALITY_FREQUENCY_SQL = _ranked_sql("driver_nationality", _SQL_PODIUM)


def podium_constructor_nationality_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium finishes per team nationality, ranked."""
    return ranked_frequency(_with_place(spark, source_dir, "constructor_nationality"), "constructor_nationality", where=_podium())


PODIUM_CONSTRUCTOR_NATIONALITY_FREQUENCY_SQL = _ranked_sql("constructor_nationality", _SQL_PODIUM)


def podium_count_by_host_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium finishes per host country, ranked."""
    return ranked_frequency(_with_place(spark, source_dir, "country"), "country", where=_podium())


PODIUM_COUNT_BY_HOST_COUNTRY_SQL = _ranked_sql("country", _SQL_PODIUM)


def _rate_sql(key: str, source: str, podium: str, extra: str = "") -> str:
    return f"""
SELECT {key}, count(*) AS entries, count(*) FILTER (WHERE {podium}) AS podiums,
       CAST(count(*) FILTER (WHERE {podium}) AS DOUBLE) / count(*) AS podium_rate{extra}
FROM ({source}) GROUP BY {key}
"""


def podium_rate_by_driver_nationality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, podiums and podium share per driver nationality."""
    return rate_by(_with_place(spark, source_dir, "driver_nationality"), ["driver_nationality"], _podium())


PODIUM_RATE_BY_DRIVER_NATIONALITY_SQL = _rate_sql("driver_nationality", MERGED_ENTRIES_SQL, _SQL_PODIUM)


def podium_rate_by_constructor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, podiums and podium share per team, with the team's name."""
    rates = rate_by(
        _with_place(spark, source_dir, "constructorId", "constructor_name"),
        ["constructorId"],
        _podium(),
        extra=[F.max("constructor_name").alias("constructor_name")],
    )
    return rates.select("constructorId", "entries", "podiums", "podium_rate", "constructor_name")


PODIUM_RATE_BY_CONSTRUCTOR_SQL = _rate_sql(
    "constructorId", MERGED_ENTRIES_SQL, _SQL_PODIUM, ", max(constructor_name) AS constructor_name"
)


def podium_rate_by_grid_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each starting slot ends on the podium, over distinct result rows."""
    results = read_table(spark, source_dir, "race_results", distinct=True)
    return rate_by(results, ["grid"], _podium("position_order"))


PODIUM_RATE_BY_GRID_POSITION_SQL = _rate_sql(
    "grid", "SELECT DISTINCT * FROM race_results", "position_order BETWEEN 1 AND 3"
)


def podium_rate_by_race_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium share per calendar month of the race (NULL month when the date is invalid)."""
    cleaned = parsed_entries(merged_entries(spark, source_dir))
    return rate_by(cleaned, ["race_month"], F.col("top_3") == "yes")


PODIUM_RATE_BY_RACE_MONTH_SQL = _rate_sql("race_month", PARSED_ENTRIES_SQL, "top_3 = 'yes'")


def _with_q1_millis(entries: DataFrame) -> DataFrame:
    return entries.select("circuitId", lap_time_millis("q1").cast("double").alias("q1_ms"))


def median_q1_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per venue: number of parsed first-session laps and their lower median in milliseconds."""
    laps = _with_q1_millis(merged_entries(spark, source_dir))
    return grouped_lower_quantiles(laps, "circuitId", "q1_ms", {"median_q1_ms": 0.5})


MEDIAN_Q1_BY_CIRCUIT_SQL = f"""
WITH l AS (SELECT circuitId, CAST({sql_lap_millis('q1')} AS DOUBLE) AS q1_ms
           FROM ({MERGED_ENTRIES_SQL}) WHERE circuitId IS NOT NULL),
r AS (SELECT circuitId, q1_ms, row_number() OVER (PARTITION BY circuitId ORDER BY q1_ms) AS rn,
             count(*) OVER (PARTITION BY circuitId) AS n
      FROM l WHERE q1_ms IS NOT NULL),
m AS (SELECT circuitId, n, q1_ms FROM r WHERE rn = greatest(CAST(ceil(0.5 * n) AS BIGINT), 1))
SELECT g.circuitId, CAST(coalesce(m.n, 0) AS BIGINT) AS observed, m.q1_ms AS median_q1_ms
FROM (SELECT DISTINCT circuitId FROM l) g LEFT JOIN m ON m.circuitId = g.circuitId
"""


def approx_q1_quartiles_by_circuit(
    spark: SparkSession, source_dir: str, accuracy: int = QUARTILE_SKETCH_ACCURACY
) -> DataFrame:
    """Per venue with parsed laps: approximate quartiles of the first-session lap (rank error 1/accuracy).

    Each venue's quantile sketch has bounded size and merges across partitions, so
    a venue with a large share of the rows needs no more memory than any other.
    """
    laps = _with_q1_millis(merged_entries(spark, source_dir)).where(
        F.col("circuitId").isNotNull() & F.col("q1_ms").isNotNull()
    )
    q = F.percentile_approx("q1_ms", [0.25, 0.5, 0.75], accuracy)
    grouped = laps.groupBy("circuitId").agg(F.count(F.lit(1)).alias("observed"), q.alias("__q"))
    return grouped.select(
        "circuitId",
        "observed",
        F.col("__q")[0].alias("q25_ms"),
        F.col("__q")[1].alias("q50_ms"),
        F.col("__q")[2].alias("q75_ms"),
    )


def missing_profile_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: entries and how many lack a parsable altitude or first-session lap time."""
    entries = merged_entries(spark, source_dir)
    return entries.groupBy(date_year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(lenient_int("alt").isNull()).alias("alt_missing"),
        F.count_if(lap_time_millis("q1").isNull()).alias("q1_missing"),
    )


MISSING_PROFILE_BY_YEAR_SQL = f"""
SELECT CAST(year({sql_date('date')}) AS INTEGER) AS year, count(*) AS entries,
       count(*) FILTER (WHERE ({sql_whole_number('alt')}) IS NULL) AS alt_missing,
       count(*) FILTER (WHERE ({sql_lap_millis('q1')}) IS NULL) AS q1_missing
FROM ({MERGED_ENTRIES_SQL}) GROUP BY 1
"""


def duplicate_result_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result keys sent more than once: total rows, distinct rows, and whether the copies differ."""
    results = read_table(spark, source_dir, "race_results")
    copies = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy("result_id").agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1).select(
        "result_id",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


DUPLICATE_RESULT_REPORT_SQL = """
SELECT result_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM race_results GROUP BY ALL) GROUP BY result_id
HAVING sum(copies) > 1
"""


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of distinct result, race and qualifying rows whose references match no source row."""
    t = {name: read_table(spark, source_dir, name, distinct=True) for name in (
        "race_results", "races", "circuits", "drivers", "constructors", "finish_status", "qualifying")}

    def orphans(name: str, rows: DataFrame, keys: dict[str, str], target: DataFrame) -> DataFrame:
        ref = target.select(*[F.col(v).alias(f"__{k}") for k, v in keys.items()]).distinct()
        cond = None
        for k in keys:
            term = rows[k] == ref[f"__{k}"]
            cond = term if cond is None else cond & term
        missing = rows.join(ref, cond, "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")

    checks = [
        orphans("result_race", t["race_results"], {"race_id": "race_id"}, t["races"]),
        orphans("result_driver", t["race_results"], {"driver_id": "driver_id"}, t["drivers"]),
        orphans("result_constructor", t["race_results"], {"constructor_id": "constructor_id"}, t["constructors"]),
        orphans("result_status", t["race_results"], {"status_id": "status_id"}, t["finish_status"]),
        orphans("race_circuit", t["races"], {"circuit_id": "circuit_id"}, t["circuits"]),
        orphans(
            "qualifying_result", t["qualifying"], {"race_id": "race_id", "driver_id": "driver_id"}, t["race_results"]
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _orphan_sql(name: str, rows: str, target: str, keys: list[str]) -> str:
    cond = " AND ".join(f"t.{k} = r.{k}" for k in keys)
    return (
        f"SELECT '{name}' AS check_name, count(*) AS rows FROM (SELECT DISTINCT * FROM {rows}) r "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {cond})"
    )


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join([
    _orphan_sql("result_race", "race_results", "races", ["race_id"]),
    _orphan_sql("result_driver", "race_results", "drivers", ["driver_id"]),
    _orphan_sql("result_constructor", "race_results", "constructors", ["constructor_id"]),
    _orphan_sql("result_status", "race_results", "finish_status", ["status_id"]),
    _orphan_sql("race_circuit", "races", "circuits", ["circuit_id"]),
    _orphan_sql("qualifying_result", "qualifying", "race_results", ["race_id", "driver_id"]),
])


def entries_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: races with results, result rows and distinct drivers."""
    results = read_table(spark, source_dir, "race_results", distinct=True)
    races = read_table(spark, source_dir, "races", distinct=True).select("race_id", "year")
    joined = results.select("race_id", "driver_id").join(races, "race_id", "inner")
    return joined.groupBy("year").agg(
        F.countDistinct("race_id").alias("races"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("driver_id").alias("drivers"),
    )


ENTRIES_PER_YEAR_SQL = """
SELECT ra.year, count(DISTINCT rr.race_id) AS races, count(*) AS entries, count(DISTINCT rr.driver_id) AS drivers
FROM (SELECT DISTINCT * FROM race_results) rr JOIN (SELECT DISTINCT race_id, year FROM races) ra ON ra.race_id = rr.race_id
GROUP BY ra.year
"""


def top_podium_drivers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` drivers with most podium finishes over distinct result rows, with their names."""
    results = read_table(spark, source_dir, "race_results", distinct=True)
    order = [F.col("podiums").desc(), F.col("driver_id").asc_nulls_last()]
    top = (
        results.where(_podium("position_order"))
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("podiums"))
        .orderBy(*order)
        .limit(k)
    )
    drivers = read_table(spark, source_dir, "drivers").select(
        F.col("driver_id").alias("__id"), "forename", "surname"
    )
    # The top has at most k rows: broadcast to find the names, then join those few back.
    names = drivers.join(F.broadcast(top.select("driver_id")), F.col("__id") == F.col("driver_id")).drop("driver_id")
    named = top.join(F.broadcast(names), F.col("__id") == F.col("driver_id"), "left")
    ranked = named.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("driver_id", "forename", "surname", "podiums", "rank")


TOP_PODIUM_DRIVERS_SQL = """
WITH p AS (SELECT driver_id, count(*) AS podiums FROM (SELECT DISTINCT * FROM race_results)
           WHERE position_order BETWEEN 1 AND 3 GROUP BY driver_id
           ORDER BY podiums DESC, driver_id ASC NULLS LAST LIMIT 20)
SELECT p.driver_id, d.forename, d.surname, p.podiums,
       CAST(row_number() OVER (ORDER BY p.podiums DESC, p.driver_id ASC NULLS LAST) AS INTEGER) AS rank
FROM p LEFT JOIN (SELECT DISTINCT * FROM drivers) d ON d.driver_id = p.driver_id
"""


def podium_rate_by_qualifying_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each qualifying place ends on the podium (NULL: no qualifying session matched)."""
    return rate_by(_with_place(spark, source_dir, "quali_position"), ["quali_position"], _podium())


PODIUM_RATE_BY_QUALIFYING_POSITION_SQL = _rate_sql("quali_position", MERGED_ENTRIES_SQL, _SQL_PODIUM)
