"""Jobs that build, profile and clean the merged entries table.

Each job takes the session and the folder holding the archive tables and returns
one DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the archive tables (registered as views under their table names); the test suite
compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.parse import date_month, date_year, lap_time_millis, lenient_int, range_label
from paddock.operators.cleaning import (
    CLEANED_COLUMNS,
    FILL_RELATIVE_ERROR,
    IGNORED_COLUMNS,
    MAX_MISSING_SHARE,
    MODELLED_COLUMNS,
    clean_entries,
    drop_columns,
    impute,
    median_fill_values,
    parsed_entries,
)
from paddock.operators.profiling import missing_profile, sparse_columns
from paddock.sources.csv import read_csv, write_csv
from paddock.sources.merge import merge_archive
from paddock.sources.schemas import CLEANED_ENTRIES, ENTRIES
from paddock.sources.store import save_run_table
from paddock.sources.tables import read_table
from paddock.plans.memo import remembered
from paddock.session import run_folder

# ---------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB dialect).

# The archive's missing-value text, backslash N, written so both engines read it alike.
SQL_MISSING = "chr(92) || 'N'"

MERGED_ENTRIES_SQL = """
WITH rr AS (SELECT DISTINCT * FROM race_results),
ra AS (SELECT DISTINCT * FROM races),
ci AS (SELECT DISTINCT * FROM circuits),
dr AS (SELECT DISTINCT * FROM drivers),
co AS (SELECT DISTINCT * FROM constructors),
fs AS (SELECT DISTINCT * FROM finish_status),
qu AS (SELECT DISTINCT * FROM qualifying),
venue AS (
  SELECT ra.*, ci.circuit_ref AS c_ref, ci.name AS c_name, ci.url AS c_url, ci.location AS c_location,
         ci.lat AS c_lat, ci.lng AS c_lng, ci.country AS c_country, ci.alt AS c_alt
  FROM ra LEFT JOIN ci ON ci.circuit_id = ra.circuit_id
)
SELECT rr.race_id AS raceId, v.round AS round, v.circuit_id AS circuitId, v.name AS race_name,
       v.url AS race_url, v.date AS date, v.fp1_date, v.fp1_time, v.fp2_date, v.fp2_time,
       v.fp3_date, v.fp3_time, v.quali_date, v.quali_time, v.sprint_date, v.sprint_time,
       v.c_ref AS circuitRef, v.c_name AS circuit_name, v.c_url AS circuit_url,
       v.c_location AS location, v.c_lat AS lat, v.c_lng AS lng, v.c_country AS country, v.c_alt AS alt,
       rr.result_id AS resultId, rr.driver_id AS driverId, rr.constructor_id AS constructorId,
       rr.status_id AS statusId, rr.points AS points, rr.rank AS rank, rr.fastest_lap AS fastestLap,
       rr.fastest_lap_time AS fastestLapTime, rr.fastest_lap_speed AS fastestLapSpeed,
       rr.position_order AS race_position_order, dr.driver_ref AS driverRef, dr.code AS code,
       dr.forename AS forename, dr.surname AS surname, dr.dob AS dob, dr.url AS driver_url,
       dr.nationality AS driver_nationality, dr.number AS driver_number,
       co.constructor_ref AS constructorRef, co.name AS constructor_name, co.url AS constructor_url,
       co.nationality AS constructor_nationality, fs.status AS status, qu.qualify_id AS qualifyId,
       qu.position AS quali_position, qu.q1 AS q1, qu.q2 AS q2, qu.q3 AS q3
FROM rr
LEFT JOIN venue v ON v.race_id = rr.race_id
LEFT JOIN dr ON dr.driver_id = rr.driver_id
LEFT JOIN co ON co.constructor_id = rr.constructor_id
LEFT JOIN fs ON fs.status_id = rr.status_id
LEFT JOIN qu ON qu.race_id = rr.race_id AND qu.driver_id = rr.driver_id
"""


def sql_whole_number(col: str) -> str:
    """DuckDB expression: whole-number text to INTEGER, else NULL."""
    pattern = r"'^\s*([+-]?[0-9]+)\s*$'"
    return f"CASE WHEN regexp_matches({col}, {pattern}) THEN TRY_CAST(regexp_extract({col}, {pattern}, 1) AS INTEGER) END"


def sql_lap_millis(col: str) -> str:
    """DuckDB expression: ``M:SS.F`` text to BIGINT milliseconds, else NULL."""
    p = r"'^\s*([0-9]+):([0-5][0-9])\.([0-9]{1,3})\s*$'"
    return (
        f"CASE WHEN regexp_matches({col}, {p}) THEN "
        f"60000 * CAST(regexp_extract({col}, {p}, 1) AS BIGINT) + 1000 * CAST(regexp_extract({col}, {p}, 2) AS BIGINT) "
        f"+ CAST(rpad(regexp_extract({col}, {p}, 3), 3, '0') AS BIGINT) END"
    )


def sql_date(col: str) -> str:
    """DuckDB expression: ``YYYY-MM-DD`` text to a timestamp, NULL when invalid."""
    p = r"'^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$'"
    return f"CASE WHEN regexp_matches({col}, {p}) THEN try_strptime(regexp_extract({col}, {p}, 1), '%Y-%m-%d') END"


def sql_podium(col: str) -> str:
    """DuckDB expression: 'yes' when 1 <= col <= 3, else 'no' (NULL included)."""
    return f"CASE WHEN {col} BETWEEN 1 AND 3 THEN 'yes' ELSE 'no' END"


PARSED_ENTRIES_SQL = f"""
SELECT resultId,
       CAST({sql_whole_number('alt')} AS DOUBLE) AS alt,
       CAST({sql_lap_millis('q1')} AS DOUBLE) AS q1_millsec,
       CAST(month({sql_date('date')}) AS INTEGER) AS race_month,
       driver_nationality, constructor_nationality, country,
       {sql_podium('race_position_order')} AS top_3
FROM ({MERGED_ENTRIES_SQL})
"""


def sql_lower_quantile(table: str, col: str, p: float) -> str:
    """DuckDB scalar subquery: the ceil(p*n)-th smallest non-NULL value of ``col``."""
    return (
        f"(SELECT v FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn, "
        f"count(*) OVER () AS n FROM {table} WHERE {col} IS NOT NULL) "
        f"WHERE rn = greatest(CAST(ceil({p} * n) AS BIGINT), 1))"
    )


MEDIAN_IMPUTED_ENTRIES_SQL = f"""
WITH p AS ({PARSED_ENTRIES_SQL})
SELECT resultId,
       coalesce(alt, {sql_lower_quantile('p', 'alt', 0.5)}) AS alt,
       coalesce(q1_millsec, {sql_lower_quantile('p', 'q1_millsec', 0.5)}) AS q1_millsec,
       race_month, driver_nationality, constructor_nationality, country, top_3
FROM p
"""

# ---------------------------------------------------------------------------
# Jobs.


def merged_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the archive and write it as a table (once per application); returns the written table."""
    return remembered(
        spark, source_dir, "merged_entries",
        lambda: save_run_table(spark, merge_archive(spark, source_dir), "merged_entries"),
    )


def unfilled_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed entries before any filling, with the season of the race date as ``race_year``, written once.

    The archive is merged for the few columns that they are made from, so no other text is shuffled.
    """

    def build() -> DataFrame:
        # The finish status is joined too, so that there is a row for every row of the merged entries.
        merged = merge_archive(spark, source_dir, columns=(*MODELLED_COLUMNS, "status"))
        parsed = parsed_entries(merged.withColumn("race_year", date_year("date")), ("race_year",))
        return save_run_table(spark, parsed, "unfilled_entries")

    return remembered(spark, source_dir, "unfilled_entries", build)


def merge_race_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged entries: each distinct race result with its race, venue, driver, team, status and qualifying.

    Every source is read with its declared schema and exact repeated rows count
    once.  Results are left-joined, so none is lost; values are copied unchanged,
    missing-value text included.  The result is written as a table.
    """
    return merged_entries(spark, source_dir)


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merged-entry column: rows, cells holding the text ``\\N``, NULL cells and their shares."""
    return missing_profile(merged_entries(spark, source_dir))


def _missing_profile_sql() -> str:
    parts = []
    for field in ENTRIES.fields:
        name = f'"{field.name}"'
        sentinel = f"count(*) FILTER (WHERE {name} = {SQL_MISSING})" if field.dataType.typeName() == "string" else "0"
        parts.append(
            f"SELECT '{field.name}' AS column_name, count(*) AS rows, CAST({sentinel} AS BIGINT) AS sentinel_count, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM e"
        )
    return (
        f"WITH e AS ({MERGED_ENTRIES_SQL}), p AS ({' UNION ALL '.join(parts)}) "
        "SELECT column_name, CAST(rows AS BIGINT) AS rows, sentinel_count, CAST(null_count AS BIGINT) AS null_count, "
        "CASE WHEN rows > 0 THEN CAST(sentinel_count AS DOUBLE) / rows ELSE 0.0 END AS sentinel_share, "
        "CASE WHEN rows > 0 THEN CAST(sentinel_count + null_count AS DOUBLE) / rows ELSE 0.0 END AS missing_share "
        "FROM p"
    )


MISSING_VALUE_PROFILE_SQL = _missing_profile_sql()

SPARSE_COLUMN_REPORT_SQL = f"""
SELECT column_name, missing_share FROM ({MISSING_VALUE_PROFILE_SQL}) WHERE missing_share > {MAX_MISSING_SHARE}
"""


def sparse_column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged-entry columns with more than 30% of cells missing (``\\N`` text or NULL)."""
    return sparse_columns(merged_entries(spark, source_dir), max_share=MAX_MISSING_SHARE)


def drop_ignored_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged entries without the 37 columns the project ignores by choice."""
    return drop_columns(merged_entries(spark, source_dir), IGNORED_COLUMNS)


DROP_IGNORED_COLUMNS_SQL = f"""
SELECT date, fp1_time, fp2_time, fp3_time, quali_time, sprint_time, country, alt, race_position_order,
       driver_nationality, driver_number, constructor_nationality, q1, q2, q3
FROM ({MERGED_ENTRIES_SQL})
"""


def altitude_lenient_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue altitude text as a whole number of metres, NULL where the text is not one."""
    circuits = read_table(spark, source_dir, "circuits")
    return circuits.select("circuit_id", F.col("alt").alias("alt_text"), lenient_int("alt").alias("alt_m"))


ALTITUDE_LENIENT_CAST_SQL = f"""
SELECT circuit_id, alt AS alt_text, {sql_whole_number('alt')} AS alt_m FROM circuits
"""


def qualifying_times_millis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying lap times of all three sessions in milliseconds, one row per distinct qualifying row."""
    q = read_table(spark, source_dir, "qualifying", distinct=True)
    return q.select(
        "qualify_id", "race_id", "driver_id",
        lap_time_millis("q1").alias("q1_ms"),
        lap_time_millis("q2").alias("q2_ms"),
        lap_time_millis("q3").alias("q3_ms"),
    )


QUALIFYING_TIMES_MILLIS_SQL = f"""
SELECT qualify_id, race_id, driver_id, {sql_lap_millis('q1')} AS q1_ms, {sql_lap_millis('q2')} AS q2_ms,
       {sql_lap_millis('q3')} AS q3_ms
FROM (SELECT DISTINCT * FROM qualifying)
"""


def race_month_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month 1-12 of each race date, NULL when the date is not a valid ``YYYY-MM-DD``."""
    races = read_table(spark, source_dir, "races")
    return races.select("race_id", F.col("date").alias("date_text"), date_month("date").alias("race_month"))


RACE_MONTH_EXTRACT_SQL = f"""
SELECT race_id, date AS date_text, CAST(month({sql_date('date')}) AS INTEGER) AS race_month FROM races
"""


def podium_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yes/no podium label of each distinct result row from its finishing order."""
    results = read_table(spark, source_dir, "race_results", distinct=True)
    return results.select("result_id", "race_id", "position_order", range_label("position_order").alias("top_3"))


PODIUM_LABEL_SQL = f"""
SELECT result_id, race_id, position_order, {sql_podium('position_order')} AS top_3
FROM (SELECT DISTINCT * FROM race_results)
"""


def _fill_value_rows(spark: SparkSession, found: dict[str, tuple[int, float]]) -> DataFrame:
    return spark.createDataFrame(
        [(c, n, v) for c, (n, v) in found.items()],
        "column_name string, observed bigint, fill_value double",
    )


def exact_median_fill_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lower medians of parsed altitude and qualifying time over all merged entries."""
    parsed = parsed_entries(merged_entries(spark, source_dir))
    return _fill_value_rows(spark, median_fill_values(parsed, ["alt", "q1_millsec"], relative_error=0.0))


EXACT_MEDIAN_FILL_VALUES_SQL = f"""
WITH p AS ({PARSED_ENTRIES_SQL})
SELECT 'alt' AS column_name, (SELECT count(alt) FROM p) AS observed,
       CAST({sql_lower_quantile('p', 'alt', 0.5)} AS DOUBLE) AS fill_value
UNION ALL
SELECT 'q1_millsec', (SELECT count(q1_millsec) FROM p), CAST({sql_lower_quantile('p', 'q1_millsec', 0.5)} AS DOUBLE)
"""


def approx_median_fill_values(
    spark: SparkSession, source_dir: str, relative_error: float = FILL_RELATIVE_ERROR
) -> DataFrame:
    """Approximate medians of parsed altitude and qualifying time with the given rank error (0.1)."""
    parsed = parsed_entries(merged_entries(spark, source_dir))
    return _fill_value_rows(spark, median_fill_values(parsed, ["alt", "q1_millsec"], relative_error))


def clean_race_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaning job: merged entries to the modelling table, fill values at rank error 0.1, written as a table."""
    cleaned = clean_entries(merged_entries(spark, source_dir), relative_error=FILL_RELATIVE_ERROR)
    return save_run_table(spark, cleaned, "cleaned_entries")


def imputed_entries(spark: SparkSession, source_dir: str, with_year: bool = False) -> DataFrame:
    """The cleaned entries with exact lower-median fill values (not written).

    ``with_year`` adds ``race_year``, the season of the race date, for jobs that
    select entries by season.
    """
    parsed = unfilled_entries(spark, source_dir)
    extra = ("race_year",) if with_year else ()
    fills = median_fill_values(parsed, ["alt", "q1_millsec"], relative_error=0.0)
    return impute(parsed, {c: v for c, (_, v) in fills.items()}).select(*CLEANED_COLUMNS, *extra)


def median_imputed_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deterministic modelling table: cleaned entries filled with exact lower medians, written as a table."""
    return save_run_table(spark, imputed_entries(spark, source_dir), "imputed_entries")


def export_cleaned_entries_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the modelling table as a headered CSV folder and return what reading it back gives."""
    folder = run_folder(spark, "cleaned_entries_csv")
    write_csv(imputed_entries(spark, source_dir), folder)
    return read_csv(spark, folder, schema=CLEANED_ENTRIES)
