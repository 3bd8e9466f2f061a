"""Cleaning the merged entries into the modelling table.

The steps, in order: drop the columns the project ignores, drop columns that are
mostly missing, parse altitude and qualifying time into numbers, fill their gaps
with a median, keep only the race month, and turn the finishing order into the
yes/no podium label.  No step removes a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.parse import MISSING_TOKEN, date_month, lap_time_millis, lenient_int, range_label
from paddock.operators.profiling import sparse_columns
from paddock.operators.quantiles import approx_quantiles

# The 37 merged-entry columns the project ignores by choice: keys and refs, names,
# addresses, round, position on the map, schedule dates, date of birth, code and
# race outcomes other than the finishing order.
IGNORED_COLUMNS = (
    "raceId", "round", "circuitId", "race_url", "fp1_date", "fp2_date", "fp3_date", "quali_date", "sprint_date",
    "circuit_name", "lat", "lng", "circuit_url", "resultId", "driverId", "constructorId", "statusId", "driver_url",
    "constructorRef", "constructor_url", "qualifyId", "quali_position", "code", "dob", "driverRef", "forename",
    "surname", "race_name", "circuitRef", "location", "constructor_name", "points", "status", "rank", "fastestLapSpeed",
    "fastestLapTime", "fastestLap",
)

# The eight columns found to be more than 30% missing in the archive: session
# times, the permanent car number and the later qualifying sessions.
SPARSE_COLUMNS = ("fp1_time", "fp2_time", "fp3_time", "quali_time", "sprint_time", "driver_number", "q2", "q3")

# Share of missing cells above which a column is dropped.
MAX_MISSING_SHARE = 0.30

# Rank error of the approximate median fill values of the cleaning job.
FILL_RELATIVE_ERROR = 0.1

CATEGORICAL_COLUMNS = ("driver_nationality", "constructor_nationality", "country")
NUMERIC_COLUMNS = ("alt", "q1_millsec", "race_month")
TARGET_COLUMN = "top_3"
ID_COLUMN = "resultId"
#: Merged-entry columns that the modelling table is made from; they stay however much is missing.
MODELLED_COLUMNS = (ID_COLUMN, "alt", "q1", "date", "race_position_order", *CATEGORICAL_COLUMNS)
CLEANED_COLUMNS = (ID_COLUMN, "alt", "q1_millsec", "race_month", *CATEGORICAL_COLUMNS, TARGET_COLUMN)


def drop_columns(df: DataFrame, cols: tuple[str, ...] | list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without ``cols`` (names it lacks are ignored), except those in ``keep``."""
    return df.drop(*[c for c in cols if c not in keep])


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to numbers; text that is not a number becomes NULL.

    ``"int"`` accepts only whole numbers (``'12.7'`` is NULL); other types use
    Spark's ``try_cast``.
    """
    out = df
    for c, t in types.items():
        expr = lenient_int(c) if t == "int" else F.col(c).try_cast(t)
        out = out.withColumn(c, expr)
    return out


def duration_to_millis(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace an ``M:SS.F`` lap-time column by milliseconds in ``out`` (default ``<col>_millsec``)."""
    target = out or f"{col}_millsec"
    parsed = df.withColumn(target, lap_time_millis(col))
    return parsed if target == col else parsed.drop(col)


def extract_month(df: DataFrame, col: str = "date", out: str = "race_month") -> DataFrame:
    """Replace a ``YYYY-MM-DD`` text date by its month 1-12 (NULL when invalid)."""
    return df.withColumn(out, date_month(col)).drop(col)


def label_from_range(
    df: DataFrame, col: str = "race_position_order", out: str = TARGET_COLUMN, low: int = 1, high: int = 3
) -> DataFrame:
    """Replace ``col`` by ``'yes'`` inside ``[low, high]`` and ``'no'`` otherwise (NULL included)."""
    return df.withColumn(out, range_label(col, low, high)).drop(col)


def median_fill_values(
    df: DataFrame, cols: list[str], relative_error: float = FILL_RELATIVE_ERROR
) -> dict[str, tuple[int, float]]:
    """Per column ``(observed, median)``: the lower median, approximate unless ``relative_error`` is 0.

    Raises ``ValueError`` naming the column when a column has no observed value.
    """
    found = approx_quantiles(df, cols, [0.5], relative_error)
    out: dict[str, tuple[int, float]] = {}
    for c in cols:
        n, (value,) = found[c]
        if n == 0 or value is None:
            raise ValueError(f"column {c!r} has no observed value to compute a fill value from")
        out[c] = (n, float(value))
    return out


def impute(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Fill NULLs of each column with its value; the result is double."""
    out = df
    for c, v in fills.items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(v))))
    return out


def impute_median(df: DataFrame, cols: list[str], relative_error: float = 0.001) -> DataFrame:
    """Fill each column's NULLs with its lower median (exact when ``relative_error`` is 0); doubles out."""
    found = median_fill_values(df, cols, relative_error)
    return impute(df, {c: v for c, (_, v) in found.items()})


def parse_entries(entries: DataFrame) -> DataFrame:
    """Merged entries to typed, labelled rows before filling: the shared first half of cleaning.

    Drops the ignored columns (keeping ``resultId`` as the row id) and the sparse
    ones, reads ``alt`` as a whole number and ``q1`` as lap milliseconds, keeps the
    race month and labels the finishing order.
    """
    out = drop_columns(entries, IGNORED_COLUMNS, keep=(ID_COLUMN,))
    out = drop_columns(out, SPARSE_COLUMNS)
    out = lenient_cast(out, {"alt": "int"})
    out = duration_to_millis(out, "q1", "q1_millsec")
    out = extract_month(out, "date", "race_month")
    out = label_from_range(out, "race_position_order", TARGET_COLUMN)
    return out


def parsed_entries(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """:func:`parse_entries` narrowed to the modelling columns, numbers as double, not yet filled.

    ``extra`` names further columns of ``entries`` to carry along unchanged.
    """
    out = parse_entries(entries)
    return out.select(
        F.col(ID_COLUMN),
        F.col("alt").cast("double").alias("alt"),
        F.col("q1_millsec").cast("double").alias("q1_millsec"),
        F.col("race_month").cast("int").alias("race_month"),
        *CATEGORICAL_COLUMNS,
        TARGET_COLUMN,
        *extra,
    )


def clean_entries(
    entries: DataFrame,
    relative_error: float = FILL_RELATIVE_ERROR,
    fills: Mapping[str, float] | None = None,
    check_sparse: bool = True,
) -> DataFrame:
    """The full cleaning job: merged entries to the modelling table, one row per entry.

    Fill values are lower medians over all rows with the given rank error (0 for
    exact), unless ``fills`` fixes them.  With ``check_sparse`` the job also
    looks for further columns that are more than 30% missing and drops them, except
    those the modelling table is made from.
    """
    out = drop_columns(entries, IGNORED_COLUMNS, keep=(ID_COLUMN,))
    if check_sparse:
        sparse = {r["column_name"] for r in sparse_columns(out, MISSING_TOKEN, MAX_MISSING_SHARE).collect()}
        out = drop_columns(out, tuple(sorted(sparse | set(SPARSE_COLUMNS))), keep=MODELLED_COLUMNS)
    parsed = parsed_entries(out)
    if fills is None:
        found = median_fill_values(parsed, ["alt", "q1_millsec"], relative_error)
        fills = {c: v for c, (_, v) in found.items()}
    return impute(parsed, fills).select(*CLEANED_COLUMNS)
