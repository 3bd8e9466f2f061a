"""Declared schemas of the race archive tables and of the merged entries table.

Reading with a declared schema skips type inference (a full extra scan on text
formats) and keeps a column's type stable when a file happens to hold only
missing-value markers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CIRCUITS = _schema(
    ("circuit_id", _L), ("circuit_ref", _S), ("name", _S), ("location", _S), ("country", _S),
    ("lat", _D), ("lng", _D), ("alt", _S), ("url", _S),
)

CONSTRUCTORS = _schema(
    ("constructor_id", _L), ("constructor_ref", _S), ("name", _S), ("nationality", _S), ("url", _S),
)

FINISH_STATUS = _schema(("status_id", _L), ("status", _S))

DRIVERS = _schema(
    ("driver_id", _L), ("driver_ref", _S), ("number", _S), ("code", _S), ("forename", _S),
    ("surname", _S), ("dob", _S), ("nationality", _S), ("url", _S),
)

RACES = _schema(
    ("race_id", _L), ("year", _I), ("round", _I), ("circuit_id", _L), ("name", _S), ("date", _S),
    ("time", _S), ("url", _S), ("fp1_date", _S), ("fp1_time", _S), ("fp2_date", _S),
    ("fp2_time", _S), ("fp3_date", _S), ("fp3_time", _S), ("quali_date", _S), ("quali_time", _S),
    ("sprint_date", _S), ("sprint_time", _S),
)

RACE_RESULTS = _schema(
    ("result_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L), ("number", _S),
    ("grid", _I), ("position", _S), ("position_text", _S), ("position_order", _I), ("points", _D),
    ("laps", _I), ("time", _S), ("milliseconds", _S), ("fastest_lap", _S), ("rank", _S),
    ("fastest_lap_time", _S), ("fastest_lap_speed", _S), ("status_id", _L),
)

QUALIFYING = _schema(
    ("qualify_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L), ("number", _I),
    ("position", _I), ("q1", _S), ("q2", _S), ("q3", _S),
)

ARCHIVE_TABLES: dict[str, T.StructType] = {
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS,
    "finish_status": FINISH_STATUS,
    "drivers": DRIVERS,
    "races": RACES,
    "race_results": RACE_RESULTS,
    "qualifying": QUALIFYING,
}

# The merged entries: one row per race result with its race, venue, driver, team,
# finish status and qualifying session, in this column order.
ENTRIES = _schema(
    ("raceId", _L), ("round", _I), ("circuitId", _L), ("race_name", _S), ("race_url", _S),
    ("date", _S), ("fp1_date", _S), ("fp1_time", _S), ("fp2_date", _S), ("fp2_time", _S),
    ("fp3_date", _S), ("fp3_time", _S), ("quali_date", _S), ("quali_time", _S),
    ("sprint_date", _S), ("sprint_time", _S), ("circuitRef", _S), ("circuit_name", _S),
    ("circuit_url", _S), ("location", _S), ("lat", _D), ("lng", _D), ("country", _S), ("alt", _S),
    ("resultId", _L), ("driverId", _L), ("constructorId", _L), ("statusId", _L), ("points", _D),
    ("rank", _S), ("fastestLap", _S), ("fastestLapTime", _S), ("fastestLapSpeed", _S),
    ("race_position_order", _I), ("driverRef", _S), ("code", _S), ("forename", _S),
    ("surname", _S), ("dob", _S), ("driver_url", _S), ("driver_nationality", _S),
    ("driver_number", _S), ("constructorRef", _S), ("constructor_name", _S),
    ("constructor_url", _S), ("constructor_nationality", _S), ("status", _S), ("qualifyId", _L),
    ("quali_position", _I), ("q1", _S), ("q2", _S), ("q3", _S),
)

# The cleaned modelling table produced by the cleaning job.
CLEANED_ENTRIES = _schema(
    ("resultId", _L), ("alt", _D), ("q1_millsec", _D), ("race_month", _I),
    ("driver_nationality", _S), ("constructor_nationality", _S), ("country", _S), ("top_3", _S),
)
