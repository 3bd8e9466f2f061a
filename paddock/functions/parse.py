"""Lenient parsers and labels as Spark column expressions.

Every parser returns NULL for text it does not recognise instead of raising, so the
jobs run with ANSI SQL mode on (Spark's default) and a malformed cell never fails a
task.  All of them are built-in expressions and stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive writes a missing value as this two-character text: backslash, N.
MISSING_TOKEN = "\\N"

# Whole number with optional sign, surrounded by optional white space.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"
# Lap time M:SS.F: minutes, two-digit seconds 00-59, one to three fraction digits.
_LAP_TIME = r"^\s*([0-9]+):([0-5][0-9])\.([0-9]{1,3})\s*$"
# Calendar date YYYY-MM-DD.
_ISO_DATE = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column) -> Column:
    """True when the text is exactly the missing-value token; NULL stays NULL."""
    return _col(c) == F.lit(MISSING_TOKEN)


def lenient_int(c: str | Column) -> Column:
    """Whole-number text to int; NULL for anything else (fractions, words, overflow, NULL)."""
    text = _col(c).cast("string")
    digits = F.regexp_extract(text, _WHOLE_NUMBER, 1)
    return F.when(text.rlike(_WHOLE_NUMBER), digits.try_cast("int"))


def lap_time_millis(c: str | Column) -> Column:
    """``M:SS.F`` lap time to milliseconds as bigint; NULL for anything else.

    The fraction is right-padded to three digits, so ``1:26.5`` is 86,500 ms.
    """
    text = _col(c).cast("string")
    minutes = F.regexp_extract(text, _LAP_TIME, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, _LAP_TIME, 2).cast("bigint")
    fraction = F.rpad(F.regexp_extract(text, _LAP_TIME, 3), 3, "0").cast("bigint")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + fraction)
    return F.when(text.rlike(_LAP_TIME), total)


def iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date; NULL when the text is not a valid calendar date."""
    text = _col(c).cast("string")
    return F.when(
        text.rlike(_ISO_DATE),
        F.try_to_date(F.regexp_extract(text, _ISO_DATE, 1), "yyyy-MM-dd"),
    )


def date_month(c: str | Column) -> Column:
    """Month 1-12 of a ``YYYY-MM-DD`` text date; NULL if the date is invalid."""
    return F.month(iso_date(c))


def date_year(c: str | Column) -> Column:
    """Year of a ``YYYY-MM-DD`` text date; NULL if the date is invalid."""
    return F.year(iso_date(c))


def in_range(c: str | Column, low: int = 1, high: int = 3) -> Column:
    """True inside the inclusive range, False outside it, NULL for NULL.

    Filters and ``when`` treat NULL as not matching, and the plain comparison lets
    Spark push the range down to the Parquet reader.
    """
    return _col(c).between(low, high)


def range_label(c: str | Column, low: int = 1, high: int = 3, yes: str = "yes", no: str = "no") -> Column:
    """``yes`` inside the inclusive range, otherwise ``no``; NULL gives ``no``."""
    return F.when(in_range(c, low, high), F.lit(yes)).otherwise(F.lit(no))
