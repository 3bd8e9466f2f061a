"""Column selection and simple row filters over any table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.features import feature_roles


def select_by_role(df: DataFrame, role: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The ``numeric`` or ``categorical`` columns of ``df`` (see :func:`feature_roles`), minus ``exclude``."""
    names = [name for name, r, _ in feature_roles(df.schema, exclude) if r == role]
    return df.select(*names)


def select_features(df: DataFrame, features: Sequence[str], target: str, ids: Sequence[str] = ()) -> DataFrame:
    """Only the id columns, the named feature columns and the target, matched by exact name."""
    return df.select(*ids, *features, target)


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Rows whose ``col`` equals ``value``; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))
