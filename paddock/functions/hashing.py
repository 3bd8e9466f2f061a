"""Reproducible hash buckets for splitting rows, independent of order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: str | Column, salt: str) -> Column:
    """First eight hex digits of ``md5(salt || key)`` read as an unsigned integer (bigint).

    The value depends only on the key's decimal text and the salt, so a row lands in
    the same bucket on every run, partitioning and engine.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_split(key: str | Column, train_percent: int = 70, salt: str = "1:") -> Column:
    """``'train'`` when the key's bucket mod 100 is below ``train_percent``, else ``'test'``."""
    return F.when(md5_bucket(key, salt) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def keyed_fold(key: str | Column, folds: int = 5, salt: str = "fold:1:") -> Column:
    """Cross-validation fold 0 .. folds-1 from a differently salted bucket of the key."""
    return (md5_bucket(key, salt) % folds).cast("int")
