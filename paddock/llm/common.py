"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one step of a batch function works on; bounds memory when texts are long.
ROWS_PER_STEP = 1000
BYTES_PER_STEP = 8 << 20


#: What this worker process keeps from one task to the next, under its name.
_kept: dict[Any, Any] = {}


def kept_by_worker(name: Any, build: Callable[[], Any]) -> Any:
    """``build()``, kept for this worker's later tasks until they keep something of another name.

    Workers outlive the step they were started for.  Without this limit the vocabularies and word
    memories of finished steps would add up beside those of the running one.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = build()
    return _kept[name]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first ``wanted_<n>`` that no column of ``df`` uses (case ignored)."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def quoted(name: str) -> str:
    """A column name as Spark reads it when it may hold dots or back-ticks."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(quoted(name))


def text_steps(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of bounded row count and text size (at least one row each)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if i > start and (size + n > BYTES_PER_STEP or i - start >= ROWS_PER_STEP):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables that break no group; the last group waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        same = pc.is_null(keys) if not last.is_valid else pc.equal(keys, last)
        start = pc.index(same, True).as_py()
        if start or held and held[-1].column(key)[-1] != last:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
