"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most ``d`` of 64 bits are found by deletion variants.  The
fingerprint is cut into ``d // 2 + 1`` segments, so one segment differs by at most one bit.
Each segment is indexed once per bit with that bit left out; two such segments then agree in
at least one variant, and an equality grouping on the variant brings them together for the
exact check.  Texts with equal fingerprints count once in all of this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import col, text_steps
from paddock.llm.components import connected_components
from paddock.sources.store import save_run_table

BITS = 64
#: Fingerprints of one index entry that are compared pair by pair; beyond it the other bits split them.
PAIRWISE = 512
_SEED = 42


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a text: the majority, bit by bit, of its shingles' XXH64 hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
        n = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _segments(bits: list[int], max_bits: int) -> list[list[int]]:
    parts = max_bits // 2 + 1
    return [bits[i * len(bits) // parts : (i + 1) * len(bits) // parts] for i in range(parts)]


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label among them; labels point to rows."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(label: np.ndarray, prints: np.ndarray, rows: np.ndarray, group: np.ndarray, max_bits: int) -> None:
    """Unite rows of one group whose fingerprints are close; ``group`` is sorted and goes with ``rows``."""
    at, step = np.arange(len(rows)), 1
    while len(at := at[at + step < len(rows)]) and len(at := at[group[at] == group[at + step]]):
        a, b = rows[at], rows[at + step]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        _unite(label, a[close], b[close])
        step += 1


def linked_prints(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints with equal keys; rows are sorted by key."""
    label = np.arange(len(prints))
    group = np.cumsum(np.r_[0, np.diff(keys) != 0])
    size = np.bincount(group)[group]
    few = np.flatnonzero(size <= PAIRWISE)
    _compare(label, prints, few, group[few], max_bits)
    crowded = np.flatnonzero(size > PAIRWISE)
    for segment in range(max_bits // 2 + 1) if len(crowded) else ():
        own = _segments(list(range(BITS)), max_bits)[segment]
        rest = [b for b in range(BITS) if b not in own]
        rows = crowded[(keys[crowded] >> 32) // 64 == segment]
        for part in _segments(rest, max_bits):
            for bit in part:
                value = prints[rows] & np.uint64(_mask(part) & ~(1 << bit))
                order = np.lexsort((value, group[rows]))
                g, v = group[rows][order], value[order]
                finer = np.cumsum(np.r_[0, (np.diff(g) != 0) | (v[1:] != v[:-1])]) if len(v) else g
                _compare(label, prints, rows[order], finer, max_bits)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def _link(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; the last key of a batch waits for the next batch."""
        keys, prints = np.array([], np.int64), np.array([], np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column("key").to_numpy()]
            prints = np.r_[prints, batch.column("print").to_numpy().view(np.uint64)]
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = linked_prints(keys, prints, max_bits) if len(keys) else (prints, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return link


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of column ``print`` within ``max_bits``."""
    variants = []
    for number, segment in enumerate(_segments(list(range(BITS)), max_bits)):
        low = segment[0]
        for bit in segment:
            # Segments hold at most 32 bits when max_bits is 2 or more.
            value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit(_mask(segment) >> low & ~(1 << bit - low)))
            variants.append(value.bitwiseOR(F.lit(number * 64 + bit - low << 32)))
    keyed = prints.select("print").distinct().select("print", F.explode(F.array(*variants)).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link(max_bits), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    ``fingerprint`` has 16 hex digits.  ``component`` is the smallest id that can be reached
    over links of at most ``max_bits`` differing bits, the row's own included.

    * Null and empty texts have fingerprint zero and link like any other.
    * Rows with a null id are grouped as well; a group of only such rows has a null component.
    * Repeated rows stay and share a component.  An empty table gives an empty result.
    * Other columns are not read, so their names cannot clash.
    """
    if not 2 <= max_bits <= 7:
        raise ValueError("max_bits must be between 2 and 7")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            found = np.array([fingerprint(t or b"", words_per_shingle) for t in batch.column("text").to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "print"])

    rows = docs.select(col(id).alias("id"), col(text).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("print", T.LongType())])
    spark = docs.sparkSession
    found = save_run_table(spark, rows.mapInArrow(prints, schema), "simhash")
    groups = connected_components(close_fingerprints(found, max_bits)).withColumnRenamed("node", "print")
    placed = found.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    # Written first: the join then does not share the aggregate's exchange and can split a large component.
    least = save_run_table(spark, placed.groupBy("component").agg(F.min("id").alias("least")), "simhash")
    return placed.join(least, "component").select(
        col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component")
    )
