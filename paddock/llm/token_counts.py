"""Document lengths from flat token files that have no index.

A flat file is one long run of fixed-width token ids in which an end-of-document id closes
every document.  Files are cut into blocks that tasks read and scan on their own, each with a
vectorised search for the end id.  A document that crosses blocks is put together afterwards: a
prefix scan over one summary row per block carries the ids since the last end forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.store import save_run_table

#: Bytes that a task reads at a time.
BLOCK_BYTES = 16 << 20
_SUMMARY = "path string, block long, first long, length long, ends long, head long, tail long, inner array<struct<start:long,size:long>>"


def _opened(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def _scan(end_id: int, kind: str, block_bytes: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                with _opened(path) as file:
                    file.seek(block * block_bytes)
                    ids = np.frombuffer(file.read(block_bytes), kind)
                first = block * block_bytes // np.dtype(kind).itemsize
                ends = np.flatnonzero(ids == end_id)
                head = int(ends[0]) if len(ends) else len(ids)
                tail = len(ids) - 1 - int(ends[-1]) if len(ends) else len(ids)
                documents = pa.StructArray.from_arrays([pa.array(ends[:-1] + 1 + first), pa.array(np.diff(ends) - 1)], ["start", "size"])
                inner = pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents)
                numbers = [pa.array([n], pa.int64()) for n in (block, first, len(ids), len(ends), head, tail)]
                yield pa.RecordBatch.from_arrays([pa.array([path], pa.string()), *numbers, inner], names=names)

    names = ["path", "block", "first", "length", "ends", "head", "tail", "inner"]
    return scan


def document_token_counts(files: DataFrame, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(path, number, start, n_tokens)`` for every document of the flat files.

    ``files`` has the columns ``path`` and ``length`` of Spark's ``binaryFile`` source, which lists
    files without opening them; other columns are ignored.  Ids are little-endian unsigned
    integers of ``id_bytes``.  ``number`` counts a file's documents from 0, ``start`` is the
    position of the first id, and ``n_tokens`` leaves out the end id.

    * Two ends in a row hold an empty document between them.
    * Ids after the last end are an unfinished document and count as one.
    * Empty files have no documents.  Files listed twice count once.  Rows without a path are skipped.
    * A file whose length is no multiple of ``id_bytes`` raises an error.
    """
    if block_bytes % id_bytes:
        raise ValueError("block_bytes must be a multiple of id_bytes")
    whole = F.when(F.col("length") % id_bytes == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("not a file of whole ids: "), F.col("path"))).cast("long")
    )
    blocks = (
        files.filter("path IS NOT NULL AND length > 0")
        .select("path", whole.alias("length"))
        .distinct()
        .select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
        .repartition("path", "block")
    )
    found = blocks.mapInArrow(_scan(end_id, f"<u{id_bytes}", block_bytes), _SUMMARY)
    found = save_run_table(files.sparkSession, found, "token-counts")
    # One short row per block, without its documents: the scan over a file's blocks is small next to the file.
    summary = found.drop("inner")
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        summary.withColumn("passed", F.coalesce(F.sum("tail").over(before), F.lit(0)))
        .withColumn("mark", F.when(F.col("ends") > 0, F.col("passed")))
        .withColumn("carried", F.col("passed") - F.coalesce(F.max("mark").over(before), F.lit(0)))
        .withColumn("earlier", F.coalesce(F.sum("ends").over(before), F.lit(0)))
        .withColumn("last", F.lead("block").over(order).isNull())
    )
    document = F.struct((F.col("first") - F.col("carried")).alias("start"), (F.col("carried") + F.col("head")).alias("size"))
    left_over = F.when(F.col("ends") > 0, F.col("tail")).otherwise(F.col("carried") + F.col("length"))
    unfinished = F.struct((F.col("first") + F.col("length") - left_over).alias("start"), left_over.alias("size"))
    none = F.slice("inner", 1, 0)
    documents = F.concat(
        F.when(F.col("ends") > 0, F.array(document)).otherwise(none),
        F.col("inner"),
        F.when(F.col("last") & (left_over > 0), F.array(unfinished)).otherwise(none),
    )
    whole = scanned.join(found.select("path", "block", "inner"), ["path", "block"])
    return whole.select("path", "earlier", F.posexplode(documents)).select(
        "path", (F.col("earlier") + F.col("pos")).alias("number"), "col.start", F.col("col.size").alias("n_tokens")
    )
