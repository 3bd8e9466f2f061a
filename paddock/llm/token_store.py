"""Tokenised corpora as Parquet tables that can be read selectively.

One row per document, in ascending id order over the files.  The ids are a list column,
dictionary- or delta-encoded by Parquet's second writer version.  Row groups and pages are
kept small, and every page has its bounds in the page index, so a reader that filters on the
document id or asks only for the metadata columns skips the tokens it does not need.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from paddock.llm.bpe import TextEncoder, byte_letters, read_spec
from paddock.llm.common import col, kept_by_worker, text_steps

#: Parquet writer settings: row groups of 32 MB, pages of at most 256 kB and 1000 documents.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def _encoder(spec: str) -> TextEncoder:
    """The tokenizers library's own word model behind a memory of words."""
    model = Tokenizer.from_str(spec).model
    letter = {b: c for c, b in byte_letters().items()}

    def encode_word(word: bytes) -> list[int]:
        return [token.id for token in model.tokenize(word.decode("latin-1").translate(letter))]

    return TextEncoder(json.loads(spec), encode_word)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``path``.

    Columns: the id under its own name, ``ids`` (array of int), ``n_tokens``, and the place of the
    document in the token stream as ``part`` (ordinal of its file) and ``before`` (ids ahead of it
    in that part).  Null texts count as empty and hold only ``end_id``.  Rows with a null id come
    first; repeated ids stay, ordered by text.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = kept_by_worker(("word model", spec.value), lambda: _encoder(spec.value))
        part, total = TaskContext.get().partitionId(), 0
        for batch in text_steps(batches, "text"):
            packed = [to_ids(t) + end for t in batch.column("text").to_pylist()]
            sizes = np.array([len(p) // 4 for p in packed], np.int64)
            stops = np.cumsum(sizes)
            ids = pa.ListArray.from_arrays(
                pa.array(np.r_[0, stops].astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), "<i4"))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.full(len(sizes), part, np.int32)),
                    pa.array(total + stops - sizes),
                    pa.array(sizes),
                    ids,
                ],
                names=[id, "part", "before", "n_tokens", "ids"],
            )
            total += int(stops[-1])

    rows = docs.select(col(id).alias("id"), F.coalesce(col(text), F.lit("")).alias("text"))
    schema = T.StructType(
        [
            T.StructField(id, rows.schema["id"].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    # The texts are dealt out before they are encoded: finding the range bounds reads its input
    # twice, and texts travel as compactly as ids.
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written table with ``start``: the number of ids of all documents before each one."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per written part, so a single ordered pass over them is small.
    ahead = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", ahead.alias("offset"))
    return table.join(offsets, "part").withColumn("start", F.col("offset") + F.col("before")).drop("offset")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with its list column ``ids`` replaced by ``ids_crc32``, the CRC-32 of the ids.

    The ids are taken as little-endian unsigned 32-bit integers.
    """
    others = [c for c in tokens.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            stops = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) * 4
            crcs = [zlib.crc32(data[a:b]) for a, b in zip([0, *stops.tolist()], stops.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(crcs, pa.int64())], names=[*others, "ids_crc32"]
            )

    schema = T.StructType([tokens.schema[c] for c in others] + [T.StructField("ids_crc32", T.LongType())])
    return tokens.select(*(col(c) for c in others), "ids").mapInArrow(check, schema)
