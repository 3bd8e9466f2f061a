"""Exact removal of long repeated byte strings, across and inside documents.

Every byte covered by a ``length``-byte string that also starts anywhere else is
removed.  The work narrows in three steps, each a Spark shuffle on evenly spread keys:

1. *Anchors.*  Each window of ``length`` bytes names as its anchor the 32-byte gram with
   the smallest hash inside it.  Equal windows have equal anchors at equal offsets, so
   a window whose anchor occurs once in the corpus cannot repeat.  Neighbouring windows
   with one anchor form a *stretch*; a stretch whose whole content occurs twice repeats
   in full and needs no further look.
2. *Merged transforms.*  The remaining stretches, one copy of each content, are brought
   together by anchor.  Their Burrows-Wheeler order is merged by interleave refinement:
   each pass takes the merged order of the suffixes that start one byte further right
   and deals it out stably by the byte in front.  Common-prefix lengths are carried along
   by range minima, and an interval of suffixes sharing ``length`` bytes is a repeat.
   No pass compares or sorts suffixes anew.  An anchor with too many different stretches for
   one task, such as a line that a third of all documents hold in different surroundings, is
   left to a Spark aggregate that counts the windows of its stretches.
3. *Removal.*  The repeated spans of each text are joined back to it and cut out.

The text is hashed and compared as UTF-8 bytes, so a cut may fall inside a character;
the remaining bytes are therefore returned as binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import col, text_steps
from paddock.sources.store import save_run_table

GRAM = 32
#: Text hashed at a time: its arrays stay in the processor's cache.
SCAN_BYTES = 400_000
#: Stretches refined together in one task's memory, unless a single anchor has more.
MERGE_ROWS = 60_000
#: Different stretches of one anchor beyond which its windows are counted by Spark instead.
CROWDED = 60_000

_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
    np.uint64,
)
#: ``place`` packs start, size and anchor offset of a stretch; the last two stay below 512.
_STRETCHES = "anchor long, content long, text_key binary, place long"


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and anchor offset of each stretch."""
    return place >> 18, (place >> 9) & 511, place & 511


def _gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the 32-byte gram that starts at each position."""
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    n = len(data) - GRAM + 1
    h = words[:n] * _MIX[0]
    for i in (1, 2, 3):
        h ^= h >> np.uint64(29)
        h += words[8 * i : 8 * i + n]
        h *= _MIX[i]
    h ^= h >> np.uint64(32)
    h *= _MIX[4]
    return h


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...] | None:
    """Anchor hash, text number, start, size, anchor offset and content hash of every stretch."""
    data = b"".join(texts)
    if len(data) < length:
        return None
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes = _gram_hashes(data)
    # The hash's high half with the position below it: a minimum is the leftmost smallest gram.
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= ends[text])
    if not len(inside):
        return None
    anchor, text = (least[inside] & low).astype(np.int64), text[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    begin = inside[first]
    stop = inside[np.r_[first[1:], len(inside)] - 1] + length
    view = memoryview(data)
    content = np.array(
        [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begin.tolist(), stop.tolist())], np.uint64
    )
    anchor, text = anchor[first], text[first]
    return hashes[anchor], text, begin - (ends - sizes)[text], stop - begin, anchor - begin, content


def _scan(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            keys, texts = batch.column("text_key"), batch.column("text").to_pylist()
            i = 0
            while i < len(texts):
                j, size = i, 0
                while j < len(texts) and (j == i or size + len(texts[j]) <= SCAN_BYTES):
                    size += len(texts[j])
                    j += 1
                found = _stretches(texts[i:j], length)
                if found is not None:
                    anchor, text, start, span, lead, content = found
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor.view(np.int64)),
                            pa.array(content.view(np.int64)),
                            keys.take(pa.array(text + i)),
                            pa.array(start << 18 | span << 9 | lead),
                        ],
                        names=["anchor", "content", "text_key", "place"],
                    )
                i = j

    return scan


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each requested stretch."""
    for batch in text_steps(batches, "text"):
        texts, asked = batch.column("text").to_pylist(), batch.column("asked").to_pylist()
        rows = [
            (r, texts[i][(at := r["place"] >> 18) : at + (r["place"] >> 9 & 511)], i)
            for i, some in enumerate(asked)
            for r in some
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r["anchor"] for r, _, _ in rows], pa.int64()),
                batch.column("text_key").take(pa.array([i for _, _, i in rows], pa.int64())),
                pa.array([r["place"] for r, _, _ in rows], pa.int64()),
                pa.array([r["once"] for r, _, _ in rows], pa.bool_()),
                pa.array([b for _, b, _ in rows], pa.binary()),
            ],
            names=["anchor", "text_key", "place", "once", "bytes"],
        )


def merged_repeats(group: np.ndarray, lead: np.ndarray, strings: list[bytes], length: int) -> np.ndarray:
    """Which windows of the strings repeat: a row per string, a column per window start.

    ``group`` numbers the anchors in ascending order, ``lead`` is the anchor's offset in its
    string.  Column ``c`` of the result is the window that starts ``c`` bytes after the
    earliest possible start, ``length - 32`` bytes before the anchor.
    """
    n, before = len(strings), length - GRAM
    width = before + length
    sizes = np.array([len(s) for s in strings])
    first = before - lead
    table = np.zeros((n, width), np.uint8)
    flat = np.frombuffer(b"".join(strings), np.uint8)
    row = np.repeat(np.arange(n), sizes)
    table[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[row]] = flat
    table = np.ascontiguousarray(table.T)  # one byte column after the other
    last = first + sizes
    repeated = np.zeros((before + 1, n), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: with the suffix before i
    ranks = group.astype(np.uint16 if group[-1] < 1 << 16 else np.int64)
    for at in range(width - 1, -1, -1):
        front = table[at][order]
        deal = np.argsort(front, kind="stable")
        deal = deal[np.argsort(ranks[order[deal]], kind="stable")]
        new = order[deal]
        valid = (first[new] <= at) & (at < last[new])
        same = (front[deal][1:] == front[deal][:-1]) & (ranks[new][1:] == ranks[new][:-1]) & valid[1:] & valid[:-1]
        pair = np.flatnonzero(same)
        after = np.zeros(n + 1, np.int32)
        if len(pair):
            # Between two suffixes that become neighbours, the common prefix is the least on the way.
            bounds = np.stack([deal[pair] + 1, deal[pair + 1] + 1], 1).ravel()
            after[pair + 1] = np.minimum.reduceat(common, bounds)[::2] + 1
        order, common = new, after
        if at <= before:
            long = common >= length
            repeated[at][order] = long[:-1] | long[1:]
    return repeated.T


def _merge(length: int):
    before = length - GRAM

    def spans(frame: pd.DataFrame) -> pa.RecordBatch:
        group = np.cumsum(np.r_[0, np.diff(frame["anchor"].to_numpy()) != 0])
        start, _, lead = _unpacked(frame["place"].to_numpy())
        found = merged_repeats(group, lead, frame["bytes"].tolist(), length)
        found &= frame["once"].to_numpy()[:, None]
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        stop = np.nonzero(edge == -1)[1]
        shift = start[row] - before + lead[row]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(frame["text_key"].to_numpy()[row], pa.binary()),
                pa.array(begin + shift),
                pa.array(stop - begin - 1 + length),
            ],
            names=["text_key", "start", "size"],
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by anchor; an anchor's rows are never split between two merges."""
        held: list[pd.DataFrame] = []
        rows = 0
        for batch in batches:
            held.append(batch.to_pandas())
            rows += batch.num_rows
            if rows >= MERGE_ROWS:
                frame = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(frame["anchor"].to_numpy(), frame["anchor"].iloc[-1]))
                if whole:
                    yield spans(frame.iloc[:whole])
                held, rows = [frame.iloc[whole:]], len(frame) - whole
        if rows:
            yield spans(pd.concat(held, ignore_index=True))

    return merge


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of every window of each stretch, and where it starts in its text."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                strings = part.column("bytes").to_pylist()
                counts = np.array([len(s) - length + 1 for s in strings])
                row = np.repeat(np.arange(len(strings)), counts)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                found = [xxhash.xxh3_64_intdigest(s[i : i + length]) for s, n in zip(strings, counts) for i in range(n)]
                start = _unpacked(part.column("place").to_numpy())[0]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c).take(pa.array(row)) for c in ("anchor", "text_key", "once")),
                        pa.array(np.array(found, np.uint64).view(np.int64)),
                        pa.array(start[row] + offset),
                    ],
                    names=["anchor", "text_key", "once", "window", "start"],
                )

    return windows


def _counted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """``(text_key, start, size)`` of the windows that occur in more than one of an anchor's stretches."""
    windows = stretches.mapInArrow(
        _windows(length), "anchor long, text_key binary, once boolean, window long, start long"
    )
    repeated = windows.groupBy("anchor", "window").count().filter("count > 1").select("anchor", "window")
    # Written first: the few repeated windows then go to the many stretches, not the other way round.
    repeated = save_run_table(stretches.sparkSession, repeated, "repeats")
    return (
        windows.filter("once")
        .join(repeated, ["anchor", "window"])
        .select("text_key", "start", F.lit(length).cast("long").alias("size"))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_steps(batches, "text"):
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            rest, at, gone, count = [], 0, 0, 0
            reach = -1
            for span in sorted(spans or [], key=lambda s: s["start"]):
                stop = span["start"] + span["size"]
                if span["start"] > reach:
                    rest.append(text[at : span["start"]])
                    count += 1
                    at = reach = span["start"]
                if stop > reach:
                    gone += stop - reach
                    at = reach = stop
            rest.append(text[at:])
            kept.append(b"".join(rest))
            removed.append(gone)
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(kept, pa.binary()),
                pa.array([len(k) + n for k, n in zip(kept, removed)], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()),
            ],
            names=["row", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def _stretch_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` stretches (anchor, text_key, place, once) with their bytes."""
    asked = (
        wanted.groupBy("text_key")
        .agg(F.collect_list(F.struct("anchor", "place", "once")).alias("asked"))
        # One copy of each text is enough to read the stretches from.
        .join(texts.groupBy("text_key").agg(F.min("row").alias("first")), "text_key")
    )
    return (
        texts.join(asked, "text_key")
        .filter("row <= first")
        .select("text_key", "text", "asked")
        .mapInArrow(_cut_out, "anchor long, text_key binary, place long, once boolean, bytes binary")
    )


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(text_key, spans)`` of the texts that hold repeated strings; spans may overlap."""
    found = texts.select("text_key", "text").mapInArrow(_scan(length), _STRETCHES)
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("mixed"))
        .filter("times > 1")
        .select("anchor", "mixed")
    )
    # Written first, so that the join below reads plain exchanges and can split a hot anchor.
    anchors = save_run_table(texts.sparkSession, anchors, "repeats")
    # Written once: three steps below start from it.
    shared = save_run_table(texts.sparkSession, found.join(anchors, "anchor"), "repeats")
    contents = (
        shared.filter("mixed")
        .groupBy("anchor", "content")
        .agg(F.count("*").alias("times"), F.min(F.struct("text_key", "place")).alias("at"))
    )
    # Written, so that the join below does not share the aggregate's exchange and can split a hot anchor.
    contents = save_run_table(texts.sparkSession, contents, "repeats")
    repeated = contents.filter("times > 1").select("anchor", "content")
    whole = (
        shared.filter("not mixed")
        .select("text_key", "place")
        .union(shared.filter("mixed").join(repeated, ["anchor", "content"]).select("text_key", "place"))
        .distinct()
        .select("text_key", F.expr("place >> 18 AS start"), F.expr("(place >> 9) & 511 AS size"))
    )
    wanted = contents.select("anchor", "at.*", (F.col("times") == 1).alias("once"))
    crowded = contents.groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor")
    crowded = save_run_table(texts.sparkSession, crowded, "repeats")
    found = whole.union(
        _stretch_bytes(texts, wanted.join(crowded, "anchor", "left_anti"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_merge(length), "text_key binary, start long, size long")
    )
    if not crowded.isEmpty():
        stretches = _stretch_bytes(texts, wanted.join(crowded, "anchor"))
        found = found.union(_counted_repeats(save_run_table(texts.sparkSession, stretches, "repeats"), length))
    spans = save_run_table(texts.sparkSession, found, "repeats")
    return spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Every row of ``docs`` with the bytes that repeat cut out of its text.

    Returns ``row`` (a struct of all columns but ``text``, as given), ``kept`` (binary, the
    remaining bytes joined), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs).

    * A string must start at two places of the corpus to count; both lose it.  Rows with
      equal texts therefore lose all windows, which empties texts of ``length`` bytes or more.
    * A null text counts as empty.  Texts shorter than ``length`` stay whole.
    * Repeated rows each count as a row.  An empty table gives an empty result.
    * Columns may have any orderable type and any name, ``row`` and ``kept`` included.
    """
    if not 2 * GRAM <= length <= 255:
        raise ValueError(f"length must be between {2 * GRAM} and 255 bytes")
    data = F.coalesce(col(text).cast("binary"), F.lit(b""))
    others = [col(c).alias(c) for c in docs.columns if c != text] or [F.lit(0).alias("none")]
    texts = docs.select(F.struct(*others).alias("row"), data.alias("text")).withColumn(
        "text_key", F.unhex(F.md5("text"))
    )
    row_type = texts.schema["row"].dataType
    schema = T.StructType(
        [T.StructField("row", row_type), T.StructField("kept", T.BinaryType())]
        + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    )
    return (
        texts.join(_repeated_spans(texts, length), "text_key", "left")
        .select("row", "text", "spans")
        .mapInArrow(_remove, schema)
    )
