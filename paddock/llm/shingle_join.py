"""Groups of texts that share most of their word n-grams, by an exact Jaccard join.

Two sets of shingles that reach the similarity also overlap in their rarest few shingles, so only
texts that meet in one of those inverted lists can be alike.  Three steps follow from that:

1. Every text's rarest shingles enter inverted lists.  Texts of one list whose sizes and 512-bit
   parity maps allow the similarity are tied together.  Ties only bound the search; a chain of
   them stands for all pairs, so their number does not grow with the square of a list.  Large sets
   are split by hash into classes that a map can hold: if two sets are alike, so is one class of theirs.
2. Tied texts form groups.  Each group, cut into blocks if it is large, is searched in one task
   by T-occurrence search: a set merges its short inverted lists and counts who appears, and only
   for those who still can reach the required overlap does it probe the long lists (DivideSkip).
3. The links found are joined to components.

Texts with the same set of shingles count once in all of this.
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

from paddock.llm.common import col, text_steps, whole_groups
from paddock.llm.components import connected_components
from paddock.sources.store import save_run_table

#: Counters that tell frequent shingles from rare ones; a fixed size for any corpus.
COUNTERS = 1 << 16
MAP_BITS = 512
#: Shingles that a class of a large set may hold, as a power of two.
CLASS = 9
#: Texts of one inverted list that a task compares at once; longer lists are cut into blocks.
LIST_BLOCK = 2048
#: Shingles of one group that a task holds per block; larger groups are cut into blocks.
GROUP_BLOCK = 1 << 20
#: Texts to search that are few enough to be sent to all tasks (some 50 MB); more are joined by shuffle.
SENT_TO_ALL = 1_000_000

_SEED = 42
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def shingle_set(text: bytes, words_per_shingle: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; a text without words has none.
    """
    words = text.lower().split()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), np.uint64, len(words))
    size = min(words_per_shingle, len(words))
    if not size:
        return codes
    n = len(words) - size + 1
    hashes = np.full(n, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ codes[i : i + n]) * _MIX
        hashes ^= hashes >> _HALF
    return np.unique(hashes)


def least_overlap(size: np.ndarray | int, percent: int):
    """Shingles that a set of ``size`` shares at least with any set alike to ``percent``."""
    return (percent * size + 99) // 100


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles, of which any two sets alike to ``percent`` share one, as keys of inverted lists.

    Keys sort by the magnitude of the shingle's counter, then by hash.  Two shingles with one key
    only bring more texts together.
    """
    keys = counts[shingles & np.uint64(COUNTERS - 1)] << np.uint64(56) | shingles >> np.uint64(8)
    n = len(keys) - least_overlap(len(keys), percent) + 1
    return np.partition(keys, n - 1)[:n] if n < len(keys) else keys


def classes(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Classes ``(number of classes, shingles)`` of a set, of which any two sets alike to ``percent`` have a pair as alike.

    Their number follows from the size.  Sets that may be alike to smaller ones with fewer classes
    are cut in that way too.
    """
    sizes = {len(shingles), int(least_overlap(len(shingles), percent))}
    for count in {1 << max(0, size.bit_length() - CLASS) for size in sizes}:
        own = shingles >> np.uint64(26) & np.uint64(count - 1)
        order = np.argsort(own, kind="stable")
        for part in np.split(shingles[order], np.flatnonzero(np.diff(own[order])) + 1):
            yield count, part


def parity_map(shingles: np.ndarray) -> bytes:
    """Per bit whether an odd number of shingles falls on it."""
    bits = np.bincount((shingles >> np.uint64(16) & np.uint64(MAP_BITS - 1)).astype(np.int64), minlength=MAP_BITS)
    return np.packbits(bits & 1 > 0).tobytes()


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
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


def may_be_alike(groups: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Per row the smallest row that it is tied to inside its group; rows are sorted by group.

    Shingles held by only one of two sets flip bits between the sets' parity maps.  More flipped
    bits than sets alike to ``percent`` can differ in rule the pair out.
    """
    label, at, step = np.arange(len(groups)), np.arange(len(groups)), 1
    while len(at := at[at + step < len(groups)]) and len(at := at[groups[at] == groups[at + step]]):
        other = at + step
        apart = np.bitwise_count(maps[at] ^ maps[other]).sum(axis=1, dtype=np.int64)
        both = sizes[at] + sizes[other]
        fits = (apart * (100 + percent) <= both * (100 - percent)) & (
            100 * np.minimum(sizes[at], sizes[other]) >= percent * np.maximum(sizes[at], sizes[other])
        )
        unite(label, at[fits], other[fits])
        step += 1
    return label


def alike_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set the smallest set that it is linked to, over links of at least ``percent`` Jaccard similarity."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    members = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, lists, lengths = np.unique(members, return_inverse=True, return_counts=True)
    postings = owner[np.argsort(lists, kind="stable")]
    starts = np.r_[0, np.cumsum(lengths)]
    # Every list is ascending, so list number and owner together are one sorted array to probe.
    places = np.repeat(np.arange(len(lengths)), lengths) * len(sets) + postings
    label = np.arange(len(sets))
    stops = np.cumsum(sizes)
    for row in range(1, len(sets)):
        own = lists[stops[row - 1] : stops[row]]
        own = own[lengths[own] > 1]
        needed = int(least_overlap(sizes[row], percent))
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        # The longer the longest list, the more is merged rather than probed.
        probed = min(needed - 1, int(needed / np.log2(2 * lengths[own[-1]])))
        short, long = own[: len(own) - probed], own[len(own) - probed :]
        spans = lengths[short]
        merged = np.arange(spans.sum()) + np.repeat(starts[short] - np.r_[0, np.cumsum(spans)[:-1]], spans)
        shared = np.bincount(postings[merged], minlength=row)[:row]
        found = np.flatnonzero((shared >= needed - probed) & (label[:row] != label[row]))
        if not len(found):
            continue
        total = shared[found]
        if probed:
            wanted = long[:, None] * len(sets) + found
            total = total + (places[np.minimum(np.searchsorted(places, wanted), len(places) - 1)] == wanted).sum(axis=0)
        found = found[100 * total >= percent * (sizes[row] + sizes[found] - total)]
        unite(label, found, np.full(len(found), row))
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, label, order)
    result = np.empty(len(sets), np.int64)
    result[order] = least[label]
    return result


def _binary(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _links(table: pa.Table, label: np.ndarray) -> pa.RecordBatch:
    nodes = table.column("node").combine_chunks()
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(label[moved]))], names=["a", "b"])


def _in_blocks(rows: DataFrame, key: str, blocks) -> DataFrame:
    """Deal the rows of a large key to pairs of blocks, so that any two of its rows meet in one ``cell``."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own).withColumn("other", other)
    cell = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("cell", cell).repartition("cell").sortWithinPartitions("cell")


def _counted(texts: DataFrame, words_per_shingle: int) -> np.ndarray:
    """Magnitude of the corpus-wide counters of shingles, in powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in text_steps(batches, "text"):
            found = np.concatenate([shingle_set(text, words_per_shingle) for text in batch.column("text").to_pylist()])
            counts += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tolist()], pa.list_(pa.int64()))], names=["counts"])

    rows = texts.select("text").mapInArrow(count, "counts array<long>").select(F.posexplode("counts").alias("slot", "n"))
    found = rows.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.uint64)
    counts[found["slot"].to_numpy()] = [int(n).bit_length() for n in found["n"]]
    return counts


def shared_shingle_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 4, percent: int = 85
) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs``.

    ``n_shingles`` counts the text's distinct shingles.  Texts link if the Jaccard similarity of
    their sets is at least ``percent`` in a hundred, and ``component`` is the smallest id that can
    be reached over links, the row's own included.

    * Null texts and texts without words have no shingles and link with nothing.
    * Rows with a null id are grouped as well; a group of only such rows has a null component.
    * Repeated rows stay and share a component.  An empty table gives an empty result.
    * Other columns are not read, so their names cannot clash.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    spark = docs.sparkSession
    content = F.coalesce(col(text).cast("binary"), F.lit(b""))
    rows = docs.select(col(id).alias("id"), F.unhex(F.md5(content)).alias("content"), content.alias("text"))
    counts = spark.sparkContext.broadcast(_counted(rows, words_per_shingle))
    outlined = "content binary, shape binary, size long, classes array<struct<size:long,map:binary,keys:array<long>>>"

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            shapes, sizes, parts, offsets = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, words_per_shingle)
                shapes.append(xxhash.xxh3_128_digest(found.tobytes()))
                sizes.append(len(found))
                for count, part in classes(found, percent) if len(found) else ():
                    keys = rarest(part, counts.value, percent) ^ np.uint64(count)
                    parts.append((len(part), parity_map(part), keys.view(np.int64)))
                offsets.append(len(parts))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*parts)) or [()] * 3, (pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["size", "map", "keys"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shapes), pa.array(sizes), held], names=schema.names)

    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(outlined).fields])
    outlines = save_run_table(spark, rows.mapInArrow(outline, schema), "shingles")
    distinct = outlines.filter("size > 0").groupBy("shape").agg(F.min(F.struct("content", "size", "classes")).alias("one"))
    # Numbers are short to shuffle; writing them keeps them the same for all that follows.
    distinct = save_run_table(spark, distinct.select(F.monotonically_increasing_id().alias("node"), "shape", "one.*"), "shingles")

    parts = distinct.select("node", F.posexplode("classes").alias("part", "class"))
    entries = parts.select("node", "part", F.explode("class.keys").alias("key"))
    shared = save_run_table(spark, entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shingles")
    lists = entries.join(shared, "key").join(parts.select("node", "part", "class.size", "class.map"), ["node", "part"])

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            maps = _binary(table.column("map"), np.uint64).reshape(-1, MAP_BITS // 64)
            cells, sizes = (table.column(c).to_numpy() for c in ("cell", "size"))
            yield _links(table, may_be_alike(cells, sizes, maps, percent))

    listed = _in_blocks(lists, "key", F.ceil(F.col("n") / LIST_BLOCK)).select("cell", "node", "size", "map")
    ties = connected_components(listed.mapInArrow(tie, "a long, b long").distinct())
    tied = ties.select("node", F.col("component").alias("tied")).union(ties.select("component", "component").distinct())
    tied = save_run_table(spark, tied.join(distinct.select("node", "content", "size"), "node"), "shingles")
    weights = tied.groupBy("tied").agg(F.ceil(F.sum("size") / GROUP_BLOCK).alias("weight"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            sets = [shingle_set(t, words_per_shingle).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets)], names=["node", "tied", "weight", "set"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            label = np.arange(len(cells))
            for part in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
                sets = [np.frombuffer(s, np.uint64) for s in table.column("set").slice(part[0], len(part)).to_pylist()]
                label[part] = part[0] + alike_sets(sets, percent)
            yield _links(table, label)

    wanted = save_run_table(spark, tied.join(weights, "tied").drop("size"), "shingles")
    if wanted.count() <= SENT_TO_ALL:
        wanted = F.broadcast(wanted)
    texts = rows.select("content", "text").join(wanted, "content")
    sets = texts.select("node", "tied", "weight", "text").mapInArrow(unpack, "node long, tied long, weight long, set binary")
    dealt = _in_blocks(sets.dropDuplicates(["node"]), "tied", F.col("weight")).select("cell", "node", "set")
    links = connected_components(dealt.mapInArrow(search, "a long, b long").distinct())

    # Written before the joins, so that a set or component with very many rows can be dealt to several tasks.
    groups = distinct.select("shape", "node").join(links, "node", "left")
    groups = save_run_table(spark, groups.select("shape", F.coalesce("component", "node").alias("component")), "shingles")
    placed = outlines.select("id", "shape", "size").join(groups, "shape", "left")
    least = save_run_table(spark, placed.groupBy("component").agg(F.min("id").alias("least")), "shingles")
    return placed.join(least, "component", "left").select(
        F.col("id").alias(id),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component"),
    )
