"""Nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by where it falls on a few random lines, each cut into equal steps.  A
near vector that misses the query's bucket usually lies one step aside on lines where the query
is close to a step's edge.  Each query therefore visits a table's buckets in order of estimated
success, the sum of squared distances to the edges crossed (Lv et al., "Multi-Probe LSH",
2007).  The candidates of all tables are merged and ranked by their exact distance.  Queries that
stand so far from the rest that too few candidates share their buckets are compared with every row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import col
from paddock.sources.store import save_run_table

TABLES, LINES, PROBES = 8, 8, 100
#: Length of a step, in standard deviations of the data along a random line.
STEP = 2.0
#: Vectors of one bucket that one task compares; larger buckets are split.
BUCKET_ROWS = 10_000
#: Queries that one task compares with a block of all rows.
QUERY_ROWS = 1_000
#: Index rows that meet in one group of buckets.
CELL_ROWS = 20_000
_PACKED = "id long, vector binary, size int"


def _lines(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([table, size])
    return random.normal(size=(size, LINES)), random.random(LINES)


def probe_order(below: np.ndarray, probes: int = PROBES) -> list[np.ndarray]:
    """Steps to take on each line, likeliest bucket first; ``below`` is the place inside the own step, 0 to 1."""
    moves = sorted([(x * x, i, -1) for i, x in enumerate(below)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(below)])
    order, heap = [np.zeros(len(below), np.int64)], [(moves[0][0], (0,))]
    while heap and len(order) < probes:
        cost, chosen = heapq.heappop(heap)
        if len({moves[m][1] for m in chosen}) == len(chosen):
            steps = np.zeros(len(below), np.int64)
            for m in chosen:
                steps[moves[m][1]] = moves[m][2]
            order.append(steps)
        last = chosen[-1]
        if last + 1 < len(moves):
            further = moves[last + 1][0]
            heapq.heappush(heap, (cost - moves[last][0] + further, (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + further, (*chosen, last + 1)))
    return order


def _bucket(table: int, size: int, steps: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(steps.astype("<i8").tobytes(), table << 32 | size) - (1 << 63)


def _hash(step: float, probes: int):
    """The bucket of each row in every table; for queries, every bucket to visit."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, vectors = batch.column("key").to_pylist(), batch.column("vector").to_pylist()
            for i in range(0, len(keys), 500):
                rows = [(n, np.frombuffer(v)) for n, v in zip(keys[i : i + 500], vectors[i : i + 500])]
                found = []
                for table in range(TABLES):
                    for n, vector in rows:
                        lines, shift = _lines_of(table, len(vector))
                        place = vector @ lines / step + shift
                        own = np.floor(place)
                        for steps in probe_order(place - own, probes) if probes > 1 else [0]:
                            found.append((n, _bucket(table, len(vector), own + steps)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["key", "bucket"])

    known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _lines_of(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        if (table, size) not in known:
            known[table, size] = _lines(table, size)
        return known[table, size]

    return hashed


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of their doubles."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([np.array(v).tobytes() for v in vectors], pa.binary()),
                pa.array([len(v) for v in vectors], pa.int32()),
            ],
            names=["id", "vector", "size"],
        )


def _nearest_of_all(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query within every block of rows, none left out."""
    blocks = queries.groupBy("size").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    parts = rows.groupBy("size").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    grid = blocks.join(parts, "size")
    block, part = (F.pmod(F.xxhash64("id"), n).cast("int") for n in ("blocks", "parts"))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("blocks", "parts"))
    left, right = (
        t.withColumn("place", F.xxhash64("size", "block", "part")).select("id", "vector", "place", F.array("place").alias("places")).groupBy("place")
        for t in (
            queries.join(grid, "size").withColumn("block", block).withColumn("part", every_part),
            rows.join(grid, "size").withColumn("part", part).withColumn("block", every_block),
        )
    )
    return left.cogroup(right).applyInArrow(_nearest_in_buckets(k), "query_id long, id long, score double")


def _by_place(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every place of every row in ascending order, and the number of the row that it belongs to."""
    places = rows.column("places").combine_chunks()
    place, row = pc.list_flatten(places).to_numpy(), pc.list_parent_indices(places).to_numpy()
    order = np.argsort(place, kind="stable")
    return place[order], row[order]


def _nearest_in_buckets(k: int):
    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``k`` nearest rows of each query within each bucket that both have."""
        (asked, query), (held, row) = _by_place(queries), _by_place(rows)
        query_id, row_id = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        query_vector, row_vector = queries.column("vector").to_pylist(), rows.column("vector").to_pylist()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for place in np.intersect1d(asked, held).tolist():
            a, b = np.searchsorted(asked, [place, place + 1])
            c, d = np.searchsorted(held, [place, place + 1])
            there, ids = np.frombuffer(b"".join([row_vector[i] for i in row[c:d]])).reshape(d - c, -1), row_id[row[c:d]]
            for i in query[a:b]:
                away = np.sqrt(((there - np.frombuffer(query_vector[i])) ** 2).sum(axis=1))
                away[ids == query_id[i]] = np.inf
                best = np.lexsort((ids, away))[:k] if len(ids) <= 4 * k else _least(away, ids, k)
                best = best[np.isfinite(away[best])]
                found.append((np.full(len(best), query_id[i]), ids[best], away[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], t) for t in (np.int64, np.int64, float)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return nearest


def _least(away: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest distances, ties to the smaller id."""
    near = np.flatnonzero(away <= np.partition(away, k - 1)[k - 1])
    return near[np.lexsort((ids[near], away[near]))[:k]]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest rows found for each query, nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id, and a
    query never finds its own id.

    * Vectors that are null, zero, empty, or hold a null or a number that is not finite take no part.
    * Vectors of different lengths never meet.  Copies of a vector are searched once and all rank.
    * The index holds every row.  Neighbours can be missed: recall depends on the constants
      above and on how far neighbours stand out from the rest.
    * Every query gets ``k`` neighbours, or all there are if fewer.
    """
    def usable(rows: DataFrame) -> DataFrame:
        given = rows.select(col(id).cast("long").alias("id"), col(vector).cast("array<double>").alias("vector"))
        return given.filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0)"
            " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        ).distinct()

    asked, held = usable(queries), usable(vectors)
    spread = held.select(F.posexplode("vector")).groupBy("pos").agg(F.var_pop("col").alias("v")).agg(F.sum("v")).first()[0]
    step = STEP * float(np.sqrt(spread or 0)) or 1.0
    # Beyond its own copy and the k smallest ids, no further copy of a vector can rank.
    copies = Window.partitionBy("vector").orderBy("id")
    held = held.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    # An id may come with several vectors, so rows go by a key of both.
    asked, held = (
        save_run_table(queries.sparkSession, rows.mapInArrow(_packed, _PACKED).withColumn("key", F.xxhash64("id", "vector")), "vectors")
        for rows in (asked, held)
    )
    index, visits = (
        rows.select("key", "vector").mapInArrow(_hash(step, probes), "key long, bucket long") for rows, probes in ((held, 1), (asked, PROBES))
    )

    sizes = index.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts")).hint("merge")
    cells = max(1, held.count() * TABLES // CELL_ROWS)
    own_part, every_part = F.pmod(F.xxhash64("key"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def in_cells(rows: DataFrame, hashed: DataFrame, part: Column):
        """Rows in every cell that holds some of their places; a vector is sent to a cell only once."""
        placed = hashed.join(sizes, "bucket").withColumn("part", part).select("key", F.xxhash64("bucket", "part").alias("place"))
        placed = placed.groupBy("key", F.pmod("place", F.lit(cells)).alias("cell")).agg(F.collect_list("place").alias("places"))
        # The tables' stored size says little of their size in memory, so none is broadcast.
        return placed.join(rows.hint("merge"), "key").select("id", "vector", "places", "cell").groupBy("cell")

    left, right = in_cells(asked, visits, every_part), in_cells(held, index, own_part)
    found = left.cogroup(right).applyInArrow(_nearest_in_buckets(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    # Written first: it tells which queries found too few.
    near = save_run_table(queries.sparkSession, ranked(found), "neighbours")
    served = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = save_run_table(queries.sparkSession, asked.join(served, "id", "left_anti"), "neighbours")
    if not short.isEmpty():
        near = near.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(
            ranked(_nearest_of_all(short, held, k))
        )
    return near.select("query_id", "rank", col("id").alias(id), "score")
