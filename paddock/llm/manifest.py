"""Merkle manifests: one digest for a whole dataset, and a short proof for each of its records.

Records are the leaves of one binary hash tree per value of a grouping column (a language, a
source); the roots of these trees are the leaves of a last tree, whose root stands for the
dataset.  Every node carries the interval of leaf ranks that it covers.  A node's ancestors are
the nodes whose intervals contain its own, and its sibling covers what is left of the parent's
interval without the node's own.

Ten levels at a time form a bucket.  A bucket cuts the ranks into blocks of at most 1024 nodes,
so each step up or down the trees is one grouping on (tree, block) with groups of bounded size,
however many records share a tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import col
from paddock.sources.store import save_run_table

LEVELS = 10
BLOCK = 1 << LEVELS

_NODES = "tree string, lo long, hi long, size long, digest string"
_PATHS = "tree string, lo long, hi long, before array<string>, after array<string>"
Interval = tuple[int, int]


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record, lower-case hex: every value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: dict[Interval, str], steps: int) -> list[dict[Interval, str]]:
    """The nodes of ``steps`` more levels above ``nodes``, each level by the interval its nodes cover."""
    levels = [nodes]
    for _ in range(steps):
        below = list(levels[-1].items())
        runs = (below[i : i + 2] for i in range(0, len(below), 2))
        levels.append({(run[0][0][0], run[-1][0][1]): sha256("".join(d for _, d in run).encode()).hexdigest() for run in runs})
    return levels


def _siblings(levels: list[dict[Interval, str]]) -> dict[Interval, list[tuple[str, str]]]:
    """Per lowest node, upwards: the digests that its parent holds before and after the node's own."""
    paths: dict[Interval, list[tuple[str, str]]] = {interval: [] for interval in levels[-1]}
    for nodes, parents in zip(levels[-2::-1], levels[:0:-1]):
        above, paths = paths, {}
        for i, own in enumerate(parents):
            for lo, hi in list(nodes)[2 * i : 2 * i + 2]:
                beside = nodes.get((own[0], lo), ""), nodes.get((hi, own[1]), "")
                paths[lo, hi] = [beside, *above[own]]
    return paths


def _steps(size: int, width: int) -> int:
    """Levels that a tree of ``size`` leaves still has above nodes of ``width`` leaves, at most one bucket."""
    return min(LEVELS, max(0, (size - 1).bit_length() - (width - 1).bit_length()))


def _nodes(table: pa.Table) -> dict[Interval, str]:
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("lo", "hi", "digest"))))
    return {(lo, hi): digest for lo, hi, digest in rows}


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, row, digest) with the interval ``lo``, ``hi`` of each leaf in its tree and the tree's ``size``.

    Leaves are sorted over range partitions; a partition's part of a tree starts after the parts
    of the same tree in earlier partitions.
    """
    order = ["tree", "row", "digest"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    placed = save_run_table(rows.sparkSession, placed, "manifest")
    # One row per tree and partition it reaches into.
    stretches = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    ahead = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select("tree", "part", "first", ahead.alias("ahead"), F.sum("rows").over(tree).alias("size"))
    lo = F.col("at") - F.col("first") + F.col("ahead")
    return placed.join(stretches, ["tree", "part"]).select("tree", "row", lo.alias("lo"), (lo + 1).alias("hi"), "size", "digest")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every tree at the bottom of each bucket of levels, and last the trees' roots."""

    def bucket(width: int):
        def top(block: pa.Table) -> pa.Table:
            size = block.column("size")[0].as_py()
            ((interval, digest),) = _levels(_nodes(block), _steps(size, width))[-1].items()
            return pa.table(
                {"tree": block.column("tree")[:1], "lo": [interval[0]], "hi": [interval[1]], "size": [size], "digest": [digest]}
            )

        return top

    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        block = F.floor(F.col("lo") / (width * BLOCK))
        tops = levels[-1].select("tree", "lo", "hi", "size", "digest").groupBy("tree", block.alias("block"))
        levels.append(save_run_table(leaves.sparkSession, tops.applyInArrow(bucket(width), _NODES), "manifest"))
        width *= BLOCK
    return levels


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Siblings on the way up from each lowest node, given those above the trees' roots (``paths``)."""

    def bucket(width: int):
        def attach(nodes: pa.Table, above: pa.Table) -> pa.Table:
            size = nodes.column("size")[0].as_py()
            before, after = above.column("before")[0].as_py(), above.column("after")[0].as_py()
            found = _siblings(_levels(_nodes(nodes), _steps(size, width)))
            return pa.table(
                {
                    "tree": pa.array([nodes.column("tree")[0].as_py()] * len(found), pa.string()),
                    "lo": [lo for lo, _ in found],
                    "hi": [hi for _, hi in found],
                    "before": pa.array([[b for b, _ in path] + before for path in found.values()], pa.list_(pa.string())),
                    "after": pa.array([[a for _, a in path] + after for path in found.values()], pa.list_(pa.string())),
                }
            )

        return attach

    for number in range(len(levels) - 2, -1, -1):
        width = BLOCK**number
        # An ancestor's interval contains a node's own just if both lie in the same block of the bucket.
        block = F.floor(F.col("lo") / (width * BLOCK)).alias("block")
        nodes = levels[number].select("tree", "lo", "hi", "size", "digest").groupBy("tree", block)
        paths = nodes.cogroup(paths.groupBy("tree", block)).applyInArrow(bucket(width), _PATHS)
    return paths


def merkle_manifest(leaves: DataFrame, id: str, tree: str, digest: str = "digest") -> DataFrame:
    """``(id, tree, digest, subroot, root, before, after)`` for every row of ``leaves``.

    The leaves of a tree ascend by ``id``.  Every two consecutive nodes become the SHA-256 of
    their concatenated hex digests, a node left over becomes the SHA-256 of its own, until one is
    left: the tree's ``subroot``.  The subroots, ordered by the tree's name in UTF-8, make up
    ``root`` in the same way.  ``before`` and ``after`` hold, level by level from the leaf to
    ``root``, the digest that stands beside the node on either side, or an empty text.

    * A null tree is a tree of its own and comes first.  A lone leaf is its tree's subroot.
    * Null ids come first; rows with equal ids follow the order of their digests, and repeated rows stay.
    * An empty table gives an empty result.  Other columns are not read.
    """
    spark = leaves.sparkSession
    name = F.coalesce(F.concat(F.lit("="), col(tree).cast("string")), F.lit("-"))
    first = _numbered(leaves.select(name.alias("tree"), col(id).alias("row"), col(digest).alias("digest")))
    trees = _climb(first)
    subroots = trees[-1].select("tree", "digest")
    tops = _climb(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")))
    none = F.array().cast("array<string>")
    above = tops[-1].select("tree", "lo", "hi", none.alias("before"), none.alias("after"))
    above = _descend(tops, above).join(tops[0].select("lo", F.col("row").alias("name"), F.col("digest").alias("subroot")), "lo")
    above = save_run_table(spark, above.drop("tree"), "manifest")
    sizes = trees[-1].select("tree", F.lit(0).alias("lo"), F.col("size").alias("hi"))
    start = sizes.join(above.select(F.col("name").alias("tree"), "before", "after"), "tree")
    root = tops[-1].select(F.col("digest").alias("root"))
    return (
        first.join(_descend(trees, start).drop("hi"), ["tree", "lo"])
        .join(above.select(F.col("name").alias("tree"), "subroot"), "tree")
        .join(F.broadcast(root))
        .select(
            F.col("row").alias(id),
            F.when(F.col("tree") != "-", F.substring("tree", 2, 1 << 30)).alias(tree),
            F.col("digest").alias(digest),
            "subroot",
            "root",
            "before",
            "after",
        )
    )


def folded_root(leaf: Column, before: str = "before", after: str = "after") -> Column:
    """The dataset's root as it follows from a leaf's digest and the digests beside its path."""
    return F.aggregate(
        F.arrays_zip(before, after), leaf, lambda node, beside: F.sha2(F.concat(beside[before], node, beside[after]), 256)
    )


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """One SHA-256 over a leaf's whole proof: the digests beside its path, from the leaf upwards."""
    beside = F.transform(F.arrays_zip(before, after), lambda level: F.concat(level[before], level[after]))
    return F.sha2(F.array_join(beside, ""), 256)
