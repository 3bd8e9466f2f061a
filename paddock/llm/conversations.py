"""Repairing the turn structure of conversations at the lowest cost.

A well-formed conversation is empty or an optional system turn followed by pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or inserted, each at a cost.
The cheapest repair is the lightest derivation of a goal item in a weighted deduction system:
an item says how many turns have been dealt with and what the repaired turns end with, and every
edit deduces a new item from it.  Knuth's generalisation of Dijkstra's algorithm takes items from
an agenda by weight.  A weight is the pair (cost, edits as text), which only grows with each
deduction, so an item is final when it is taken, and ties fall to the edits that sort first.

Long conversations are cut into fragments that tasks solve on their own, for every way in which
the turns before may end.  The fragments' solutions are the deductions of a second, much smaller
system per conversation.  This work needs roles and digests only; texts travel once, to be
written out as the chosen edits say.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import col
from paddock.sources.store import save_run_table

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for every truncated turn that stays.
TRUNCATED = 5
#: Different turns that one search takes in; longer conversations are put together from fragments.
FRAGMENT = 256

#: What repaired turns can end with, and the role that may follow by inserting or re-roling.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_WELL_FORMED = ("su", "ua", "au")

Weight = tuple[int, str]
Deduction = tuple[int, str, Hashable]


def lightest_derivations(axiom: Hashable, deduce: Callable[[Hashable], Iterable[Deduction]], goals: set) -> dict[Hashable, Weight]:
    """Least weight of every item taken from the agenda until all of ``goals`` are final, or none is left."""
    agenda: list[tuple[int, str, Hashable]] = [(0, "", axiom)]
    final: dict[Hashable, Weight] = {}
    while agenda and not goals <= final.keys():
        cost, edits, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, edits
        for more, letters, head in deduce(item):
            if head not in final:
                heappush(agenda, (cost + more, edits + letters, head))
    return final


def _after_keeping(end: int, initial: str) -> int | None:
    if initial == "s":
        return SYSTEM if end == NOTHING else None
    if initial == "u":
        return USER if end != USER else None
    return ASSISTANT if initial == "a" and end == USER else None


def edit_turns(turns: list[tuple[str, bool, bool, int]]) -> Callable[[tuple[int, int]], Iterator[Deduction]]:
    """The deductions over turns ``(role's initial, truncated, useless, copies)``; items are (turns done, end).

    Useless turns (blank ones and repetitions) and all copies of a turn but the first can only be deleted.
    """

    def deduce(item: tuple[int, int]) -> Iterator[Deduction]:
        done, end = item
        if done < len(turns):
            initial, truncated, useless, copies = turns[done]
            forced = copies if useless else copies - 1
            rest, more = DELETE * forced, COSTS[DELETE] * forced
            if useless:
                yield more, rest, (done + 1, end)
            else:
                stays = more + TRUNCATED * truncated
                kept = _after_keeping(end, initial)
                if kept is not None:
                    yield COSTS[KEEP] + stays, KEEP + rest, (done + 1, kept)
                yield COSTS[REROLE] + stays, REROLE + rest, (done + 1, _NEXT[end])
                yield COSTS[DELETE] + more, DELETE + rest, (done + 1, end)
        yield COSTS[INSERT], INSERT, (done, _NEXT[end])

    return deduce


_FRAGMENTS = "at long, first string, last string, illegal long, routes array<struct<start:int,end:int,cost:long,edits:string>>"


def _fragment(turns: list[tuple], starts: Iterable[int]) -> dict:
    initials = [t[0] for t in turns]
    routes = []
    for start in starts:
        ends = {(len(turns), end) for end in range(4)}
        found = lightest_derivations((0, start), edit_turns(turns), ends)
        routes += [{"start": start, "end": g[1], "cost": found[g][0], "edits": found[g][1]} for g in sorted(ends & found.keys())]
    clashes = sum(a + b not in _WELL_FORMED for a, b in zip(initials, initials[1:]))
    # A role is never well placed next to itself.
    return {"first": initials[0], "last": initials[-1], "illegal": clashes + sum(t[3] - 1 for t in turns), "routes": routes}


def _fragments(shape: pa.Schema):
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns arrive in order; a task's first conversation may have begun in the task before."""
        number = TaskContext.get().partitionId() << 33
        id, turns, starts, rows = None, [], range(4), []

        def close() -> None:
            nonlocal number, turns
            if turns:
                rows.append({"id": id, "at": number, **_fragment(turns, starts)})
                number, turns = number + 1, []

        for batch in batches:
            for own, *turn in zip(*(batch.column(c).to_pylist() for c in ("id", "initial", "truncated", "useless", "copies"))):
                if own != id or len(turns) == FRAGMENT:
                    close()
                    if own != id and number & (1 << 33) - 1:
                        starts = (NOTHING,)
                    elif own == id:
                        starts = range(4)
                    id = own
                turns.append(tuple(turn))
            yield pa.RecordBatch.from_pylist(rows, schema=shape)
            rows = []
        close()
        yield pa.RecordBatch.from_pylist(rows, schema=shape)

    return fragments


def _conversation(fragments: list[dict]) -> dict:
    """The goal item: all fragments dealt with, and the repaired turns end as a conversation may."""
    routes: dict[tuple[int, int], list[Deduction]] = defaultdict(list)
    for number, fragment in enumerate(fragments):
        for r in fragment["routes"]:
            routes[number, r["start"]].append((r["cost"], r["edits"], (number + 1, r["end"])))
    goal = (len(fragments) + 1, NOTHING)
    for end in (NOTHING, ASSISTANT):
        routes[len(fragments), end].append((0, "", goal))
    cost, edits = lightest_derivations((0, NOTHING), lambda item: routes.get(item, ()), {goal})[goal]
    seams = sum(a["last"] + b["first"] not in _WELL_FORMED for a, b in zip(fragments, fragments[1:]))
    return {"illegal": sum(f["illegal"] for f in fragments) + seams, "cost": cost, "audit": edits}


def _conversations(shape: pa.Schema):
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            rows = []
            for fragment in batch.to_pylist():
                if held and held[0]["id"] != fragment["id"]:
                    rows.append({"id": held[0]["id"], **_conversation(held)})
                    held = []
                held.append(fragment)
            yield pa.RecordBatch.from_pylist(rows, schema=shape)
        if held:
            yield pa.RecordBatch.from_pylist([{"id": held[0]["id"], **_conversation(held)}], schema=shape)

    return conversations


def _turns(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names with the digest that orders and compares their texts."""
    content = F.coalesce(col(text).cast("string"), F.lit(" "))
    return turns.select(
        col(id).alias("id"),
        col(turn).alias("turn"),
        F.coalesce(col(role).cast("string"), F.lit(" ")).alias("role"),
        F.unhex(F.md5(content.cast("binary"))).alias("digest"),
        content.alias("text"),
    )


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def plan_repairs(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Columns: the id; ``gaps``, turn numbers missing between the smallest and the largest; how many
    turns are ``blank``, else a ``duplicate`` of an earlier one, else ``truncated`` (no closing
    mark); ``illegal``, neighbouring turns whose roles cannot follow each other; ``cost``; and
    ``audit``, one letter per edit in order: K keep, R re-role, D delete, I insert.

    * Turns are in order of their numbers, null first; equal numbers by role, then by the text's digest.
    * Null roles and texts count as one space.  Null ids form a conversation of their own.
    * Repeated rows are duplicates.  An empty table gives an empty result.  Other columns are not read.
    """
    spark = turns.sparkSession
    rows = _turns(turns, id, turn, role, text)
    words = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    light = (
        rows.select("id", "turn", "role", "digest", (words == "").alias("blank"), (~words.rlike(r"[.!?]\z")).alias("truncated"))
        .groupBy("id", "turn", "role", "digest", "blank", "truncated")
        .agg(F.count("*").alias("copies"))
    )
    light = save_run_table(spark, light, "conversations")
    # Written before the join, so that a message repeated in very many turns can be dealt to several tasks.
    first = light.groupBy("id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    first = save_run_table(spark, first, "conversations").select(
        F.col("id").alias("same_id"), F.col("role").alias("same_role"), F.col("digest").alias("same_digest"), "first"
    )
    same = F.col("id").eqNullSafe(F.col("same_id")) & (F.col("role") == F.col("same_role")) & (F.col("digest") == F.col("same_digest"))
    repeated = ~F.col("first.turn").eqNullSafe(F.col("turn"))
    marked = light.join(first, same).select(
        "id", "turn", "role", "digest", "blank", "truncated", "copies", (~F.col("blank") & repeated).alias("repeated")
    )
    marked = save_run_table(spark, marked, "conversations")

    order = ["id", "turn", "role", "digest"]
    steps = marked.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "id", F.substring("role", 1, 1).alias("initial"), "truncated", (F.col("blank") | F.col("repeated")).alias("useless"), "copies"
    )
    key = T.StructType([rows.schema["id"]])
    fragments = T.StructType(key.fields + T._parse_datatype_string(_FRAGMENTS).fields)
    plans = T.StructType(key.fields + T._parse_datatype_string("illegal long, cost long, audit string").fields)
    solved = (
        steps.mapInArrow(_fragments(_arrow(fragments)), fragments)
        .repartition("id")
        .sortWithinPartitions("id", "at")
        .mapInArrow(_conversations(_arrow(plans)), plans)
    )
    whole = F.col("copies")
    extra = F.when(~F.col("blank") & ~F.col("repeated"), whole - 1).otherwise(0)
    counts = marked.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), whole).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("repeated"), whole).otherwise(extra)).alias("duplicate"),
        F.count_if(F.col("truncated") & ~F.col("blank") & ~F.col("repeated")).alias("truncated"),
    )
    solved = solved.withColumnRenamed("id", "solved_id")
    return counts.join(solved, F.col("id").eqNullSafe(F.col("solved_id"))).select(
        col("id").alias(id), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def repaired_turns(
    turns: DataFrame, plans: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns ``(id, role, text)`` of all repaired conversations, as the ``audit`` column of ``plans`` says.

    A conversation's turns lie together and in order in one partition, which holds one turn at a
    time in memory.  Inserted turns have an empty text.  Conversations repaired to nothing have no rows.
    """
    rows = _turns(turns, id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(
        col(id).alias("id"),
        F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
        *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("role", "digest", "text")),
        "audit",
    )
    # A conversation's edits sort before its turns, whose role is never null.
    order = ["id", F.col("role").isNotNull(), "turn", "role", "digest"]
    ordered = edits.union(rows).repartition("id").sortWithinPartitions(*order).select("id", "role", "text", "audit")
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *T._parse_datatype_string("role string, text string").fields])
    shape = _arrow(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id, audit, at, end, out = None, "", 0, NOTHING, []

        def insert() -> None:
            nonlocal at, end
            while audit[at : at + 1] == INSERT:
                end = _NEXT[end]
                out.append((id, _NAMES[end], ""))
                at += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 3
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, shape)], schema=shape)

        for batch in batches:
            for own, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    insert()
                    id, audit, at, end = own, edits, 0, NOTHING
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == REROLE:
                    end = _NEXT[end]
                    out.append((id, _NAMES[end], text))
                elif edit == KEEP:
                    end = _after_keeping(end, role[:1])
                    out.append((id, role, text))
            yield written()
        insert()
        yield written()

    return ordered.mapInArrow(write, schema).withColumnRenamed("id", id)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(id, sha256)`` per conversation of :func:`repaired_turns`: its turns as ``role:text`` lines.

    Reads the rows where and as they lie, so nothing may move them in between.
    """
    schema = T.StructType([repaired.schema.fields[0], T.StructField("sha256", T.StringType())])
    shape = _arrow(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id, state, done = None, None, []
        for batch in batches:
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or own != id:
                    if state:
                        done.append((id, state.hexdigest()))
                    id, state = own, sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield rows(done)
            done = []
        yield rows([(id, state.hexdigest())] if state else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, shape)], schema=shape)

    return repaired.mapInArrow(digest, schema)
