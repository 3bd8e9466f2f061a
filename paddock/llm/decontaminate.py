"""Finding benchmark questions in a corpus, also with changed numbers, names and units.

Texts are reduced to templates: numbers, names and units after a number become typed
placeholders, a name of several words a single one.  Windows of template words are hashed, and
equal hashes join documents with benchmark items.  A document holds an item if enough of the
item's windows appear in line, a few words added or left out aside, and if each placeholder value of the item always stands for the same value in the document: a
question asked with other figures passes, a chance likeness of sentence patterns does not.
Windows of the literal words are searched for in the same way, so that an exact copy is found
also where numbers and names leave too little of a template.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import col, free_name, text_steps

WINDOW = 8
#: Fewer words are too common as a phrase: they make no template, and count literally only as a sentence of their own.
SHORTEST = 5
#: Added to the size of windows of literal words, to tell them from templates.
LITERAL = 16
#: Words that may be added or missing inside one copy of an item.
MOST_SHIFTED = 8
#: Bits of the fixed-size filter that spares documents' windows without any counterpart the join.
FILTER_BITS = 1 << 26

#: Unit words and symbols, lower case; they count as units only after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer "
    "kilometers kilometre kilometres mg g kg t gram grams kilogram kilograms ton tons tonne tonnes oz lb lbs ounce "
    "ounces pound pounds ml cl l liter liters litre litres gallon gallons cup cups s sec second seconds min minute "
    "minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent "
    "degree degrees".split()
)
_STOPS = ".!?:\n。！？："
_TOKENS = re.compile(rf"\d+(?:[.,]\d+)*|[^\W\d_]+|[{_STOPS}]").findall
_CAPITAL, _NUMBER, _UNIT, _STOP = 1, 2, 4, 8
_FLAGS = np.uint64(15)
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOWS = "key binary, window long, at int, slots array<string>, kind int"


class _Codes(dict):
    """White-space-delimited chunk to its tokens' 8-byte hashes, whose low bits tell the kind of token."""

    def __missing__(self, chunk: str) -> bytes:
        codes = array("Q")
        for token in _TOKENS(chunk):
            if token in _STOPS:
                flags = _STOP
            elif token[0].isdecimal():
                flags = _NUMBER
            else:
                flags = _CAPITAL * token[0].isupper() + _UNIT * (token.lower() in UNITS)
            codes.append(xxhash.xxh3_64_intdigest(token.lower()) & ~15 | flags)
        packed = codes.tobytes()
        if len(chunk) <= 60:
            if len(self) > 200_000:
                self.clear()
            self[chunk] = packed
        return packed


_codes = _Codes()


def text_windows(text: str, kinds: list[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of window: hashes, which of them tell enough, and how the words lie in the text.

    A kind is a window's size, plus ``LITERAL`` if it holds the words as they are and not as a
    template.  Without ``kinds`` the text's own sizes are taken.  The words are given by the token
    each starts at, which are placeholders, and which tokens continue the name before them.
    """
    chunks = text.replace("\n", " \n ").split(" ")
    codes = np.frombuffer(b"".join(map(_codes.__getitem__, chunks)), np.uint64)
    if not len(codes):
        return
    flags = (codes & _FLAGS).astype(np.int8)
    stop = (flags & _STOP) > 0
    before = np.concatenate(([np.int8(_STOP)], flags[:-1]))
    number = (flags & _NUMBER) > 0
    unit = ((flags & _UNIT) > 0) & ((before & _NUMBER) > 0)
    name = ((flags & _CAPITAL) > 0) & ((before & _STOP) == 0) & ~unit
    further = name & np.concatenate(([False], name[:-1]))
    literal = codes | _FLAGS
    template = np.where(number, np.uint64(2), np.where(unit, np.uint64(4), np.where(name, np.uint64(1), literal)))
    words, kept = np.flatnonzero(~stop), np.flatnonzero(~stop & ~further)
    literal, template, slot = literal[words], template[kept], (number | unit | name)[kept]
    if kinds is None:
        kinds = [min(WINDOW, len(template))] * (len(template) >= SHORTEST)
        kinds += [LITERAL + min(WINDOW, len(literal))] * (len(literal) > 0)
    plain = np.concatenate(([0], np.cumsum(~slot)))
    for kind in kinds:
        size = kind % LITERAL
        codes = literal if kind > LITERAL else template
        n = len(codes) - size + 1
        if n <= 0:
            continue
        hashes = np.full(n, kind, np.uint64)
        for i in range(size):
            hashes += codes[i : i + n] * _PLACES[i]
        hashes ^= hashes >> np.uint64(32)
        if kind < LITERAL:
            yield kind, hashes, 2 * (plain[size:] - plain[:-size]) >= size, kept, slot, further
            continue
        usable = np.ones(n, bool)
        if size < SHORTEST:
            ended = np.concatenate((stop[1:], [True]))
            usable = ((before[words[:n]] & _STOP) > 0) & ended[words[size - 1 :]]
        yield kind, hashes, usable, words, np.zeros(len(words), bool), further


def _value(words: list[str], further: np.ndarray, at: int) -> str:
    """What the placeholder that starts at a token stands for."""
    stop = at + 1
    while stop < len(words) and further[stop]:
        stop += 1
    return " ".join(words[at:stop]).lower()


def _windows(kinds: list[int] | None, known: np.ndarray | None):
    """Windows of texts: all of an item's own sizes, or those of ``kinds`` that pass the filter."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            rows: list[tuple] = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                for kind, hashes, usable, kept, slot, further in text_windows(text, kinds):
                    if known is not None:
                        bit = hashes & np.uint64(FILTER_BITS - 1)
                        usable = usable & ((known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0)
                    places = np.flatnonzero(usable).tolist()
                    words = _TOKENS(text) if places else []
                    for at in places:
                        slots = [_value(words, further, kept[i]) for i in range(at, at + kind % LITERAL) if slot[i]]
                        rows.append((key, int(hashes[at].view(np.int64)), at, slots, kind))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.binary()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int32()),
                    pa.array(columns[3], pa.list_(pa.string())),
                    pa.array(columns[4], pa.int32()),
                ],
                names=["key", "window", "at", "slots", "kind"],
            )

    return windows


def _keyed(rows: DataFrame, text: str) -> DataFrame:
    content = F.coalesce(col(text).cast("string"), F.lit(""))
    return rows.select(F.unhex(F.md5(content.cast("binary"))).alias("key"), content.alias("text"))


def _filter(items: DataFrame) -> np.ndarray:
    """A bit per hash value present among the items' windows: the same few megabytes for any benchmark."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = (
        items.groupBy((bit / 64).cast("long").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast((window & {FILTER_BITS - 1}) % 64 as int)))").alias("bits"))
        .toPandas()
    )
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def shared_windows(texts: DataFrame, items: DataFrame, kinds: list[int]) -> DataFrame:
    """The texts' windows that items may have too, once for all copies of a text."""
    known = texts.sparkSession.sparkContext.broadcast(_filter(items))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if kinds:
            yield from _windows(kinds, known.value)(batches)

    return texts.mapInArrow(windows, _WINDOWS).distinct()


def copies_in_line(parts: list[dict], places: list[int], size: int) -> Iterator[tuple[float, bool]]:
    """Share found and whether values changed, for every likely copy of an item in a text.

    ``parts`` holds what was found per ``distance`` between text and item: the item's windows
    (``matched``) and what its values stand for (``pairs``).  A word added or left out moves the
    rest of a copy to a neighbouring distance, so each part takes in the neighbours that agree with
    its values.  Windows across such a break cannot be equal and count as found.  ``places`` are
    the item's windows in order, each of ``size`` words.
    """
    parts = sorted(parts, key=lambda p: p["distance"])
    distances = [p["distance"] for p in parts]
    for part, distance in zip(parts, distances):
        near = parts[bisect_left(distances, distance - MOST_SHIFTED) : bisect_right(distances, distance + MOST_SHIFTED)]
        near.sort(key=lambda p: (p is not part, -len(p["matched"]), abs(p["distance"] - distance)))
        values: dict[str, str] = {}
        found: dict[int, int] = {}
        for other in near:
            pairs = {p["own"]: p["slots"] for p in other["pairs"]}
            if all(values.get(own, value) == value for own, value in pairs.items()):
                values |= pairs
                found = dict.fromkeys(other["matched"], other["distance"]) | found
        line = sorted(found)
        across = sum(
            min(size, bisect_left(places, b) - bisect_right(places, a)) for a, b in zip(line, line[1:]) if found[a] != found[b]
        )
        yield (len(line) + across) / len(places), any(own != value for own, value in values.items())


def _copies(share: float):
    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                # Literal words say nothing of the values outside them: a template found as well decides.
                (r["key"], r["item_key"], found, changed if r["kind"] < LITERAL else None)
                for r in batch.to_pylist()
                for found, changed in copies_in_line(r["parts"], r["places"], r["kind"] % LITERAL)
                if found >= share
            ]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.binary(), pa.binary(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["key", "item_key", "found", "changed"]
            )

    return copies


def leaked_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", share: float = 0.5) -> DataFrame:
    """``(key, item_key, found, changed)``: which texts hold which benchmark items.

    Keys are the binary MD5 digests of the texts, so equal texts have one answer.  ``found`` is
    the share of the item's windows that appear in line in the document, ``share`` or more;
    ``changed`` tells whether numbers, names or units differ from the item's.
    """
    items = _keyed(benchmark, item_text).distinct().mapInArrow(_windows(None, None), _WINDOWS)
    kinds = [r["kind"] for r in items.select("kind").distinct().collect()]
    found = shared_windows(_keyed(docs, text), items, kinds)

    items = items.select(F.col("key").alias("item_key"), "window", F.col("at").alias("place"), F.col("slots").alias("own"), "kind")
    totals = items.groupBy("item_key", "kind").agg(F.sort_array(F.collect_list("place")).alias("places"))
    hits = found.drop("kind").join(items, "window")
    lined_up = (
        # One copy of an item keeps its distance to it up to a few words; a second copy in the text has another.
        hits.groupBy("key", "item_key", "kind", (F.col("at") - F.col("place")).alias("distance"))
        .agg(
            F.collect_set("place").alias("matched"),
            F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("own", "slots")))).alias("pairs"),
        )
        .filter(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.own"))))
        .groupBy("key", "item_key", "kind")
        .agg(F.collect_list(F.struct("distance", "matched", "pairs")).alias("parts"))
    )
    reach = F.size(F.array_distinct(F.flatten("parts.matched"))) + (F.size("parts") - 1) * WINDOW
    return (
        lined_up.join(totals, ["item_key", "kind"])
        .filter(reach >= share * F.size("places"))
        .select("key", "item_key", "parts", "places", "kind")
        .mapInArrow(_copies(share), "key binary, item_key binary, found double, changed boolean")
        .groupBy("key", "item_key")
        .agg(F.max("found").alias("found"), F.coalesce(F.min("changed"), F.lit(False)).alias("changed"))
    )


def leaked_documents(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``(id, item_id, found, changed)`` for every document and benchmark item it holds.

    Null and empty texts hold nothing, and items of under five words are found only where they
    stand as sentences or lines of their own.  Repeated rows of either table repeat in the result.
    Empty tables give an empty result.
    """
    leaks = leaked_items(docs, benchmark, text, item_text)
    keyed = docs.select(col(id).alias("doc"), F.unhex(F.md5(col(text).cast("binary"))).alias("key"))
    items = benchmark.select(col(item_id).alias("item"), F.unhex(F.md5(col(item_text).cast("binary"))).alias("item_key"))
    return leaks.join(keyed, "key").join(items, "item_key").select(
        F.col("doc").alias(id), F.col("item").alias(item_id), "found", "changed"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns as given."""
    leaked = free_name(docs, "leaked_key")
    leaks = leaked_items(docs, benchmark, text, item_text).select(F.col("key").alias(leaked)).distinct()
    digest = F.unhex(F.md5(F.coalesce(col(text).cast("string"), F.lit("")).cast("binary")))
    return docs.join(leaks, digest == F.col(leaked), "left_anti")
