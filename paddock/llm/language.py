"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter triple is the product of its
three vectors, the first two rotated by two places and one, so order matters.  A text is the
sum of its triples, a language the sum of its training texts, each at unit length.  A text
belongs to the language whose sum it has the largest cosine with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import col, kept_by_worker, text_steps

DIMENSIONS = 1024
#: Letters with equal code point modulo this share a vector; 0 stands for all that is no letter.
LETTERS = 1024
#: Letters of a text that are turned into triples at a time.
STRETCH = 1 << 20
#: Unit vectors are summed as whole numbers of this fraction, so the sum does not depend on order.
_UNIT = 1 << 24
UNKNOWN = "und"


def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    plain = np.random.default_rng(20240229).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def _classes() -> np.ndarray:
    """The letter class of every code point."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (LETTERS - 1) + 1, 0).astype(np.int64)


def _tables() -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    return kept_by_worker("letters", lambda: (_letter_vectors(), _classes()))


def text_vector(text: str) -> np.ndarray | None:
    """The text's vector at unit length; None if it has no letter."""
    (first, second, third), classes = _tables()
    found: list[np.ndarray] = []
    number: list[np.ndarray] = []
    before = np.zeros(1, np.int64)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for i in range(0, len(points) + 1, STRETCH):
        letters = np.r_[before, classes[points[i : i + STRETCH]], [0] * (i + STRETCH > len(points))]
        letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]
        triples, counts = np.unique(letters[:-2] << 20 | letters[1:-1] << 10 | letters[2:], return_counts=True)
        found.append(triples)
        number.append(counts)
        before = letters[-2:]
    triples, counts = found[0], number[0]
    if len(found) > 1:
        triples, at = np.unique(np.concatenate(found), return_inverse=True)
        counts = np.bincount(at, np.concatenate(number))
    if not len(triples):
        return None
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(triples), 4096):
        some = triples[i : i + 4096]
        bound = first[some >> 20] * second[some >> 10 & 1023] * third[some & 1023]
        total += counts[i : i + 4096].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else None


@dataclass(frozen=True)
class Profiles:
    """One unit vector per language; their size depends only on the number of languages."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """The profile of each language among the rows of ``docs``.

    Rows without a language or without letters teach nothing.  Without any row to learn from
    there are no profiles, and every text is then unknown.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_steps(batches, "text"):
            for content, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                vector = text_vector(content)
                if vector is not None:
                    sums.setdefault(name, np.zeros(DIMENSIONS, np.int64))
                    sums[name] += np.rint(vector * _UNIT).astype(np.int64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)],
                names=["lang", "at", "value"],
            )

    rows = docs.select(col(text).alias("text"), col(lang).cast("string").alias("lang")).dropna()
    sums = rows.mapInArrow(bundle, "lang string, at long, value long").groupBy("lang", "at")
    wide = (
        sums.agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).getField("value").alias("vector"))
        .orderBy("lang")
        .collect()
    )
    vectors = np.array([r.vector for r in wide], float).reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r.lang for r in wide], (vectors / np.where(norms, norms, 1)).astype(np.float32))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``lang_pred`` and ``score`` per row.

    ``score`` is the cosine with the chosen profile, at least 0.  Null texts and texts without a
    letter are ``und`` with score 0; equal cosines go to the first language in the alphabet.
    Repeated rows stay, an empty table gives an empty result, any column names may occur.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            names, scores = [], []
            for content in batch.column("text").to_pylist():
                vector = text_vector(content or "") if profiles.languages else None
                if vector is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    cosines = profiles.vectors @ vector
                    best = int(np.argmax(cosines))
                    names.append(profiles.languages[best])
                    scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    rows = docs.select(F.struct(*(col(c).alias(c) for c in docs.columns)).alias("row"), col(text).alias("text"))
    schema = T.StructType(
        [rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    return rows.mapInArrow(identify, schema)
