"""Stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import cut_repeats, drop_benchmark_leaks


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def test_cutting_repeats_keeps_all_else(spark):
    shared = prose(1, 60)
    texts = {
        1: "Own � text ﷐ stays. é" + shared + "é and � ends.",
        2: "Another beginning. è" + shared + "è another end.",
        3: "� nothing repeats here �",
        4: "",
        5: "xy" * 400,
    }
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, kept string")
    found = {r.doc_id: r.text for r in cut_repeats(spark, docs, "").collect()}
    assert found == {
        # The letters after the passage share their first byte, so it repeats too and its other half goes.
        1: "Own � text ﷐ stays. é and � ends.",
        2: "Another beginning. è another end.",
        3: texts[3],
        4: "",
    }


def test_leaks_are_dropped_whatever_the_columns(spark, tmp_path):
    question = "Tom has 5 red marbles and buys 7 more marbles at the market, how many marbles does Tom have now?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(2, 40) + ". " + question + " " + prose(3, 40), 0), (2, prose(4, 80), 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked_key int")
    found = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in found.collect()) == [2, 3] and found.columns == docs.columns
