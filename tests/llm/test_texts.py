"""Corpus operators on texts, against brute force, the tokenizers library and stated results.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each
from paddock.llm import bpe, repeats
from paddock.llm.bpe import encode_texts
from paddock.llm.components import connected_components
from paddock.llm.decontaminate import _WINDOWS, LITERAL, WINDOW, _windows, leaked_documents, shared_windows, without_leaks
from paddock.llm.jobs import vocabulary_file
from paddock.llm.language import identify_language, learn_profiles, text_vector
from paddock.llm.quality import STATISTICS, learn_rules, with_statistics
from paddock.llm.repeats import remove_repeats
from paddock.llm.simhash import close_fingerprints, fingerprint, near_duplicate_groups
from paddock.llm.token_counts import document_token_counts
from paddock.llm.token_store import read_tokens, with_checksum, write_tokens
from paddock.session import run_folder

ODD = [
    "", "  ", None, "Hello, World! it's 'RE we'LL", "<|endoftext|>x <|startoftext|>", "a" * 3000, "Σίσυφος ΣΑΣ",
    "é é", "日本語テキスト 123", "😀😀 👨‍👩‍👧", "İstanbul ǅ ﬁ", "\x1c\x1d a\x85b c", "½²³ x²", "I'm don't they've'd",
    "a\tb\r\nc", "\x00\x01", "क्षि ก็", "same text", "same text",
]


def texts(spark, rows):
    """A table whose other columns clash with names the operators use."""
    return spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(rows)], "doc_id long, text string, row string, ids int")


def phrases(seed, n=120):
    pick = random.Random(seed)
    words = ["the", "of", "in", "énergie", "thion", "ou", "xx\n", "word", "alpha"]

    def phrase(size):
        return " ".join(pick.choice(words) + str(pick.randrange(50)) for _ in range(size))

    shared = [phrase(60) for _ in range(6)]
    out = []
    for _ in range(n):
        text = phrase(pick.randrange(60))
        for _ in range(pick.randrange(3)):
            part = pick.choice(shared)
            start = pick.randrange(len(part))
            text += part[start : pick.randrange(start, len(part) + 1)] + phrase(pick.randrange(20))
        out.append(text)
    return out


@pytest.mark.parametrize("length", [200, 70])
def test_repeats_equal_brute_force(spark, length):
    rows = [*phrases(5), "a" * 500, "ab" * 300, "z" * 199, *ODD]
    data = [(t or "").encode() for t in rows]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    want = {}
    for number, t in enumerate(data):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        want[number] = (len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g))
    found = remove_repeats(texts(spark, rows), length=length).collect()
    assert {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert sum(w[1] > 0 for w in want.values()) > 10


def test_crowded_anchors_give_the_same_repeats(spark, monkeypatch):
    line = "one line that many texts hold in surroundings of their own, long enough to fix the anchor of its windows " * 2
    rows = [*phrases(7), *(f"{a * 90} {line[:n]} {b * 90}" for n in (120, 190, 205) for a in "abcd" for b in "wxyz")]
    merged = {r.row.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(texts(spark, rows)).collect()}
    monkeypatch.setattr(repeats, "CROWDED", 1)
    counted = {r.row.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(texts(spark, rows)).collect()}
    assert counted == merged
    assert any(n for n, _, _ in merged.values())


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(2)
    rows = [*phrases(6, 40), *ODD]
    for text in rows[:30]:
        words = text.split(" ")
        words[pick.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    found = {r.doc_id: r for r in near_duplicate_groups(texts(spark, rows)).collect()}
    prints = [fingerprint((t or "").encode()) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [int(found[i].fingerprint, 16) for i in range(len(rows))] == prints
    assert [found[i].component for i in range(len(rows))] == group


def test_one_of_each_is_kept_whatever_the_ids(spark):
    a, b, c = ("one two three four five", "red green blue black white", "north south east west up")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, "another text with the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.distinct().collect() if (r.doc_id, r.text) not in [(2, a), (None, a)])


def test_crowded_fingerprints_lose_no_link(spark):
    pick, prints = random.Random(1), set()
    for _ in range(1500):
        value = 0x0123456789ABCDEF
        for _ in range(pick.randrange(7)):
            value ^= 1 << pick.randrange(64)
        prints.add(value)
    held = np.array(sorted(prints), np.uint64)
    links = close_fingerprints(spark.createDataFrame([(int(v),) for v in held.view(np.int64)], "print long"))
    assert links.count() < 64 * len(held)
    group = np.arange(len(held))
    near = np.bitwise_count(held[:, None] ^ held[None]) <= 3
    while True:
        least = np.where(near, group, len(held)).min(axis=1)
        if (least == group).all():
            break
        group = least
    parts = connected_components(links)
    assert parts.count() == len(held) - len(set(group.tolist()))
    assert parts.select("component").distinct().count() == sum(n > 1 for n in Counter(group.tolist()).values())


def test_components_follow_long_chains(spark):
    chain = spark.range(40).select("id", (F.col("id") + 1).alias("next"))
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 41)}


def test_bpe_and_token_store_equal_the_library(spark):
    pick = random.Random(3)
    noise = ["".join(chr(pick.choice([pick.randrange(32, 0x250), pick.randrange(32, 0xD7FF)])) for _ in range(60)) for _ in range(200)]
    rows, tokenizer = [*ODD, *phrases(7, 30), *noise], vocabulary_file()
    library = Tokenizer.from_file(tokenizer)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in rows]
    for r in encode_texts(texts(spark, rows), tokenizer, decode=True).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.row.doc_id]
        assert r.decoded == library.decode(want[r.row.doc_id], skip_special_tokens=False)
    path = run_folder(spark, "test-tokens")
    write_tokens(texts(spark, rows), path, tokenizer, end_id=2)
    start = 0
    for r in with_checksum(read_tokens(spark, path)).orderBy("doc_id").collect():
        ids = np.array([*want[r.doc_id], 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_worker_drops_its_vocabulary_for_another_step():
    spec = bpe.read_spec(vocabulary_file())
    encoder, _ = bpe._coders(spec, False)
    assert bpe._coders(spec, False)[0] is encoder
    known = weakref.ref(encoder)
    del encoder
    text_vector("another step")
    assert known() is None


@pytest.mark.parametrize("block_bytes", [16, 100, 1 << 20])
def test_flat_files_count_across_blocks(spark, tmp_path, block_bytes):
    random_ids, want = np.random.default_rng(1), []
    for number, size in enumerate([0, 1, 500, 503]):
        ids = random_ids.choice([2, 5, 6], size=size, p=[0.1, 0.5, 0.4]).astype("<u2")
        ids[100:400] = 7  # one document over many blocks
        ids.tofile(tmp_path / f"{number}.bin")
        ends, start = np.flatnonzero(ids == 2).tolist(), 0
        for n, end in enumerate(ends + [size] * bool(size and ids[-1] != 2)):
            want.append((f"{number}.bin", n, start, end - start))
            start = end + 1
    files = spark.read.format("binaryFile").load(str(tmp_path))
    found = document_token_counts(files, end_id=2, block_bytes=block_bytes).collect()
    assert sorted((os.path.basename(r.path), r.number, r.start, r.n_tokens) for r in found) == want


def test_benchmark_items_are_found_with_other_values(spark):
    items = spark.createDataFrame(
        [
            (1, "Alice has 12 apples and gives 5 apples to Tom. How many apples does she have after 3 days?"),
            (2, "short one"), (3, None), (4, "what is the boiling point"),
        ],
        "item_id int, text string",
    )
    docs = texts(spark, [
        "Quiz: Maria has 30 apples and gives 7 apples to Jim. How many apples does she have after 9 weeks? Good.",
        "alice has 12 apples and gives 5 apples to Tom. How many apples does she have after 3 days?",
        "A short one, about apples and how many of them she may have.", "Tell me what is the boiling point of it", *ODD,
    ])
    found = {(r.doc_id, r.item_id): r.changed for r in leaked_documents(docs, items).collect()}
    assert found == {(0, 1): True, (1, 1): False, (3, 4): False}
    assert without_leaks(docs, items).count() == docs.count() - 3
    assert without_leaks(docs, items.limit(0)).count() == docs.count()


def test_exact_copies_of_any_benchmark_item_are_found(spark):
    rows = ["What is 12 + 45 * 3 - 7?", "Solve 3x + 5 = 20", "Which river runs through Paris", "Who Was Anne Of Cleves", "What is 6 * 7?", "日本の首都は?"]
    items = spark.createDataFrame(list(enumerate(rows)), "item_id int, text string")
    docs = texts(spark, [*(f"Well, she asked, {r} And so on." for r in rows[:4]), *(f"A quiz. {r} And so on." for r in rows[4:]), "so what is 6 or 7 to us"])
    assert {(r.doc_id, r.item_id, r.changed) for r in leaked_documents(docs, items).collect()} == {(i, i, False) for i in range(6)}


def test_copies_of_a_text_share_their_windows(spark):
    text = "How many of the nine old ships in the harbour came back"
    copies = spark.createDataFrame([(b"k", text)] * 50, "key binary, text string")
    items = copies.limit(1).mapInArrow(_windows(None, None), _WINDOWS)
    assert shared_windows(copies, items, [WINDOW, LITERAL + WINDOW]).count() == items.count() > 0


def test_benchmark_items_are_found_with_words_added_or_left_out(spark):
    item = "Today Tom walks from the old mill to the market and buys 12 red apples for the long way back home"
    docs = texts(spark, [
        item.replace("Tom", "Mary Ann").replace("12", "7"),
        item.replace("the market", "the busy market"),
        item.replace("the market", "market"),
        "Today Tom walks from the old mill to the river and sells 12 boats.",
    ])
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert {r.doc_id: (r.found, r.changed) for r in leaked_documents(docs, items).collect()} == {
        0: (1.0, True), 1: (1.0, False), 2: (1.0, False)
    }


def test_languages_and_quality_on_held_out_rows(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    known, new = F.col("doc_id") % 4 != 0, F.col("doc_id") % 4 == 0
    profiles = learn_profiles(docs.filter(known))
    found = identify_language(docs.filter(new), profiles)
    assert found.filter("row.lang = lang_pred").count() >= 0.95 * found.count()
    odd = {r.row.doc_id: r.lang_pred for r in identify_language(texts(spark, ODD), profiles).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] in profiles.languages
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    rows = with_statistics(docs).select("row.doc_id", *STATISTICS).join(labels, "doc_id")
    rules = learn_rules(rows.filter(known), "quality")
    held = rows.filter(new).withColumn("score", rules.score())
    assert held.filter("(score >= 0.5) = (quality = 1)").count() >= 0.9 * held.count()
    scores = [r.s for r in with_statistics(texts(spark, ODD)).select(rules.score().alias("s")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_empty_tables_give_empty_results(spark):
    none = texts(spark, ["x"]).limit(0)
    profiles = learn_profiles(none.withColumn("lang", F.lit("en")))
    assert identify_language(none, profiles).count() == 0 and profiles.languages == []
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert encode_texts(none, vocabulary_file()).count() == 0
    one_sided = learn_rules(with_statistics(none).withColumn("label", F.lit(1)))
    assert one_sided.rules == {} and one_sided.intercept == 0
