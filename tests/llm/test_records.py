"""Conversation repair, Merkle manifests and the shingle join against plain versions of the same rules.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import md5, sha256

import numpy as np
import pytest

from paddock.llm import conversations
from paddock.llm.conversations import conversation_digests, plan_repairs, repaired_turns
from paddock.llm.manifest import folded_root, merkle_manifest, proof_digest, record_digest
from paddock.llm.shingle_join import alike_sets, classes, may_be_alike, shared_shingle_groups
from paddock.sources.store import save_run_table

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def best_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Cheapest edits by a table over all turns; each is (role, text, fault)."""

    def better(table, state, found):
        if state not in table or found < table[state]:
            table[state] = found

    def with_inserts(table):
        for _ in range(4):
            for state, (cost, edits, lines) in list(table.items()):
                role = FOLLOWS[state]
                better(table, role, (cost + 5, edits + "I", (*lines, NAMES[role] + ":")))
        return table

    table = with_inserts({"": (0, "", ())})
    for role, text, fault in turns:
        found: dict = {}
        for state, (cost, edits, lines) in table.items():
            better(found, state, (cost + 2, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            initial, other = role[:1], FOLLOWS[state]
            if (initial, state) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                better(found, initial, (cost, edits + "K", (*lines, f"{role}:{text}")))
            better(found, other, (cost + 1, edits + "R", (*lines, f"{NAMES[other]}:{text}")))
        table = with_inserts(found)
    return min(table[s] for s in ("", "a") if s in table)


def expected_repair(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, lines = best_repair(turns)
    faults = [t[2] for t in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        edits,
        sha256("\n".join(lines).encode()).hexdigest() if lines else None,
    )


@pytest.mark.parametrize("fragment", [256, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, fragment):
    monkeypatch.setattr(conversations, "FRAGMENT", fragment)
    pick = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "no", "", " \n", None, "Why?", "a b!", "Ünd.\t", "5"]
    rows = [
        (conversation, pick.choice([None, *range(9)]), pick.choice(roles[: pick.choice([2, 6])]), pick.choice(texts) if pick.random() < 0.6 else f"{i}.")
        for conversation in [*range(60), None]
        for i in range(pick.choice([1, 2, 3, 5, 9, 30]))
    ]
    rows += [(100, 1, "user", "Again."), *[(100, 1, "user", "Again.")] * 20, (101, None, "system", "Alone.")]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, at long, digest string")
    plans = save_run_table(spark, plan_repairs(table), "test")
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(table, plans)).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in plans.collect()}
    assert found == {conversation: expected_repair(own) for conversation, own in groups.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(none)
    assert plans.count() == 0 and repaired_turns(none, plans).count() == 0


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels: list[list[str]], at: int) -> str:
    out = ""
    for nodes in levels[:-1]:
        out += "".join(nodes[i] for i in range(at // 2 * 2, min(len(nodes), at // 2 * 2 + 2)) if i != at)
        at //= 2
    return out


def test_manifest_equals_plain_hash_trees(spark):
    sizes = {None: 3, "": 1, "aa": 2500, "é": 1024, "-": 5, "b": 1025, "z": 2}
    rows = [(i, group) for group, size in sizes.items() for i in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "key long, tree string, root string, lo int")
    leaves = table.select("*", record_digest("key", "tree").alias("leaf"))
    found = merkle_manifest(leaves, "key", "tree", "leaf").select("*", folded_root("leaf").alias("folded"), proof_digest().alias("proof"))

    def leaf(key, group):
        text = "-" if group is None else f"{len(group.encode())}:{group}"
        return joined(f"{len(str(key))}:{key}", text)

    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: hash_tree([leaf(i, g) for i in range(sizes[g])]) for g in names}
    top = hash_tree([trees[g][-1][0] for g in names])
    got = {(r.key, r.tree): (r.leaf, r.subroot, r.root, r.folded, r.proof) for r in found.collect()}
    assert got == {
        (i, g): (leaf(i, g), trees[g][-1][0], top[-1][0], top[-1][0], joined(beside(trees[g], i) + beside(top, names.index(g))))
        for i, g in rows
    }


def test_manifest_of_odd_rows(spark):
    rows = [(None, "a", "1"), (None, "a", "1"), (7, "a", "2")]
    table = spark.createDataFrame(rows, "key long, tree string, digest string")
    found = merkle_manifest(table, "key", "tree").collect()
    assert {r.root for r in found} == {hash_tree(["1", "1", "2"])[-1][0]} and len(found) == 3
    assert merkle_manifest(table.limit(0), "key", "tree").count() == 0


def plain_groups(sets: list[frozenset], percent: int) -> list[int]:
    group = list(range(len(sets)))
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_shingle_groups_equal_brute_force(spark):
    pick = random.Random(8)
    texts = ["", None, " \n", "one", "ONE", "one two", "a b c d", "A  b\tc D", "a b c d e", "same text here now", "same text here now"]
    for size in (12, 40, 90, 300):
        base = [f"w{pick.randrange(400)}" for _ in range(size)]
        for _ in range(25):
            words = list(base)
            for _ in range(pick.randrange(1 + size // 30)):
                words[pick.randrange(size)] = f"new{pick.randrange(9)}"
            texts.append(" ".join(words[pick.randrange(3) :]))
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, size int")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset())
    group = plain_groups(sets, 85)
    found = {r.doc_id: (r.n_shingles, r.component) for r in shared_shingle_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert 15 < len(set(group)) < 90
    assert shared_shingle_groups(docs.limit(0)).count() == 0
    nameless = shared_shingle_groups(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id long, text string"))
    assert sorted(map(str, nameless.collect())) == sorted(map(str, [*nameless.filter("doc_id IS NULL").collect(), *nameless.filter("doc_id = 3").collect()]))
    assert {r.component for r in nameless.collect()} == {3}


def test_search_finds_every_link():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 1 << 62, 200, np.uint64)
    sets = [np.unique(np.r_[pick.choice(base, pick.integers(120, 200), False), pick.integers(0, 1 << 62, 8, np.uint64)]) for _ in range(150)]
    for percent in (60, 85):
        assert alike_sets(sets, percent).tolist() == plain_groups([frozenset(s.tolist()) for s in sets], percent)


def test_parity_maps_rule_out_no_link():
    maps = np.zeros((3, 8), np.uint64)
    maps[1, 0] = 1
    maps[2] = ~np.uint64(0)
    sizes = np.array([20, 21, 20])
    assert may_be_alike(np.zeros(3, int), sizes, maps, 85).tolist() == [0, 0, 2]
    assert may_be_alike(np.arange(3), sizes, maps, 85).tolist() == [0, 1, 2]


def test_alike_sets_have_an_alike_class():
    pick = np.random.default_rng(6)
    for size in (505, 600, 1030, 3000):
        a = np.unique(pick.integers(0, 1 << 63, size, np.uint64))
        b = np.unique(np.r_[a[: int(0.86 * size)], pick.integers(0, 1 << 63, 2, np.uint64)])
        alike = [len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for n, x in classes(a, 85) for m, y in classes(b, 85) if n == m]
        assert max(alike) >= 0.85 and {len(x) < 700 for _, x in classes(a, 85)} == {True}
