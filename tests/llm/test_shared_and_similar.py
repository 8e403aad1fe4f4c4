"""Conversation trie, hard negatives and similar documents against brute force.

All turns, vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselink.llm import hard_negatives as negatives
from caselink.llm.conversation_trie import conversation_trie, id_list_digests

TURNS = "conv_id long, turn long, role string, text string, range string, depth int"
VECTORS = "vec_id long, label int, embedding array<long>, slot string"
DOCUMENTS = "doc_id long, text string, node string, size int"


def brute_trie(conversations: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, found = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))
        parent = members[node[:-1]][0] if node else None
        found[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), *totals[node])
    return found


@pytest.mark.parametrize("block_turns", [1, 4])
def test_trie_equals_brute_force(spark, block_turns):
    rng = random.Random(7)
    rows, conversations = [], {}
    for conv in range(60):
        length = 41 if conv in (3, 9, 12) else rng.randint(1, 9)
        turns = [(None if n == 0 else n, rng.choice(["user", None]), rng.choice(["hi", "é 👍", ""] if n % 4 else ["hi"])) for n in range(length)]
        rows += [(conv, *turn, "extra", 1) for turn in turns]
        conversations[conv] = tuple((role or "", text) for _, role, text in turns)
    rows += [(60, None, "user", None, None, None), (60, 2, "user", "hi", None, None), (None, 1, "user", "hi", None, None)]
    conversations |= {60: (("user", ""), ("user", "hi")), 70: ()}
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), ids, block_turns=block_turns)
    found = nodes.collect()
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in found} == brute_trie(conversations)
    assert len(found) == len(brute_trie(conversations))
    for end in ends.collect():
        assert end.depth == len(conversations[end.conv_id])
        assert conversations[end.node_conv_id][: end.depth] == conversations[end.conv_id]
    assert ends.count() == len(conversations)


def test_trie_without_conversations_has_no_node(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_list_digests_equal_those_of_the_joined_ids(spark):
    lists = {(1, 2): list(range(0, 30_000, 3)), (1, 3): [7], (-2, 0): [-5, 10, 9]}
    rows = spark.createDataFrame([(*k, i) for k, ids in lists.items() for i in ids], "a long, b long, id long").repartition(5)
    found = {(r.a, r.b): r.digest for r in id_list_digests(rows, ["a", "b"], "id", "digest").collect()}
    assert found == {k: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for k, ids in lists.items()}


def brute_negatives(rows: dict[int, tuple[int, list[int]]]) -> set[tuple]:
    found = set()
    for anchor in (i for i in rows if i % 5 == 0):
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for score, positive in [s for s in scored if rows[s[1]][0] == label][:3]:
            fitting = [s for s in scored if rows[s[1]][0] != label and -30 * score <= -100 * s[0] <= -90 * score][:4]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 60)
    rng = random.Random(2)
    rows = {i: (rng.randint(0, 2), [rng.randint(-4, 9) for _ in range(rng.choice([4, 4, 3]))]) for i in range(250)}
    rows[5] = (1, [0, 0, 0, 0])
    rows[10] = (1, [1 << 27, 1, 1, 1])  # products beyond the exact range of doubles
    rows[11] = (2, [(1 << 27) + 1, 1, 1, 1])
    rows[12] = (1, [(1 << 27) + 3, 1, 1, 1])
    table = [(i, label, vector, "extra") for i, (label, vector) in rows.items()]
    table += [table[0], table[0], (None, 1, [1, 1], None), (900, None, [1, 1], None), (905, 1, None, None), (910, 1, [1, None], None)]
    vectors = spark.createDataFrame(table, VECTORS)
    found = negatives.mine_hard_negatives(vectors, F.col("id") % 5 == 0, positives=3, negatives=4).collect()
    assert {tuple(r) for r in found} == brute_negatives(rows)
    assert len(found) == len(brute_negatives(rows))
    assert negatives.mine_hard_negatives(vectors.limit(0), F.col("id") % 5 == 0).count() == 0


def edited_texts() -> dict[int, str | None]:
    """Groups of near copies around the threshold, and odd texts."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "one two", 6: "one two", 7: "x " * 50_000}
    for base in range(6):
        original = rng.choices(words, k=120)
        for _ in range(25):
            copy = list(original)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(120)] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    return texts
