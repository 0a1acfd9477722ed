"""The prefix trie against a trie built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from sitescout.llm import prefix_trie as P


def expected(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    parents = {node[:-1] for node in members if node}
    out = []
    for node, found in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                    sum(n[:-1] == node and n != () for n in members), sum(n not in parents for n in under),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_one_built_by_turns(spark):
    # Made-up chats: shared beginnings of all depths, repeats, one long conversation and some without turns.
    rng, conversations = random.Random(6), {}
    for conv_id in range(120):
        turns = tuple((("user", "assistant")[k % 2], rng.choice(["", "hé", "yes", "a 🙂"])) for k in range(rng.randrange(7)))
        conversations[conv_id * 3] = turns
    conversations[500] = tuple(("user", f"turn {k % 3}") for k in range(70))
    conversations[501] = conversations[500][:64]
    rows = [(c, k + 1, role or None, text or None, 9) for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, name int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = P.prefix_trie(turns, ids)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(conversations)))
    root = P.prefix_trie(turns.limit(0), ids.filter("conv_id < 4")).collect()
    assert [tuple(r)[:7] for r in root] == [(0, 0, None, 2, 0, 1, 0)]
    assert P.prefix_trie(turns.limit(0), ids.limit(0)).collect() == []


def test_long_lists_of_ids_are_hashed_in_order(spark):
    ids = spark.range(30_000).selectExpr("struct(id % 2 AS x, 1L AS y) AS name", "id AS conv_id")
    got = {r.name.x: r.ends_sha256 for r in P.hash_ids(ids).collect()}
    assert got == {k: hashlib.sha256(",".join(map(str, range(k, 30_000, 2))).encode()).hexdigest() for k in (0, 1)}
