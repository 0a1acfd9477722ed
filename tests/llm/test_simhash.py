"""SimHash groups against brute force."""

from __future__ import annotations

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from sitescout.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {n: new if v == old else v for n, v in label.items()}
    return label


def fingerprint(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i: i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_link_as_by_brute_force(spark):
    # Made-up texts: near copies of a long one, short ones, white space only, nulls, repeated rows, clashing columns.
    rng, rows = random.Random(3), []
    base = ["".join(rng.choice("abcdeÉß") for _ in range(5)) for _ in range(400)]
    for k in range(60):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = f"New{rng.random()}"
        rows.append((k, rng.choice([" ", "\t\n "]).join(words)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "One Two"), (104, "one  two"), (105, "A b c d"), (105, "A b c d"),
             (None, "one two"), (106, "x" * 200_000), (107, "a b c")]
    prints = [fingerprint(text) for _, text in rows]
    label = groups(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            first[label[p]] = min(doc_id, first.get(label[p], doc_id))
    expected = [(d, f"{p:016x}", None if d is None else first[label[p]]) for (d, _), p in zip(rows, prints)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    got = simhash.link_documents(docs)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert len(set(first.values())) > 5
    assert simhash.link_documents(docs.limit(0)).collect() == []


def test_crowded_segments_lose_no_link(spark):
    # Made-up fingerprints: crowds that share a segment, chains, and pairs at every place of two bits.
    rng = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(250):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(32), rng.randint(0, 4))))
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    for a, b in itertools.combinations(range(0, 64, 9), 2):
        one = rng.getrandbits(64)
        prints |= {one, one ^ 1 << a ^ 1 << b}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    label = groups(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    listed = rows.groupBy(F.shiftright("fingerprint", 32)).count().agg(F.max("count")).first()[0]
    assert listed > simhash.CROWD
    pairs = {frozenset(r) for r in simhash.close_pairs(rows).collect()}
    assert all(((min(p) ^ max(p)) % (1 << 64)).bit_count() <= 2 for p in pairs)
    assert groups(signed, lambda a, b: frozenset((a, b)) in pairs) == label
