"""Exact Jaccard join of documents by their word n-grams, with work saved by relations between sets.

A set can only be similar to another if they share one of the first shingles of
a common order, its prefix. An index lists the sets by these shingles. Two
relations between sets keep its lists from being compared pair by pair:

* Every set of a list is first compared with the list's leader only. Sets near a
  leader form its family.
* Within a family, answers follow from the leader's: two members differ where
  their differences from the leader differ. Members near the leader are linked
  through it, and any other similar pair must share a part of these differences
  that has a least size, so only pairs that share one of their first shingles are
  compared. How many are first depends on whether the other set is near the leader.
* Between families, a list is skipped block by block: a block holds one family's
  sets, with the range of their sizes and the most shingles that any has left from
  the list's shingle on. The first shingle that two similar sets share leaves both
  enough to be similar, so sets that only meet late in their prefixes are not paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from . import words
from .ranking import checkpointed

#: Shingles of at least this many texts come last in the order, as they find many pairs that are not similar.
#: At most this many of them, the most frequent, are sent to all tasks; the order does not change what is found.
FREQUENT_TEXTS = 20
FREQUENT_SHINGLES = 100_000
#: A shingle counts as near a frequent one within this many words.
PASSAGE_REACH = 16
#: Sets at least this similar to a leader, in percent, join its family.
FAMILY_PERCENT = 50
#: So many ids are broadcast to pick texts by; more are joined by a shuffle.
BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class Rule:
    """Texts link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more."""

    words: int = 4
    percent: int = 85

    def prefix(self, size: int) -> int:
        """How many of a set's first shingles any similar set shares one of."""
        return size - -(-self.percent * size // 100) + 1 if size else 0

    def shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """The sorted set of each text's shingles, as hashes; fewer words form one shingle."""
        runs, counts = words.ngrams(*words.word_hashes(texts, lower=True), self.words)
        return [np.unique(runs[end - n: end]) for end, n in zip(np.cumsum(counts), counts)]


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(words.mixed(words.mixed(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of hashes as one Arrow array of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _counted(docs: DataFrame, pick: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """The most frequent shingles among those that ``pick`` takes from some texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 0):
                found, n = np.unique(pick(words.as_bytes(part.column(0))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    top = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .filter(F.col("n") >= FREQUENT_TEXTS).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES))
    return np.sort(np.array([r.shingle for r in top.collect()], np.int64).view(np.uint64))


def frequent_shingles(docs: DataFrame, rule: Rule) -> np.ndarray:
    """The most frequent shingles of passages that many texts share.

    The first count takes each text's prefix in hash order, so it finds some
    shingles of every such passage. The second takes all shingles near those.
    """

    def prefixes(texts: list[bytes]) -> np.ndarray:
        return np.concatenate([s[: rule.prefix(len(s))] for s in rule.shingles(texts)])

    some = docs.sparkSession.sparkContext.broadcast(_counted(docs, prefixes))
    if not len(some.value):
        return some.value

    def passages(texts: list[bytes]) -> np.ndarray:
        runs, _ = words.ngrams(*words.word_hashes(texts, lower=True), rule.words)
        found = np.flatnonzero(words.among(runs, some.value))
        edges = np.zeros(len(runs) + 1, np.int64)
        np.add.at(edges, np.maximum(found - PASSAGE_REACH, 0), 1)
        np.add.at(edges, np.minimum(found + PASSAGE_REACH + 1, len(runs)), -1)
        return runs[np.cumsum(edges[:-1]) > 0]

    return _counted(docs, passages)


def scan(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``prefix`` of every text."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, rule))

    def measure(texts: list[bytes]) -> dict[str, pa.Array]:
        sets = rule.shingles(texts)
        prefixes = []
        for s in sets:
            late = words.among(s, frequent.value)
            prefixes.append(np.concatenate([s[~late], s[late]])[: rule.prefix(len(s))])
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()), "prefix": _lists(prefixes)}

    found = words.map_texts(docs, ["doc_id"], measure, "n_shingles long, set_id long, prefix array<long>")
    return found.select("row.doc_id", "result.*")


def whole_sets(docs: DataFrame, wanted: DataFrame, rule: Rule) -> DataFrame:
    """``set_id`` and all ``shingles`` of the sets in ``wanted``, which has ``set_id`` and a ``doc_id`` with that set."""
    ids = wanted.select("doc_id").distinct()
    ids = F.broadcast(ids) if wanted.count() <= BROADCAST_IDS else ids

    def measure(texts: list[bytes]) -> dict[str, pa.Array]:
        sets = rule.shingles(texts)
        return {"set_id": pa.array([_set_id(s) for s in sets], pa.int64()), "shingles": _lists(sets)}

    found = words.map_texts(docs.join(ids, "doc_id", "left_semi"), ["doc_id"], measure, "set_id long, shingles array<long>")
    return found.select("result.*").dropDuplicates(["set_id"])


def compare(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """For the pairs of set ids ``a``, ``b``: whether they are ``similar``, and b's ``difference`` from a.

    The difference has shingles of b alone first, those of a alone last. Any set
    similar to b, but not to a, shares one of its first ``early`` shingles in its
    own difference from a. If b is not similar to a, more of them follow, so that
    sets similar to both share one too. It is null if the sets are less alike than
    a family's.
    """
    # Two sets are similar if they differ in at most this part of their sizes' sum.
    part = (100 - rule.percent) / (100 + rule.percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, differences, early = [], [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (v.values.to_numpy(zero_copy_only=False) for v in (x, y))
                in_x = np.isin(y, x, assume_unique=True)
                common = int(in_x.sum())
                union = len(x) + len(y) - common
                similar.append(100 * common >= rule.percent * union)
                if 100 * common < FAMILY_PERCENT * union:
                    differences.append(None)
                    early.append(None)
                    continue
                apart = np.concatenate([y[~in_x], np.setdiff1d(x, y, assume_unique=True)])
                shared = int(np.floor((len(apart) + part * (len(x) - len(y))) / 2 - 1e-9)) + 1
                early.append(max(0, len(apart) - shared + 1))
                first = early[-1]
                if not similar[-1]:
                    # A set similar to both is at most so large, and shares all of b's difference but what it differs in from b.
                    largest = min(len(x), len(y)) * 100 / rule.percent
                    shared = max(1, int(np.ceil(len(apart) - part * (len(y) + largest) - 1e-9)))
                    first = max(first, len(apart) - shared + 1)
                differences.append(apart[:first].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(similar, pa.bool_()),
                 pa.array(differences, pa.list_(pa.int64())), pa.array(early, pa.int64())],
                ["a", "b", "similar", "difference", "early"])

    joined = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a")), "a")
              .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b")), "b"))
    return joined.select("a", "b", "_a", "_b").mapInArrow(
        run, "a long, b long, similar boolean, difference array<long>, early long")


def meeting_sets(placed: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``a``, ``b`` of sets of different families that a shingle may show to be similar.

    ``placed`` has the index lists by ``shingle``, with each set's ``set_id``, ``family``, size ``n``, and ``left``, how many
    of its shingles are left from this one on. Of the first shingle that two sets share, both have enough left.
    """
    blocks = placed.groupBy("shingle", "family").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max("left").alias("left"))
    enough = f"least(x.left, y.left) * {100 + rule.percent} >= {rule.percent} * "
    meeting = (blocks.alias("x").join(blocks.alias("y"), "shingle")
               .filter(f"x.family < y.family AND x.high * 100 >= y.low * {rule.percent} "
                       f"AND y.high * 100 >= x.low * {rule.percent} AND {enough} (x.low + y.low)")
               .select("shingle", F.col("x.family").alias("fx"), F.col("y.family").alias("fy")))
    return (meeting.join(placed.withColumnRenamed("family", "fx").alias("x"), ["shingle", "fx"])
            .join(placed.withColumnRenamed("family", "fy").alias("y"), ["shingle", "fy"])
            .filter(f"least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {rule.percent} AND {enough} (x.n + y.n)")
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())


def similar_sets(docs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect all sets with a chain of similar ones between them.

    ``sets`` has ``set_id``, ``doc_id`` (the first with that set), ``n`` and ``prefix``.
    """
    entries = sets.select("set_id", "doc_id", F.posexplode("prefix").alias("at", "shingle"))
    leaders = (entries.groupBy("shingle").agg(F.min(F.struct("doc_id", "set_id")).alias("leader"),
                                              F.count(F.lit(1)).alias("length")).filter("length > 1"))
    index = checkpointed(entries.select("shingle", "set_id", "at").join(leaders, "shingle")
                         .select("shingle", "set_id", "at", F.col("leader.set_id").alias("leader")))
    members = sets.select("set_id", "doc_id")
    sizes = sets.select("set_id", "n", (F.col("n") - F.ceil(F.col("n") * rule.percent / 100) + 1).alias("first"))

    def sized(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sizes.toDF("a", "n", "first"), "a").join(sizes.toDF("b", "m", "second"), "b"))

    # Sets that have much of their prefix in common with a leader may be of its family.
    led = checkpointed(
        sized(index.filter("set_id != leader").groupBy(F.col("leader").alias("a"), F.col("set_id").alias("b"))
              .agg(F.count(F.lit(1)).alias("shared")))
        .filter("shared * 8 >= least(first, second)").select("a", "b"))
    needed = led.select(F.col("a").alias("set_id")).union(led.select("b")).distinct()
    compared = checkpointed(compare(led, whole_sets(docs, members.join(needed, "set_id"), rule), rule))
    links = compared.filter("similar").select("a", "b")

    # Within families: members that are not both linked to the leader.
    # A set near several leaders joins the largest family, so that near copies are not spread over many.
    relatives = compared.filter("difference IS NOT NULL")
    kin = (relatives.join(relatives.groupBy("a").agg(F.count(F.lit(1)).alias("led")), "a")
           .groupBy(F.col("b").alias("set_id"))
           .agg(F.max_by(F.struct(F.col("a").alias("family"), "similar", "difference", "early"),
                         F.struct("led", "similar", "a")).alias("_k")))
    kin = checkpointed(kin.select("set_id", "_k.*").join(sets.select("set_id", "n"), "set_id"))
    marks = kin.select("family", "set_id", "similar", "n", "early", F.posexplode("difference").alias("at", "mark"))
    linked, apart = marks.filter("similar"), marks.filter("NOT similar")
    first = apart.filter("at < early")
    near = f"least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {rule.percent}"
    within = (linked.alias("x").join(apart.alias("y"), ["family", "mark"]).filter(near)
              .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
              .union(first.alias("x").join(first.alias("y"), ["family", "mark"])
                     .filter(f"x.set_id < y.set_id AND {near}")
                     .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))))

    # Between families: blocks of the index lists whose sizes and places allow a similar pair.
    placed = checkpointed(index.join(sets.select("set_id", "n"), "set_id")
                          .join(kin.select("set_id", "family"), "set_id", "left")
                          .select("shingle", "set_id", "n", (F.col("n") - F.col("at")).alias("left"),
                                  F.coalesce("family", "set_id").alias("family")))
    met = meeting_sets(placed, rule)
    # Beyond the shared part of the prefixes, two sets share at most what one of them has after its prefix.
    prefixes = sets.select("set_id", "prefix")
    shared = (met.join(prefixes.toDF("a", "_a"), "a").join(prefixes.toDF("b", "_b"), "b")
              .select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("shared")))
    between = (sized(shared)
               .filter(f"(shared + greatest(n - first, m - second)) * {100 + rule.percent} >= (n + m) * {rule.percent}")
               .select("a", "b"))
    known = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = checkpointed(within.union(between).distinct().join(known, ["a", "b"], "left_anti"))
    needed = rest.select(F.col("a").alias("set_id")).union(rest.select("b")).distinct()
    late = compare(rest, whole_sets(docs, members.join(needed, "set_id"), rule), rule)
    return links.union(late.filter("similar").select("a", "b"))


def link_documents(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id`` and ``text``.

    The component is the smallest document id that links reach, the document's
    own included. Texts without words have no links. Equal sets are compared
    once. Rows without an id have no links and a null component.
    """
    scanned = checkpointed(scan(docs, rule))
    sets = checkpointed(
        scanned.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix")))
    found = components(similar_sets(docs, sets, rule))
    grouped = (sets.select("set_id", "doc_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(first, "component").select("set_id", "component_id")
    return (scanned.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNull(), None)
                    .otherwise(F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_first(docs: DataFrame, rule: Rule) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component; rows without an id stay."""
    linked = link_documents(docs.select("doc_id", "text"), rule)
    repeated = linked.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.85 or more on four-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return link_documents(docs, Rule(words=4, percent=85))
