"""The trie of all conversation prefixes: who shares them, and what a shared prefix saves.

The trie is built by the recursion of van Emde Boas. All sequences are cut at half
their depth, and every distinct prefix up to the cut is named. The first halves
make an upper trie, and the turns after a cut a forest under its name; both are
cut in the same way, at the same time, until every part is one turn deep. Totals
then travel the other way: each round grafts those of the lower parts onto the
upper ones. So the number of rounds is the logarithm of the depth.

Names are hashes of 128 bits. Texts are read once and never leave their task; a
conversation's turns, without texts, are sorted in one task, which can spill them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..session import checkpointed

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _name(*parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("x"), F.xxhash64(F.lit(2), *parts).alias("y"))


def _joint(names: Column, run: WindowSpec) -> Column:
    """One name for all non-null names of a run. Each of them depends on its position, so their order counts."""
    return F.struct(F.bit_xor(names["x"]).over(run).alias("x"), F.bit_xor(names["y"]).over(run).alias("y"))


def name_prefixes(turns: DataFrame, rounds: int) -> DataFrame:
    """Add ``name`` and ``parent``, the names of the prefixes with and without each turn.

    ``turns`` has ``mark``, a name of the turn and its ``position``, which is below 2 ** ``rounds``.
    """
    named = turns.withColumns({"_above": _name(F.lit("root")), "_start": F.lit(0).cast("long")})
    for half in (1 << k for k in reversed(range(rounds))):
        run = Window.partitionBy("conv_id", "_start")
        upper = F.col("position") < F.col("_start") + half
        cut = _name(F.col("_above"), _joint(F.when(upper, F.col("mark")), run))
        named = named.withColumn("_cut", cut).withColumns({
            "_above": F.when(upper, F.col("_above")).otherwise(F.col("_cut")),
            "_start": F.when(upper, F.col("_start")).otherwise(F.col("_start") + half)})
    before = Window.partitionBy("conv_id").orderBy("position")
    return (named.withColumn("name", _name(F.col("_above"), F.col("mark")))
            .withColumn("parent", F.lag("name").over(before)).drop("_above", "_start", "_cut"))


def graft_totals(turns: DataFrame, columns: list[str], rounds: int) -> DataFrame:
    """Turn the ``columns`` of each turn into their sums over it and all later turns of its conversation."""
    for half in (1 << k for k in range(rounds)):
        run = Window.partitionBy("conv_id", F.floor(F.col("position") / (2 * half)))
        place = F.col("position") % (2 * half)
        lower = {c: F.coalesce(F.sum(F.when(place == half, F.col(c))).over(run), F.lit(0)) for c in columns}
        turns = turns.withColumns({c: F.col(c) + F.when(place < half, lower[c]).otherwise(0) for c in columns})
    return turns


def hash_ids(ends: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Each name's ids pass through one task as a sorted stream, of which only the hash is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for x, y, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == last:
                    state.update(b",%d" % conv_id)
                    continue
                if last:
                    done.append((*last, state.hexdigest()))
                last, state = (x, y), hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if last:
            yield rows([(*last, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            ["x", "y", "ends_sha256"])

    hashed = (ends.select("name.x", "name.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
              .mapInArrow(run, "x long, y long, ends_sha256 string"))
    return hashed.select(F.struct("x", "y").alias("name"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``position`` (from 1, without gaps), ``role`` and ``text``;
    null roles and texts count as empty. ``conversations`` has every ``conv_id``
    once, also of those without turns. A prefix goes by its smallest member and
    its depth. It has the number of its members (``n_convs``), children and of the
    leaves under it, ``saved_tokens``: the characters under it that a cache of
    prefixes saves, and the hash of the ids of members that end there. Without
    conversations there are no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    position = F.col("position").cast("long")
    marks = turns.select("conv_id", position.alias("position"), _name(position, role, text).alias("mark"),
                         F.char_length(text).cast("long").alias("chars"))
    start = conversations.select("conv_id", F.lit(0).cast("long").alias("position"), _name(F.lit(0)).alias("mark"),
                                 F.lit(0).cast("long").alias("chars"))
    marks = checkpointed(marks.unionByName(start))
    rounds = (marks.agg(F.max("position")).first()[0] or 0).bit_length()
    last = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position")).isNull()
    named = checkpointed(name_prefixes(marks.withColumn("last", last), rounds).drop("mark"))

    nodes = checkpointed(named.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("position").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars"), F.min("last").alias("leaf")))
    # A prefix's own figures stand with its smallest member, whose later turns all lie under it.
    own = nodes.select("conv_id", F.col("depth").alias("position"), F.col("leaf").cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    figures = ["n_leaves", "saved_tokens"]
    placed = named.select("conv_id", "position", "name").join(own, ["conv_id", "position"], "left").fillna(0, figures)
    totals = graft_totals(placed, figures, rounds).groupBy("name").agg(*[F.sum(c).alias(c) for c in figures])
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "name").join(children, "name", "left")
            .join(hash_ids(named.filter("last").select("name", "conv_id")), "name", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
