"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranking import checkpointed, seeded_fraction, stratum, with_positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARE = 1.0
SEED = 7
#: Sources up to this number are broadcast to the documents; beyond it the two are joined by a shuffle.
BROADCAST_SOURCES = 50_000
#: A gap before a long document is filled with documents of at most this part of it.
FILLERS = 2


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than blanks, tabs and line ends."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's share of ``total`` by weight, at most ``max_epochs`` times its size.

    What a capped source cannot take is shared among the others by weight,
    again and again until none is above its cap. That ends at one level L, with
    every target the smaller of the cap and L times the weight. With the
    sources sorted by cap / weight, the capped ones come first, so L follows
    from running sums. A source of size 0 gets 0. ``sources`` has one row per
    source, with ``size`` and a positive ``weight``.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("weight"), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.col("_level"))
    return (sources.withColumns({"_cap": cap, "_total": total.cast("double")})
            .withColumn("_level", level)
            .withColumn("_level", F.max(fits).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_total", "_level"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
             share: float = SHARE, seed: int = SEED) -> DataFrame:
    """One row per source: its ``source_size`` and ``target`` in words, and how its documents repeat.

    A source whose target is 2.3 times its size takes every document twice
    (``whole``) and 0.3 of its words once more: in a seeded order, the documents
    up to ``cutoff``, the last that still fits. Where the next one is long, it
    leaves a gap, which documents of at most ``filler_size`` words after it
    fill, up to ``filler_cutoff``. Reruns with one seed agree.
    """
    sized = checkpointed(docs.select(
        stratum(F.col("source")).alias("_source"), "source", word_count(F.col("text")).alias("size"),
        mix_fraction(seed).alias("_fraction")))
    sources = (sized.groupBy("_source", "source").agg(F.sum("size").alias("size")))
    total = F.sum("size").over(Window.partitionBy()) * F.lit(float(share))
    filled = (water_fill(cycled_weights(sources, weights).withColumn("_all", total), F.col("_all"), max_epochs)
              .withColumn("_ratio", F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0))
              .withColumn("whole", F.floor("_ratio"))
              .withColumn("_wanted", (F.col("_ratio") - F.col("whole")) * F.col("size"))
              .select("_source", "source", F.col("size").alias("source_size"), "target", "whole", "_wanted"))
    rows = sized.select("_source", "_fraction", "size")
    running = with_positions(rows, ["_source"], "_fraction", ["size"], weight="size")
    end = F.col("before") + F.col("size")
    cutoffs = (running.join(filled.select("_source", "_wanted"), "_source")
               .filter((end <= F.col("_wanted")) & (F.col("_wanted") > 0))
               .groupBy("_source").agg(F.max("_fraction").alias("cutoff"), F.max(end).alias("_reached")))
    plan = checkpointed(
        filled.join(cutoffs, "_source", "left")
        .withColumns({"cutoff": F.coalesce("cutoff", F.lit(-1.0)),
                      "_gap": F.col("_wanted") - F.coalesce("_reached", F.lit(0))})
        .withColumn("filler_size", F.floor(F.col("_gap") / FILLERS)).drop("_wanted", "_reached"))
    later = (rows.join(plan.select("_source", "cutoff", "filler_size", "_gap"), "_source")
             .filter((F.col("_fraction") > F.col("cutoff")) & (F.col("size") <= F.col("filler_size"))))
    middle = F.col("before") + F.col("size") / 2.0
    fillers = (with_positions(later, ["_source"], "_fraction", ["size"], weight="size")
               .filter(middle < F.col("_gap"))
               .groupBy("_source").agg(F.max("_fraction").alias("filler_cutoff")))
    return (plan.drop("_gap").join(fillers, "_source", "left")
            .withColumn("filler_cutoff", F.coalesce("filler_cutoff", F.lit(-1.0))))


def mix_fraction(seed: int) -> Column:
    return seeded_fraction(seed, F.col("doc_id"), F.col("text"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``size`` in words, the plan's ``source_size`` and ``target``, and ``copies``: how often the mix takes it.

    The plan has one row per source. It is broadcast only after its rows are counted.
    """
    plan = checkpointed(plan.drop("source"))
    small = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    filler = (F.col("size") <= F.col("filler_size")) & (F.col("_fraction") <= F.col("filler_cutoff"))
    extra = ((F.col("_fraction") <= F.col("cutoff")) | filler).cast("long")
    return (docs.withColumns({"_source": stratum(F.col("source")), "_fraction": mix_fraction(seed),
                              "size": word_count(F.col("text"))})
            .join(small, "_source")
            .withColumn("copies", F.col("whole") + extra)
            .drop("_source", "_fraction", "whole", "cutoff", "filler_size", "filler_cutoff"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    Null texts have no words and follow the copies of their source. Documents
    without a source form a source of their own. Rows equal in id and text are
    taken alike. An empty table gives an empty one.
    """
    needed = docs.select("doc_id", "source", "text")
    rest = [F.col(c) for c in docs.columns]
    packed = docs.select("doc_id", "source", "text", F.struct(*rest).alias("_row"))
    copies = with_copies(packed, plan_mix(needed, seed=seed), seed).filter(F.col("copies") > 0)
    repeated = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("_row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix as large as the corpus takes, with every source near its target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs, plan_mix(docs)).select("doc_id", "size", "source_size", "target",
                                                    (F.col("copies") * F.col("size")).cast("long").alias("taken"))
