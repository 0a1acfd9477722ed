"""Hard negatives: rows of another label that are almost as similar to an anchor as its positives.

All rows are written as Parquet blocks in the order of a Hilbert curve, so that
close vectors share a block. A zone map holds each block's smallest and largest
value in every dimension. Interval arithmetic turns these into bounds on an
anchor's score with any row of the block, and an anchor reads only blocks whose
bounds meet a window of scores that it looks for. Blocks are left out only if they
can't hold a result, so results are exact whatever the data; how many are left
out depends on how well the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, run_folder

#: A block has about so many rows.
BLOCK_ROWS = 8192
#: All tasks get the zone maps: at most so many numbers of 8 bytes. Beyond that, blocks grow, and are searched in parts.
ZONE_VALUES = 1 << 19
#: So many anchors search a block in one task.
TILE_ANCHORS = 16384
#: So many scores are held at a time.
SCORES = 1 << 22
#: The curve runs through the dimensions of widest spread, each cut into 2 ** BITS cells.
CURVE_DIMENSIONS = 15
BITS = 4

LEAST, MOST = -(1 << 53), 1 << 53


@dataclass(frozen=True)
class Rule:
    """For each of an anchor's best ``positives``: the best ``negatives`` with ``low`` to ``high`` percent of its score."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell numbers, which have ``bits`` bits; the key needs 63 at most.

    After Skilling's transform, the key takes the highest bit of every dimension first.
    """
    x = cells.T.astype(np.int64)
    for low in ((1 << k) - 1 for k in range(bits - 1, 0, -1)):
        for row in x:
            inverted = (row & (low + 1)) != 0
            swapped = np.where(inverted, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(inverted, low, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[-1])
    for k in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> k & 1, (1 << k) - 1, 0)
    key = np.zeros_like(turned)
    for k in range(bits - 1, -1, -1):
        for row in x ^ turned:
            key = key << 1 | row >> k & 1
    return key


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def quantize(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the components times ``scale``, rounded down.

    Rows without id or label, and those with a missing or infinite component or
    no vector, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)
                                                   .cast("double")).alias("vector")))


@dataclass
class Blocks:
    """Candidate rows in Parquet blocks, and the zone maps of these: ``low`` and ``high`` of each block and dimension."""

    rows: DataFrame
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parts: int

    @property
    def dimensions(self) -> int:
        return self.low.shape[1]


def write_blocks(vectors: DataFrame) -> Blocks | None:
    """Write the rows in blocks along the curve; None without rows. Shorter vectors are filled up with zeros."""
    spark = vectors.sparkSession
    count, dimensions = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not dimensions:
        return None
    missing = F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("vector"))
    filled = vectors.withColumn("vector", F.concat("vector", missing))

    def zones(rows: DataFrame | object) -> DataFrame:
        return rows.agg(Summarizer.metrics("min", "max", "variance").summary(array_to_vector("vector")).alias("zone"))

    whole = zones(filled).first().zone
    first, last = whole["min"].toArray(), whole["max"].toArray()
    widest = np.argsort(-whole["variance"].toArray(), kind="stable")[:CURVE_DIMENSIONS]
    size = np.maximum(last - first, 1)[widest] * (1 + 1e-9) / (1 << BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), dimensions)[:, widest] - first[widest]) // size
            yield batch.append_column("key", pa.array(hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS)))

    blocks = max(1, min(-(-count // BLOCK_ROWS), ZONE_VALUES // (2 * dimensions)))
    schema = f"vec_id long, label {dict(filled.dtypes)['label']}, vector array<double>, key long"
    folder = run_folder(spark, "vector-blocks")
    (filled.mapInArrow(place, schema).repartitionByRange(blocks, "key", "vec_id")
     .withColumn("block", F.spark_partition_id()).drop("key").write.parquet(folder))
    rows = spark.read.parquet(folder)
    maps = sorted(zones(rows.groupBy("block")).collect(), key=lambda r: r.block)
    return Blocks(rows, np.array([r.block for r in maps]), np.array([r.zone["min"].toArray() for r in maps]),
                  np.array([r.zone["max"].toArray() for r in maps]), -(-count // (blocks * BLOCK_ROWS)))


def choose_blocks(anchors: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``block``: one row for each block that may hold a score in one of the anchor's ``windows``."""
    zones = anchors.sparkSession.sparkContext.broadcast((blocks.numbers, blocks.low, blocks.high))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, low, high = zones.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                vectors = _matrix(batch.column("vector"), low.shape[1])
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                meets = np.zeros(most.shape, bool)
                windows = batch.column("windows")
                anchor = np.repeat(np.arange(batch.num_rows), windows.value_lengths().to_numpy(zero_copy_only=False))
                bounds = windows.flatten()
                for k, a, b in zip(anchor, bounds.field("low").to_numpy(), bounds.field("high").to_numpy()):
                    meets[k] |= (a <= b) & (most[k] >= a) & (least[k] <= b)
                row, block = np.nonzero(meets)
                yield batch.take(pa.array(row)).append_column("block", pa.array(numbers[block].astype(np.int32)))

    fields = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes)
    return anchors.mapInArrow(choose, f"{fields}, block int")


def search(anchors: DataFrame, blocks: Blocks, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows for each window of each anchor: ``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``.

    ``anchors`` has a row for each ``block`` to search. Only rows of the anchor's
    label count, or only others. Higher scores come first, then smaller ids.
    """
    dimensions = blocks.dimensions
    tiles = -(-anchors.select("vec_id").distinct().count() // TILE_ANCHORS)
    placed = (anchors.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles or 1)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks.parts - 1)))))
    wanted = checkpointed(placed.select("block", "tile").distinct()).toDF("block", "for_tile")
    needed = [r.block for r in wanted.select("block").distinct().collect()]
    rows = (blocks.rows.filter(F.col("block").isin(needed)).join(wanted, "block")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks.parts)).cast("int")))

    def best(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            vectors, others = (_matrix(t["vector"], dimensions) for t in (left, right))
            # Whole numbers below 2 ** 24 are exact in single precision.
            small = np.abs(vectors).max() * np.abs(others).max() * dimensions < 1 << 24
            vectors, others = (m.astype(np.float32 if small else np.float64) for m in (vectors, others))
            step = max(1, SCORES // len(ids))
            for at in range(0, left.num_rows, step):
                some = left.slice(at, step)
                own, label = some["vec_id"].to_numpy(), some["label"].to_numpy()
                scores = vectors[at: at + step] @ others.T
                fits = ((labels == label[:, None]) == same_label) & (ids != own[:, None])
                scores[~fits] = -np.inf
                windows = some["windows"].to_pylist()
                for w in range(max(map(len, windows))):
                    low, high = (np.array([x[w][end] if w < len(x) else default for x in windows], float)[:, None]
                                 for end, default in (("low", MOST), ("high", LEAST)))
                    inside = np.where((scores >= low) & (scores <= high), scores, -np.inf)
                    for _ in range(most):
                        top = inside.argmax(axis=1)  # the first of equal scores, so the smallest id
                        score = inside[np.arange(len(own)), top]
                        ok = score > -np.inf
                        if not ok.any():
                            break
                        found.append((own[ok], np.full(ok.sum(), w), ids[top[ok]], score[ok].astype(np.int64)))
                        inside[np.arange(len(own)), top] = -np.inf
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "window", "vec_id", "score"), columns)})

    keys = ["block", "tile", "part"]
    found = (placed.select(*keys, "vec_id", "label", "vector", "windows").groupBy(*keys)
             .cogroup(rows.select("block", "for_tile", "part", "vec_id", "label", "vector")
                      .groupBy("block", "for_tile", "part"))
             .applyInArrow(best, "anchor_id long, window long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, rule: Rule = Rule()) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, whole numbers as doubles;
    scores are inner products and exact up to 2 ** 53. An anchor's positives are the
    best rows of its label other than itself. Of equal scores, the smaller id comes
    first. Windows of positives with negative scores are empty. If an id repeats,
    its smallest row is the anchor. Without rows the result is empty.
    """
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    blocks = write_blocks(vectors)
    if blocks is None:
        return vectors.sparkSession.createDataFrame([], result)

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = checkpointed(blocks.rows.filter(is_anchor).groupBy("vec_id")
                           .agg(F.min(F.struct("label", "vector", "block")).alias("_row")).select("vec_id", "_row.*"))
    # The anchor's own block tells how good its positives are at least.
    everything = F.array(window(F.lit(LEAST), F.lit(MOST)))
    near = (search(anchors.withColumn("windows", everything), blocks, True, rule.positives)
            .filter(F.col("rank") == rule.positives).select(F.col("anchor_id").alias("vec_id"), "score"))
    anchors = anchors.drop("block")
    looking = anchors.join(near, "vec_id", "left").withColumn(
        "windows", F.array(window(F.coalesce("score", F.lit(LEAST)), F.lit(MOST)))).drop("score")
    positives = checkpointed(search(choose_blocks(looking, blocks), blocks, True, rule.positives))

    share = {end: F.col("score") * percent / 100 for end, percent in (("low", rule.low), ("high", rule.high))}
    windows = (positives.select("anchor_id", "rank", window(F.ceil(share["low"]), F.floor(share["high"])).alias("w"))
               .groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "w"))), lambda x: x["w"]).alias("windows")))
    found = search(choose_blocks(anchors.join(windows, "vec_id"), blocks), blocks, False, rule.negatives)
    return (found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"),
                                   F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
