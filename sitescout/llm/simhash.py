"""SimHash fingerprints of texts, and the groups of texts whose fingerprints differ in a few bits.

A fingerprint has 64 bits in two segments of 32. If two fingerprints differ in at
most two bits, they agree in a segment, or differ in one bit of each. So every
fingerprint is listed under both segments, and looks for partners under its own
segments and under all codes one bit away from its first: a small Hamming ball.
What it finds is kept if the whole fingerprints are close enough.

Near copies crowd under the same code. There, fingerprints go by the ball of
radius one around the whole of them instead: two of them link exactly if these
balls meet, and no more than 65 fingerprints can meet in one code. The work thus
grows with the number of fingerprints, never with the square of a crowd.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import checkpointed
from . import words

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link if they differ in at most so many bits. The two segments are made for this number.
MAX_BITS = 2
#: More fingerprints than this under one segment are a crowd.
CROWD = 64
#: So many hashes are unpacked to bits at a time.
BLOCK = 1 << 16

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_FIRST = 0xFFFFFFFF00000000 - (1 << 64)  # the first segment's bits, as a signed number
_SECOND = 0xFFFFFFFF


def shingle_hashes(text: bytes) -> np.ndarray:
    """The hashes of all runs of three words, repeats included; fewer words form one run."""
    found = text.translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    n = max(1, len(found) - SHINGLE_WORDS + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(found) - n:].tolist())), np.uint64, n)


def fingerprint(text: bytes) -> int:
    """The 64 bits that are set in over half of the text's shingle hashes; zero without words."""
    hashes = shingle_hashes(text).astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = sum((np.unpackbits(hashes[at: at + BLOCK], axis=1).sum(axis=0, dtype=np.int64)
                 for at in range(0, len(hashes), BLOCK)), np.zeros(64, np.int64))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row``, a struct of ``columns``, and ``result.fingerprint`` of each whole ``text``. Null counts as empty."""
    return words.map_texts(docs, columns, lambda texts: {"fingerprint": pa.array(map(fingerprint, texts), pa.int64())},
                           "fingerprint long")


def _flipped(code: Column, bits: range) -> Column:
    """The codes that differ from ``code`` in one of the bits."""
    return F.transform(F.array(*[F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in bits]),
                       lambda bit: code.bitwiseXOR(bit))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with a chain of close ones between them.

    ``prints`` has every ``fingerprint`` once.
    """
    own = F.col("fingerprint")
    first, second = own.bitwiseAND(F.lit(_FIRST)), own.bitwiseAND(F.lit(_SECOND))

    def place(segment: int, code: Column) -> Column:
        return F.struct(F.lit(segment).alias("segment"), code.alias("code"))

    listed = prints.select("fingerprint", F.explode(F.array(place(1, first), place(2, second))).alias("place"))
    crowds = listed.groupBy("place").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > CROWD)
    # Of two codes one bit apart, the one that has the bit looks for the other.
    ball = F.filter(_flipped(first, range(32, 64)), lambda code: code.bitwiseAND(F.bitwise_not(first)) == 0)
    looking = prints.select("fingerprint", F.explode(F.concat(
        F.array(place(1, first), place(2, second)), F.transform(ball, lambda code: place(1, code)))).alias("place"))
    looking = checkpointed(looking.join(crowds, "place", "left"))

    found = (looking.filter("_n IS NULL").alias("x").join(listed.alias("y"), "place")
             .filter((F.col("x.fingerprint") != F.col("y.fingerprint"))
                     & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= MAX_BITS))
             .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")))
    crowded = looking.filter("_n IS NOT NULL").select("fingerprint").distinct()
    meeting = (crowded.select("fingerprint", F.explode(F.concat(F.array(own), _flipped(own, range(64)))).alias("code"))
               .groupBy("code").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1)
               .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a != b"))
    return found.union(meeting).distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``doc_id`` and ``text``.

    The fingerprint has 16 hexadecimal digits. The component is the smallest
    document id that links reach, the document's own included; texts without
    words have fingerprint zero and link like any other. Equal fingerprints are
    compared once. Rows without an id have no links and a null component.
    """
    known = checkpointed(add_fingerprints(docs, ["doc_id"]).select("row.doc_id", "result.fingerprint"))
    prints = checkpointed(known.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    linked = components(close_pairs(prints.select("fingerprint")))
    grouped = (prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = (grouped.join(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
             .select("fingerprint", "component_id"))
    return known.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most two of their 64 bits."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
