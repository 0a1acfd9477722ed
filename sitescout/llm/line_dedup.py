"""Line chunks: passages of one or more lines that repeat across the corpus are kept once.

A passage is a run of lines with a least size. From every line, the shortest
passage that starts there and the shortest that ends there are compared across
the corpus. Where they start and end depends on their own text alone, and
together they cover each longer passage from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranking import checkpointed

#: A passage has at least this size, in characters. A word counts as ``WORD_CHARS`` at least,
#: so more than 50 words are always a passage, and so is a long line of a script without blanks.
PASSAGE_CHARS = 200
WORD_CHARS = 4


def chunk_lines(text: Column) -> Column:
    """The text as an array of chunks, its lines: structs of ``text``.

    Joining the chunks' texts with line ends gives the text back. A null text has no chunks.
    """
    return F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("text")))


def _digest(text: Column | str) -> Column:
    """Half of the text's SHA-256 digest, 128 bits. Texts with equal digests are equal."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def _passages(docs: DataFrame) -> DataFrame:
    """``_digest`` and the chunks ``_from`` and ``_to`` of the shortest passages from and up to each line, by ``_key``."""
    # The outer form adds no filters on the array, for which Spark would cut the text again.
    lines = (docs.select("_key", F.posexplode_outer(F.split("text", "\n")).alias("_at", "_line"))
             .select("_key", "_at", F.rtrim("_line").alias("_line")).filter("_line != ''"))
    blanks = F.char_length("_line") - F.char_length(
        F.replace(F.replace("_line", F.lit(" "), F.lit("")), F.lit("\t"), F.lit("")))
    lines = lines.select("_key", "_at", _digest("_line").alias("_digest"),
                         F.greatest(F.char_length("_line"), (blanks + 1) * WORD_CHARS).cast("long").alias("_size"))
    document = Window.partitionBy("_key")
    placed = document.orderBy("_at")
    # Rows that share an id and a text count as one document.
    lines = (lines.withColumn("_before", F.lag("_at").over(placed)).filter("_before IS NULL OR _before != _at")
             .withColumn("_end", F.sum("_size").over(placed.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumns({"_start": F.col("_end") - F.col("_size"), "_digest": F.hex("_digest")}))
    after = document.orderBy("_start").rangeBetween(0, PASSAGE_CHARS - 1)
    before = document.orderBy("_end").rangeBetween(1 - PASSAGE_CHARS, 0)
    lines = (lines.withColumns({"_to": F.max("_at").over(after), "_after": F.max("_end").over(after) - F.col("_start"),
                                "_next": F.collect_list("_digest").over(after)})
             .withColumns({"_from": F.min("_at").over(before), "_before": F.col("_end") - F.min("_start").over(before),
                           "_last": F.collect_list("_digest").over(before)}))
    starting = F.when(F.col("_after") >= PASSAGE_CHARS, F.struct(
        _digest(F.array_join("_next", "")).alias("_digest"), F.col("_at").alias("_from"), F.col("_to").alias("_to")))
    # A passage that is the shortest from both ends is listed once.
    ending = F.when(F.col("_before") - F.col("_size") >= PASSAGE_CHARS, F.struct(
        _digest(F.array_join("_last", "")).alias("_digest"), F.col("_from").alias("_from"), F.col("_at").alias("_to")))
    return lines.select("_key", F.explode(F.array_compact(F.array(starting, ending))).alias("_p")).select("_key", "_p.*")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document, or the same one further up, has already.

    Passages are equal if their lines are, by SHA-256 digests, so that the texts
    themselves move only once, to lose their copies. The first copy by document
    id and position stays; blanks at the end of lines and
    blank lines between them are not compared. Adds ``removed_chunks``, the
    number of lines that went; all other columns stay as they are but for
    ``text``. A document that was nothing but repeated passages has an empty
    text, and a null text stays null. Rows that share an id and a text count as one document and are
    treated alike. A null id comes first.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash")))
    passages = checkpointed(_passages(keyed))
    place = F.struct("_key", "_from", "_to")
    repeated = (passages.groupBy("_digest").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_copies"))
                .filter("_copies > 1").select("_digest", "_first"))
    # A copy that overlaps the first one goes only from where that ends.
    start = F.when(F.col("_key") == F.col("_first._key"),
                   F.greatest("_from", F.col("_first._to") + 1)).otherwise(F.col("_from"))
    removed = (passages.join(repeated, "_digest").filter(place != F.col("_first"))
               .select("_key", F.explode(F.sequence(start, "_to")).alias("_at"))
               .groupBy("_key").agg(F.collect_set("_at").alias("_removed")))
    kept = F.get(F.transform(F.array(chunk_lines(F.col("text"))), lambda array: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(array) - 1), "_removed"), lambda i: F.get(array, i)["text"])), F.lit(0))
    # Blank lines alone are no text.
    left = F.get(F.transform(F.array(F.array_join(kept, "\n")), lambda t: F.when(t.rlike(r"\S"), t).otherwise("")), F.lit(0))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)
    return (keyed.join(removed, "_key", "left")
            .withColumns({"text": text, "removed_chunks": F.coalesce(F.size("_removed"), F.lit(0))})
            .select(*docs.columns, "removed_chunks"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and how many chunks went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_chunks(docs).select("doc_id", "removed_chunks", "text")
