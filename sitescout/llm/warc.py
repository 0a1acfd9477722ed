"""Deduplicated WARC archives: repeated payloads are stored once and revisited."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

#: Payloads below this size are stored again, as a revisit record would save little.
MIN_REVISIT_BYTES = 1000
#: Archives stay small enough for one task to hold: about 20 MB of usual pages.
RECORDS_PER_ARCHIVE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record's own URN. It depends on the page alone, so a repeated task writes the same one."""
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)


def write_deduplicated(pages: DataFrame, path: str, written_at: dt.datetime | None = None) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` as WARC 1.1 files below ``path``.

    Of equal payloads of at least 1000 bytes, the page with the largest id is a
    response record with the payload; the others are revisit records that name
    it. All other pages are responses. Only ids and digests are grouped by
    digest. A null html is an empty payload, a null id gives way to any other,
    and rows equal in full are written as often as they occur.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("_payload"), F.sha1(payload).alias("_digest"))
    originals = (digested.filter(F.octet_length("_payload") >= MIN_REVISIT_BYTES)
                 .groupBy("_digest").agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > 1).drop("_n"))
    revisits = F.col("_original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_original"))
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    digest = F.concat(F.lit("sha1:"), F.col("_digest"))
    length = F.lit(len(HTTP_HEAD)) + F.octet_length("_payload")
    common = [("WARC-Record-ID", _record_id(F.col("page_id"), F.col("_digest"))), ("WARC-Date", F.lit(date)),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", digest), ("Page-ID", F.col("page_id")),
              ("Content-Type", F.lit("application/http;msgtype=response"))]
    response = F.concat(_headers(("WARC-Type", F.lit("response")), *common, ("Content-Length", length)),
                        F.lit(RECORD_END + HTTP_HEAD), F.col("_payload"))
    revisit = F.concat(_headers(("WARC-Type", F.lit("revisit")), *common, ("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                ("WARC-Refers-To", _record_id(F.col("_original"), F.col("_digest"))),
                                ("Content-Length", F.lit(len(HTTP_HEAD)))), F.lit(RECORD_END + HTTP_HEAD))
    (digested.join(originals, "_digest", "left").select(F.when(revisits, revisit).otherwise(response))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive: header fields with names in lower case, and the payload under ``payload``."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        record = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start, at = end + 4, end + 4 + int(record["content-length"])
        if record.get("content-type", "").startswith("application/http"):
            start = content.index(b"\r\n\r\n", start, at) + 4
        yield record | {"payload": memoryview(content)[start:at]}
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``: its headers, and size and SHA-1 of the payload it holds."""
    schema = ("record_id string, record_type string, page_id long, refers_to_record string, "
              "payload_bytes long, payload_digest string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [(r.get("warc-record-id"), r["warc-type"], int(r["page-id"]) if "page-id" in r else None,
                         r.get("warc-refers-to"), len(r["payload"]), hashlib.sha1(r["payload"]).hexdigest())
                        for r in parse_archive(content.as_py())]
                names = ("record_id", "record_type", "page_id", "refers_to_record", "payload_bytes", "payload_digest")
                kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record, revisits with size and digest of the payload they refer to and its page's id.

    A revisit whose original is not among the records keeps nulls there.
    """
    originals = (records.filter(F.col("record_type") == "response")
                 .select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                         F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
                 .dropDuplicates(["refers_to_record"]))
    is_revisit = F.col("record_type") == "revisit"
    # A response looks up itself: a null key would send all of them to one task.
    keyed = records.withColumn("refers_to_record", F.when(is_revisit, F.col("refers_to_record"))
                               .otherwise(F.col("record_id")))
    return keyed.join(originals, "refers_to_record", "left").select(
        "page_id", F.when(is_revisit, F.col("_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(is_revisit, F.col("_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(is_revisit, F.col("refers_to")).alias("refers_to"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, then read every page's payload back."""
    path = run_folder(spark, "archives")
    write_deduplicated(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return resolve_revisits(read_records(spark, path))
