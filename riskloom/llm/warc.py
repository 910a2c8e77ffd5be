"""WARC archives without repeated payloads: later copies become revisit records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.store import scratch
from riskloom.sources.tables import read_parquet

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload binary"


def base32(sha1: F.Column) -> F.Column:
    """A SHA-1 in hexadecimal digits as the 32 upper-case letters and digits that WARC tools expect."""
    letters = []
    for part in range(4):  # 40 bits at a time are ten digits, or eight letters
        number = F.conv(F.substring(sha1, 10 * part + 1, 10), 16, 10).cast("long")
        for bits in range(35, -1, -5):
            place = F.shiftright(number, bits).bitwiseAND(31) + 1
            letters.append(F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), place, F.lit(1)))
    return F.concat(*letters)


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files below ``path``.

    Of equal payloads of at least ``least`` bytes, the one with the smallest
    page_id is a response; the others are revisit records that refer to it and
    carry no payload.  Only digests are grouped; each group is reduced before it
    is joined.  Records end where Spark's text writer puts its separator, so
    files are committed as any other table's and survive lost executors.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    headers = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    firsts = headers.filter(F.col("size") >= least).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.filter("copies > 1").select(F.col("sha1").alias("_sha1"), "first")
    rows = rows.join(firsts, (F.col("sha1") == F.col("_sha1")) & (F.col("size") >= least), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size"),
                    F.lit(LINE * 2))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), name(F.col("page_id")), F.lit(f"{LINE}WARC-Target-URI: "), F.col("uri"),
        F.lit(f"{LINE}WARC-Date: {now}{LINE}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Refers-To: "), name(F.col("first")), F.lit(f"{LINE}WARC-Profile: {PROFILE}"))
               ).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length(http) + body,
        F.lit(LINE * 2), http)
    record = F.concat(head.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    rows.withColumn("digest", base32(F.col("sha1"))).select(record.cast("string").alias("value")).write.option(
        "lineSep", LINE * 2).option("compression", "gzip").text(path)


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces between separators together again by each record's Content-Length."""
    held: list[bytes] = []
    fields: dict[bytes, bytes] = {}
    missing = extra = 0  # bytes that the record still needs, and bytes of its separator that the next piece starts with
    for batch in batches:
        rows = []
        for piece in batch.column(0):
            data = (piece.as_py() or b"")[extra:]
            extra = 0
            if not fields:
                if data:
                    fields = dict(line.split(b": ", 1) for line in data.split(b"\r\n")[1:])
                    missing, held = int(fields[b"Content-Length"]), []
                continue
            missing -= len(data) + 4
            held.append(data)
            if missing < 0:  # above -4, the payload ends in a line break that was taken for half a separator
                extra = 4 + missing
                payload = b"\r\n\r\n".join(held[1:]) + b"\r\n\r\n"[:extra]
                kind, digest = fields[b"WARC-Type"].decode(), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                stated = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
                if kind == "response" and digest != stated:
                    raise ValueError(f"the payload of {fields[b'WARC-Record-ID']!r} does not match its digest")
                refers = fields.get(b"WARC-Refers-To")
                rows.append((fields[b"WARC-Record-ID"].decode(), fields[b"WARC-Target-URI"].decode(), kind,
                             refers and refers.decode(), stated, payload))
                fields = {}
        names = ["record_id", "uri", "record_type", "refers_to", "payload_digest", "payload"]
        kinds = [pa.string()] * 5 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that :func:`write_archives` wrote: ids, types, digests and own payloads.

    Gzipped files are read from start to end by one task each, one record in
    memory at a time.  Payloads of responses are checked against their digests.
    """
    pieces = spark.read.option("lineSep", LINE * 2).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(records, RECORD)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and resolve each revisit record to its original response."""
    path = scratch(spark)
    write_archives(read_parquet(spark, folder, "pages").select("page_id", "url", "html"), path)
    page = lambda column: F.regexp_extract(column, "<urn:page:(.*)>", 1).try_cast("long")
    found = read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"))
    originals = found.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("bytes"))
    resolved = found.join(originals.distinct(), ["refers_to", "payload_digest"], "left")
    size = F.when(F.col("record_type") == "revisit", F.col("bytes")).otherwise(F.col("own_bytes"))
    return resolved.select("page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
