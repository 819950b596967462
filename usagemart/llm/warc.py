"""Web archives (WARC) with segmented records.

Writing: each page becomes an HTTP response with chunked transfer framing.  A
block longer than one segment is split into a first record and continuation
records.  A payload that several pages share is stored once; the others are
revisit records.  The text writer's line separator is the blank line that ends
a WARC record, so Spark writes real archive files to any file system.

Reading: records are parsed by their stated lengths, segments are grouped by
origin record and ordered by segment number, the total length is verified, and
the chunk framing is taken off again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table
from usagemart.sources.store import fresh_dir

#: Characters per HTTP chunk and per record segment.
CHUNK_CHARS = 8192
SEGMENT_CHARS = 32768
#: Payloads from this many bytes on are stored once and revisited.
REVISIT_BYTES = 0
#: Records per archive file, so that a reader holds files of bounded size.
RECORDS_PER_FILE = 5000

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "origin string, page_id long, kind string, segment int, total long, refers_to long, uri string, digest string, block binary"
PAYLOADS = "page_id long, uri string, record_type string, refers_to long, payload_digest string, payload binary"


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: five hexadecimal digits are four base32 digits."""
    digits = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.conv(F.substring(F.sha1(text), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def pieces(text: Column, chars: int) -> Column:
    """A string as an array of pieces of ``chars`` characters; the empty string has none."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))


def records(pages: DataFrame, segment_chars: int = SEGMENT_CHARS, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """The archive records of ``pages`` (page_id, url, html) as one string column ``value``.

    NULL html is an empty payload.  Of equal payloads, the page with the
    largest id holds the response.  Every row has a record of its own, also
    where rows repeat an id or a whole page.  Pages without an id never hold
    the payload for others.  Page ids are header fields beside the standard ones.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    owner = pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "uri")).alias("owner"))
    pages = pages.join(owner.select("digest", F.col("owner.page_id").alias("owner"), F.col("owner.uri").alias("owner_uri")), "digest", "left")
    revisit = F.coalesce(F.col("owner") != F.coalesce("page_id", F.col("owner") - 1), F.lit(False))
    chunks = F.transform(pieces(F.col("payload"), CHUNK_CHARS), lambda c: F.concat(F.hex(F.octet_length(c)), F.lit("\r\n"), c, F.lit("\r\n")))
    whole = F.concat(F.lit(HTTP_HEAD + "Transfer-Encoding: chunked" + END), F.array_join(chunks, ""), F.lit("0" + END))
    pages = pages.withColumn("revisit", revisit).withColumn("block", F.when(F.col("revisit"), F.lit(HTTP_HEAD + "\r\n")).otherwise(whole))
    pages = pages.withColumn("total", F.octet_length("block")).withColumn("segments", pieces(F.col("block"), segment_chars))
    # all segments of a row are written by the task that numbers it
    pages = pages.withColumn("record", F.concat(F.lit("<urn:record:"), F.monotonically_increasing_id().cast("string")))
    parts = pages.select("record", "page_id", "uri", "digest", "owner", "owner_uri", "revisit", "total", F.size("segments").alias("n"), F.posexplode("segments").alias("at", "part"))
    one_line = lambda uri: F.regexp_replace(uri, r"[\r\n]", " ")
    line = lambda name, value, when=None: (F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) if when is None
                                           else F.when(when, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise(F.lit("")))
    first, later, split = F.col("at") == 0, F.col("at") > 0, F.col("n") > 1
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat("record", F.when(later, F.concat(F.lit(":"), (F.col("at") + 1).cast("string"))).otherwise(F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", one_line("uri")),
        line("Page-ID", F.col("page_id").cast("string"), F.col("page_id").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        line("WARC-Profile", F.lit(REVISIT_PROFILE), F.col("revisit")),
        line("WARC-Refers-To-Target-URI", one_line("owner_uri"), F.col("revisit")),
        line("Refers-To-Page-ID", F.col("owner").cast("string"), F.col("revisit")),
        line("WARC-Segment-Number", (F.col("at") + 1).cast("string"), split),
        line("WARC-Segment-Origin-ID", F.concat("record", F.lit(">")), later),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), later & (F.col("at") + 1 == F.col("n"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("part").cast("string")))
    return parts.select(F.concat(head, F.lit("\r\n"), F.col("part")).alias("value"))


def write_archives(pages: DataFrame, path: str, **options) -> None:
    """Write compressed archive files of ``pages`` under a new folder ``path``."""
    records(pages, **options).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one uncompressed archive, in the columns of ``RECORDS``."""
    while version := archive.readline():
        if not version.strip():
            continue  # the blank lines that end a record
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (header := archive.readline()) not in (b"\r\n", b""):
            name, _, value = header.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        if len(block := archive.read(size)) != size:
            raise ValueError("archive ends within a record")
        number = lambda name: int(fields[name]) if name in fields else None
        yield (fields.get("warc-segment-origin-id", fields["warc-record-id"]), number("page-id"), fields["warc-type"], number("warc-segment-number") or 0,
               number("warc-segment-total-length"), number("refers-to-page-id"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"), block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under ``path``, one row each."""
    schema = pa.schema([("origin", pa.string()), ("page_id", pa.int64()), ("kind", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                        ("refers_to", pa.int64()), ("uri", pa.string()), ("digest", pa.string()), ("block", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                with gzip.open(io.BytesIO(memoryview(content.as_buffer())), "rb") as archive:
                    for row in parse(archive):
                        rows.append(row)
                        held += len(row[-1])
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, RECORDS)


def unchunk(body: bytes) -> bytes:
    """Take off chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        at = end + 4 + size


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived row with its payload, segments put together again.

    Only segmented records are shuffled, grouped by origin record.  A missing
    segment, a wrong total length or a wrong digest is an error.  A revisit
    has no payload of its own (NULL) but names the page that holds it.
    Archives are those of one ``write_archives`` call, whose record ids differ.
    """
    found = read_records(spark, path)
    split = found.where("segment > 0").groupBy("origin").agg(
        F.max("page_id").alias("page_id"), F.max_by("kind", -F.col("segment")).alias("kind"), F.max("total").alias("total"), F.max("refers_to").alias("refers_to"), F.max("uri").alias("uri"), F.max("digest").alias("digest"),
        F.transform(F.array_sort(F.collect_set(F.struct("segment", "block"))), lambda s: s.block).alias("blocks"))
    single = found.where("segment = 0").select("origin", "page_id", "kind", F.octet_length("block").cast("long").alias("total"), "refers_to", "uri", "digest", F.array("block").alias("blocks"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(start, 200).to_pylist():
                    block = b"".join(row["blocks"])
                    if len(block) != row["total"]:
                        raise ValueError(f"{row['origin']}: {len(block)} bytes of {row['total']}")
                    head, _, body = block.partition(b"\r\n\r\n")
                    payload = None if row["kind"] == "revisit" else unchunk(body) if b"chunked" in head else body
                    digest = row["digest"].removeprefix("sha1:")
                    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{row['origin']}: wrong digest")
                    rows.append((row["page_id"], row["uri"], row["kind"], row["refers_to"], digest, payload))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["page_id", "uri", "record_type", "refers_to", "payload_digest", "payload"])

    return single.unionByName(split).mapInArrow(run, PAYLOADS)


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    found = read_payloads(spark, path).select("page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    sizes = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return found.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
