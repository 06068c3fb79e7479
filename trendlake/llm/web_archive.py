"""Web pages written to WARC files and read back.

A page's response is stored with HTTP headers and a chunked body. Pages with
an equal payload are stored once, and the others become revisit records.
Long blocks are split into segments: a first record and continuation records
that name it as their origin. Reading groups the segments by origin, orders
them by number, checks the total length and decodes the chunks.

Files are written and read by Spark's text source, so any store that Spark
reaches will do. Records are found by their first line, ``WARC/1.1``. A
chunk boundary is put inside that mark wherever a payload contains it, so the
mark never occurs in stored content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MARK = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
SEGMENT_CHARS = 65_536
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + BLANK


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    digits = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record up to its block's last byte; empty headers are left out."""
    lines = F.concat_ws("\r\n", F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
                        F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
                        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(lines, F.lit(BLANK), block)


def _urn(page_id: Column, part: Column | None = None) -> Column:
    pieces = [F.lit("<urn:page:"), page_id.cast("string")]
    return F.concat(*pieces, *([F.lit(":"), part.cast("string")] if part is not None else []), F.lit(">"))


def write_archive(pages: DataFrame, path: str, segment_chars: int = SEGMENT_CHARS, least_revisit_bytes: int = 0) -> None:
    """Write one response or revisit record per page to new, compressed WARC files under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL html is an empty
    payload and NULL url leaves the target out. Of the pages with an equal
    payload of at least ``least_revisit_bytes``, the one with the largest id
    holds it. Pages without an id are left out, since no record can name them.
    """
    stored = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    stored = stored.withColumn("digest", payload_digest(F.col("payload")))
    shared = (stored.where(F.octet_length("payload") >= least_revisit_bytes).groupBy(F.col("digest").alias("shared_digest"))
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("uses")).where("uses > 1").drop("uses"))
    # Few payloads hold the mark, and only those need the slower search for places to split.
    chunks = F.filter(F.when(F.contains("payload", F.lit(MARK)), F.split("payload", r"(?<=WARC/1)(?=\.1\r\n)"))
                      .otherwise(F.array("payload")), lambda c: c != "")
    framed = F.concat(F.array_join(F.transform(chunks, lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n"))), ""), F.lit("0" + BLANK))
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("page_id"))
    known = (stored.join(shared, F.col("digest") == F.col("shared_digest"), "left")
             .select("page_id", "url", "digest", F.when(revisit, F.col("holder")).alias("holder"),
                     F.octet_length("payload").alias("size"),
                     F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), framed)).alias("block")))
    several = F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.length("block") - 1) / segment_chars), F.lit(0)).cast("int")),
                           lambda n: F.struct((n + 1).alias("number"), F.substr(F.col("block"), n * segment_chars + 1,
                                                                               F.lit(segment_chars)).alias("part")))
    segments = F.when(F.octet_length("block") <= segment_chars, F.array(F.struct(
        F.lit(1).alias("number"), F.col("block").alias("part")))).otherwise(several)
    split = known.select("*", F.size(segments).alias("parts"), F.explode(segments).alias("segment")).select(
        "page_id", "url", "digest", "holder", "size", "parts", "segment.*", F.octet_length("block").alias("total"))
    header = lambda name, value: F.concat(F.lit(name + ": "), value.cast("string"))
    first = _record(
        F.when(F.col("holder").isNull(), "response").otherwise("revisit"), _urn(F.col("page_id")),
        [header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
         header("WARC-Refers-To", _urn(F.col("holder"))),
         header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
         header("WARC-Payload-Length", F.col("size")),
         F.when(F.col("parts") > 1, F.lit("WARC-Segment-Number: 1"))], F.col("part"))
    later = _record(
        "continuation", _urn(F.col("page_id"), F.col("number")),
        [header("WARC-Segment-Origin-ID", _urn(F.col("page_id"))), header("WARC-Segment-Number", F.col("number")),
         F.when(F.col("number") == F.col("parts"), header("WARC-Segment-Total-Length", F.col("total")))], F.col("part"))
    (split.select(F.when(F.col("number") == 1, first).otherwise(later).alias("value"))
     .write.option("lineSep", BLANK).option("compression", "gzip").text(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each response's segments, check them, and follow the chunk sizes to its payload."""
    for batch in batches:
        payloads = []
        for numbers, blocks, total in zip(*(batch.column(n).to_pylist() for n in ("numbers", "blocks", "total"))):
            data = b"".join(blocks)
            if numbers != list(range(1, len(numbers) + 1)) or total not in (None, len(data)):
                raise ValueError(f"segments {numbers} with {len(data)} of {total} bytes are not a whole record")
            at, body = data.index(b"\r\n\r\n") + 4, []
            while at < len(data):
                end = data.index(b"\r\n", at)
                size = int(data[at:end], 16)
                if not size:
                    break
                body.append(data[end + 2:end + 2 + size])
                at = end + 4 + size
            payloads.append(b"".join(body))
        names = [n for n in batch.schema.names if n not in ("numbers", "blocks", "total")]
        yield pa.record_batch([*(batch.column(n) for n in names), pa.array(payloads, pa.binary())],
                              names=[*names, "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives under ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` as the record states them, and
    ``payload`` (binary; empty for a revisit, whose payload its ``refers_to``
    holds). A record with missing or short segments raises an error.
    """
    head = F.substring_index("value", BLANK, 1)
    records = (spark.read.option("lineSep", MARK).text(path).where("value != ''").withColumn("head", head)
               .select(F.str_to_map("head", F.lit("\r\n"), F.lit(": ")).alias("h"), F.col("value").cast("binary").alias("raw"),
                       (F.octet_length("head") + len(BLANK) + 1).alias("begin")))
    header = lambda name: F.col("h")[name]
    page_of = lambda urn: F.regexp_extract(urn, r"<urn:page:(-?\d+)", 1)
    fields = records.select(
        F.coalesce(header("WARC-Segment-Origin-ID"), header("WARC-Record-ID")).alias("origin"),
        F.coalesce(header("WARC-Segment-Number"), F.lit("0")).cast("int").alias("number"),
        header("WARC-Segment-Total-Length").cast("long").alias("total"),
        header("WARC-Target-URI").alias("url"), header("WARC-Type").alias("record_type"),
        page_of(header("WARC-Refers-To")).try_cast("long").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.substr(F.col("raw"), F.col("begin"), header("Content-Length").cast("int")).alias("block"))
    stated = ["url", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    whole = fields.where("number = 0").select(
        "origin", *stated, "total", F.array(F.lit(1)).alias("numbers"), F.array("block").alias("blocks"))
    parts = (fields.where("number > 0").groupBy("origin")
             .agg(F.array_sort(F.collect_list(F.struct("number", *stated, "total", "block"))).alias("parts"))
             .select("origin", *(F.col("parts")[0][n].alias(n) for n in stated),
                     F.element_at("parts", -1)["total"].alias("total"),
                     F.col("parts")["number"].alias("numbers"), F.col("parts")["block"].alias("blocks")))
    pages = whole.unionByName(parts).select(page_of(F.col("origin")).cast("long").alias("page_id"), *stated,
                                            "total", "numbers", "blocks")
    return pages.mapInArrow(_decode, "page_id long, url string, record_type string, refers_to long, "
                                     "payload_digest string, payload_bytes long, payload binary")
