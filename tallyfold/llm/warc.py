"""Web archives (WARC 1.1): writing captures, reading records, assembling transactions.

Each capture is three records, a request, a response and its metadata, tied together by
WARC-Concurrent-To. A payload that another capture has too is stored once; the others
are revisit records that refer to it. Spark's own text writer produces the files: the
two line ends that close a WARC record are its line separator, so files are committed
like any other table and a lost task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.common import stored
from tallyfold.session import read_table, work_dir

LINE = "\r\n"
RECORD_END = LINE * 2
DIGEST = "sha1:"
HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
RECORD_FIELDS = [
    ("record_id", pa.string()),
    ("kind", pa.string()),
    ("concurrent_to", pa.string()),
    ("refers_to", pa.string()),
    ("target_uri", pa.string()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
    ("body", pa.string()),
]
RECORDS = "record_id string, kind string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, body string"


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column, date: str) -> Column:
    """Text of one record; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        *[F.concat(F.lit(f"{name}: "), value) for name, value in headers],
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), block)


def _uuid(*parts: Column) -> Column:
    """An identifier derived from values, so that other records can name it."""
    digest = F.md5(F.concat_ws("\0", *parts).cast("binary"))
    return F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def write_captures(pages: DataFrame, path: str, least_revisit: int = 1000, date: str = "2000-01-01T00:00:00Z", file_records: int = 5000) -> None:
    """Archive ``pages`` (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest page_id is stored in full and the others become revisits of it. Null payloads
    are empty. Pages without an id, and repeated rows of the largest, are stored in full."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    brief = own.where(F.octet_length("payload") >= least_revisit).select("page_id", "digest")
    shared = brief.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = brief.join(shared, "digest").where("page_id <> first").distinct()
    rows = own.join(revisits, ["page_id", "digest"], "left")

    number = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    capture = _uuid(F.lit("response"), number, F.col("digest"))
    link = F.concat(F.lit("<urn:uuid:"), capture, F.lit(">"))
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    again = F.col("first").isNotNull()
    request = _record(
        "request", _uuid(F.lit("request"), capture), [("WARC-Target-URI", uri), ("WARC-Concurrent-To", link)],
        "application/http; msgtype=request", F.concat_ws(LINE, F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1")), F.lit(LINE)), date,
    )
    response = _record(
        F.when(again, "revisit").otherwise("response"), capture,
        [
            ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", F.concat(F.lit(DIGEST), F.col("digest"))),
            ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:uuid:"), _uuid(F.lit("response"), F.col("first").cast("string"), F.col("digest")), F.lit(">")))),
        ],
        "application/http; msgtype=response", F.when(again, http).otherwise(F.concat(http, F.col("payload"))), date,
    )
    metadata = _record(
        "metadata", _uuid(F.lit("metadata"), capture), [("WARC-Target-URI", uri), ("WARC-Concurrent-To", link)],
        "application/json", F.to_json(F.struct("page_id", "url")), date,
    )
    text = F.concat_ws(RECORD_END, request, response, metadata).alias("value")
    rows.select(text).write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)


def parse_records(data: bytes, with_body: bool = False) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped (as a whole or record by record)."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data[:2] == b"\x1f\x8b":
            unzip = zlib.decompressobj(31)
            parts.append(unzip.decompress(data))
            data = unzip.unused_data
        data = b"".join(parts)
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        headers = {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, v in HEADER.findall(data, at, end)}
        stop = end + 4 + int(headers["content-length"])
        block = memoryview(data)[end + 4 : stop]
        kind = headers["warc-type"]
        digest, size, body = headers.get("warc-payload-digest"), None, None
        if kind in ("response", "revisit"):
            cut = data.find(b"\r\n\r\n", end + 4, stop)
            payload = memoryview(data)[cut + 4 : stop] if cut >= 0 else block
            if kind == "response":
                found = hashlib.sha1(payload).hexdigest()
                if digest and digest != DIGEST + found:
                    raise ValueError(f"record {headers['warc-record-id']} is damaged: its payload has another digest")
                digest, size = found, len(payload)
                body = str(payload, "utf-8", "replace") if with_body else None
            else:
                http = dict((k.strip().lower(), v) for k, v in HEADER.findall(data, end + 4, max(cut, end + 4)))
                digest, size = (digest or "").removeprefix(DIGEST) or None, int(http[b"content-length"]) if b"content-length" in http else None
        elif kind == "metadata":
            body = str(block, "utf-8", "replace")
        yield {
            "record_id": headers.get("warc-record-id"), "kind": kind, "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size, "body": body,
        }
        at = data.find(b"WARC/", stop)


def read_records(spark: SparkSession, path: str, with_body: bool = False) -> DataFrame:
    """All records of the WARC files in a folder. ``body`` has the text of metadata
    records, and with ``with_body`` that of responses."""
    schema = pa.schema(RECORD_FIELDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in parse_records(content.as_py(), with_body):
                    rows.append(record)
                    size += len(record["body"] or "") + 200
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``response``, ``request`` and
    ``metadata`` records that name it, null where there is none.

    Records meet on the capture they belong to: requests and metadata by their
    WARC-Concurrent-To, responses and revisits by their own id. Captures that repeat an id
    are paired in order and stay rows of their own."""
    belongs = F.when(F.col("kind").isin("response", "revisit"), F.col("record_id")).otherwise(F.col("concurrent_to"))
    record = F.struct("record_id", "kind", "refers_to", "target_uri", "payload_digest", "payload_bytes", "body")

    def those(name: str, *kinds: str) -> Column:
        return F.collect_list(F.when(F.col("kind").isin(*kinds), record)).alias(name)

    met = records.groupBy(belongs.alias("capture_id")).agg(those("response", "response", "revisit"), those("request", "request"), those("metadata", "metadata"))
    rows = met.where("capture_id is not null and size(response) > 0").select("capture_id", F.explode(F.arrays_zip("response", "request", "metadata")).alias("t"))
    return rows.select("capture_id", "t.*").where("response is not null")


def find_originals(captures: DataFrame, heavy: int = 1000) -> DataFrame:
    """``captures`` (capture_id, page_id, record_type, original) with ``refers_to``, the page
    whose response a revisit stands for; null for responses, and for revisits of a response
    that is not in the archives.

    Only revisits are looked up. A response that more than one in ``heavy`` revisits name is
    sent to them: there are fewer than ``heavy`` of these, however many copies they have."""
    revisits = captures.where("record_type = 'revisit'")
    named = revisits.groupBy("original").agg(F.count("*").alias("copies"))
    total = revisits.count()
    responses = captures.where("record_type = 'response'")
    pages = responses.groupBy(F.col("capture_id").alias("original")).agg(F.max("page_id").alias("refers_to"))
    often = F.broadcast(named.where(F.col("copies") * heavy > total).join(pages, "original", "left").drop("copies"))
    found = revisits.join(often, "original").unionByName(revisits.join(often, "original", "left_anti").join(pages, "original", "left"))
    return found.unionByName(responses.withColumn("refers_to", F.lit(None).cast("long")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture."""
    path = work_dir(spark, "warc")
    write_captures(read_table(spark, root, "pages"), path)
    captures = assemble_transactions(read_records(spark, path)).select(
        "capture_id",
        F.get_json_object("metadata.body", "$.page_id").cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.col("response.refers_to").alias("original"),
        F.get_json_object("metadata.body", "$.url").alias("url"),
    )
    return find_originals(stored(captures, "captures")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
