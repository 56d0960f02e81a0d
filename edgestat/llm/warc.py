"""WARC archives written and read with Spark, and captures assembled from them.

Every page becomes a request, a response (or a revisit of an equal payload)
and a metadata record; request and metadata name the response they are
concurrent to. Files are gzip-compressed text written by Spark, so they work
on any file system that Spark can write to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 6_000
READ_BYTES = 8 << 20
DATE = "2024-03-04T00:00:00Z"
RECORD = (
    "record_id string, type string, target_uri string, concurrent_to string, refers_to string, payload_digest string, "
    "http_length long, fields map<string,string>, payload binary"
)


def _record(kind: str | Column, record_id: Column, uri: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit(f"WARC-Date: {DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        *headers,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return F.concat(lines, F.lit("\r\n\r\n"), block)


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a capture per row of ``pages`` to the new folder ``path``.

    Of rows with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the
    smallest id is stored in full, the others are revisits of it. Repetitions of
    that row are stored in full too. Null payloads are empty; a null id orders
    last and never stands for others. Blanks and control characters in a URL
    are percent-encoded; a null URL becomes ``about:blank``. An empty table gives
    no archives.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    uri = F.col(url_col).cast("string")
    for code in (*range(33), 127):
        uri = F.replace(uri, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"), F.col(id_col).cast("long").alias("number"),
        F.coalesce(uri, F.lit("about:blank")).alias("uri"), html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"),
    )
    shared = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min(F.struct(F.col("number").isNull(), "number", "row")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("first.number") != F.coalesce("number", F.lit(2**63 - 1)), F.lit(False)))
    name = lambda kind: F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("none")), F.lit(":"), F.col("row"), F.lit(f":{kind}>"))
    response = name("response")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    refers = F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first.number"), F.lit(":"), F.col("first.row"), F.lit(":response>")))
    profile = F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    records = F.array(
        _record("request", name("request"), F.col("uri"), [concurrent], "application/http; msgtype=request", F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(
            F.when(F.col("revisit"), "revisit").otherwise("response"), response, F.col("uri"), [digest, refers, profile],
            "application/http; msgtype=response", F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))),
        ),
        _record("metadata", name("metadata"), F.col("uri"), [concurrent], "application/warc-fields", F.concat(F.lit("page-id: "), F.coalesce("id", F.lit("")), F.lit("\r\n"))),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one compressed archive, by their content lengths."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _headers(file)
            block = file.read(int(head.get("content-length", 0)))
            fields, length, payload = {}, None, None
            if "application/http" in head.get("content-type", ""):
                inner = io.BytesIO(block)
                inner.readline()
                http = _headers(inner)
                length = int(http["content-length"]) if "content-length" in http else None
                payload = inner.read() if head.get("warc-type") == "response" else None
            elif head.get("content-type") == "application/warc-fields":
                fields = _headers(io.BytesIO(block))
            digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
            yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-concurrent-to"), head.get("warc-refers-to"), digest, length, list(fields.items()), payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record of the ``.gz`` archives in ``path``. Payloads may
    hold anything, record separators included."""
    types = [pa.string()] * 6 + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [part.split(" ")[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in _parse(content.as_py()):
                    held.append(record)
                    size += len(record[-1] or b"") + 500
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (or revisit), and the ``request``
    and ``metadata`` records concurrent to it, null where there is none. Records
    that belong to no response are left out."""
    whole = F.struct(*records.columns)
    parts = {"response": F.col("type").isin("response", "revisit"), "request": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    at = F.when(parts["response"], F.col("record_id")).otherwise(F.col("concurrent_to"))
    grouped = records.where(at.isNotNull()).groupBy(at.alias("at")).agg(*[F.first(F.when(own, whole), ignorenulls=True).alias(kind) for kind, own in parts.items()])
    return grouped.where("response is not null").drop("at")
