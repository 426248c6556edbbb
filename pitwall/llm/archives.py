"""WARC archives in which a payload is stored once and later captures of it are revisit records.

Payload digests are dealt out without the payloads to find the first capture of
each. Pages then join that capture's id and become text records that Spark
writes; a record ends with two line ends, as the format asks. Archives are read
back whole and parsed by the lengths that the records state.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.session import new_output_dir
from pitwall.sources.tables import read_table

#: Records of one archive file.
FILE_RECORDS = 2000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def payload_digest(payload: pa.Array) -> pa.Array:
    return pa.array([_base32_sha1((x.as_py() or "").encode()) for x in payload], pa.string())


def _lines(*lines: Column | str) -> Column:
    return F.concat(*[x for line in lines for x in (F.lit(line) if isinstance(line, str) else line, F.lit("\r\n"))])


def _field(name: str, value: str | Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit("")), r"[\r\n]+", " "))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write each page as a record of gzipped WARC files in the new folder ``path``.

    Needs ``page_id``, ``url`` and ``html`` (null: an empty payload); other columns
    are ignored. Of pages with equal payloads of at least ``least_bytes`` the one
    with the smallest id becomes a response, the others revisit it. Rows that repeat
    an id get a record each, alike in type. A page without an id is always a response.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), payload_digest("html").alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    pages = pages.join(first, "digest").withColumn("bytes", F.octet_length("html"))
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False)) & (F.col("bytes") >= least_bytes)
    block = F.concat(
        _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8", _field("Content-Length", F.col("bytes").cast("string")), ""),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    original = F.concat(_field("WARC-Refers-To", F.format_string("<urn:page:%d>", "first_id")), F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\n"))
    head = F.concat(
        _lines(
            "WARC/1.1",
            F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
            _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
            f"WARC-Date: {date}",
            _field("WARC-Target-URI", "url"),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            "Content-Type: application/http; msgtype=response",
            _field("Content-Length", F.octet_length("_block").cast("string")),
        ),
        F.when(revisit, original).otherwise(""),
        F.lit("\r\n"),
    )
    records = pages.withColumn("_block", block).select(F.concat(head, F.col("_block")).alias("value"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
    writer.text(path)


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""

    def fields() -> dict[str, str]:
        lines = iter(lambda: archive.readline().rstrip(b"\r\n").decode(), "")
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    while archive.readline():
        head = fields()
        yield head, archive.read(int(head["content-length"]))
        archive.read(4)


def _number(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for content in (x for batch in batches for x in batch.column("content")):
        rows = []
        for head, block in records(gzip.open(io.BytesIO(content.as_buffer()))):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), _base32_sha1(payload)
            if head["warc-type"] == "revisit":
                size = int(http.lower().rpartition(b"content-length:")[2])
                digest = head["warc-payload-digest"].removeprefix("sha1:")
            refers_to = _number(head.get("warc-refers-to"))
            rows.append((_number(head["warc-record-id"]), head["warc-target-uri"], size, digest, head["warc-type"], refers_to))
        columns = zip(*rows, strict=True) if rows else [()] * len(names)  # the file of an empty partition holds no record
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``; size and digest are those of the full payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        _parsed, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to deduplicated archives and read the records back."""
    path = new_output_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("url")
