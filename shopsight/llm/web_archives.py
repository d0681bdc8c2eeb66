"""Web archives: pages written as WARC files and read back as captures.

A capture is a transaction of several records: what was asked for (request),
what came (response, or revisit if an earlier response holds the same payload)
and notes about it (metadata). Each record names the others it belongs to by
its concurrent-to identifiers; reading joins them through those and gives one
nested row for each capture.

Spark's text writer and reader move the bytes, since records are separated by a
fixed string, so archives can lie in any store that Spark reaches. A payload
may hold that string too: the reader puts a file's pieces together again and
goes by each record's length. It keeps one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends a record, and also parts headers from what follows them.
GAP = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("type string, record_id string, concurrent_to array<string>, refers_to string, url string, date string, "
          "headers string, payload binary, payload_bytes long, payload_digest string")


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_urn(kind: str, *parts: Column) -> Column:
    """An identifier that follows from what a record holds, so a task that runs again writes the same one."""
    key = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *[p.cast("string").alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record's text; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v) for k, v in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(GAP), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write a request, a response and a metadata record for every page to ``folder``, which must not exist yet.

    Of equal payloads of at least ``least_bytes``, the page with the smallest
    id has the response and the others get a revisit record, which refers to it
    and leaves the payload out. Null html is an empty payload; a null url is
    left out, as is a null id, which never wins against another. Rows that agree
    in id, url and html are one capture. Other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumns({"content": F.sha2("payload", 256), "response_id": record_urn("response", F.col("page_id"), F.col("url"), F.sha2("payload", 256))})
    # Only payloads that several rows have travel here, and a hot one as one row per task.
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "response_id")
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("content").agg(
        F.min(order).alias("first"), F.max(order).alias("last")).where("first < last").select("content", "first")
    rows = rows.join(first, "content", "left")

    again = F.col("first.response_id") != F.col("response_id")
    own = F.when(again, record_urn("revisit", F.col("response_id"))).otherwise(F.col("response_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(GAP))
    answer = record({
        "WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": own, "WARC-Date": date,
        "WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Profile": F.when(again, SAME_PAYLOAD), "WARC-Refers-To": F.when(again, F.col("first.response_id")),
        "Content-Type": "application/http;msgtype=response"}, F.when(again, http).otherwise(F.concat(http, "payload")))
    asked = record({
        "WARC-Type": "request", "WARC-Record-ID": record_urn("request", own), "WARC-Date": date, "WARC-Target-URI": F.col("url"),
        "WARC-Concurrent-To": own, "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(F.try_parse_url("url", F.lit("FILE")), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
                 F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")), F.lit(GAP)))
    notes = record({
        "WARC-Type": "metadata", "WARC-Record-ID": record_urn("metadata", own), "WARC-Date": date, "WARC-Target-URI": F.col("url"),
        "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"},
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")))
    rows.select(F.explode(F.array(asked, answer, notes))).write.text(folder, compression="gzip", lineSep=GAP)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all gzipped WARC files in ``folder``, as ``RECORD`` has them.

    ``headers`` has a request's or an answer's HTTP headers, or the fields of a
    metadata record; ``payload`` is what follows. A payload's length and digest
    are worked out from it. A revisit has none; its values are those of the
    payload that it stands for, as its headers give them.
    """
    pieces = spark.read.text(folder, lineSep=GAP).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(parse_pieces, RECORD)


def parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    types = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]
    found, size = [], 0
    for headers, block in split_records(batches):
        found.append(describe(headers, block))
        size += len(block) + 500
        if size > 8_000_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
            found, size = [], 0
    if found:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)


def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(headers, block) of each record of the files whose pieces come in order. A record that breaks off is left out."""
    gap, file, rest, headers = GAP.encode(), None, bytearray(), None
    for batch in batches:
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != file:
                file, rest, headers = name, bytearray(), None
            rest += piece + gap
            while True:
                if headers is None:
                    start = len(rest) - len(rest.lstrip(b"\r\n"))
                    end = rest.find(gap, start)
                    if end < 0:
                        break
                    headers = rest[start:end].decode("utf-8", "replace")
                    length = int(header(headers, "Content-Length") or 0)
                    del rest[:end + len(gap)]
                if len(rest) < length + len(gap):
                    break
                yield headers, bytes(rest[:length])
                del rest[:length + len(gap)]
                headers = None


def describe(headers: str, block: bytes) -> tuple:
    """A record as a row of ``RECORD``."""
    own, payload, kind = None, block, header(headers, "Content-Type") or ""
    if kind.startswith("application/http"):
        top, _, payload = block.partition(GAP.encode())
        own = top.decode("utf-8", "replace")
    elif kind.startswith("application/warc-fields"):
        own, payload = block.decode("utf-8", "replace"), b""
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if header(headers, "WARC-Type") == "revisit":
        length = header(own or "", "Content-Length")
        payload, size = None, int(length) if length else None
        digest = (header(headers, "WARC-Payload-Digest") or "").removeprefix("sha1:") or None
    return (header(headers, "WARC-Type"), header(headers, "WARC-Record-ID"), every(headers, "WARC-Concurrent-To"),
            header(headers, "WARC-Refers-To"), header(headers, "WARC-Target-URI"), header(headers, "WARC-Date"),
            own, payload, size, digest)


def header(headers: str, name: str) -> str | None:
    return next(iter(every(headers, name)), None)


def every(headers: str, name: str) -> list[str]:
    """All values of a header, whose name may be in any case."""
    pairs = (line.partition(":") for line in headers.split("\r\n"))
    return [value.strip() for key, _, value in pairs if key.strip().lower() == name.lower()]


def assemble_captures(records: DataFrame) -> DataFrame:
    """(answer, requests, notes): a nested row for each response, revisit or resource record.

    Requests and metadata records belong to an answer if either names the other
    as concurrent, or, for metadata, if that holds for one of its requests.
    Records come once even if several files repeat them. Those that belong to no
    answer are left out. ``records`` is read three times; any column but
    ``type``, ``record_id`` and ``concurrent_to`` may be missing.
    """
    row = F.struct(*records.columns)
    ids = F.array_distinct(F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>"))))
    captures = records.where("type in ('response', 'revisit', 'resource')").dropDuplicates(["record_id"]).select(
        row.alias("answer"), ids.alias("ids"))
    for kind, name in (("request", "requests"), ("metadata", "notes")):
        own = F.col("answer.record_id").alias("capture")
        named = records.where(F.col("type") == kind).select(row.alias("found"), F.explode(ids).alias("id"))
        found = captures.select(own, F.explode("ids").alias("id")).join(named, "id").groupBy("capture").agg(
            F.sort_array(F.collect_set("found")).alias(name))
        captures = captures.join(found, own == F.col("capture"), "left").drop("capture").withColumns({
            name: F.coalesce(name, F.array().cast(found.schema[name].dataType)),
            "ids": F.array_distinct(F.concat("ids", F.coalesce(F.col(name)["record_id"], F.array().cast("array<string>"))))})
    return captures.select("answer", "requests", "notes")
