"""Web archives: pages come back as they went in, whatever they hold."""

import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from shopsight.llm.web_archives import assemble_captures, read_archives, write_archives

GAP = "\r\n\r\n"
# Made-up pages: separators inside and at the ends, header look-alikes, nulls, repeated payloads, a long one.
PAGES = [(1, "https://a.example/x", f"<p>{GAP}</p>{GAP}{GAP}"), (2, None, f"\r{GAP}WARC/1.1\r\nContent-Length: 3{GAP}abc\r\n"),
         (3, "https://a.example/y z", None), (4, "https://b.example", ""), (5, "u\r\nWARC-Type: request", "same"),
         (6, "https://c.example", "same"), (None, "https://d.example", "same"), (7, "https://c.example", "é" * 300_000),
         (8, "https://c.example", "\r\n"), (9, "https://c.example", "\n\r\n\r"), (9, "https://c.example", "\n\r\n\r")]


def captured(spark, scratch, pages, **options):
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    write_archives(frame.repartition(2), f"{scratch}/out", **options)
    return assemble_captures(read_archives(spark, f"{scratch}/out"))


def test_pages_come_back_whole(spark, scratch):
    found = captured(spark, scratch, PAGES).collect()
    expected = {(i, t or "") for i, _, t in PAGES}
    assert len(found) == len(expected)
    by_id = {r.answer.record_id: r.answer for r in found}
    got = set()
    for r in found:
        assert len(r.requests) == len(r.notes) == 1
        source = by_id[r.answer.refers_to] if r.answer.type == "revisit" else r.answer
        assert source.type == "response"
        assert r.answer.payload_bytes == len(source.payload)
        assert r.answer.payload_digest == base64.b32encode(hashlib.sha1(source.payload).digest()).decode()
        page = r.notes[0].headers.strip().removeprefix("page-id: ")
        got.add((int(page) if page else None, source.payload.decode()))
    assert got == expected


def test_the_smallest_id_answers_and_short_payloads_never_revisit(spark, scratch):
    def kinds(found):
        return {(r.notes[0].headers.strip()[9:], r.answer.type) for r in found.collect()}
    rows = [(i, "u", t) for i, t in [(9, "abc"), (4, "abc"), (None, "abc"), (3, ""), (2, None)]]
    assert kinds(captured(spark, scratch, rows)) == {
        ("9", "revisit"), ("4", "response"), ("", "revisit"), ("3", "revisit"), ("2", "response")}
    assert {k for _, k in kinds(captured(spark, scratch + "/b", rows, least_bytes=4))} == {"response"}


def test_foreign_archives(spark, scratch):
    """Records that a file made up for this test holds: one gzip member each, links either way, a broken end."""
    def record(kind, name, block, *more, mime="application/http"):
        return "\r\n".join(["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: {name}", f"Content-Type: {mime}",
                            f"Content-Length: {len(block)}", *more]) + GAP + block + GAP
    texts = [record("warcinfo", "i", "software: x", mime="application/warc-fields"),
             record("response", "r1", f"HTTP/1.1 200{GAP}one", "WARC-Concurrent-To: q1"), record("request", "q1", f"GET /{GAP}"),
             record("metadata", "m1", "a: b", "WARC-Concurrent-To: q1", mime="application/warc-fields"),
             record("request", "q2", f"GET /2{GAP}"), record("resource", "r3", "plain", mime="text/plain"), "WARC/1.0\r\nContent-Length: 99" + GAP + "x"]
    Path(scratch, "a.warc.gz").write_bytes(b"".join(gzip.compress(t.encode()) for t in texts))
    got = {r.answer.record_id: (bytes(r.answer.payload), [x.record_id for x in r.requests], [x.record_id for x in r.notes])
           for r in assemble_captures(read_archives(spark, scratch)).collect()}
    assert got == {"r1": (b"one", ["q1"], ["m1"]), "r3": (b"plain", [], [])}


def test_no_pages(spark, scratch):
    assert captured(spark, scratch, []).where(F.col("answer").isNotNull()).count() == 0
