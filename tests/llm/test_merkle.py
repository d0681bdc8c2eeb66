"""Fingerprints: equality, located edits and reactions to a replaced ending."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shopsight.llm.merkle import (PARAGRAPH, PASSAGE, edited_paragraphs, fingerprint, fingerprint_documents,
                                  fingerprint_edits, likeness)


def prose(seed, paragraphs):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(40)) + ".\n"
            for _ in range(paragraphs)]


@settings(deadline=None)
@given(st.text(), st.text())
def test_equal_exactly_when_texts_are(a, b):
    assert (fingerprint(a) == fingerprint(b)) == (a == b)
    assert 0 <= likeness(fingerprint(a), fingerprint(b)) <= 1
    assert "".join(p for x in PARAGRAPH.findall(a) for p in PASSAGE.findall(x)) == a


def test_edits_are_located():
    old = prose(1, 30)
    new = old[:10] + prose(2, 1) + old[10:20] + ["changed " + old[20]] + old[21:]
    assert edited_paragraphs(fingerprint("".join(old)), fingerprint("".join(new))) == [10, 21]
    assert edited_paragraphs(fingerprint("".join(old)), fingerprint("".join(old))) == []
    assert likeness(fingerprint("".join(old)), fingerprint("".join(new))) > 0.9


def test_edits_of_a_table(spark, tiny):
    texts = {3: None, 5: "", 6: "ab", 7: "é" * 9000}  # made up
    texts |= {r.doc_id + 10: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, range int").repartition(5)
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for i, j in zip(order, order[1:] + order[:1]):
        old, other = texts[i] or "", texts[j] or ""
        quarter = len(old) // 4
        edited = old[:len(old) - quarter] + other[:quarter]
        assert got[i].n_chars == len(old) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprint(old) and got[i].edited_fingerprint == fingerprint(edited)
    long = [r for r in got.values() if r.n_chars > 500]
    assert sum(r.near_edited > 0.6 for r in long) > 0.95 * len(long)
    plain = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert plain == {i: r.fingerprint for i, r in got.items()}


def test_single_and_no_documents(spark):
    one = spark.createDataFrame([(1, "abcdefgh"), (None, "x")], "doc_id long, text string")
    row, = fingerprint_edits(one).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and row.near_next == 1
    assert fingerprint_edits(one.limit(0)).count() == 0
