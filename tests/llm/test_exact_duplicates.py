"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re

from pyspark.sql import functions as F

from shopsight.llm.exact_duplicates import drop_exact_duplicates, label_exact_duplicates

# Made-up rows: white-space variants, nulls, empty texts, a repeated row, a long text.
ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (8, ""), (7, "x" * 50_000), (2, "x" * 50_000),
        (6, "c"), (6, "c"), (1, "a b")]


def expected(rows):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    out = []
    for i, t in plain:
        same = [j for j, u in plain if u == t]
        out.append((i, min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows],
                                 "doc_id long, text string, keep_id string, content_hash int")


def test_labels_match_brute_force(spark):
    got = label_exact_duplicates(frame(spark, ROWS)).collect()
    assert sorted(map(tuple, got)) == expected(ROWS)


def test_colliding_hashes_keep_texts_apart(spark):
    got = label_exact_duplicates(frame(spark, ROWS), content_hash=lambda text: F.length(text) % 2).collect()
    assert sorted(map(tuple, got)) == expected(ROWS)


def test_drop_keeps_one_row_each_and_all_columns(spark):
    got = drop_exact_duplicates(frame(spark, ROWS))
    assert got.columns == ["doc_id", "text", "keep_id", "content_hash"]
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3, 4, 6, 9]
    assert drop_exact_duplicates(frame(spark, ROWS).limit(0)).count() == 0


def test_null_ids(spark):
    got = {r.doc_id: (r.keep_id, r.kept) for r in label_exact_duplicates(frame(spark, [(None, "a"), (3, "a")])).collect()}
    assert got == {None: (3, False), 3: (3, True)}
