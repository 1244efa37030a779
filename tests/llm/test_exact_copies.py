"""Exact copies against plain grouping by text; all texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakecraft.llm.exact_duplicates import PIECE_BYTES, POINTS, PRIME, exact_copies, piece_value, with_fingerprint

LONG = "ab c" * (PIECE_BYTES // 2)
ROWS = [(1, "one  two"), (2, "one two"), (3, "one\t\ntwo"), (4, " one two"), (5, None), (6, ""), (7, " "), (8, LONG), (9, LONG),
        (10, LONG[:-1] + "d"), (11, "é ü"), (11, "é ü"), (12, "é ü"), (None, "one two"), (None, "alone"), (None, "alone"),
        (13, "x" + " " * (PIECE_BYTES + 9)), (14, "x ")]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return groups


def check(rows, got):
    groups = expected(rows)
    assert len(got) == len(rows)
    for keys in groups.values():
        named = [k for k in keys if k is not None]
        mine = [r for r in got if r.keep_id == min(named, default=None) and r.group_size == len(keys) and r.doc_id in keys]
        assert sorted(str(r.doc_id) for r in mine) == sorted(map(str, keys)) and sum(r.kept for r in mine) == 1


def test_equal_texts_form_a_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("fingerprint", F.lit("taken")).withColumn("key", F.lit(0))
    check(ROWS, exact_copies(docs, mark=F.col("key")).collect())


def test_texts_that_share_a_fingerprint_stay_apart(spark):
    alike = lambda texts: with_fingerprint(texts).withColumn("fingerprint", F.lit(7).cast("long")).withColumn("n_bytes", F.lit(7).cast("long"))
    rows = [(i, "abcd"[i % 4]) for i in range(20)]
    check(rows, exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), fingerprinted=alike).collect())


@pytest.mark.parametrize("point", POINTS)
def test_pieces_add_up_to_the_polynomial(point):
    text = b"some bytes \x00\xff"
    value = 0
    for byte in text:
        value = (value * point + byte) % PRIME
    for cut in range(len(text)):
        assert (piece_value(text[:cut], len(text) - cut, point) + piece_value(text[cut:], 0, point)) % PRIME == value


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
