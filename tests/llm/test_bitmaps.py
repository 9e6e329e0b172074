"""Rows with and without partners, also where the map of bits is full."""

from __future__ import annotations

import pytest

from jobsync.llm import bitmaps


@pytest.mark.parametrize("bits", [bitmaps.BITS, bitmaps.PIECE, 8])
def test_rows_with_and_without_partner(spark, monkeypatch, bits):
    monkeypatch.setattr(bitmaps, "BITS", bits)
    rows = spark.range(2000).selectExpr("id AS key", "'x' AS text").union(spark.sql("SELECT NULL, 'null'"))
    keys = spark.range(0, 3000, 7).selectExpr("id AS key")
    inside = bitmaps.with_partner(rows, "key", keys)
    outside = bitmaps.without_partner(rows, "key", keys)
    assert inside.columns == outside.columns == rows.columns
    assert sorted(r.key for r in inside.collect()) == list(range(0, 2000, 7))
    assert {r.key for r in outside.collect()} == {None, *(k for k in range(2000) if k % 7)}
    assert outside.count() == 2001 - inside.count() and bitmaps.with_partner(rows, "key", keys.limit(0)).count() == 0
    if bits > bitmaps.PIECE:
        assert bitmaps.with_possible(rows, "key", keys, "maybe").filter("maybe").count() < 300
