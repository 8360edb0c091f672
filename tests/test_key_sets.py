"""Keeping and dropping rows by a set of keys, and career totals: same rows as plain joins, with less moved."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hardwood.operators import KeySet, career_totals, joins


@pytest.fixture(params=["small", "large"])
def keys(request, spark, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(joins, "broadcast_if_small", lambda df: df)
    # Keys and rows have different integer types; the key 7 matches no row.
    return KeySet(spark.createDataFrame([(2,), (3,), (7,), (-4,)], "k int"))


def test_rows_of_a_key_set(spark, keys):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (-4, "e"), (1 << 40, "f")], "id long, name string")

    def names(df):
        return sorted(r["name"] for r in df.collect())

    assert names(keys.within(rows, "id")) == ["b", "b", "c", "e"]
    assert names(keys.without(rows, "id")) == ["a", "d", "f"]
    assert set(names(keys.likely(rows, "id"))) >= {"b", "c", "e"}
    assert keys.without(rows, "id").columns == rows.columns


def test_most_rows_outside_a_large_set_are_not_moved(spark, monkeypatch):
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df: df)
    keys = KeySet(spark.range(1000).toDF("k"))
    assert keys.likely(spark.range(100_000), "id").count() < 2000


def test_career_totals_make_no_copies_for_distinct_counts(spark):
    rows = spark.createDataFrame([("a", 1, "x", 5), ("a", 1, "y", 6), ("a", 3, "x", None), ("b", 2, None, None)], "who string, year int, team string, points long")
    totals = career_totals(rows, ["who"], {"years": "year", "teams": "team"}, [("points", "points")], "year", count_if={"x": F.col("team") == "x"})
    assert [tuple(r) for r in totals.orderBy("who").collect()] == [("a", 2, 2, 11, 2, 1, 3, 3), ("b", 1, 0, None, 0, 2, 2, 1)]
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()
