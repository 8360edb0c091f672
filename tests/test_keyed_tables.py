"""Tables whose rows are replaced by key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hardwood.sources import TableStore, bucket_count


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _sizes(rows):
    return {"team": rows.groupBy("team").agg(F.count(F.lit(1)).alias("size"))}


def test_a_merge_replaces_keys_and_leaves_other_buckets(spark, warehouse):
    table = TableStore(spark, os.path.join(warehouse, "keyed")).keyed("players")
    first = spark.createDataFrame([(i, "A" if i % 2 else None) for i in range(20)] + [(None, "A")], "id long, team string")
    out = table.write(first, "id", 8, _sizes, ["team", "size", "id"])
    assert out.columns == ["team", "size", "id"]
    assert _rows(out) == sorted([("A" if i % 2 else None, 11 if i % 2 else 10, i) for i in range(20)] + [("A", 11, None)], key=str)
    before = table.manifest()["versions"]
    # Key 3 moves and doubles, key 99 is new; both are given as integers of another width.
    fresh = spark.createDataFrame([(3, "B"), (3, "B"), (99, None)], "id long, team string")
    table.merge(fresh, spark.createDataFrame([(3,), (99,)], "k int"), _sizes)
    team = {i: "A" if i % 2 else None for i in range(20) if i != 3}
    size = {"A": 10, "B": 2, None: 11}
    expected = [(t, size[t], i) for i, t in [*team.items(), (None, "A"), (3, "B"), (3, "B"), (99, None)]]
    assert _rows(table.read()) == _rows(table.store.read("players")) == sorted(expected, key=str)
    assert 1 <= sum(table.manifest()["versions"][b] != v for b, v in before.items()) <= 2


def test_rows_are_stored_by_the_tasks_that_have_them(spark, warehouse):
    table = TableStore(spark, os.path.join(warehouse, "keyed-in-place")).keyed("t")
    out = table.write(spark.createDataFrame([("a", n) for n in range(4)], "id string, n long").repartition(2), "id", 4)
    assert len(out.inputFiles()) == 2
    assert _rows(out) == [("a", n) for n in range(4)]


def test_tables_can_be_empty_and_stopped_merges_stay_unseen(spark, warehouse):
    store = TableStore(spark, os.path.join(warehouse, "keyed-empty"))
    table = store.keyed("t")
    with pytest.raises(FileNotFoundError):
        table.manifest()
    rows = spark.createDataFrame([("a", 1)], "id string, n long")
    assert _rows(table.write(rows.limit(0), "id", 4)) == []
    table.merge(rows, rows.select("id"))
    # The rows of a merge that stopped before its manifest was written.
    rows.write.parquet(f"{store.root}/t/v99999999999999999999-stopped/rows/key_bucket=0")
    assert _rows(store.read("t")) == [("a", 1)]
    assert _rows(table.merge(rows.limit(0), rows.select("id"))) == []


def test_buckets_grow_with_the_table():
    assert [bucket_count(n) for n in (0, 16_000_000, 16_000_001)] == [16, 16, 17]
