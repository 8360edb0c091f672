"""Generic operators against brute-force Python versions on random small inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hardwood.operators import attach_group_stats, dedupe_by_priority, representative_row, top_k_labels

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
LABELS = st.one_of(st.none(), st.sampled_from(["x", "y", "z", "w"]))
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES, LABELS), min_size=0, max_size=25)
SCHEMA = "k string, v bigint, u bigint, label string"
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


@FAST
@given(rows=ROWS)
def test_dedupe_keeps_the_first_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("v").desc_nulls_last(), F.col("u").asc_nulls_last(), F.col("label").asc_nulls_last()]
    got = sorted((tuple(r) for r in dedupe_by_priority(df, ["k"], order).collect()), key=repr)
    best = {}
    for r in rows:
        rank = ((r[1] is None, -(r[1] or 0)), _nulls_last(r[2]), (r[3] is None, r[3] or ""))
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    assert got == sorted((r for _, r in best.values()), key=repr)


@FAST
@given(rows=ROWS)
def test_top_k_labels_match_a_sorted_slice(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: r.labels for r in top_k_labels(
        df, ["k"], F.col("label"), [F.col("v").desc_nulls_last(), F.col("_tk_label").asc()], k=2).collect()}
    want = {}
    for key in {r[0] for r in rows if r[0] is not None}:
        named = sorted((r for r in rows if r[0] == key and r[3] is not None),
                       key=lambda r: ((r[1] is None, -(r[1] or 0)), r[3]))
        if named:
            want[key] = ", ".join(r[3] for r in named[:2])
    assert got == want


@FAST
@given(rows=ROWS)
def test_representative_row_sorts_nulls_last(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.v, r.label, r.n) for r in representative_row(df, "k", ["v", "label"], ["v", "label"], "n").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        first = min(group, key=lambda r: (_nulls_last(r[1]), (r[3] is None, r[3] or "")))
        want[key] = (first[1], first[3], len(group))
    assert got == want


@FAST
@given(rows=ROWS)
def test_group_stats_join_back_null_safely(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    stats = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"))
    got = [(r.k, r.v, r.n, r.total) for r in attach_group_stats(df, stats, ["k"]).collect()]
    want = []
    for r in rows:
        group = [x for x in rows if x[0] == r[0]]
        vals = [x[1] for x in group if x[1] is not None]
        want.append((r[0], r[1], len(group), sum(vals) if vals else None))
    assert sorted(got, key=repr) == sorted(want, key=repr)
