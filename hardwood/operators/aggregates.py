"""Grouped aggregations used by the marts and checks.

Every aggregate here is a plain ``groupBy().agg()`` so Spark combines
partial results on the map side before shuffling: a key holding a large
share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_span(
    df: DataFrame,
    key: str,
    period: str,
    count_name: str,
    first_name: str,
    last_name: str,
) -> DataFrame:
    """Row count with the first and last period per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min(period).alias(first_name),
        F.max(period).alias(last_name),
    )


def category_counts(
    col: str,
    exact: Mapping[str, str] | None = None,
    contains: Mapping[str, str] | None = None,
) -> list[Column]:
    """Independent counters: rows equal to a text, and rows containing a fragment.

    Matching is case-sensitive with no trimming; one row may feed several counters.
    """
    out = []
    for name, text in (exact or {}).items():
        out.append(F.count_if(F.col(col) == F.lit(text)).alias(name))
    for name, fragment in (contains or {}).items():
        out.append(F.count_if(F.col(col).contains(fragment)).alias(name))
    return out


def career_totals(
    df: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str],
    sum_cols: Sequence[tuple[str, str]],
    period: str,
    first_name: str = "first_season",
    last_name: str = "last_season",
    tenure_name: str = "tenure_years",
    count_if: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per key: exact distinct counts, sums, first and last period, and tenure.

    ``distinct_cols`` maps output names to columns counted distinctly;
    ``sum_cols`` lists (output, column) sums, which stay NULL when every
    input is NULL; ``count_if`` maps output names to conditions whose rows are
    counted.  Tenure is ``last - first + 1``, gaps included.

    The distinct values of a career are few and are gathered as sets: several
    distinct counts side by side would move a copy of every row for each.
    """
    g = df.groupBy(*keys).agg(
        *[F.size(F.collect_set(c)).cast("bigint").alias(out) for out, c in distinct_cols.items()],
        *[F.sum(c).alias(out) for out, c in sum_cols],
        *[F.count_if(condition).alias(out) for out, condition in (count_if or {}).items()],
        F.min(period).alias(first_name),
        F.max(period).alias(last_name),
    )
    return g.withColumn(tenure_name, F.col(last_name) - F.col(first_name) + F.lit(1))


def representative_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    count_name: str | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first on ``order`` (ascending, NULLs last).

    Implemented as ``min`` over a struct led by is-NULL flags, so it is a
    mergeable aggregate with map-side combining rather than a window.
    """
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"_rn_{c}"), F.col(c).alias(f"_rv_{c}")]
    fields += [F.col(c).alias(f"_rc_{c}") for c in cols]
    aggs = [F.min(F.struct(*fields)).alias("_rep")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = df.groupBy(key).agg(*aggs)
    picked = [F.col(f"_rep._rc_{c}").alias(c) for c in cols]
    rest = [count_name] if count_name else []
    return grouped.select(key, *picked, *rest)


def distinct_per_period(df: DataFrame, period: str, col: str, name: str) -> DataFrame:
    """Number of distinct values of ``col`` per period."""
    return df.groupBy(period).agg(F.count_distinct(col).alias(name))
