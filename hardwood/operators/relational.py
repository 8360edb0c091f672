"""Projections, filters and derived measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select and rename in one projection.

    ``mapping`` is an ordered list of ``(output_name, source)`` where the
    source is a column name or an expression.
    """
    cols = []
    for out, src in mapping:
        cols.append((F.col(src) if isinstance(src, str) else src).alias(out))
    return df.select(*cols)


def scope_rows(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Keep rows whose columns equal the given values and whose keys are non-NULL.

    Equality is exact; NULL never equals a value.  Empty strings count as present.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """IN-list filter; NULL is dropped."""
    return df.where(F.col(col).isin(list(values)))


def keep_any_match(df: DataFrame, markers: Sequence[str]) -> DataFrame:
    """After several left joins, keep rows where at least one marker column is non-NULL."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.col(m).isNotNull()
    return df.where(cond)


def derive_measures(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace NULL-propagating derived columns."""
    return df.withColumns(dict(exprs))
