"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("t", v.isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected_rows, expected_columns=None) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    if expected_columns is not None:
        assert spark_df.columns == list(expected_columns), (spark_df.columns, expected_columns)
    a, b = normalise(got), normalise(expected_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark     {x}\n reference {y}"
