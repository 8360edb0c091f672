"""Tiny raw frames for hand-worked cases: unlisted columns are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hardwood.schemas import SOURCES


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCES[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return raw(spark, name, [])
