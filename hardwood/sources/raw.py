"""Scanning declared raw sources.

A source is addressed by a location (a folder) and its logical name.  The
default layout is one Parquet dataset per source, ``<location>/<name>.parquet``;
CSV landings and catalog tables are also accepted.  The declared schema is
always applied, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hardwood.schemas import SOURCES

#: A location of this form names a catalog database instead of a folder.
CATALOG = "catalog:"


def scan_source(
    spark: SparkSession,
    location: str | None,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read raw source ``name`` with its declared column types.

    ``fmt`` is ``parquet`` (``<location>/<name>.parquet``), ``csv``
    (``<location>/<name>.csv`` with a header row) or ``table`` (a catalog
    table called ``name``; ``location`` is then a database or ``None``). A
    location ``catalog:<database>`` always means tables, so any job can read them.
    """
    if location and location.startswith(CATALOG):
        location, fmt = location.removeprefix(CATALOG), "table"
    schema = schema or SOURCES[name]
    if fmt == "table":
        table = f"{location}.{name}" if location else name
        df = spark.table(table)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    raise ValueError(f"unknown source format {fmt!r}")


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a small headered lookup file (CSV, or Parquet by extension).

    CSV values keep apostrophes and spaces exactly; quoting follows RFC 4180.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
