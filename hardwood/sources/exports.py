"""Loading CSV exports of the raw sources into typed, named tables.

All exports are read and written as new versions before any name changes, so
a value that does not fit its column fails the load and leaves every earlier
table as it was. The names are catalog views over the newest versions; a job
reads them from the location ``catalog:<database>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood.schemas import SOURCES
from hardwood.sources.sinks import TableStore

#: Quotes inside a value are doubled; blanks around it belong to it; it may hold line breaks.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

#: What the reader puts where a field is missing. No text holds it, so quoted empty fields stay apart from NULLs.
MISSING = "\0missing\0"


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headered CSV export with the declared columns, in their order.

    An empty field is NULL and a quoted empty one an empty string. Reading
    fails on other headers and on text that does not fit a number column.
    """
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue=MISSING, mode="FAILFAST", enforceSchema=False).csv(path)


def load_exports(spark: SparkSession, location: str, store: TableStore, database: str) -> dict[str, DataFrame]:
    """Load ``<location>/<source>.csv`` for every source; return the loaded tables by name."""
    loaded = {name: store.write(read_export(spark, f"{location.rstrip('/')}/{name}.csv", schema), name) for name, schema in SOURCES.items()}
    spark.sql(f"create database if not exists `{database}`")
    for name in loaded:
        spark.sql(f"create or replace view `{database}`.`{name}` as select * from parquet.`{store.latest_path(name)}`")
    return loaded


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, type, rows, NULLs and distinct values, compared exactly."""
    parts = []
    for table, df in tables.items():
        spark = df.sparkSession
        listed = spark.createDataFrame(
            [(table, c, i, kind) for i, (c, kind) in enumerate(df.dtypes, 1)],
            "table_name string, column_name string, position bigint, data_type string",
        )
        # First one row per distinct value, so a frequent value costs one row per task.
        values = df.select([F.col(c).cast("string").alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "value")
        counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        )
        parts.append(listed.join(counts, "column_name", "left").select(
            "table_name", "column_name", "position", "data_type",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")],
        ))
    return reduce(DataFrame.unionByName, parts)
