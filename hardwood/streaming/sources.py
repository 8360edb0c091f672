"""Streaming reads of a landed raw source.

``<location>/<name>.parquet`` may be a single file or a folder that keeps
receiving part files; both are read through a glob anchored at the location,
so new files under the folder are picked up by later micro-batches.

A file stream reads every path once, so it cannot follow files that are
replaced or removed. ``run_folder`` notices these and starts a new run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hardwood.schemas import SOURCES
from hardwood.sources.sinks import path_exists

_FILES = "path string, modificationTime timestamp, length long, run int"


def stream_source(
    spark: SparkSession,
    location: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming frame over raw source ``name`` with its declared schema."""
    base = location.rstrip("/")
    # The last letter as a one-character class makes the path a glob, so a
    # single landed file is accepted as well as a folder of part files.
    pattern = f"{base}/{name}.parque[t]"
    reader = spark.readStream.schema(SOURCES[name]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_folder(spark: SparkSession, location: str, name: str, folder: str) -> str:
    """The folder under ``folder`` for the stream over source ``name``.

    It stays the same while files are only added. Once a file that the stream
    may have read is replaced or gone, a new folder is begun, whose stream
    reads everything anew.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{location.rstrip('/')}/{name}.parquet")
    landed = files.select("path", "modificationTime", "length")
    record = f"{folder}/files"
    known = spark.read.schema(_FILES).parquet(record) if path_exists(spark, record) else spark.createDataFrame([], _FILES)
    run = known.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    seen = known.where(F.col("run") == run).drop("run")
    if not seen.join(landed, seen.columns, "left_anti").isEmpty():
        run, seen = run + 1, seen.limit(0)
    added = landed.join(seen, "path", "left_anti").withColumn("run", F.lit(run))
    added.write.mode("append").parquet(record)
    return f"{folder}/run-{run}"
