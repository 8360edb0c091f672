"""Streaming jobs: repaired all-star rows, award counters and playoff runs.

Each job keeps its checkpoint and output under one folder (by default in
the session's shared folder, keyed by the landing location), so a stopped
job restarted on the same folder resumes from its last committed batch:
no row is lost or counted twice.  If landed files were replaced or removed,
the job reads everything anew in a new run.  ``trigger(availableNow=True)`` processes
everything that has landed and then stops; a long-running deployment can
start the same query with a processing-time trigger instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood.plans import players, playoffs, staging
from hardwood.session import shared_folder
from hardwood.sources import scan_source
from hardwood.sources.sinks import path_exists
from hardwood.streaming.sources import run_folder, stream_source


def _job_folder(spark: SparkSession, job: str, location: str, source: str, output: str | None) -> str:
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    folder = output.rstrip("/") if output else f"{shared_folder(spark)}/hardwood/streams/{job}/{digest}"
    return run_folder(spark, location, source, folder)


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_allstar_repair(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Repair all-star ids as box scores land and append the cleaned rows to a table.

    The crosswalks are static lookups joined to every micro-batch.  The file
    sink commits each batch once through its own log, so the table read
    back holds every landed row exactly once.
    """
    folder = _job_folder(spark, "allstar_repair", location, "all_star_data", output)
    rows = stream_source(spark, location, "all_star_data", max_files_per_trigger)
    repaired = staging.stg_allstars(
        rows,
        scan_source(spark, location, "allstar_id_corrections"),
        scan_source(spark, location, "player_id_composite_corrections"),
    )
    query = (
        repaired.writeStream.format("parquet")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return spark.read.schema(repaired.schema).parquet(f"{folder}/table")


def _keep_current(spark: SparkSession, totals: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Run a streaming aggregation and return the current row of each of its ``keys``.

    Each batch appends only the rows it changed, so what a trigger writes
    follows its new data and not the size of the table. A batch that is run
    again after a failure appends equal rows.
    """
    changes = f"{folder}/changes/rows"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{folder}/changes/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    if not path_exists(spark, changes):
        return spark.createDataFrame([], totals.schema)
    rows = spark.read.schema(T.StructType([*totals.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(changes)
    values = F.struct(*[c for c in totals.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("current")).select(*keys, "current.*").select(*totals.columns)


def stream_player_award_counts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-player award counters kept current as award rows land.

    The counters are a stateful streaming aggregation; its state lives in
    the checkpoint, so repeated rows count each time they arrive and a
    restart never counts a batch twice.
    """
    folder = _job_folder(spark, "player_award_counts", location, "player_awards", output)
    rows = stream_source(spark, location, "player_awards", max_files_per_trigger)
    counts = players.player_award_summary(staging.stg_player_awards(rows))
    return _keep_current(spark, counts, ["player_id"], folder)


def stream_team_playoff_runs(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-team playoff run totals kept current as series results land.

    Run totals are a streaming aggregation over both sides of every series.
    They are aligned to their year's deepest round when they are read, so late
    series for an old year update that year.
    """
    folder = _job_folder(spark, "team_playoff_runs", location, "playoff_results", output)
    rows = stream_source(spark, location, "playoff_results", max_files_per_trigger)
    totals = playoffs.run_totals(playoffs.playoff_series_sides(staging.stg_playoffs(rows)))
    return playoffs.align_to_year_max(_keep_current(spark, totals, ["playoff_year", "team_id"], folder))
