"""The two player-id crosswalks: loading, validating and listing them.

``allstar_id_corrections`` maps a misspelt id to the right one;
``player_id_composite_corrections`` maps an (id, first name) pair, which
lets two players recorded under each other's id swap back.  Exact repeated
rows collapse; a key mapped to two different targets is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROSSWALKS = ("allstar_id_corrections", "player_id_composite_corrections")
CROSSWALK_COLUMNS = ["crosswalk", "source_id", "source_first_name", "target_id"]


def distinct_crosswalks(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``frames`` by source name, with repeated rows of both crosswalks collapsed."""
    return frames | {name: frames[name].distinct() for name in CROSSWALKS}


def crosswalk_table(simple: DataFrame, composite: DataFrame) -> DataFrame:
    """Both crosswalks as one distinct table of (crosswalk, source_id, source_first_name, target_id)."""
    s = simple.select(
        F.lit("simple").alias("crosswalk"), F.col("old_id").alias("source_id"),
        F.lit(None).cast("string").alias("source_first_name"), F.col("new_id").alias("target_id"),
    )
    c = composite.select(
        F.lit("composite").alias("crosswalk"), "source_id", "source_first_name",
        F.col("canonical_id").alias("target_id"),
    )
    return s.unionByName(c).distinct()


def conflicting_keys(table: DataFrame) -> DataFrame:
    """Keys of a crosswalk table that map to more than one target."""
    return (
        table.groupBy("crosswalk", "source_id", "source_first_name")
        .agg(F.count_distinct("target_id").alias("targets"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def validate_crosswalks(simple: DataFrame, composite: DataFrame) -> DataFrame:
    """Return the distinct crosswalk table, failing if any key maps to two targets."""
    table = crosswalk_table(simple, composite)
    bad = conflicting_keys(table).limit(5).collect()
    if bad:
        keys = ", ".join(f"{r['crosswalk']}:{r['source_id']}/{r['source_first_name']}" for r in bad)
        raise ValueError(f"crosswalk keys mapped to several targets: {keys}")
    return table
