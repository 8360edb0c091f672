"""One record per person, from a register that may enter people more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def people_register(bios: DataFrame) -> DataFrame:
    """One whole staged row per person, with the number of entries and the columns in which they conflict.

    The row with the fewest NULLs is taken. Among several, the greatest value
    in the first column where they differ decides; NULL is smallest. Values of
    different rows are never mixed, since two people may share an id.
    """
    columns = [c for c in bios.columns if c != "bio_id"]
    missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    # The largest of these structs is the row to keep, so tasks reduce their own rows first.
    best = F.max(F.struct((-missing).alias("_present"), *columns))
    differs = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in columns]
    merged = bios.groupBy("bio_id").agg(best.alias("best"), F.count(F.lit(1)).alias("entries"), F.concat_ws(",", *differs).alias("conflicts"))
    return merged.select("bio_id", *[f"best.{c}" for c in columns], "entries", F.nullif(F.col("conflicts"), F.lit("")).alias("conflicts"))
