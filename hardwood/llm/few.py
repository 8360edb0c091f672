"""Joining a large table with facts about few of its rows.

A bitmap of fixed size marks the ids that have facts. Rows it rules out skip
the shuffle; the others are joined exactly. A full bitmap only makes the join
move more rows, never a different result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.llm.words import unused_name
from hardwood.session import shared_folder

#: 4 MB of bits, whatever the number of ids.
BITS = 1 << 25


def stored(frame: DataFrame) -> DataFrame:
    """``frame``, written to the shared folder as Parquet and read back, so that it is worked out once."""
    path = f"{shared_folder(frame.sparkSession)}/corpus/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def marked(frame: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """``frame`` with a boolean column ``mark``: false only where doc_id is surely not among ``ids``."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS))
    bucket = unused_name(frame, "bucket")
    maps = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(mark))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col(mark), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    rows = frame.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col(bucket), "left").drop(bucket)
    return rows.withColumn(mark, F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False)))


def join_few(frame: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """``frame`` joined with ``facts`` on doc_id; ``how`` is inner, left or left_anti.

    ``facts`` is read twice, so it should be stored or cheap.
    """
    mark = unused_name(frame, "likely")
    rows = marked(frame, facts, mark)
    likely = rows.filter(mark).drop(mark).join(facts, "doc_id", how)
    if how == "inner":
        return likely
    return likely.unionByName(rows.filter(~F.col(mark)).drop(mark), allowMissingColumns=True)
