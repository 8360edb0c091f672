"""Placing rows in shards with a lookup table filled from permutations.

Every shard ranks the slots of a prime-sized table by a permutation of its
own, and the shards take turns claiming their best free slot. Each gets an
equal part, give or take one slot, and adding or losing a shard moves few
other rows. A row's shard is one hash and one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.words import documents, unused_name

#: A prime, about a thousand times the shards in use, so that parts are equal within 0.1 %.
SLOTS = 65537
SHARDS = 64


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    steps = []
    for name in shards:
        value = int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "little")
        steps.append((value % slots, value // slots % (slots - 1) + 1))
    owner, turn = [-1] * slots, [0] * len(shards)
    for claimed in range(slots):
        shard = claimed % len(shards)
        offset, skip = steps[shard]
        while owner[slot := (offset + turn[shard] * skip) % slots] >= 0:
            turn[shard] += 1
        owner[slot] = shard
    return owner


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with two more columns, slot and shard, decided by the ``keys`` columns.

    Rows with equal keys share a shard, nulls included. For a key that repeats
    very often, add a column that differs among its rows to ``keys``. An
    input column called slot or shard is replaced.
    """
    names = list(shards)
    table = rows.sparkSession.createDataFrame([(i, names[s]) for i, s in enumerate(claim_slots(names, slots))], "slot int, shard string")
    own = unused_name(rows, "claimed_slot")
    placed = rows.withColumn(own, F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")).drop("slot", "shard")
    # The table has a fixed number of rows, whatever the size of the input.
    return placed.join(F.broadcast(table), placed[own] == table["slot"]).drop(own)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    names = [f"shard-{i:05d}" for i in range(SHARDS)]
    return place(documents(spark, sf_dir).select("doc_id"), ["doc_id"], names)
