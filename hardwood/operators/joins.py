"""Joins: enrichment, id repair, gated and offset joins, membership flags.

Only lookups with a checked size are broadcast.  Scanned lookups rely on the
planner's size estimate; ``broadcast_if_small`` measures a lookup whose size
the planner cannot see (per-key summaries that were just checkpointed) and
falls back to a shuffle join, with adaptive skew handling, when it is larger
than the bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is ever broadcast to every executor, in bytes of its values as text.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its values take at most ``max_bytes``.

    A value counts its length as text, and 8 bytes besides. Every task measures
    its own rows, so only the sums are gathered.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(8 * len(df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes else df


# Bits that stand for the keys of a large set: 16 MB.
KEY_BITS = 1 << 27


class KeySet:
    """Distinct non-NULL values of one column, to keep or drop the rows of large tables that have them.

    A small set is sent to every task. Of a larger one every task gets a
    bitmap, and only rows that it does not rule out are moved and compared.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one column and is read several times, so it should be stored."""
        self.name = keys.columns[0]
        self.keys = broadcast_if_small(keys)
        self.small = self.keys is not keys

    def _marked(self, df: DataFrame, col: Column) -> DataFrame:
        """``df`` with a column ``_likely``: false only where ``col`` is surely not in the set."""
        def slot(key: Column) -> Column:
            return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))

        # Equal values of different types have different hashes.
        kind = df.select(col).schema[0].dataType
        own = self.keys.select(slot(F.col(self.name).try_cast(kind)).alias("slot"))
        blocks = own.groupBy(F.bitmap_bucket_number("slot").alias("_block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
        at = F.bitmap_bit_position(slot(col))
        byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
        rows = df.join(F.broadcast(blocks), F.bitmap_bucket_number(slot(col)) == F.col("_block"), "left")
        return rows.withColumn("_likely", col.isNotNull() & F.coalesce(is_set, F.lit(False))).drop("_block", "_bits")

    def likely(self, df: DataFrame, column: str) -> DataFrame:
        """Rows of ``df`` whose ``column`` is in the set, and perhaps a few others."""
        return self.within(df, column) if self.small else self._marked(df, df[column]).where("_likely").drop("_likely")

    def within(self, df: DataFrame, column: str) -> DataFrame:
        """Rows of ``df`` whose ``column`` is in the set."""
        rows = df if self.small else self.likely(df, column)
        return rows.join(self.keys, rows[column] == self.keys[self.name], "left_semi")

    def without(self, df: DataFrame, column: str) -> DataFrame:
        """Rows of ``df`` whose ``column`` is not in the set, or NULL."""
        def others(rows: DataFrame) -> DataFrame:
            return rows.join(self.keys, rows[column] == self.keys[self.name], "left_anti")

        if self.small:
            return others(df)
        marked = self._marked(df, df[column])
        return marked.where("not _likely").drop("_likely").unionByName(others(marked.where("_likely").drop("_likely")))


def key_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                  null_safe: bool = False) -> Column:
    cond = F.lit(True)
    for lk, rk in pairs:
        eq = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = cond & eq
    return cond


def left_enrich(
    spine: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join lookups onto a spine by shared key names, then fill defaults.

    NULL keys never match and duplicate right keys fan out, as in SQL.
    """
    out = spine
    for right, on in lookups:
        out = out.join(right, on=on, how="left")
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out


def remap_ids(
    df: DataFrame,
    id_col: str,
    first_name_col: str,
    simple: DataFrame,
    composite: DataFrame,
    keep_raw_as: str | None = None,
) -> DataFrame:
    """Repair ids by priority: (id, first name) crosswalk, else id crosswalk, else as is.

    ``simple`` has ``old_id, new_id``; ``composite`` has ``source_id,
    source_first_name, canonical_id``.  Both lookups use the raw id, so fixes
    never chain and two ids may swap.  A key listed twice multiplies the row.
    The planner broadcasts the crosswalks when their files are small enough.
    """
    comp = composite.select(
        F.col("source_id").alias("_cw_src"),
        F.col("source_first_name").alias("_cw_first"),
        F.col("canonical_id").alias("_cw_composite"),
    )
    simp = simple.select(F.col("old_id").alias("_cw_old"), F.col("new_id").alias("_cw_simple"))
    out = df.join(
        comp,
        (df[id_col] == comp["_cw_src"]) & (df[first_name_col] == comp["_cw_first"]),
        "left",
    )
    out = out.join(simp, out[id_col] == simp["_cw_old"], "left")
    repaired = F.coalesce(F.col("_cw_composite"), F.col("_cw_simple"), F.col(id_col))
    if keep_raw_as:
        out = out.withColumn(keep_raw_as, F.col(id_col))
    return out.withColumn(id_col, repaired).drop("_cw_src", "_cw_first", "_cw_composite",
                                                 "_cw_old", "_cw_simple")


def gated_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    gate: Column,
) -> DataFrame:
    """Left join on equal keys, matching only rows where ``gate`` holds.

    The gate stays in the join condition, so rows failing it survive with
    NULL right-hand values.  The right side's key columns are not kept.
    """
    r = right.select(*[F.col(k).alias(f"_gj_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = gate
    for k in keys:
        cond = cond & (left[k] == r[f"_gj_{k}"])
    return left.join(r, cond, "left").drop(*[f"_gj_{k}" for k in keys])


def period_offset_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: str,
    right_period: str,
    offset: int,
) -> DataFrame:
    """Left join where ``left[left_period] == right[right_period] + offset`` plus equal keys.

    Planned as a hash join on the shifted period; the right side's key and
    period columns are not kept.
    """
    shifted = right.withColumn("_pj_period", F.col(right_period) + F.lit(offset)).drop(right_period)
    r = shifted.select(*[F.col(k).alias(f"_pj_{k}") for k in keys],
                       *[c for c in shifted.columns if c not in keys])
    cond = left[left_period] == r["_pj_period"]
    for k in keys:
        cond = cond & (left[k] == r[f"_pj_{k}"])
    return left.join(r, cond, "left").drop("_pj_period", *[f"_pj_{k}" for k in keys])


def membership_flag(df: DataFrame, members: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add Boolean ``name``: whether the row's keys occur in ``members`` (never NULL)."""
    m = members.select(*keys).distinct().withColumn(name, F.lit(True))
    return df.join(m, on=list(keys), how="left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
