"""Priority deduplication and per-group statistics attached to rows.

Per-group statistics over low-cardinality keys (a draft year, a pick, a
playoff year) are computed as a grouped aggregate, checkpointed, size-checked
and joined back, instead of as a window over the key: a window would put
every row of a year into one task, while the aggregate combines partial
results map-side and the join back is a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hardwood.operators.joins import broadcast_if_small
from hardwood.session import reliable_checkpoint


def dedupe_by_priority(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key by ``order``; NULL keys form one group.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so even a key holding most rows ships one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedupe_rn", F.row_number().over(w)).where(F.col("_dedupe_rn") == 1).drop("_dedupe_rn")


def attach_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Left-join per-key statistics onto every row of ``df``.

    ``stats`` has one row per key.  It is checkpointed (so it is computed
    once), measured, and broadcast when it fits the bound; otherwise the join
    is a shuffle join.  With ``null_safe`` a NULL key matches the NULL group.
    """
    stats = reliable_checkpoint(stats)
    renamed = stats.select(*[F.col(k).alias(f"_gs_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    right = broadcast_if_small(renamed)
    cond = F.lit(True)
    for k in keys:
        cond = cond & (df[k].eqNullSafe(right[f"_gs_{k}"]) if null_safe else df[k] == right[f"_gs_{k}"])
    return df.join(right, cond, "left").drop(*[f"_gs_{k}" for k in keys])


def cohort_stats(
    df: DataFrame,
    cohort: str,
    value: str,
    names: tuple[str, str, str] = ("cohort_avg", "cohort_total", "cohort_size"),
) -> DataFrame:
    """Put the cohort's unrounded mean, total and row count of ``value`` on every row."""
    avg_name, total_name, size_name = names
    stats = df.groupBy(cohort).agg(
        F.avg(value).alias(avg_name), F.sum(value).alias(total_name), F.count(F.lit(1)).alias(size_name)
    )
    return attach_group_stats(df, stats, [cohort])


def peer_count(df: DataFrame, key: str, name: str = "peers") -> DataFrame:
    """Number of rows sharing the row's ``key``; NULL keys count together."""
    return attach_group_stats(df, df.groupBy(key).agg(F.count(F.lit(1)).alias(name)), [key], null_safe=True)


def align_to_group_max(
    df: DataFrame, group: str, value: str, top: int, max_name: str, aligned_name: str
) -> DataFrame:
    """Add the group's maximum of ``value`` and ``top - (max - value)``.

    ``df`` is checkpointed first because it feeds both the per-group maximum
    and the rows it is joined back onto.
    """
    df = reliable_checkpoint(df)
    out = attach_group_stats(df, df.groupBy(group).agg(F.max(value).alias(max_name)), [group])
    return out.withColumn(aligned_name, F.lit(top) - (F.col(max_name) - F.col(value)))
