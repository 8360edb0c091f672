"""Top-k: labels of the best rows per group, and ranked reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_labels(
    df: DataFrame,
    group: Sequence[str],
    label: Column,
    order: Sequence[Column],
    k: int = 3,
    sep: str = ", ",
    name: str = "labels",
) -> DataFrame:
    """Per group, the labels of the first ``k`` rows by ``order``, joined by ``sep``.

    Rows with a NULL label are skipped before the limit; groups whose key is
    NULL are left out.  The rank filter runs as a partial group limit before
    the shuffle, so at most ``k`` rows per group and task move, and only
    ``k`` rows per group are ever collected.
    """
    cond = label.isNotNull()
    for g in group:
        cond = cond & F.col(g).isNotNull()
    rows = df.where(cond).withColumn("_tk_label", label)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.withColumn("_tk_rn", F.row_number().over(w)).where(F.col("_tk_rn") <= k)
    return ranked.groupBy(*group).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_tk_rn"), F.col("_tk_label")))),
                lambda x: x["_tk_label"],
            ),
            sep,
        ).alias(name)
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based ``position``.

    The ordered limit keeps ``n`` rows per task before one final merge.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
