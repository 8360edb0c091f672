"""The figures behind the four dashboards, from the stored marts alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.plans import analyses

ACCOLADES, DRAFTS, COACHES, PLAYOFFS = "fct_player_accolades", "fct_draft_performance", "fct_coach_performance", "fct_playoff_trends"

#: Dashboard, data set, the mart it reads, its key columns and the column that labels an item.
DATASETS = [
    ("Draft Value", analyses.pick_value_curve, DRAFTS, ["draft_overall_pick"], None),
    ("Draft Value", analyses.draft_class_strength, DRAFTS, ["draft_year"], None),
    ("Hall of Fame", analyses.hof_profile_comparison, ACCOLADES, ["inducted_to_hof"], None),
    ("Hall of Fame", analyses.hof_snubs, ACCOLADES, ["position"], "player_id"),
    ("Coach Performance", analyses.coach_leaderboard, COACHES, ["position"], "coach_name"),
    ("Playoff Legacy", analyses.franchise_playoff_history, PLAYOFFS, ["team_id"], None),
    ("Playoff Legacy", analyses.titles_by_decade, PLAYOFFS, ["playoff_decade", "conference_normalized"], None),
]


def measures(rows: DataFrame, key: list[str], label: str | None) -> DataFrame:
    """One row for each item and numeric column outside the key: item, label, measure, value. NULLs stay."""
    numeric = [c for c, kind in rows.dtypes if kind in ("bigint", "int", "double") and c not in key]
    item = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
    named = rows.select(item.alias("item"), (F.col(label) if label else F.lit(None).cast("string")).alias("label"), *[F.col(c).cast("double") for c in numeric])
    return named.unpivot(["item", "label"], numeric, "measure", "value")


def dashboard_extract(marts: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the dashboards: dashboard, dataset, item, label, measure, value."""
    parts = [
        measures(dataset(marts[mart]), key, label).select(F.lit(dashboard).alias("dashboard"), F.lit(dataset.__name__).alias("dataset"), "*")
        for dashboard, dataset, mart, key, label in DATASETS
    ]
    return reduce(DataFrame.unionByName, parts)
