"""The people of a league, and what its marts hold in totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.operators import broadcast_if_small
from hardwood.plans.landing import Landing
from hardwood.session import reliable_checkpoint

TOTALS = ["accolade_rows", "total_awards", "all_star_appearances", "draft_rows", "draft_score", "coach_rows", "coach_score", "playoff_rows", "title_rows"]
TOTALS_SCHEMA = "league_id string, " + ", ".join(f"{c} bigint" for c in TOTALS)


def with_own_people(landing: Landing) -> Landing:
    """``landing`` with a register of those people only whom the sources of its league name.

    No mart has a row for anyone else. A small league is thus built without
    moving the people of all leagues; if a league names very many, the
    register stays whole, since looking them up would cost more than it saves.
    """
    ids = [
        landing.stg_player_awards.select("player_id"), landing.stg_allstars.select("player_id"),
        landing.scoped_drafts.select("playerID"), landing.stg_coach_info.select("coach_id"),
    ]
    named = reliable_checkpoint(reduce(DataFrame.union, ids).toDF("named").distinct())
    few = broadcast_if_small(named)
    if few is named:
        return landing
    return landing.with_people(landing.stg_bios.join(few, F.col("bio_id") == F.col("named"), "left_semi"))


def league_totals(league: str, accolades: DataFrame, drafts: DataFrame, coaches: DataFrame, playoffs: DataFrame) -> DataFrame:
    """One row with the size and content of a league's four marts; an empty mart gives 0."""
    rows = F.count(F.lit(1))
    parts = [
        accolades.agg(rows.alias("accolade_rows"), F.sum("total_awards").alias("total_awards"), F.sum("all_star_appearances").alias("all_star_appearances")),
        drafts.agg(rows.alias("draft_rows"), F.sum("draft_pick_score").alias("draft_score")),
        coaches.agg(rows.alias("coach_rows"), F.sum("coach_score").alias("coach_score")),
        playoffs.agg(rows.alias("playoff_rows"), F.count_if("won_championship").alias("title_rows")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TOTALS]).select(F.lit(league).alias("league_id"), *TOTALS)
