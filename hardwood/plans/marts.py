"""The four marts as stored tables, each in buckets of the key that changes arrive by.

The number of buckets follows the source that brings a mart's keys. Draft
rows are stored without their class and pick context, which is kept once per
class and pick and joined on when the mart is read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from hardwood.plans import players
from hardwood.plans.landing import Landing
from hardwood.sources import TableStore, bucket_count

ACCOLADES, DRAFTS, COACHES, PLAYOFFS = "fct_player_accolades", "fct_draft_performance", "fct_coach_performance", "fct_playoff_trends"

# Stored table of each mart build.
MART_TABLES = {
    "build_player_accolades": ACCOLADES,
    "build_draft_performance": DRAFTS,
    "build_coach_performance": COACHES,
    "build_playoff_trends": PLAYOFFS,
}

# Columns of a draft row that are its own.
DRAFT_COLUMNS = [
    "player_id", "draft_year", "draft_overall_pick", "draft_round", "team_id", "drafted_from",
    "first_name", "last_name", "position", "birth_country", "college", "total_awards", "mvp_awards",
    "finals_mvp_awards", "all_nba_selections", "all_star_appearances", "all_rookie_selections",
    "sixth_man_awards", "inducted_to_hof", "draft_decade", "draft_pick_score",
]


def _buckets(landing: Landing, source: str) -> int:
    return bucket_count(landing.raw(source).count())


def store_accolades(landing: Landing, store: TableStore) -> DataFrame:
    return store.keyed(ACCOLADES).write(landing.player_accolades(), "player_id", _buckets(landing, "bios"))


def store_drafts(landing: Landing, store: TableStore, accolades: DataFrame) -> DataFrame:
    """Store the draft mart, built from the stored ``accolades``."""
    scored = players.score_from_accolades(landing.stg_drafts, accolades).select(*DRAFT_COLUMNS)

    def context(rows: DataFrame) -> dict[str, DataFrame]:
        return {column: summary(rows) for column, summary in players.DRAFT_CONTEXT.items()}

    return store.keyed(DRAFTS).write(scored, "player_id", _buckets(landing, "drafts"), context, players.DRAFT_PERFORMANCE_COLUMNS)


def store_coaches(landing: Landing, store: TableStore) -> DataFrame:
    return store.keyed(COACHES).write(landing.coach_performance(), "coach_id", _buckets(landing, "coaches"))


def store_playoffs(landing: Landing, store: TableStore) -> DataFrame:
    return store.keyed(PLAYOFFS).write(landing.playoff_trends(), "playoff_year", _buckets(landing, "playoff_results"))


def store_marts(landing: Landing, store: TableStore) -> dict[str, DataFrame]:
    """Store the four marts, by build name: accolades then draft value, alongside coaches and playoffs.

    The three independent builds are submitted as concurrent Spark jobs so
    small stages of one overlap with the others on the cluster.
    """
    landing.staged()

    def player_marts() -> tuple[DataFrame, DataFrame]:
        accolades = store_accolades(landing, store)
        return accolades, store_drafts(landing, store, accolades)

    with ThreadPoolExecutor(max_workers=3) as pool:
        people, coaches, playoffs = (pool.submit(f) for f in (player_marts, lambda: store_coaches(landing, store), lambda: store_playoffs(landing, store)))
        return dict(zip(MART_TABLES, (*people.result(), coaches.result(), playoffs.result())))
