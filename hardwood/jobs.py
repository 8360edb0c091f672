"""Runnable jobs: each takes a Spark session and a landing location.

A landing location is a folder holding one Parquet dataset per raw source
(``<location>/bios.parquet`` and so on).  Build jobs store their marts as
versioned tables under a warehouse folder, by default inside the session's
shared folder and keyed by the landing location; every other job returns a
lazy DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood import streaming
from hardwood.plans import analyses, careers, coaching, contribution, dashboards, leagues, learning, people, players, playoffs, quality
from hardwood.plans.landing import Landing
from hardwood.plans.marts import MART_TABLES, store_accolades, store_coaches, store_drafts, store_marts, store_playoffs
from hardwood.schemas import LINEITEM, PLAYER_SEASONS
from hardwood.session import reliable_checkpoint, shared_folder
from hardwood.sources import ReceivedRows, TableStore, scan_source
from hardwood.sources.crosswalks import CROSSWALKS, validate_crosswalks
from hardwood.sources.exports import load_exports, profile_columns

def warehouse_for(spark: SparkSession, location: str, warehouse: str | None = None) -> TableStore:
    """The table store for marts built from ``location``."""
    if warehouse:
        return TableStore(spark, warehouse)
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_folder(spark)}/hardwood/warehouse/{digest}")


# ---- staging -------------------------------------------------------------------------------


def stg_bios(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_bios


def stg_player_awards(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_player_awards


def stg_allstars(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_allstars


def stg_drafts(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_drafts


def stg_hof(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_hof


def stg_coach_info(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_coach_info


def stg_coach_awards(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_coach_awards


def stg_reg_season(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_reg_season


def stg_playoffs(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).stg_playoffs


def landing_with_received(spark: SparkSession, location: str, store: TableStore) -> Landing:
    """The landing at ``location`` together with every batch that ``store`` has received since."""
    return Landing(spark, location, frames=ReceivedRows(store).with_landing(location))


def store_crosswalks(landing: Landing, store: TableStore) -> dict[str, DataFrame]:
    """Validate both crosswalks and store them as lookups; return the stored lookups by source name."""
    validate_crosswalks(*(landing.raw(name) for name in CROSSWALKS))
    return {name: store.write(landing.raw(name).distinct(), name) for name in CROSSWALKS}


def landing_to_build(spark: SparkSession, location: str, store: TableStore) -> Landing:
    """All rows received so far, with validated crosswalks stored as lookups."""
    received = landing_with_received(spark, location, store)
    return received.replacing(store_crosswalks(received, store))


def load_crosswalks(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Validate both crosswalks, store them as lookups and return them as one table."""
    store = warehouse_for(spark, location, warehouse)
    stored = store_crosswalks(landing_with_received(spark, location, store), store)
    return validate_crosswalks(*(stored[name] for name in CROSSWALKS))


# ---- marts ---------------------------------------------------------------------------------


def player_accolades(spark: SparkSession, location: str) -> DataFrame:
    """The accolades mart as a lazy frame, without storing it."""
    return Landing(spark, location).player_accolades()


def coach_performance(spark: SparkSession, location: str) -> DataFrame:
    """The coach mart as a lazy frame, without storing it."""
    return Landing(spark, location).coach_performance()


def build_player_accolades(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    store = warehouse_for(spark, location, warehouse)
    return store_accolades(landing_with_received(spark, location, store), store)


def build_draft_performance(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Store the accolades mart, then build the draft mart from the stored table."""
    store = warehouse_for(spark, location, warehouse)
    p = landing_with_received(spark, location, store)
    return store_drafts(p, store, store_accolades(p, store))


def build_people_register(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Store one record per person; ``Landing.with_people`` builds marts from it."""
    store = warehouse_for(spark, location, warehouse)
    return store.write(people.people_register(landing_with_received(spark, location, store).stg_bios), "people_register")


def build_season_accolades(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Store production, honours and career score to date per player and season."""
    store = warehouse_for(spark, location, warehouse)
    p = landing_with_received(spark, location, store)
    seasons = careers.season_accolades(_player_seasons(spark, location), p.stg_player_awards, p.stg_allstars, p.stg_drafts, p.league)
    return store.write(seasons, "fct_season_accolades")


def build_coach_performance(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    store = warehouse_for(spark, location, warehouse)
    return store_coaches(landing_with_received(spark, location, store), store)


def build_playoff_trends(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    store = warehouse_for(spark, location, warehouse)
    return store_playoffs(landing_with_received(spark, location, store), store)


def build_all_marts(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Full rebuild: validate and store the crosswalks, publish nine views staged with
    them, and store four marts (accolades before draft value).

    Returns one row per model with its materialisation and row count.
    """
    store = warehouse_for(spark, location, warehouse)
    p = landing_to_build(spark, location, store)
    staged = p.staged()
    marts = store_marts(p, store)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit("view").alias("materialization"), "row_count")
        for name, df in staged.items()]
    parts += [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit("table").alias("materialization"), "row_count")
        for name, df in marts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_data_tests(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the marts, then run the declared checks on views and marts."""
    store = warehouse_for(spark, location, warehouse)
    p = landing_to_build(spark, location, store)
    models = dict(p.staged())
    models.update(store_marts(p, store))
    return quality.quality_report(models)


def league_store(spark: SparkSession, location: str, league: str, warehouse: str | None = None) -> TableStore:
    """Where the marts of one league are stored, apart from those of all others."""
    return TableStore(spark, f"{warehouse_for(spark, location, warehouse).root}/leagues/{quote(league, safe='')}")


def build_league(spark: SparkSession, location: str, league: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the four marts of one league; other leagues' marts stay as they are."""
    received = landing_with_received(spark, location, warehouse_for(spark, location, warehouse))
    store = league_store(spark, location, league, warehouse)
    p = leagues.with_own_people(received.replacing(store_crosswalks(received, store)).for_league(league))
    return leagues.league_totals(league, *store_marts(p, store).values())


def build_marts_by_league(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the marts of every league with a team season; one row of totals per league."""
    received = landing_with_received(spark, location, warehouse_for(spark, location, warehouse))
    # A handful of leagues, each of them a full build.
    codes = [r[0] for r in received.raw("team_results").select("lgID").where("lgID is not null").distinct().orderBy("lgID").toLocalIterator()]
    totals = [build_league(spark, location, code, warehouse) for code in codes]
    return reduce(DataFrame.unionByName, totals, spark.createDataFrame([], leagues.TOTALS_SCHEMA))


def stored_marts(spark: SparkSession, location: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The four stored marts by table name, built first only if one is missing."""
    store = warehouse_for(spark, location, warehouse)
    if not all(map(store.exists, MART_TABLES.values())):
        store_marts(landing_to_build(spark, location, store), store)
    return {name: store.read(name) for name in MART_TABLES.values()}


def dashboard_extract(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Every figure of the four dashboards, worked out from the stored marts and stored for them to read."""
    extract = dashboards.dashboard_extract(stored_marts(spark, location, warehouse))
    return warehouse_for(spark, location, warehouse).write(extract, "dashboard_extract")


def load_csv_sources(spark: SparkSession, location: str, warehouse: str | None = None, database: str = "landing") -> DataFrame:
    """Load the CSV exports at ``location`` into named tables of ``database``; one row per table and column.

    Other jobs read them from the location ``catalog:<database>``.
    """
    store = TableStore(spark, f"{warehouse_for(spark, location, warehouse).root}/loaded")
    return profile_columns(load_exports(spark, location, store, database))


# ---- summaries -----------------------------------------------------------------------------


def player_award_summary(spark: SparkSession, location: str) -> DataFrame:
    return players.player_award_summary(Landing(spark, location).stg_player_awards)


def allstar_summary(spark: SparkSession, location: str) -> DataFrame:
    return players.allstar_summary(Landing(spark, location).stg_allstars)


def hof_player_status(spark: SparkSession, location: str) -> DataFrame:
    return players.hof_player_status(Landing(spark, location).stg_hof)


def coach_award_summary(spark: SparkSession, location: str) -> DataFrame:
    return coaching.coach_award_summary(Landing(spark, location).stg_coach_awards)


def playoff_series_sides(spark: SparkSession, location: str) -> DataFrame:
    return playoffs.playoff_series_sides(Landing(spark, location).stg_playoffs)


def team_playoff_runs(spark: SparkSession, location: str) -> DataFrame:
    return playoffs.team_playoff_runs(playoffs.playoff_series_sides(Landing(spark, location).stg_playoffs))


def league_size_by_season(spark: SparkSession, location: str) -> DataFrame:
    return analyses.league_size_by_season(Landing(spark, location).stg_reg_season)


# ---- draft analyses ------------------------------------------------------------------------


def _draft_mart(spark: SparkSession, location: str) -> DataFrame:
    """Draft mart rows for analyses that read only player, draft and score columns."""
    return Landing(spark, location).scored_drafts()


def _named_scores(spark: SparkSession, location: str, group: str) -> DataFrame:
    """Names and scores per ``group``, worked out once for analyses that read them twice."""
    return reliable_checkpoint(_draft_mart(spark, location).select(group, "first_name", "last_name", "draft_pick_score"))


def draft_pick_scores(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return analyses.draft_pick_scores(p.stg_drafts, p.player_accolades())


def draft_class_stats(spark: SparkSession, location: str) -> DataFrame:
    return analyses.draft_class_stats(_draft_mart(spark, location))


def draft_class_strength(spark: SparkSession, location: str) -> DataFrame:
    return analyses.draft_class_strength(_draft_mart(spark, location))


def pick_value_curve(spark: SparkSession, location: str, lo: int = 1, hi: int = 60) -> DataFrame:
    return analyses.pick_value_curve(_draft_mart(spark, location), lo, hi)


def notable_players_at_pick(spark: SparkSession, location: str) -> DataFrame:
    return analyses.notable_players_at_pick(_named_scores(spark, location, "draft_overall_pick"))


def notable_players_in_class(spark: SparkSession, location: str) -> DataFrame:
    return analyses.notable_players_in_class(_named_scores(spark, location, "draft_year"))


def draft_value_by_college(spark: SparkSession, location: str) -> DataFrame:
    return analyses.draft_value_by_college(_draft_mart(spark, location))


def draft_value_by_team(spark: SparkSession, location: str) -> DataFrame:
    return analyses.draft_value_by_team(_draft_mart(spark, location))


def approx_pick_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return analyses.approx_pick_score_quantiles(_draft_mart(spark, location))


def approx_distinct_colleges_by_decade(spark: SparkSession, location: str) -> DataFrame:
    return analyses.approx_distinct_colleges_by_decade(Landing(spark, location).scoped_drafts)


def draft_steals_and_busts(spark: SparkSession, location: str, n: int = 25) -> DataFrame:
    """The drafted players furthest above and below the average career of their pick."""
    return careers.draft_steals_and_busts(reliable_checkpoint(draft_pick_scores(spark, location)), n)


def draft_class_strength_per_season(spark: SparkSession, location: str) -> DataFrame:
    """Draft classes ranked by career score per season played, fair to classes still playing."""
    p = Landing(spark, location)
    scores = analyses.draft_pick_scores(p.stg_drafts, p.player_accolades(), hof_bonus=0).withColumnRenamed("score", "career_score")
    return careers.draft_class_strength_per_season(scores, _player_seasons(spark, location), p.league)


def draft_career_survival(spark: SparkSession, location: str) -> DataFrame:
    """How likely a career is to outlast each season, per draft round."""
    p = Landing(spark, location)
    return careers.draft_career_survival(p.stg_drafts, _player_seasons(spark, location), p.league)


def draft_value_retention(spark: SparkSession, location: str) -> DataFrame:
    """How much of its draftees' scoring each franchise kept, lost and gained."""
    p = Landing(spark, location)
    return careers.draft_value_retention(p.stg_drafts, _player_seasons(spark, location), p.stg_reg_season, p.league)


# ---- player analyses -----------------------------------------------------------------------


def _player_seasons(spark: SparkSession, location: str) -> DataFrame:
    return scan_source(spark, location, "player_seasons", schema=PLAYER_SEASONS)


def hof_playoff_performance(spark: SparkSession, location: str) -> DataFrame:
    """Regular-season and playoff production of every player, with Hall of Fame members marked."""
    p = Landing(spark, location)
    return careers.hof_playoff_performance(_player_seasons(spark, location), p.stg_hof, p.league)


def hof_profile_comparison(spark: SparkSession, location: str) -> DataFrame:
    return analyses.hof_profile_comparison(Landing(spark, location).player_accolades())


def hof_snubs(spark: SparkSession, location: str, n: int = 25) -> DataFrame:
    return analyses.hof_snubs(Landing(spark, location).player_accolades(), n)


def allstar_scoring_leaders(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    return analyses.allstar_scoring_leaders(players.allstar_summary(Landing(spark, location).stg_allstars), n)


def award_winners_by_season(spark: SparkSession, location: str) -> DataFrame:
    return analyses.award_winners_by_season(Landing(spark, location).stg_player_awards)


def audit_id_collisions(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return quality.audit_id_collisions(p.scoped_allstars, p.stg_bios)


# ---- coach and team analyses ---------------------------------------------------------------


def coach_leaderboard(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    return analyses.coach_leaderboard(Landing(spark, location).coach_performance(), n)


def coach_change_effect(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return analyses.coach_change_effect(p.stg_coach_info, p.stg_reg_season)


def coach_contribution(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Win rates fitted by team and coach; the shares of variance explained are stored as ``coach_variance_shares``."""
    p = Landing(spark, location)
    fitted = reliable_checkpoint(contribution.coach_contribution(contribution.coached_seasons(p.stg_coach_info, p.stg_reg_season)))
    warehouse_for(spark, location, warehouse).write(contribution.explained_variance(fitted), "coach_variance_shares")
    return fitted


def coaching_handovers(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return analyses.coaching_handovers(p.stg_coach_info, p.stg_reg_season)


def league_parity_by_season(spark: SparkSession, location: str) -> DataFrame:
    return analyses.league_parity_by_season(Landing(spark, location).stg_reg_season)


def era_scoring_trends(spark: SparkSession, location: str) -> DataFrame:
    return analyses.era_scoring_trends(Landing(spark, location).stg_reg_season)


def franchise_team_codes(spark: SparkSession, location: str) -> DataFrame:
    return analyses.franchise_team_codes(Landing(spark, location).stg_reg_season)


def allstar_career_totals(spark: SparkSession, location: str) -> DataFrame:
    return analyses.allstar_career_totals(Landing(spark, location).stg_allstars)


def team_season_margins(spark: SparkSession, location: str) -> DataFrame:
    return analyses.team_season_margins(Landing(spark, location).stg_reg_season)


# ---- playoff analyses ----------------------------------------------------------------------


def _playoff_mart(spark: SparkSession, location: str) -> DataFrame:
    return Landing(spark, location).playoff_trends()


def playoff_upsets(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return analyses.playoff_upsets(p.stg_playoffs, p.stg_reg_season)


def franchise_playoff_history(spark: SparkSession, location: str) -> DataFrame:
    return analyses.franchise_playoff_history(_playoff_mart(spark, location))


def titles_by_decade(spark: SparkSession, location: str) -> DataFrame:
    return analyses.titles_by_decade(_playoff_mart(spark, location))


def dynasty_streaks(spark: SparkSession, location: str) -> DataFrame:
    return analyses.dynasty_streaks(_playoff_mart(spark, location))


def greatest_playoff_runs(
    spark: SparkSession, location: str, title_weight: float = 100.0, loss_weight: float = 1.0, n: int = 25
) -> DataFrame:
    return analyses.greatest_playoff_runs(_playoff_mart(spark, location), title_weight, loss_weight, n)


def validate_playoff_trends(spark: SparkSession, location: str) -> DataFrame:
    return analyses.validate_playoff_trends(_playoff_mart(spark, location))


# ---- data-quality audits -------------------------------------------------------------------


def dq_duplicate_bios(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_duplicate_bios(Landing(spark, location).stg_bios)


def dq_redrafted_players(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_redrafted_players(Landing(spark, location).scoped_drafts)


def dq_allstar_orphans(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return quality.dq_allstar_orphans(p.allstars_with_raw_ids, p.stg_bios)


def suggest_id_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Crosswalk entries to consider for all-star ids that match nobody."""
    p = Landing(spark, location)
    return quality.suggest_id_corrections(p.scoped_allstars, p.raw("bios"), p.stg_bios, p.raw("allstar_id_corrections"))


def dq_award_orphans(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return quality.dq_award_orphans(p.stg_player_awards, p.stg_bios)


def dq_coach_team_orphans(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return quality.dq_coach_team_orphans(p.stg_coach_info, p.stg_reg_season)


def dq_conference_codes(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_conference_codes(Landing(spark, location).stg_reg_season)


def dq_playoff_round_codes(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_playoff_round_codes(Landing(spark, location).stg_playoffs)


def dq_hof_categories(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_hof_categories(Landing(spark, location).raw("hall_of_fame"))


def dq_dual_inductees(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_dual_inductees(Landing(spark, location).stg_hof)


def dq_drafted_missing_bios(spark: SparkSession, location: str) -> DataFrame:
    p = Landing(spark, location)
    return quality.dq_drafted_missing_bios(p.stg_drafts, p.stg_bios)


def dq_home_away_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_home_away_mismatch(Landing(spark, location).stg_reg_season)


# ---- learned models ------------------------------------------------------------------------


def hof_induction_model(spark: SparkSession, location: str) -> DataFrame:
    """Induction probability of every player not yet in the Hall of Fame."""
    return learning.hof_induction_model(Landing(spark, location).player_accolades())


def draft_outcome_model(spark: SparkSession, location: str) -> DataFrame:
    """Each drafted player's score against the score expected for the draft slot."""
    return learning.draft_outcome_model(_draft_mart(spark, location))


# ---- streams -------------------------------------------------------------------------------


def stream_allstar_repair(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return streaming.stream_allstar_repair(spark, location, output)


def stream_player_award_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return streaming.stream_player_award_counts(spark, location, output)


def stream_team_playoff_runs(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return streaming.stream_team_playoff_runs(spark, location, output)


# ---- money ---------------------------------------------------------------------------------


def order_totals_in_dollars(spark: SparkSession, location: str) -> DataFrame:
    """Exact cent totals per order from the line items, shown in dollars."""
    return analyses.order_totals_in_dollars(scan_source(spark, location, "lineitem", schema=LINEITEM))
