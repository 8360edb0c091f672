"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from hardwood import jobs
from hardwood.plans import contribution
from tests.conftest import data_dir

LAZY_JOBS = [
    "stg_bios", "stg_player_awards", "stg_allstars", "stg_drafts", "stg_hof", "stg_coach_info",
    "stg_coach_awards", "stg_reg_season", "stg_playoffs", "player_accolades", "coach_performance",
    "player_award_summary", "allstar_summary", "hof_player_status", "coach_award_summary",
    "league_size_by_season", "playoff_series_sides", "team_playoff_runs", "notable_players_at_pick",
    "notable_players_in_class", "draft_class_stats", "draft_pick_scores", "pick_value_curve",
    "draft_class_strength", "greatest_playoff_runs", "audit_id_collisions", "franchise_playoff_history",
    "titles_by_decade", "dynasty_streaks", "league_parity_by_season", "coach_change_effect",
    "playoff_upsets", "dq_duplicate_bios", "dq_redrafted_players", "dq_allstar_orphans",
    "dq_award_orphans", "dq_coach_team_orphans", "dq_playoff_round_codes", "dq_conference_codes",
    "dq_hof_categories", "dq_dual_inductees", "dq_drafted_missing_bios", "dq_home_away_mismatch",
    "validate_playoff_trends", "approx_pick_score_quantiles", "approx_distinct_colleges_by_decade",
    "hof_profile_comparison", "hof_snubs", "draft_value_by_college", "draft_value_by_team",
    "era_scoring_trends", "allstar_scoring_leaders", "coach_leaderboard", "team_season_margins",
    "award_winners_by_season", "order_totals_in_dollars", "franchise_team_codes", "allstar_career_totals",
    "coaching_handovers",
]

SLOW_OR_UNSCALABLE = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in SLOW_OR_UNSCALABLE:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["stg_drafts", "notable_players_at_pick", "notable_players_in_class"])
def test_group_limits_run_before_the_shuffle(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_prune_columns_and_push_filters(spark):
    plan = plan_of(jobs.stg_playoffs(spark, data_dir("sf0.001")))
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "series" not in read_schema and "note" not in read_schema
    assert "EqualTo(lgIDWinner,NBA)" in plan


def test_marts_drop_null_player_ids_before_the_dedup_shuffle(spark):
    plan = plan_of(jobs.player_accolades(spark, data_dir("sf0.001")))
    assert "IsNotNull(playerID)" in plan


def test_steps_of_the_coach_fit_leave_the_pairs_in_place(spark):
    pairs = contribution._dealt_by_coach(spark.createDataFrame([("A", "x", 2), ("B", "x", 1), ("B", "y", 4)], "team_id string, coach_id string, n long"))
    beside = contribution._beside_coaches(pairs, spark.createDataFrame([("A", 3.0), ("B", 6.0)], "team_id string, way double"), "way")
    assert sorted(map(tuple, beside.collect())) == [("A", 8.0), ("B", 28.0)]
    moves = [line for line in plan_of(beside).splitlines() if "hashpartitioning(coach_id" in line]
    assert moves and all("REPARTITION_BY_NUM" in line for line in moves), moves
    pairs.unpersist()


def test_allstar_staging_starts_no_job(spark):
    group = "staging-only"
    spark.sparkContext.setJobGroup(group, group)
    try:
        jobs.stg_allstars(spark, data_dir("sf0.001"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
