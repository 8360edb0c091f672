"""Hand-worked cases for the rules an independent oracle could also get wrong.

All people, teams and ids below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hardwood.functions import decade_bucket, normalize_conference, safe_ratio
from hardwood.plans import  quality, staging
from tests.rows import empty, raw


def _bios(spark, rows):
    return staging.stg_bios(raw(spark, "bios", rows))


def _stint(coach, year, won, lost, pw, pl, stint=1, team="AAA"):
    return {"coachID": coach, "year": year, "tmID": team, "lgID": "NBA", "stint": stint,
            "won": won, "lost": lost, "post_wins": pw, "post_losses": pl}


def test_half_up_rounding_of_ratios(spark):
    df = spark.createDataFrame([(201, 400), (1, 0), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.503, None, None]


def _draft(year, rnd, team, player="p1", overall=5, pick=5, first="Ann"):
    return {"id": 1, "draftYear": year, "draftRound": rnd, "draftSelection": pick, "draftOverall": overall,
            "tmID": team, "playerID": player, "firstName": first, "lgID": "NBA"}


def test_draft_priority_prefers_non_dispersal_then_latest_then_team(spark):
    rows = [_draft(1970, 2, "B"), _draft(1972, 1, "C"), _draft(1972, 3, "A"), _draft(1976, 99, "A")]
    (row,) = staging.stg_drafts(raw(spark, "drafts", rows)).collect()
    assert (row.draft_year, row.draft_round, row.team_id) == (1972, 3, "A")


def test_id_repair_swaps_and_never_chains(spark):
    stars = raw(spark, "all_star_data", [
        {"player_id": "x", "first_name": "Ann", "season_id": 1990, "league_id": "NBA"},
        {"player_id": "y", "first_name": "Bo", "season_id": 1990, "league_id": "NBA"},
        {"player_id": "x", "first_name": "Cy", "season_id": 1990, "league_id": "NBA"},
    ])
    simple = raw(spark, "allstar_id_corrections", [{"old_id": "x", "new_id": "z"}])
    composite = raw(spark, "player_id_composite_corrections", [
        {"source_id": "x", "source_first_name": "Ann", "canonical_id": "y"},
        {"source_id": "y", "source_first_name": "Bo", "canonical_id": "x"},
    ])
    got = {(r.first_name, r.player_id) for r in staging.stg_allstars(stars, simple, composite).collect()}
    assert got == {("Ann", "y"), ("Bo", "x"), ("Cy", "z")}


def _series(year, rnd, winner, loser, w, lo):
    return {"year": year, "round": rnd, "tmIDWinner": winner, "lgIDWinner": "NBA", "tmIDLoser": loser,
            "lgIDLoser": "NBA", "W": w, "L": lo}


def test_conference_normalisation(spark):
    df = spark.createDataFrame(
        [(None, "CD", "X", 1970), ("", "ED", "X", 1970), (None, None, "LAL", 1983), (None, None, "LAL", 1984)],
        "c string, d string, t string, y bigint",
    )
    got = [r[0] for r in df.select(normalize_conference(F.col("c"), F.col("d"), F.col("t"), F.col("y"))).collect()]
    assert got == ["WC", "", "WC", "Unknown"]


def test_decade_edges(spark):
    df = spark.createDataFrame([(1959,), (1960,), (2009,), (2025,), (None,)], "y bigint")
    got = [r[0] for r in df.select(decade_bucket(F.col("y"))).collect()]
    assert got == ["1940s-1950s", "1960s", "2000s", "2010s", "2010s"]


def test_relationship_check_ignores_null_keys(spark):
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in quality.check_relationships(child, "k", parent, "k").collect()] == ["z"]


def test_strict_date_parse_fails_on_bad_text(spark):
    bios = raw(spark, "bios", [{"bioID": "p1", "lastName": "Lee", "birthDate": "1960/2/30"}])
    with pytest.raises(Exception):
        staging.stg_bios(bios).collect()
    (row,) = staging.stg_bios(bios, strict_dates=False).collect()
    assert row.birth_date is None


def test_dates_with_and_without_leading_zeros(spark):
    bios = raw(spark, "bios", [{"bioID": "p1", "lastName": "Lee", "birthDate": "1960/3/7"},
                               {"bioID": "p2", "lastName": "Kim", "birthDate": "1960/03/07"}])
    assert {str(r.birth_date) for r in staging.stg_bios(bios).collect()} == {"1960-03-07"}


def test_generic_cohort_and_peer_operators(spark):
    from hardwood.operators import cohort_stats, peer_count

    df = spark.createDataFrame([(1, None, 10), (1, 3, 20), (2, 3, 30), (2, None, 40)], "c bigint, k bigint, v bigint")
    got = {(r.v, r.cohort_avg, r.cohort_total, r.cohort_size, r.peers)
           for r in peer_count(cohort_stats(df, "c", "v"), "k").collect()}
    assert got == {(10, 15.0, 30, 2, 2), (20, 15.0, 30, 2, 2), (30, 35.0, 70, 2, 2), (40, 35.0, 70, 2, 2)}


def test_seed_csv_keeps_apostrophes_and_spaces(spark, tmp_path):
    from hardwood.schemas import ALLSTAR_ID_CORRECTIONS
    from hardwood.sources import load_seed

    # Made-up ids for the test.
    path = tmp_path / "fixes.csv"
    path.write_text("old_id,new_id\no'neil01,oneilsh01\n spaced ,x\n")
    rows = {(r.old_id, r.new_id) for r in load_seed(spark, str(path), ALLSTAR_ID_CORRECTIONS).collect()}
    assert rows == {("o'neil01", "oneilsh01"), (" spaced ", "x")}


def test_csv_and_catalog_sources_read_like_parquet(spark, tmp_path):
    from hardwood.plans.landing import Landing
    from hardwood.sources import scan_source
    from tests.conftest import data_dir

    parquet = Landing(spark, data_dir("sf0.001")).raw("coaches")
    parquet.write.option("header", True).csv(str(tmp_path / "coaches.csv"))
    from_csv = scan_source(spark, str(tmp_path), "coaches", fmt="csv")
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(map(tuple, parquet.collect()), key=repr)
    parquet.createOrReplaceTempView("coaches")
    from_table = scan_source(spark, None, "coaches", fmt="table")
    assert from_table.schema == parquet.schema
    assert staging.stg_coach_info(from_table).count() == staging.stg_coach_info(parquet).count()


def test_command_line_lists_every_job():
    from hardwood.__main__ import available_jobs

    names = set(available_jobs())
    assert {"build_all_marts", "run_data_tests", "stg_bios", "coach_leaderboard", "stream_allstar_repair"} <= names


def test_left_enrich_fills_defaults_and_fans_out(spark):
    from hardwood.operators import left_enrich, membership_flag

    spine = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    lookup = spark.createDataFrame([("a", 1), ("a", 2), (None, 9)], "k string, n bigint")
    got = sorted((r.k, r.n) for r in left_enrich(spine, [(lookup, "k")], {"n": 0}).collect() if r.k)
    assert got == [("a", 1), ("a", 2), ("b", 0)]
    members = spark.createDataFrame([("a",), ("a",)], "k string")
    flags = {r.k: r.member for r in membership_flag(spine, members, ["k"], "member").collect()}
    assert flags == {"a": True, "b": False, None: False}


def test_command_line_writes_a_job_result(spark, tmp_path):
    from hardwood.__main__ import main
    from tests.conftest import data_dir

    out = str(tmp_path / "margins")
    main(["team_season_margins", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
