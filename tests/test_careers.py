"""Season careers, coach terms, id suggestions, league marts, CSV landings and dashboards.

All people, teams and ids below are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import random

import numpy as np
import pytest

from hardwood import jobs
from hardwood.plans import careers, contribution, leagues, people, quality, staging
from hardwood.plans.landing import Landing
from hardwood.schemas import PLAYER_SEASONS, SOURCES
from hardwood.sources import TableStore, scan_source
from hardwood.sources.exports import CSV_FORMAT, load_exports, profile_columns, read_export
from tests.compare import normalise
from tests.conftest import data_dir
from tests.rows import raw


def _seasons(spark, rows):
    """Rows of player, year, stint, games, points, rebounds, playoff games, points and rebounds; NBA unless a league follows."""
    full = [(r[0], r[1], r[2], "AAA", r[9] if len(r) > 9 else "NBA", *r[3:9]) for r in rows]
    return spark.createDataFrame(full, PLAYER_SEASONS)


def test_rates_are_ratios_of_sums_over_known_values(spark):
    stints = _seasons(spark, [
        ("a", 1990, 1, 10, 100, 50, 2, 30, None), ("a", 1990, 1, 10, 100, 50, 2, 30, None),  # recorded twice
        ("a", 1990, 2, 30, 100, None, None, 7, 3), ("a", 1991, 1, None, 999, 9, 4, 30, 8),
        ("b", 1990, 1, 0, 0, 0, None, None, None), ("c", 1990, 1, 5, 5, 5, 0, 0, 0, "ABA"),
    ])
    hof = staging.stg_hof(raw(spark, "hall_of_fame", [
        {"hofID": "a", "year": 2000, "category": "Player"}, {"hofID": "a", "year": 2001, "category": "Player"}, {"hofID": "b", "year": 2000, "category": "Coach"},
    ]))
    rows = {r.player_id: tuple(r)[1:] for r in careers.hof_playoff_performance(stints, hof).collect()}
    assert rows == {"a": (True, 40, 6, 5.0, 5.0, 10.0, 2.0, 5.0), "b": (False, 0, 0, None, None, None, None, None)}


def test_draft_classes_count_each_season_once(spark):
    scores = spark.createDataFrame([("a", 1990, 30), ("b", 1990, 6), ("c", 1991, 12), ("never", 1992, 99)], "player_id string, draft_year long, career_score long")
    stints = _seasons(spark, [
        *[("a", 1990, s, 5, 1, 1, 0, 0, 0) for s in (1, 2, 2)], ("a", 1991, 1, 5, 1, 1, 0, 0, 0), ("a", 1992, 1, 0, 0, 0, 0, 0, 0),
        ("b", 1993, 1, 1, 1, 1, 0, 0, 0), ("c", 1993, 1, 4, 1, 1, 0, 0, 0), ("never", 1993, 1, None, 1, 1, 0, 0, 0), ("a", 2009, 1, 9, 1, 1, 0, 0, 0, "ABA"),
    ])
    rows = sorted(map(tuple, careers.draft_class_strength_per_season(scores, stints).collect()))
    assert rows == [(1990, 2, 3, 36, 12.0, 1, 1), (1991, 1, 1, 12, 12.0, 1, 1)]


def test_steals_and_busts_order_ties_by_pick_and_player(spark):
    scores = spark.createDataFrame(
        [("a", 1990, 1, 10), ("b", 1991, 1, 0), ("d", 1990, 2, 0), ("c", 1991, 2, 10), ("e", 1990, 0, 500), ("f", 1990, 61, 500)],
        "player_id string, draft_year long, draft_overall_pick long, score long")
    rows = careers.draft_steals_and_busts(scores, 3).collect()
    assert [(r["list"], r.position, r.player_id, r.difference) for r in rows] == [
        ("steal", 1, "a", 5.0), ("steal", 2, "c", 5.0), ("steal", 3, "b", -5.0), ("bust", 1, "b", -5.0), ("bust", 2, "d", -5.0), ("bust", 3, "a", 5.0)]


def test_coach_terms_match_an_exact_solve(spark):
    rng = random.Random(3)
    # Two groups of teams that share no coach, and a team whose only coach coached nobody else.
    rows = [(f"t{g}{rng.randrange(6)}", year, f"c{g}{rng.randrange(9)}", rng.random()) for g in "xy" for year in range(60)] + [("alone", 1, "solo", 0.3), ("alone", 2, "solo", 0.5)]
    seasons = spark.createDataFrame(rows, "team_id string, season_year long, coach_id string, win_rate double")
    got = {(r.team_id, r.season_year, r.coach_id): r for r in contribution.coach_contribution(seasons).collect()}
    names = sorted({r[0] for r in rows} | {r[2] for r in rows})
    design = np.array([[float(n in (r[0], r[2])) for n in names] for r in rows])
    rates = np.array([r[3] for r in rows])
    exact = design @ np.linalg.lstsq(design, rates, rcond=None)[0]
    fitted = np.array([got[r[:3]].team_coach_fit for r in rows])
    assert np.abs(fitted - exact).max() < 1e-4
    assert np.abs(design.T @ (fitted - rates)).max() < 1e-3
    shares = contribution.explained_variance(contribution.coach_contribution(seasons)).first()
    assert 0 < shares.team_share < shares.team_coach_share < 1
    assert abs(shares.team_coach_share - (1 - ((rates - exact) ** 2).sum() / ((rates - rates.mean()) ** 2).sum())) < 1e-4
    assert contribution.coach_contribution(seasons.limit(0)).count() == 0


def test_only_seasons_with_one_coach_and_one_record_count(spark):
    team = lambda t, year, won, lost: {"tmID": t, "year": year, "lgID": "NBA", "won": won, "lost": lost}
    coach = lambda c, t, year, stint=1: {"coachID": c, "tmID": t, "year": year, "lgID": "NBA", "stint": stint}
    seasons = contribution.coached_seasons(
        staging.stg_coach_info(raw(spark, "coaches", [coach("a", "A", 1), coach("b", "A", 1, 2), coach("a", "B", 1), coach("b", "B", 1), coach("a", "C", 1), coach("a", "D", 1)])),
        staging.stg_reg_season(raw(spark, "team_results", [team("A", 1, 3, 1), team("A", 1, 0, 0), team("B", 1, 1, 1), team("C", 1, 1, 1), team("C", 1, 1, 1)])))
    assert [tuple(r) for r in seasons.collect()] == [("A", 1, "a", 0.75)]


def test_id_suggestions_compare_names_not_ids(spark):
    star = lambda i, first, last: {"player_id": i, "first_name": first, "last_name": last, "season_id": 1990, "league_id": "NBA"}
    people = raw(spark, "bios", [
        {"bioID": "smithjo01", "firstName": "John", "useFirst": "Jack", "lastName": "Smith"}, {"bioID": "smithjo02", "firstName": "Jack", "lastName": " SMITH "},
        {"bioID": "garcía01", "firstName": "Luis", "lastName": "García"}, {"bioID": "known", "lastName": None}, {"bioID": "nofirst", "lastName": "Nobody"},
    ])
    stars = raw(spark, "all_star_data", [star("smihtjo01", "jack", "Smith"), star("smihtjo01", "Jack ", "Smith"), star("garcia01", "Luis", "Garcia"), star("known", "X", "Y"), star("none", None, "Nobody")])
    known = raw(spark, "allstar_id_corrections", [{"old_id": "garcia01", "new_id": "garcía01"}])
    rows = quality.suggest_id_corrections(staging.scope_allstars(stars), people, staging.stg_bios(people), known).collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("garcia01", None, 0, None, "garcía01"), ("none", None, 0, None, None),
        ("smihtjo01", "smithjo01", 2, 2, None), ("smihtjo01", "smithjo02", 2, 3, None)]


def _files(root):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/*", recursive=True)}


def test_each_league_is_stored_apart(spark, warehouse):
    wh, where = os.path.join(warehouse, "leagues"), data_dir("sf0.001")
    rows = {r.league_id: r for r in jobs.build_marts_by_league(spark, where, wh).collect()}
    default = {r.model: r.row_count for r in jobs.build_all_marts(spark, where, os.path.join(warehouse, "default")).collect()}
    assert set(rows) == {"NBA", "ABA", "NBL"}
    assert [rows["NBA"][c] for c in ("accolade_rows", "draft_rows", "coach_rows", "playoff_rows")] == [default[m] for m in jobs.MART_TABLES]
    others = {league: _files(jobs.league_store(spark, where, league, wh).root) for league in ("NBA", "NBL")}
    assert jobs.build_league(spark, where, "ABA", wh).first() == rows["ABA"]
    assert others == {league: _files(jobs.league_store(spark, where, league, wh).root) for league in others}
    assert len(jobs.league_store(spark, where, "ABA", wh).versions("fct_playoff_trends")) == 2


def test_a_small_league_is_built_from_its_own_people(spark):
    frames = {
        "bios": [{"bioID": i, "lastName": i} for i in ("drafted", "awarded", "star", "coach", "elsewhere", "elsewhere", "coach")],
        "drafts": [{"playerID": "drafted", "draftYear": 1970, "tmID": "A", "lgID": "ABA"}, {"playerID": "elsewhere", "draftYear": 1970, "tmID": "A", "lgID": "NBA"}],
        "player_awards": [{"playerID": "awarded", "award": "x", "year": 1970, "lgID": "ABA"}],
        "all_star_data": [{"player_id": "satr", "season_id": 1970, "league_id": "ABA"}],
        "coaches": [{"coachID": "coach", "tmID": "A", "year": 1970, "lgID": "ABA", "stint": 1}],
        "allstar_id_corrections": [{"old_id": "satr", "new_id": "star"}], "player_id_composite_corrections": [],
    }
    landing = Landing(spark, "unused", frames={name: raw(spark, name, rows) for name, rows in frames.items()})
    register = leagues.with_own_people(landing.for_league("ABA")).stg_bios
    assert sorted(r.bio_id for r in register.collect()) == ["awarded", "coach", "coach", "drafted", "star"]


def test_dashboards_need_only_the_stored_marts(spark, warehouse):
    wh, where = os.path.join(warehouse, "dashboards"), data_dir("sf0.001")
    jobs.build_all_marts(spark, where, wh)
    extract = jobs.dashboard_extract(spark, "/no/such/landing", wh)
    assert TableStore(spark, wh).exists("dashboard_extract")
    got = {(r.dataset, r.item, r.measure): (r.label, r.value) for r in extract.collect()}
    assert len(got) == extract.count()
    for r in jobs.coach_leaderboard(spark, where).collect():
        assert got["coach_leaderboard", str(r.position), "coach_score"] == (r.coach_name, r.coach_score)
    for r in jobs.titles_by_decade(spark, where).collect():
        assert got["titles_by_decade", f"{r.playoff_decade}|{r.conference_normalized}", "titles"] == (None, r.titles)
    profile = {r.inducted_to_hof: r.players for r in jobs.hof_profile_comparison(spark, where).collect()}
    assert {k[1]: v[1] for k, v in got.items() if k[0] == "hof_profile_comparison" and k[2] == "players"} == {str(k).lower(): v for k, v in profile.items()}


def _export(df, path):
    df.write.options(**CSV_FORMAT, emptyValue='""').csv(path)


def test_csv_values_survive_and_misfits_fail(spark, warehouse):
    odd = ["", None, " a ", "a,b", 'say "hi"', '"', "it's", "two\nlines", "back\\slash", "\\", "é", "null", ",", "\t"]
    people = raw(spark, "bios", [{"bioID": str(i), "lastName": text, "height": 1.5 if i else None} for i, text in enumerate(odd)])
    _export(people, f"{warehouse}/csv/bios.csv")
    back = read_export(spark, f"{warehouse}/csv/bios.csv", SOURCES["bios"])
    assert back.dtypes == people.dtypes and sorted(back.collect(), key=str) == sorted(people.collect(), key=str)
    height, last = (next(r for r in profile_columns({"bios": back}).collect() if r.column_name == c) for c in ("height", "lastName"))
    assert (height.position, height.data_type, height.row_count, height.null_count, height.distinct_count) == (8, "double", len(odd), 1, 1)
    assert (last.null_count, last.distinct_count) == (1, len(odd) - 1)


def test_csv_landing_gives_the_same_marts(spark, warehouse):
    where, wh = data_dir("sf0.001"), os.path.join(warehouse, "loaded")
    for name in SOURCES:
        _export(scan_source(spark, where, name), f"{warehouse}/exports/{name}.csv")
    profile = jobs.load_csv_sources(spark, f"{warehouse}/exports", wh, "exported")
    assert profile.count() == sum(len(schema) for schema in SOURCES.values())
    for name in SOURCES:
        assert sorted(spark.table(f"exported.{name}").collect(), key=str) == sorted(scan_source(spark, where, name).collect(), key=str)
    rows = lambda location, at: normalise([tuple(r) for r in jobs.build_coach_performance(spark, location, os.path.join(warehouse, at)).collect()])
    assert rows("catalog:exported", "from-csv") == rows(where, "from-parquet")

    # A word in a number column stops the load, and the tables stay as they were.
    bad = scan_source(spark, where, "coaches").selectExpr("coachID", "'many' as year", *SOURCES["coaches"].fieldNames()[2:])
    for name in SOURCES:
        _export(bad if name == "coaches" else scan_source(spark, where, name).limit(0), f"{warehouse}/broken/{name}.csv")
    with pytest.raises(Exception, match="(?i)malformed|parse|cannot"):
        load_exports(spark, f"{warehouse}/broken", TableStore(spark, f"{wh}/loaded"), "exported")
    assert spark.table("exported.bios").count() == scan_source(spark, where, "bios").count() > 0


def test_season_scores_add_up_to_the_career(spark):
    stints = _seasons(spark, [("a", 1990, 1, 5, 50, 9, 0, 0, 0), ("a", 1990, 1, 5, 50, 9, 0, 0, 0), ("a", 1990, 2, 1, 3, None, 0, 0, 0), ("a", 1991, 1, 0, None, None, 0, 0, 0)])
    awards = staging.stg_player_awards(raw(spark, "player_awards", [
        {"playerID": p, "award": a, "year": y, "lgID": "NBA"} for p, a, y in
        [("a", "Most Valuable Player", 1991), ("a", "All-NBA First Team", 1993), ("b", "Finals MVP", 1990), ("b", "Finals MVP", 1990)]]))
    stars = spark.createDataFrame([("a", 1991)], "player_id string, season_year long")
    drafts = spark.createDataFrame([("a", 1989), (None, 1990)], "player_id string, draft_year long")
    rows = sorted(map(tuple, careers.season_accolades(stints, awards, stars, drafts).collect()))
    assert rows == [("a", 1990, 1989, 6, 53, 9, 0, 0, 0, 0, 1), ("a", 1991, 1989, 0, 0, 0, 1, 1, 28, 28, 1),
                    ("a", 1993, 1989, 0, 0, 0, 1, 0, 13, 41, 1), ("b", 1990, None, 0, 0, 0, 2, 0, 36, 36, 0)]


def test_running_careers_never_count_as_ended(spark):
    drafts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", None), ("never", 1)], "player_id string, draft_round long")
    years = {"a": [1990], "b": [1990, 1992, 1995], "c": [1994, 1995], "d": [1991]}
    stints = _seasons(spark, [(p, y, s, 4, 1, 1, 0, 0, 0) for p, ys in years.items() for y in ys for s in (1, 2)] + [("never", 1995, 1, 0, 0, 0, 0, 0, 0), ("a", 1999, 1, 9, 1, 1, 0, 0, 0, "ABA")])
    rows = sorted(map(tuple, careers.draft_career_survival(drafts, stints).collect()), key=str)
    assert rows == [(1, 1, 3, 1, 1 - 1 / 3), (1, 2, 2, 0, 1 - 1 / 3), (1, 3, 1, 0, 1 - 1 / 3), (None, 1, 1, 1, 0.0)]


def test_relocated_teams_keep_their_draftees(spark):
    teams = spark.createDataFrame([("OLD", 1990, "F1"), ("NEW", 1991, "F1"), ("BBB", 1991, "F2")], "team_id string, season_year long, franchise_id string")
    drafts = spark.createDataFrame([("a", 1990, "OLD"), ("b", 1980, "BBB"), ("c", 1990, "???"), (None, 1990, "OLD")], "player_id string, draft_year long, team_id string")
    played = [("a", 1991, 1, "NEW", 10), ("a", 1991, 1, "NEW", 10), ("a", 1991, 2, "BBB", 4), ("b", 1999, 1, "NEW", 7), ("undrafted", 1991, 1, "BBB", 2), ("c", 1991, 1, "XXX", 5), ("c", 1992, 1, "BBB", None)]
    stints = spark.createDataFrame([(p, y, s, t, "NBA", 1, n, 0, 0, 0, 0) for p, y, s, t, n in played], PLAYER_SEASONS)
    rows = sorted(map(tuple, careers.draft_value_retention(drafts, stints, teams).collect()), key=str)
    assert rows == [("F1", 1, 10, 4, 7, 10 / 14), ("F2", 1, 0, 7, 6, 0.0), (None, 1, 5, 0, 0, 1.0)]


def test_people_are_merged_as_whole_rows(spark):
    entries = [{"bioID": "a", "firstName": "TAREN", "lastName": "Ode", "pos": "G"}, {"bioID": "a", "firstName": "Taren", "lastName": "Ode", "pos": "C"},
               {"bioID": "a", "firstName": "Zed", "lastName": "Ode"}, {"bioID": "b", "lastName": "Ray", "college": ""}, {"bioID": "b", "lastName": "Ray", "college": ""}]
    bios = staging.stg_bios(raw(spark, "bios", entries))
    register = people.people_register(bios)
    assert register.columns == [*bios.columns, "entries", "conflicts"]
    rows = sorted(map(tuple, register.select("bio_id", "first_name", "position", "college", "entries", "conflicts").collect()))
    assert rows == [("a", "Taren", "C", None, 3, "first_name,position"), ("b", None, None, "", 2, None)]
    landing = Landing(spark, "unused", publish_views=False, frames={"bios": raw(spark, "bios", entries)})
    assert landing.stg_bios.count() == 5 and landing.with_people(register).stg_bios.count() == 2


def test_retention_reads_each_stint_once(spark):
    drafts = spark.createDataFrame([("p1", 2000, "A")], "player_id string, draft_year long, team_id string")
    stints = spark.createDataFrame([("p1", 2001, 1, "B", "NBA", 5)], "playerID string, year long, stint long, tmID string, lgID string, points long")
    teams = spark.createDataFrame([("A", 2000, "FA"), ("B", 2001, "FB")], "team_id string, season_year long, franchise_id string")
    leaves = careers.draft_value_retention(drafts, stints, teams)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert leaves.count("playerID#") == 1
