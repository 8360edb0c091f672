"""A small made-up league, written as a landing: every source with the odd rows real ones have."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hardwood.schemas import BOX_SCORE_SUFFIXES, SOURCES
from tests.rows import raw


def _person(i, first, last, use=None, **more):
    return {"bioID": i, "firstName": first, "lastName": last, "useFirst": use, **more}


def _pick(i, year, rnd, pick, team, player, school, league="NBA"):
    return {"id": i, "draftYear": year, "draftRound": rnd, "draftSelection": pick, "draftOverall": pick, "tmID": team,
            "firstName": "X", "playerID": player, "draftFrom": school, "lgID": league}


def _award(player, award, year, league="NBA"):
    return {"playerID": player, "award": award, "year": year, "lgID": league, "pos": "G"}


def _star(player, first, last, year, points, league="NBA"):
    return {"player_id": player, "first_name": first, "last_name": last, "season_id": year, "league_id": league, "points": points,
            "conference": "East", "minutes": 20, "fg_made": 4, "fg_attempted": 10, "rebounds": 3, "assists": 2}


def _team(year, team, franchise, won, lost, conf, playoff, points, league="NBA", **more):
    # Each box-score column has a value of its own, so a mix-up of two columns shows.
    box = {f"{side}_{s}": base + i for side, base in (("o", 100), ("d", 200)) for i, s in enumerate(BOX_SCORE_SUFFIXES)}
    split = {"homeWon": won, "homeLost": 0, "awayWon": 0, "awayLost": lost, "neutWon": 0, "neutLoss": 0}
    return {"year": year, "lgID": league, "tmID": team, "franchID": franchise, "won": won, "lost": lost, "games": won + lost, "confID": conf,
            "divID": "AT", "playoff": playoff, "name": f"{team} {year}", "rank": 1, **box, "o_pts": points, "d_pts": 800, "pace": 90.5,
            "attendance": 1000, "min": 2400, "confWon": 21, "confLoss": 22, "divWon": 23, "divLoss": 24, **split, **more}


def _series(year, rnd, winner, loser, won, lost, league="NBA"):
    return {"year": year, "round": rnd, "tmIDWinner": winner, "tmIDLoser": loser, "lgIDWinner": league, "lgIDLoser": league, "W": won, "L": lost}


def _coach(coach, year, team, won, lost, stint=1, wins=None, losses=None, league="NBA"):
    return {"coachID": coach, "year": year, "tmID": team, "lgID": league, "stint": stint, "won": won, "lost": lost, "post_wins": wins, "post_losses": losses}


ROWS = {
    "bios": [
        _person("ann", "Ann", "Lee", "Annie", pos="G", height=72.0, weight=170, college="State", birthDate="1970/1/5", birthCountry="USA"),
        _person("bob", "Bob", "Ford", pos="C", college="Tech", birthDate="1971/12/30"), _person("bob", "BOB", "Ford"),
        _person("cy", "Cy", "Cole"), _person("dee", "Dee", "Dunn"), _person("blank", "No", None),
    ],
    "drafts": [
        _pick(1, 1990, 1, 1, "AAA", "ann", "State"), _pick(2, 1990, 99, 7, "BBB", "ann", "State"), _pick(3, 1990, 1, 2, "BBB", "bob", "Tech"),
        _pick(4, 1991, 1, 1, "BBB", "dee", "State"), _pick(5, 1991, 2, 0, "AAA", "ghost", None), _pick(6, 1991, 2, 3, "AAA", None, "Tech"),
        _pick(7, 1991, 1, 1, "ZZZ", "cy", "State", "ABA"),
    ],
    "player_awards": [
        _award("ann", "Most Valuable Player", 1991), _award("ann", "All-NBA First Team", 1991), _award("ann", "All-NBA First Team", 1992),
        _award("ann", "Finals MVP", 1992), _award("bob", "All-Defensive Second Team", 1991), _award("bob", "most valuable player", 1991),
        _award("bob", "Sixth Man of the Year", 1993), _award("dee", "All-Rookie First Team", 1992), _award("dee", "Rookie of the Year", 1992),
        _award("nobody", "Rookie of the Year", 1993), _award("cy", "All-ABA First Team", 1991, "ABA"), _award(None, "Finals MVP", 1991),
    ],
    "all_star_data": [
        _star("anm", "Ann", "Lee", 1991, 20), _star("ann", "Ann", "Lee", 1992, None), _star("bob", "Dee", "Dunn", 1992, 12), _star("bob", "Bob", "Ford", 1993, 8),
        _star("lost", "Lo", "St", 1993, 2), _star("cy", "Cy", "Cole", 1993, 9, "ABA"),
    ],
    "allstar_id_corrections": [{"old_id": "anm", "new_id": "ann"}],
    "player_id_composite_corrections": [{"source_id": "bob", "source_first_name": "Dee", "canonical_id": "dee"}],
    "hall_of_fame": [
        {"hofID": "ann", "year": 2001, "name": "ANN LEE", "category": "Player"}, {"hofID": "ann", "year": 2000, "name": "Lee, Ann", "category": "Player"},
        {"hofID": "ann", "year": 2003, "name": "ANN LEE", "category": "Coach"}, {"hofID": "cy", "year": 2002, "name": "CY COLE", "category": "Coach"},
        {"hofID": None, "year": 2002, "name": "A TEAM", "category": "Team"}, {"hofID": "bob", "year": 2002, "name": "BOB", "category": "player"},
    ],
    "team_results": [
        _team(1990, "AAA", "F1", 6, 4, "E", "F", 900), _team(1990, "BBB", "F2", 5, 5, "W", "CF", 850), _team(1990, "CCC", "F3", 4, 6, "W", None, 800),
        _team(1991, "AAA", "F1", 7, 3, "E", "F", 950), _team(1991, "BBB", "F2", 3, 7, "W", "F", 700, awayLost=6), _team(1991, "DDD", "F3", 5, 5, "C", "", 810),
        _team(1991, "ZZZ", "F9", 5, 5, None, "F", 810, "ABA"),
    ],
    "playoff_results": [
        _series(1990, "CF", "AAA", "CCC", 4, 1), _series(1990, "F", "BBB", "AAA", 4, 3), _series(1991, "F", "BBB", "AAA", 4, 2),
        _series(1991, "XX", "BBB", "DDD", 2, 0), _series(1991, "F", "ZZZ", "YYY", 4, 2, "ABA"),
    ],
    "coaches": [
        _coach("cy", 1990, "AAA", 6, 4, wins=7, losses=5), _coach("cy", 1991, "BBB", 3, 7, wins=6, losses=2), _coach("dee", 1990, "BBB", 2, 2),
        _coach("ann", 1990, "BBB", 3, 3, 2, 4, 3), _coach("ann", 1991, "AAA", 7, 3, wins=2, losses=4), _coach("dee", 1991, "QQQ", 1, 9), _coach(None, 1991, "DDD", 5, 5),
    ],
    "coach_awards": [
        {"id": 1, "year": 1990, "coachID": "cy", "award": "NBA Coach of the Year", "lgID": "NBA"}, {"id": 2, "year": 1991, "coachID": "cy", "award": "Other", "lgID": "NBA"},
        {"id": 3, "year": 1991, "coachID": "ann", "award": "ABA Coach of the Year", "lgID": "ABA"},
    ],
}


def write_landing(spark: SparkSession, folder: str) -> str:
    for name in SOURCES:
        raw(spark, name, ROWS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
