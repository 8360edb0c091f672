"""Declared column types of the raw sources and the two id crosswalks.

Sources are read with these schemas instead of inferring them, so a missing
column reads as NULL and a type change fails at scan time rather than deep
inside a mart.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind](), True))
    return T.StructType(fields)


_TYPES = {"string": T.StringType, "bigint": T.LongType, "double": T.DoubleType}

# Box-score suffixes of team_results, in source order.
BOX_SCORE_SUFFIXES = [
    "fgm", "fga", "ftm", "fta", "3pm", "3pa", "oreb", "dreb",
    "reb", "asts", "pf", "stl", "to", "blk", "pts",
]

BIOS = _struct(
    "bioID string, useFirst string, firstName string, middleName string, lastName string, "
    "nameSuffix string, pos string, height double, weight bigint, college string, "
    "birthDate string, birthCity string, birthState string, birthCountry string, "
    "highSchool string, deathDate string"
)

DRAFTS = _struct(
    "id bigint, draftYear bigint, draftRound bigint, draftSelection bigint, draftOverall bigint, "
    "tmID string, firstName string, lastName string, suffixName string, playerID string, "
    "draftFrom string, lgID string"
)

TEAM_RESULTS = _struct(
    "year bigint, lgID string, tmID string, franchID string, confID string, divID string, "
    "rank bigint, confRank bigint, playoff string, name string, "
    + ", ".join(f"o_{s} bigint" for s in BOX_SCORE_SUFFIXES) + ", "
    + ", ".join(f"d_{s} bigint" for s in BOX_SCORE_SUFFIXES) + ", "
    "homeWon bigint, homeLost bigint, awayWon bigint, awayLost bigint, neutWon bigint, "
    "neutLoss bigint, confWon bigint, confLoss bigint, divWon bigint, divLoss bigint, "
    "pace double, won bigint, lost bigint, games bigint, min bigint, arena string, attendance bigint"
)

PLAYOFF_RESULTS = _struct(
    "year bigint, round string, series string, tmIDWinner string, lgIDWinner string, "
    "tmIDLoser string, lgIDLoser string, W bigint, L bigint, note string"
)

COACHES = _struct(
    "coachID string, year bigint, tmID string, lgID string, stint bigint, won bigint, "
    "lost bigint, post_wins bigint, post_losses bigint"
)

COACH_AWARDS = _struct(
    "id bigint, year bigint, coachID string, award string, lgID string, note string"
)

PLAYER_AWARDS = _struct(
    "playerID string, award string, year bigint, lgID string, note string, pos string"
)

ALL_STAR_DATA = _struct(
    "player_id string, last_name string, first_name string, season_id bigint, "
    "conference string, league_id string, games_played bigint, minutes bigint, points bigint, "
    "o_rebounds bigint, d_rebounds bigint, rebounds bigint, assists bigint, steals bigint, "
    "blocks bigint, turnovers bigint, personal_fouls bigint, fg_attempted bigint, "
    "fg_made bigint, ft_attempted bigint, ft_made bigint, three_attempted bigint, three_made bigint"
)

HALL_OF_FAME = _struct("hofID string, year bigint, name string, category string")

ALLSTAR_ID_CORRECTIONS = _struct("old_id string, new_id string")

PLAYER_ID_COMPOSITE_CORRECTIONS = _struct(
    "source_id string, source_first_name string, canonical_id string"
)

SOURCES: dict[str, T.StructType] = {
    "bios": BIOS,
    "drafts": DRAFTS,
    "team_results": TEAM_RESULTS,
    "playoff_results": PLAYOFF_RESULTS,
    "coaches": COACHES,
    "coach_awards": COACH_AWARDS,
    "player_awards": PLAYER_AWARDS,
    "all_star_data": ALL_STAR_DATA,
    "hall_of_fame": HALL_OF_FAME,
    "allstar_id_corrections": ALLSTAR_ID_CORRECTIONS,
    "player_id_composite_corrections": PLAYER_ID_COMPOSITE_CORRECTIONS,
}

# Season statistics per player and team stint, read by the career analyses.
PLAYER_SEASONS = _struct(
    "playerID string, year bigint, stint bigint, tmID string, lgID string, GP bigint, points bigint, "
    "rebounds bigint, PostGP bigint, PostPoints bigint, PostRebounds bigint"
)

# Line items of the order tables, used for money formatting.
LINEITEM = _struct(
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string"
)
