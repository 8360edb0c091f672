"""Staging: one cleaning step per raw source.

Each function takes the raw frame (and lookups) and returns the cleaned,
renamed frame; league filters take a ``league`` parameter defaulting to
``'NBA'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.functions import parse_date, presence_flag
from hardwood.operators import dedupe_by_priority, keep_values, remap_ids, rename_columns, scope_rows
from hardwood.schemas import BOX_SCORE_SUFFIXES

DEFAULT_LEAGUE = "NBA"

# Staged box-score names for each source suffix, in source order.
BOX_SCORE_NAMES = {
    "fgm": "field_goals_made",
    "fga": "field_goals_attempted",
    "ftm": "free_throws_made",
    "fta": "free_throws_attempted",
    "3pm": "three_pointers_made",
    "3pa": "three_pointers_attempted",
    "oreb": "offensive_rebounds",
    "dreb": "defensive_rebounds",
    "reb": "total_rebounds",
    "asts": "assists",
    "pf": "personal_fouls",
    "stl": "steals",
    "to": "turnovers",
    "blk": "blocks",
    "pts": "points",
}

# Staged box-score order: as the source, but blocks before turnovers.
_BOX_ORDER = ["fgm", "fga", "ftm", "fta", "3pm", "3pa", "oreb", "dreb", "reb",
              "asts", "pf", "stl", "blk", "to", "pts"]
assert sorted(_BOX_ORDER) == sorted(BOX_SCORE_SUFFIXES)

# Playoff round codes the staged playoffs accept.
ACCEPTED_ROUND_CODES = ["CFR", "CSF", "CF", "F", "SF", "QF", "DF", "DSF", "DT"]

# Hall of Fame categories the staged inductions keep.
HOF_CATEGORIES = ["Player", "Coach"]


def stg_bios(bios: DataFrame, strict_dates: bool = True) -> DataFrame:
    """People register: rows with an id and a last name; birth date parsed."""
    kept = scope_rows(bios, required=["bioID", "lastName"])
    return rename_columns(kept, [
        ("bio_id", "bioID"),
        ("preferred_name", "useFirst"),
        ("first_name", "firstName"),
        ("last_name", "lastName"),
        ("position", "pos"),
        ("height", "height"),
        ("weight", "weight"),
        ("college", "college"),
        ("birth_date", parse_date(F.col("birthDate"), strict=strict_dates)),
        ("birth_city", "birthCity"),
        ("birth_state", "birthState"),
        ("birth_country", "birthCountry"),
        ("death_date", "deathDate"),
    ])


def stg_player_awards(player_awards: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Player honours of one league with a player and a year; texts unchanged."""
    kept = scope_rows(player_awards, equals={"lgID": league}, required=["playerID", "year"])
    return rename_columns(kept, [
        ("player_id", "playerID"),
        ("award", "award"),
        ("award_year", "year"),
        ("league_id", "lgID"),
        ("position", "pos"),
    ])


_ALLSTAR_COLUMNS = [
    ("player_id", "player_id"),
    ("first_name", "first_name"),
    ("last_name", "last_name"),
    ("season_year", "season_id"),
    ("conference", "conference"),
    ("league_id", "league_id"),
    ("minutes", "minutes"),
    ("points", "points"),
    ("offensive_rebounds", "o_rebounds"),
    ("defensive_rebounds", "d_rebounds"),
    ("total_rebounds", "rebounds"),
    ("assists", "assists"),
    ("steals", "steals"),
    ("blocks", "blocks"),
    ("turnovers", "turnovers"),
    ("personal_fouls", "personal_fouls"),
    ("field_goals_made", "fg_made"),
    ("field_goals_attempted", "fg_attempted"),
    ("free_throws_made", "ft_made"),
    ("free_throws_attempted", "ft_attempted"),
    ("three_pointers_made", "three_made"),
    ("three_pointers_attempted", "three_attempted"),
]


def scope_allstars(all_star_data: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """All-star rows of one league with a raw player id and a season."""
    return scope_rows(all_star_data, equals={"league_id": league}, required=["player_id", "season_id"])


def stg_allstars(
    all_star_data: DataFrame,
    id_fixes: DataFrame,
    composite_fixes: DataFrame,
    league: str = DEFAULT_LEAGUE,
    keep_raw_id: bool = False,
) -> DataFrame:
    """All-star box scores with player ids repaired from the two crosswalks.

    With ``keep_raw_id`` an extra ``raw_player_id`` column keeps the id as found.
    """
    kept = scope_allstars(all_star_data, league)
    repaired = remap_ids(kept, "player_id", "first_name", id_fixes, composite_fixes,
                         keep_raw_as="raw_player_id" if keep_raw_id else None)
    cols = _ALLSTAR_COLUMNS + ([("raw_player_id", "raw_player_id")] if keep_raw_id else [])
    return rename_columns(repaired, cols)


def scope_drafts(drafts: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Draft picks of one league with a year and a team, before the one-pick rule."""
    return scope_rows(drafts, equals={"lgID": league}, required=["draftYear", "tmID"])


# One pick per player, first wins: non-dispersal (NULL round counts as
# non-dispersal), latest year, smallest team, then round, overall pick,
# pick in round, first name and school, ascending with NULLs last.
def draft_priority() -> list:
    """Sort order of one player's draft rows; the first row is kept."""
    return [
        F.coalesce(F.col("draftRound") == F.lit(99), F.lit(False)).asc(),
        F.col("draftYear").desc_nulls_last(),
        F.col("tmID").asc_nulls_last(),
        F.col("draftRound").asc_nulls_last(),
        F.col("draftOverall").asc_nulls_last(),
        F.col("draftSelection").asc_nulls_last(),
        F.col("firstName").asc_nulls_last(),
        F.col("draftFrom").asc_nulls_last(),
    ]


def stg_drafts(drafts: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Draft picks, one per player by a fixed priority; all NULL ids form one group."""
    kept = scope_drafts(drafts, league).select(
        "draftYear", "draftRound", "draftSelection", "draftOverall", "tmID",
        "firstName", "playerID", "draftFrom", "lgID",
    )
    one = dedupe_by_priority(kept, ["playerID"], draft_priority())
    return rename_columns(one, [
        ("draft_year", "draftYear"),
        ("draft_round", "draftRound"),
        ("draft_pick", "draftSelection"),
        ("draft_overall_pick", "draftOverall"),
        ("team_id", "tmID"),
        ("first_name", "firstName"),
        ("player_id", "playerID"),
        ("drafted_from", "draftFrom"),
        ("league_id", "lgID"),
    ])


def stg_hof(hall_of_fame: DataFrame) -> DataFrame:
    """Player and coach inductions with an id; repeats and dual inductions stay."""
    kept = keep_values(scope_rows(hall_of_fame, required=["hofID"]), "category", HOF_CATEGORIES)
    return rename_columns(kept, [
        ("hof_id", "hofID"),
        ("full_name", "name"),
        ("induction_year", "year"),
        ("category", "category"),
    ])


def stg_coach_info(coaches: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Coaching stints: games coached include playoff games; NULL playoff games become 0."""
    kept = scope_rows(coaches, equals={"lgID": league}, required=["coachID", "tmID", "year"])
    games = F.col("won") + F.col("lost") + F.col("post_wins") + F.col("post_losses")
    return rename_columns(kept, [
        ("coach_id", "coachID"),
        ("season_year", "year"),
        ("team_id", "tmID"),
        ("league_id", "lgID"),
        ("stint", "stint"),
        ("season_wins", "won"),
        ("season_losses", "lost"),
        ("games_coached", games),
        ("playoff_wins", F.coalesce(F.col("post_wins"), F.lit(0))),
        ("playoff_losses", F.coalesce(F.col("post_losses"), F.lit(0))),
    ])


def stg_coach_awards(coach_awards: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Coach honours of one league with a coach and a year."""
    kept = scope_rows(coach_awards, equals={"lgID": league}, required=["coachID", "year"])
    return rename_columns(kept, [
        ("coach_id", "coachID"),
        ("award", "award"),
        ("award_year", "year"),
        ("league_id", "lgID"),
    ])


# Staged team columns and their raw sources; the two derived ones are built in the plan.
_TEAM_PLAIN_SOURCES = [
    ("team_id", "tmID"), ("franchise_id", "franchID"), ("league_id", "lgID"), ("team_name", "name"),
    ("conference_id", "confID"), ("division_id", "divID"), ("playoff_round", "playoff"),
    ("made_playoffs", None), ("arena", "arena"), ("season_year", "year"), ("league_rank", "rank"),
    ("conference_rank", "confRank"), ("wins", "won"), ("losses", "lost"), ("games_played", None),
    ("home_wins", "homeWon"), ("home_losses", "homeLost"), ("away_wins", "awayWon"),
    ("away_losses", "awayLost"), ("neutral_wins", "neutWon"), ("neutral_losses", "neutLoss"),
    ("conference_wins", "confWon"), ("conference_losses", "confLoss"), ("division_wins", "divWon"),
    ("division_losses", "divLoss"), ("attendance", "attendance"), ("total_minutes", "min"),
    ("pace", "pace"),
]


def _team_columns() -> list:
    derived = {"made_playoffs": presence_flag(F.col("playoff")), "games_played": F.col("won") + F.col("lost")}
    return [(out, derived[out] if src is None else src) for out, src in _TEAM_PLAIN_SOURCES]


def _box_columns() -> list[tuple[str, str]]:
    cols = []
    for prefix, side in (("o_", "team_"), ("d_", "opponent_")):
        cols += [(side + BOX_SCORE_NAMES[s], prefix + s) for s in _BOX_ORDER]
    return cols


def stg_reg_season(team_results: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Team seasons of one league: renamed box scores, playoff flag and games played."""
    kept = scope_rows(team_results, equals={"lgID": league}, required=["tmID", "year"])
    return rename_columns(kept, _team_columns() + _box_columns())


def stg_playoffs(playoff_results: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Playoff series whose winner is in the league, dated by the year they are played."""
    kept = scope_rows(playoff_results, equals={"lgIDWinner": league},
                      required=["tmIDWinner", "tmIDLoser", "year"])
    return rename_columns(kept, [
        ("playoff_year", F.col("year") + F.lit(1)),
        ("playoff_round", "round"),
        ("winner_team_id", "tmIDWinner"),
        ("winner_league_id", "lgIDWinner"),
        ("loser_team_id", "tmIDLoser"),
        ("loser_league_id", "lgIDLoser"),
        ("series_wins", "W"),
        ("series_losses", "L"),
    ])
