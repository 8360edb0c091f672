"""Careers season by season: form, honours, length, and whom a drafted player scores for.

These analyses read ``player_seasons``, one row per player, season and team
stint. A stint may be recorded more than once; copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hardwood.functions.scalar import DRAFT_SCORE_WEIGHTS, weighted_sum
from hardwood.operators import broadcast_if_small, category_counts, membership_flag, top_n
from hardwood.plans.players import AWARD_CONTAINS, AWARD_EXACT
from hardwood.plans.staging import DEFAULT_LEAGUE
from hardwood.session import reliable_checkpoint

STINT = ["playerID", "year", "stint"]
FIRST_PICK, LAST_PICK = 1, 60


def league_stints(player_seasons: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Stints of one league, each once."""
    return player_seasons.where(F.col("lgID") == F.lit(league)).dropDuplicates(STINT)


def seasons_played(player_seasons: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Per player of one league: seasons with a game, and the last of them.

    Stints, repeated rows and seasons without a game add nothing.
    """
    played = player_seasons.where((F.col("lgID") == F.lit(league)) & (F.col("GP") > 0))
    years = played.select(F.col("playerID").alias("player_id"), "year").distinct()
    return years.groupBy("player_id").agg(F.count(F.lit(1)).alias("seasons"), F.max("year").alias("last_season"))


def _per_game(total: str, games: str):
    """Total over games, both summed where both are known; NULL without a game."""
    both = F.col(total).isNotNull() & F.col(games).isNotNull()
    n = F.sum(F.when(both, F.col(games)))
    return F.when(n != 0, F.sum(F.when(both, F.col(total))) / n)


def hof_playoff_performance(player_seasons: DataFrame, hof: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Scoring and rebounding per game in the regular season and the playoffs, for every player.

    Rates are ratios of career sums, not means of season rates.
    """
    careers = league_stints(player_seasons, league).groupBy(F.col("playerID").alias("player_id")).agg(
        F.coalesce(F.sum("GP"), F.lit(0)).alias("games"),
        F.coalesce(F.sum("PostGP"), F.lit(0)).alias("playoff_games"),
        _per_game("points", "GP").alias("points_per_game"),
        _per_game("rebounds", "GP").alias("rebounds_per_game"),
        _per_game("PostPoints", "PostGP").alias("playoff_points_per_game"),
        _per_game("PostRebounds", "PostGP").alias("playoff_rebounds_per_game"),
    )
    inducted = hof.where(F.col("category") == F.lit("Player")).select(F.col("hof_id").alias("player_id"))
    marked = membership_flag(careers, inducted, ["player_id"], "inducted_to_hof")
    return marked.select(
        "player_id", "inducted_to_hof", "games", "playoff_games", "points_per_game", "rebounds_per_game",
        "playoff_points_per_game", "playoff_rebounds_per_game",
        (F.col("playoff_points_per_game") - F.col("points_per_game")).alias("points_change"),
    )


def draft_class_strength_per_season(
    career_scores: DataFrame, player_seasons: DataFrame, league: str = DEFAULT_LEAGUE
) -> DataFrame:
    """Draft classes ranked by career score per season played; ties share a rank.

    ``career_scores`` has player_id, draft_year and career_score without the
    Hall of Fame bonus, which running careers cannot have yet. Players who
    never played are left out.
    """
    seasons = seasons_played(player_seasons, league)
    latest = seasons.agg(F.max("last_season").alias("latest"))
    classes = career_scores.join(seasons, "player_id").groupBy("draft_year", "last_season").agg(
        F.count(F.lit(1)).alias("players"), F.sum("seasons").alias("seasons"), F.sum("career_score").alias("score"),
    )
    # The latest season of the league is one row.
    active = F.when(F.col("latest").isNotNull(), F.col("players"))
    per_year = classes.join(F.broadcast(latest), F.col("last_season") == F.col("latest"), "left").groupBy("draft_year").agg(
        F.sum("players").alias("players"), F.sum("seasons").alias("seasons_played"), F.sum("score").alias("career_score"),
        (F.sum("score") / F.sum("seasons")).alias("score_per_season"),
        F.coalesce(F.sum(active), F.lit(0)).alias("active_players"),
    )
    # One row per draft year, so a single ordered window is cheap.
    rank = F.rank().over(Window.orderBy(F.col("score_per_season").desc())).cast("bigint")
    return per_year.withColumn("strength_rank", rank)


def draft_steals_and_busts(scores: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` drafted players furthest above and below the mean career of their overall pick."""
    picks = scores.where(F.col("draft_overall_pick").between(FIRST_PICK, LAST_PICK))
    means = picks.groupBy("draft_overall_pick").agg(F.avg("score").alias("pick_avg_score"))
    # At most one mean for each pick from FIRST_PICK to LAST_PICK.
    rows = picks.join(F.broadcast(means), "draft_overall_pick").withColumn("difference", F.col("score") - F.col("pick_avg_score"))
    ties = [F.col("draft_overall_pick").asc(), F.col("player_id").asc()]
    lists = [
        top_n(rows, [order, *ties], n).withColumn("list", F.lit(name))
        for name, order in (("steal", F.col("difference").desc()), ("bust", F.col("difference").asc()))
    ]
    return lists[0].unionByName(lists[1]).select(
        "list", "position", "player_id", "draft_year", "draft_overall_pick", "score", "pick_avg_score", "difference"
    )


def season_accolades(
    player_seasons: DataFrame, awards: DataFrame, allstars: DataFrame, drafts: DataFrame, league: str = DEFAULT_LEAGUE
) -> DataFrame:
    """Production, honours and the career score so far, per player and season with any of them.

    A season's score weighs its own honours like the draft score does, without
    the Hall of Fame bonus.
    """
    key = ["player_id", "season_year"]
    production = league_stints(player_seasons, league).groupBy(F.col("playerID").alias("player_id"), F.col("year").alias("season_year")).agg(
        F.sum("GP").alias("games"), F.sum("points").alias("points"), F.sum("rebounds").alias("rebounds"),
    )
    honours = awards.groupBy("player_id", F.col("award_year").alias("season_year")).agg(
        F.count(F.lit(1)).alias("total_awards"), *category_counts("award", exact=AWARD_EXACT, contains=AWARD_CONTAINS),
    )
    stars = allstars.groupBy(*key).agg(F.count(F.lit(1)).alias("all_star_appearances"))
    seasons = production.join(honours, key, "full").join(stars, key, "full")
    picks = drafts.where(F.col("player_id").isNotNull()).select("player_id", "draft_year")
    # A player has a few dozen seasons at most.
    so_far = Window.partitionBy("player_id").orderBy("season_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    score = weighted_sum(DRAFT_SCORE_WEIGHTS).cast("bigint")
    counted = ["games", "points", "rebounds", "total_awards", "all_star_appearances"]
    return seasons.join(picks, "player_id", "left").select(
        *key, "draft_year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counted], score.alias("season_score"),
        F.sum(score).over(so_far).alias("career_score"), F.count_if(F.col("games") > 0).over(so_far).alias("seasons_played"),
    )


def draft_career_survival(drafts: DataFrame, player_seasons: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Per draft round and season number, the share of careers that outlast it (the Kaplan-Meier estimate).

    A career with a season in the league's latest year may still be running:
    it counts while it lasted, and never as ended.
    """
    seasons = seasons_played(player_seasons, league)
    latest = seasons.agg(F.max("last_season").alias("latest"))
    # The latest season of the league is one row.
    careers = seasons.join(F.broadcast(latest), F.col("last_season") == F.col("latest"), "left")
    drafted = drafts.where(F.col("player_id").isNotNull()).select("player_id", "draft_round").join(careers, "player_id")
    lengths = drafted.groupBy("draft_round", "seasons").agg(F.count(F.lit(1)).alias("players"), F.count_if(F.col("latest").isNull()).alias("ended"))
    # From here on there is a row per round and career length, not per player.
    numbers = lengths.groupBy("draft_round").agg(F.explode(F.sequence(F.lit(1), F.max("seasons"))).alias("seasons"))
    every = numbers.select("draft_round", "seasons", F.lit(0).alias("players"), F.lit(0).alias("ended")).unionByName(lengths)
    steps = every.groupBy("draft_round", F.col("seasons").cast("bigint").alias("season_number")).agg(F.sum("players").alias("players"), F.sum("ended").alias("ended"))
    by_number = Window.partitionBy("draft_round").orderBy("season_number")
    at_risk = F.sum("players").over(by_number.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    outlast = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.withColumn("at_risk", at_risk).select("draft_round", "season_number", "at_risk", "ended", outlast.alias("survival"))


def _franchises(reg_season: DataFrame) -> DataFrame:
    """Per team code: its franchise in its latest year, and by year where it stood for another.

    Codes seldom change hands, so this is hardly more than a row per code, and
    small enough to be sent to the seasons instead of moving these.
    """
    by_year = reg_season.groupBy(F.col("team_id").alias("code"), "season_year").agg(F.min("franchise_id").alias("franchise"))
    codes = by_year.groupBy("code").agg(
        F.max_by("franchise", "season_year").alias("latest"),
        F.map_from_entries(F.collect_list(F.struct("season_year", "franchise"))).alias("others"),
    )
    others = F.map_filter("others", lambda _, franchise: ~franchise.eqNullSafe(F.col("latest")))
    return broadcast_if_small(reliable_checkpoint(codes.withColumn("others", others)))


def _with_franchise(df: DataFrame, team: str, year: str, franchises: DataFrame, name: str) -> DataFrame:
    """Add the franchise of a team code in a year, or else in the code's latest year."""
    franchise = F.coalesce(F.try_element_at("others", F.col(year)), F.col("latest"))
    return df.join(franchises, F.col(team) == F.col("code"), "left").withColumn(name, franchise).drop(*franchises.columns)


def draft_value_retention(
    drafts: DataFrame, player_seasons: DataFrame, reg_season: DataFrame, league: str = DEFAULT_LEAGUE
) -> DataFrame:
    """Points that each franchise's draftees scored for it and for others, and what it gained from other players.

    Team codes without a franchise count together as one more franchise, NULL.
    """
    franchises = _franchises(reg_season)
    picks = drafts.where(F.col("player_id").isNotNull()).select("player_id", "draft_year", "team_id")
    draftees = _with_franchise(picks, "team_id", "draft_year", franchises, "home").select("player_id", "home", F.lit(True).alias("drafted"))
    # Dealt by player, so that copies are dropped and draftees joined without moving the stints again.
    stints = league_stints(player_seasons.repartition("playerID"), league).select(F.col("playerID").alias("player_id"), "year", "tmID", "points")
    played = _with_franchise(stints, "tmID", "year", franchises, "team").join(draftees, "player_id", "left")
    # One row per pair of franchises at most, whatever the number of players.
    moves = played.groupBy("home", "drafted", "team").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
    drafted, stayed = F.col("drafted").isNotNull(), F.col("drafted").isNotNull() & F.col("home").eqNullSafe(F.col("team"))
    # The points as the draftees' franchise sees them, and as the one they were scored for does.
    nothing = F.lit(None).cast("bigint")
    at_home = F.struct(
        F.col("home").alias("franchise_id"), F.when(stayed, F.col("points")).alias("points_kept"),
        F.when(drafted & ~stayed, F.col("points")).alias("points_lost"), nothing.alias("points_gained"),
    )
    on_team = F.struct(F.col("team").alias("franchise_id"), nothing.alias("points_kept"), nothing.alias("points_lost"), F.col("points").alias("points_gained"))
    sides = F.when(stayed, F.array(at_home)).when(drafted, F.array(at_home, on_team)).otherwise(F.array(on_team))
    players = draftees.groupBy(F.col("home").alias("franchise_id")).agg(F.count(F.lit(1)).alias("players"))
    together = players.unionByName(moves.select(F.inline(sides)), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("players", "points_kept", "points_lost", "points_gained")]
    scored = F.col("points_kept") + F.col("points_lost")
    return together.groupBy("franchise_id").agg(*sums).withColumn("kept_share", F.when(scored != 0, F.col("points_kept") / scored))
