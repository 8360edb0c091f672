"""Analyses over the staged sources and the marts.

Grouped reports aggregate in two phases where they need several distinct
counts (first to one row per team and year, then per team), so no
``Expand`` multiplies the input.  Ranked reports use an ordered limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hardwood.functions import DRAFT_SCORE_WEIGHTS, HOF_BONUS, cents_to_dollars, decade_bucket, draft_pick_score, weighted_sum
from hardwood.operators import top_n
from hardwood.plans.players import notable_players


def _score_stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("draft_pick_score").alias("avg_score"),
        F.sum("draft_pick_score").alias("total_score"),
        F.count_if(F.col("inducted_to_hof")).alias("hof_players"),
    )


# ---- draft value -------------------------------------------------------------------------


def pick_value_curve(draft_mart: DataFrame, lo: int = 1, hi: int = 60) -> DataFrame:
    """Players, mean and total score and inductees per overall pick in ``[lo, hi]``."""
    return _score_stats(draft_mart.where(F.col("draft_overall_pick").between(lo, hi)), "draft_overall_pick")


def draft_class_stats(draft_mart: DataFrame) -> DataFrame:
    """Per draft class: size, total and mean score, and Hall of Fame players."""
    return draft_mart.groupBy("draft_year").agg(
        F.count(F.lit(1)).alias("class_size"),
        F.sum("draft_pick_score").alias("total_class_score"),
        F.avg("draft_pick_score").alias("avg_class_score"),
        F.count_if(F.col("inducted_to_hof")).alias("hof_players"),
    )


def draft_class_strength(draft_mart: DataFrame) -> DataFrame:
    """Draft classes ranked by mean score; ties share a rank.

    The rank runs over one row per class, a table bounded by the number of
    draft years, so a single ordered window is cheap.
    """
    per_year = draft_mart.groupBy("draft_year").agg(
        F.count(F.lit(1)).alias("class_size"),
        F.sum("draft_pick_score").alias("total_score"),
        F.avg("draft_pick_score").alias("avg_score"),
    )
    rank = F.rank().over(Window.orderBy(F.col("avg_score").desc_nulls_last())).cast("bigint")
    return per_year.withColumn("strength_rank", rank)


def notable_players_at_pick(draft_mart: DataFrame, k: int = 3) -> DataFrame:
    """Per non-NULL overall pick: the ``k`` best-scoring names and the players taken there."""
    counts = draft_mart.where(F.col("draft_overall_pick").isNotNull()).groupBy("draft_overall_pick").agg(
        F.count(F.lit(1)).alias("players")
    )
    return counts.join(notable_players(draft_mart, "draft_overall_pick", k), "draft_overall_pick", "left").select(
        "draft_overall_pick", "names", "players"
    )


def notable_players_in_class(draft_mart: DataFrame, k: int = 3) -> DataFrame:
    """Per draft year: the ``k`` best-scoring names and the class size."""
    counts = draft_mart.groupBy("draft_year").agg(F.count(F.lit(1)).alias("players"))
    return counts.join(notable_players(draft_mart, "draft_year", k), "draft_year", "left").select(
        "draft_year", "names", "players"
    )


_ACCOLADE_COUNTS = ["total_awards", "mvp_awards", "finals_mvp_awards", "all_nba_selections",
                    "all_star_appearances", "all_rookie_selections", "sixth_man_awards"]


def draft_pick_scores(drafts: DataFrame, accolades: DataFrame, hof_bonus: int = HOF_BONUS) -> DataFrame:
    """Career score of every kept draft pick with a player id; no accolades scores 0."""
    per_player = accolades.select("player_id", *_ACCOLADE_COUNTS, "inducted_to_hof").distinct()
    rows = drafts.where(F.col("player_id").isNotNull()).select("player_id", "draft_year", "draft_overall_pick")
    scored = rows.join(per_player, "player_id", "left")
    return scored.select("player_id", "draft_year", "draft_overall_pick", draft_pick_score(hof_bonus=hof_bonus).alias("score"))


def draft_value_by_college(draft_mart: DataFrame) -> DataFrame:
    """Career value of drafted players per school text; NULL is its own group."""
    return draft_mart.groupBy("drafted_from").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("draft_pick_score").alias("avg_score"),
        F.sum("draft_pick_score").alias("total_score"),
        F.count_if(F.col("inducted_to_hof")).alias("hof_players"),
        F.count_if(F.col("all_star_appearances") > 0).alias("all_star_players"),
    )


def draft_value_by_team(draft_mart: DataFrame) -> DataFrame:
    """Career value of the players each team drafted, with the span of draft years."""
    return draft_mart.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("draft_pick_score").alias("avg_score"),
        F.sum("draft_pick_score").alias("total_score"),
        F.min("draft_year").alias("first_year"),
        F.max("draft_year").alias("last_year"),
    )


def approx_pick_score_quantiles(draft_mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the score per overall pick.

    ``percentile_approx`` keeps a mergeable quantile sketch per pick, so the
    hot unknown pick 0 costs one sketch per task; ranks are within
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("draft_pick_score", [0.5, 0.9], accuracy)
    g = draft_mart.where(F.col("draft_overall_pick").isNotNull()).groupBy("draft_overall_pick").agg(
        F.count(F.lit(1)).alias("players"), q.alias("_q")
    )
    return g.select("draft_overall_pick", "players", F.col("_q")[0].alias("median_score"),
                    F.col("_q")[1].alias("p90_score"))


def approx_distinct_colleges_by_decade(scoped_drafts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per era: all draft rows, and an approximate count of distinct schools (HyperLogLog++)."""
    return scoped_drafts.groupBy(decade_bucket(F.col("draftYear")).alias("decade")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("draftFrom", rsd).alias("schools"),
    )


# ---- players -------------------------------------------------------------------------------

_PROFILE_COLUMNS = ["total_awards", "mvp_awards", "all_nba_selections", "all_star_appearances",
                    "total_all_star_points"]


def hof_profile_comparison(accolades: DataFrame) -> DataFrame:
    """Mean accolades of Hall of Fame players against other players with accolades."""
    per_player = accolades.select("player_id", "inducted_to_hof", *_PROFILE_COLUMNS).distinct()
    return per_player.groupBy("inducted_to_hof").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.avg(c).alias(f"avg_{c}") for c in _PROFILE_COLUMNS],
    )


# Career score without the Hall of Fame bonus, for players not (yet) inducted.
CAREER_SCORE_WEIGHTS = dict(DRAFT_SCORE_WEIGHTS)


def hof_snubs(accolades: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` best career scores among players not in the Hall of Fame."""
    per_player = (
        accolades.where(~F.col("inducted_to_hof"))
        .select("player_id", *_ACCOLADE_COUNTS)
        .distinct()
        .withColumn("score", weighted_sum(CAREER_SCORE_WEIGHTS).cast("bigint"))
    )
    top = top_n(per_player, [F.col("score").desc(), F.col("player_id").asc()], n)
    return top.select("position", "player_id", "score", "total_awards", "all_star_appearances")


def allstar_scoring_leaders(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest all-star point totals."""
    rows = summary.where(F.col("total_all_star_points").isNotNull())
    top = top_n(rows, [F.col("total_all_star_points").desc(), F.col("player_id").asc()], n)
    return top.select("position", "player_id", "total_all_star_points", "all_star_appearances")


def allstar_career_totals(allstars: DataFrame) -> DataFrame:
    """Per repaired player id: all-star games, minutes, rebounds, assists and shooting rates.

    Sums skip NULL box scores; a rate is NULL when its attempts are NULL or 0.
    """
    g = allstars.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("minutes").alias("minutes"),
        F.sum("points").alias("points"),
        F.sum("total_rebounds").alias("rebounds"),
        F.sum("assists").alias("assists"),
        F.sum("field_goals_made").alias("field_goals_made"),
        F.sum("field_goals_attempted").alias("field_goals_attempted"),
        F.sum("free_throws_made").alias("free_throws_made"),
        F.sum("free_throws_attempted").alias("free_throws_attempted"),
    )
    return g.withColumns({
        "field_goal_pct": F.try_divide(F.col("field_goals_made").cast("double"), F.col("field_goals_attempted")),
        "free_throw_pct": F.try_divide(F.col("free_throws_made").cast("double"), F.col("free_throws_attempted")),
    })


def award_winners_by_season(awards: DataFrame) -> DataFrame:
    """Per season and exact award text: award rows and distinct players."""
    return awards.groupBy("award_year", "award").agg(
        F.count(F.lit(1)).alias("award_rows"), F.count_distinct("player_id").alias("players")
    )


# ---- coaches -------------------------------------------------------------------------------


def coach_leaderboard(coach_mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best coach scores."""
    order = [F.col("coach_score").desc(), F.col("career_wins").desc_nulls_last(),
             F.col("coach_id").asc(), F.col("coach_name").asc_nulls_last()]
    return top_n(coach_mart, order, n).select(
        "position", "coach_id", "coach_name", "coach_score", "career_wins", "career_win_pct"
    )


def coach_change_effect(coach_info: DataFrame, reg_season: DataFrame) -> DataFrame:
    """Win-rate change in team seasons whose first-stint coach differs from last season's.

    Only team seasons with exactly one first-stint coach row and exactly one
    team row with games played are used, so every pair compares one coach
    and one record with another.
    """
    coaches = (
        coach_info.where(F.col("stint") == F.lit(1))
        .groupBy("team_id", "season_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("coach_id").alias("coach_id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    records = (
        reg_season.where(F.col("games_played") > 0)
        .groupBy("team_id", "season_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("wins").alias("_w"), F.min("games_played").alias("_g"))
        .where(F.col("_n") == 1)
        .select("team_id", "season_year", F.try_divide(F.col("_w").cast("double"), F.col("_g")).alias("win_rate"))
    )
    usable = coaches.join(records, ["team_id", "season_year"])
    prev = usable.select(
        "team_id", (F.col("season_year") + F.lit(1)).alias("season_year"),
        F.col("coach_id").alias("old_coach_id"), F.col("win_rate").alias("prev_win_rate"),
    )
    out = usable.join(prev, ["team_id", "season_year"]).where(F.col("coach_id") != F.col("old_coach_id"))
    return out.select(
        "team_id", "season_year", F.col("coach_id").alias("new_coach_id"), "old_coach_id", "win_rate",
        "prev_win_rate", (F.col("win_rate") - F.col("prev_win_rate")).alias("change"),
    )


def coaching_handovers(coach_info: DataFrame, reg_season: DataFrame) -> DataFrame:
    """Per franchise, each season whose first-stint coach differs from the franchise's previous season.

    Seasons are those with exactly one first-stint coach row and exactly one
    team row with games played (as in ``coach_change_effect``), followed by
    franchise so relocated teams keep their chain; seasons that are not usable
    are skipped, so the previous season is the franchise's last usable one.
    ``old_coach_seasons`` counts the usable seasons in the outgoing coach's
    run.  Windows are partitioned by franchise, one row per season.
    """
    coaches = (
        coach_info.where(F.col("stint") == F.lit(1))
        .groupBy("team_id", "season_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("coach_id").alias("coach_id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    records = (
        reg_season.where(F.col("games_played") > 0)
        .groupBy("team_id", "season_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("franchise_id").alias("franchise_id"),
             F.min("wins").alias("_w"), F.min("games_played").alias("_g"))
        .where((F.col("_n") == 1) & F.col("franchise_id").isNotNull())
        .select("team_id", "season_year", "franchise_id",
                F.try_divide(F.col("_w").cast("double"), F.col("_g")).alias("win_rate"))
    )
    seasons = coaches.join(records, ["team_id", "season_year"])
    by_season = Window.partitionBy("franchise_id").orderBy("season_year", "team_id")
    seasons = seasons.withColumns({
        "old_coach_id": F.lag("coach_id").over(by_season),
        "prev_win_rate": F.lag("win_rate").over(by_season),
        "_pos": F.row_number().over(by_season),
    })
    seasons = seasons.withColumn(
        "_new_run", F.coalesce(F.col("coach_id") != F.col("old_coach_id"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_new_run").over(by_season.rowsBetween(Window.unboundedPreceding, 0)))
    run_length = seasons.groupBy("franchise_id", "_run").agg(F.count(F.lit(1)).alias("_len"))
    prev_runs = run_length.select("franchise_id", (F.col("_run") + F.lit(1)).alias("_run"),
                                  F.col("_len").alias("old_coach_seasons"))
    handovers = seasons.where(F.col("_new_run").cast("boolean") & F.col("old_coach_id").isNotNull())
    out = handovers.join(prev_runs, ["franchise_id", "_run"])
    return out.select(
        "franchise_id", "season_year", "team_id", F.col("coach_id").alias("new_coach_id"), "old_coach_id",
        "old_coach_seasons", "prev_win_rate", "win_rate", (F.col("win_rate") - F.col("prev_win_rate")).alias("change"),
    )


# ---- team seasons --------------------------------------------------------------------------


def _played(reg_season: DataFrame) -> DataFrame:
    return reg_season.where(F.col("games_played") > 0)


def league_size_by_season(reg_season: DataFrame) -> DataFrame:
    """Distinct teams per season, and distinct teams that made the playoffs."""
    per_team = reg_season.groupBy("season_year", "team_id").agg(
        F.bool_or(F.col("made_playoffs")).alias("_playoffs")
    )
    return per_team.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("total_teams"), F.count_if(F.col("_playoffs")).alias("teams_in_playoffs")
    )


def league_parity_by_season(reg_season: DataFrame) -> DataFrame:
    """Spread of regular-season win rates per season."""
    rate = F.try_divide(F.col("wins").cast("double"), F.col("games_played"))
    return _played(reg_season).withColumn("_rate", rate).groupBy("season_year").agg(
        F.count(F.lit(1)).alias("teams"),
        F.stddev_pop("_rate").alias("win_rate_stddev"),
        F.max("_rate").alias("best_win_rate"),
        F.min("_rate").alias("worst_win_rate"),
    )


def era_scoring_trends(reg_season: DataFrame) -> DataFrame:
    """Per era: team seasons, points and three-point attempts per game, and pace."""
    games = F.col("games_played")
    return _played(reg_season).groupBy(decade_bucket(F.col("season_year")).alias("decade")).agg(
        F.count(F.lit(1)).alias("team_seasons"),
        F.avg(F.try_divide(F.col("team_points").cast("double"), games)).alias("avg_points_per_game"),
        F.avg("pace").alias("avg_pace"),
        F.avg(F.try_divide(F.col("team_three_pointers_attempted").cast("double"), games))
        .alias("avg_threes_attempted_per_game"),
    )


def team_season_margins(reg_season: DataFrame) -> DataFrame:
    """Per team season with games: points scored and allowed per game and their margin."""
    games = F.col("games_played")
    ppg = F.try_divide(F.col("team_points").cast("double"), games)
    apg = F.try_divide(F.col("opponent_points").cast("double"), games)
    return _played(reg_season).select(
        "team_id", "season_year", ppg.alias("points_per_game"), apg.alias("allowed_per_game"),
        (ppg - apg).alias("margin_per_game"),
    )


def franchise_team_codes(reg_season: DataFrame) -> DataFrame:
    """Per franchise and team code: the seasons the code was used, to follow relocated teams.

    ``latest_name`` is the team name of the code's last season (the largest
    name if re-sent rows disagree).
    """
    return reg_season.groupBy("franchise_id", "team_id").agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count_distinct("season_year").alias("seasons"),
        F.max_by("team_name", F.struct("season_year", "team_name")).alias("latest_name"),
    )


# ---- playoffs ------------------------------------------------------------------------------


def playoff_upsets(playoffs: DataFrame, reg_season: DataFrame) -> DataFrame:
    """Series won by the team with the worse regular-season win rate."""
    rates = reg_season.where(F.col("games_played") != 0).select(
        "team_id", (F.col("season_year") + F.lit(1)).alias("playoff_year"),
        F.try_divide(F.col("wins").cast("double"), F.col("games_played")).alias("rate"),
    )
    w = rates.select(F.col("team_id").alias("winner_team_id"), "playoff_year",
                     F.col("rate").alias("winner_win_rate"))
    lo = rates.select(F.col("team_id").alias("loser_team_id"), "playoff_year",
                      F.col("rate").alias("loser_win_rate"))
    series = playoffs.select("playoff_year", "playoff_round", "winner_team_id", "loser_team_id")
    out = series.join(w, ["winner_team_id", "playoff_year"]).join(lo, ["loser_team_id", "playoff_year"])
    return out.where(F.col("loser_win_rate") > F.col("winner_win_rate")).select(
        "playoff_year", "playoff_round", "winner_team_id", "loser_team_id", "winner_win_rate", "loser_win_rate"
    )


def _per_team_year(playoff_mart: DataFrame, *keys: str) -> DataFrame:
    return playoff_mart.groupBy(*keys, "team_id", "playoff_year").agg(
        F.bool_or(F.col("reached_finals")).alias("_finals"),
        F.bool_or(F.col("won_championship")).alias("_title"),
        F.max("deepest_round_normalized").alias("_depth"),
    )


def franchise_playoff_history(playoff_mart: DataFrame) -> DataFrame:
    """Per team code: playoff years, finals, titles, best depth and the span of years."""
    return _per_team_year(playoff_mart).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_if(F.col("_finals")).alias("finals"),
        F.count_if(F.col("_title")).alias("titles"),
        F.max("_depth").alias("best_depth"),
        F.min("playoff_year").alias("first_year"),
        F.max("playoff_year").alias("last_year"),
    )


def titles_by_decade(playoff_mart: DataFrame) -> DataFrame:
    """Per era and normalised conference: titles, finalists and playoff teams."""
    return _per_team_year(playoff_mart, "playoff_decade", "conference_normalized").groupBy(
        "playoff_decade", "conference_normalized"
    ).agg(
        F.count_if(F.col("_title")).alias("titles"),
        F.count_if(F.col("_finals")).alias("finalists"),
        F.count(F.lit(1)).alias("teams"),
    )


def dynasty_streaks(playoff_mart: DataFrame) -> DataFrame:
    """Runs of two or more consecutive title years by one team.

    Gaps and islands over the distinct title years: consecutive years share
    ``year - row_number()``.  The window sees one row per title only.
    """
    titles = playoff_mart.where(F.col("won_championship")).select("team_id", "playoff_year").distinct()
    island = F.col("playoff_year") - F.row_number().over(Window.partitionBy("team_id").orderBy("playoff_year"))
    runs = titles.withColumn("_island", island).groupBy("team_id", "_island").agg(
        F.min("playoff_year").alias("first_year"), F.max("playoff_year").alias("last_year")
    )
    return runs.withColumn("titles", F.col("last_year") - F.col("first_year") + F.lit(1)).where(
        F.col("titles") >= 2
    ).select("team_id", "first_year", "last_year", "titles")


def greatest_playoff_runs(
    playoff_mart: DataFrame, title_weight: float, loss_weight: float, n: int
) -> DataFrame:
    """Top ``n`` runs by ``title_weight`` for a title minus ``loss_weight`` per game lost."""
    title = F.when(F.col("won_championship"), F.lit(float(title_weight))).otherwise(F.lit(0.0))
    scored = playoff_mart.withColumn(
        "run_score", title - F.lit(float(loss_weight)) * F.col("total_series_losses")
    )
    order = [F.col("run_score").desc(), F.col("playoff_year").asc(), F.col("team_id").asc()]
    return top_n(scored, order, n).select(
        "position", "playoff_year", "team_id", "run_score", "won_championship", "total_series_losses"
    )


def validate_playoff_trends(playoff_mart: DataFrame) -> DataFrame:
    """Per playoff year, whether games balance, champions are finalists and depths are in range."""
    g = playoff_mart.groupBy("playoff_year").agg(
        F.sum("total_series_wins").alias("games_won"),
        F.sum("total_series_losses").alias("games_lost"),
        F.sum("series_won").alias("series"),
        F.count_if(F.col("won_championship")).alias("champions"),
        F.count_if(F.col("reached_finals")).alias("finalists"),
        F.bool_and(~F.col("won_championship") | F.col("reached_finals")).alias("_titles_ok"),
        F.bool_and(F.col("deepest_round_normalized").between(0, 7)).alias("_depth_ok"),
    )
    ok = F.coalesce(
        (F.col("games_won") == F.col("games_lost")) & F.col("_titles_ok") & F.col("_depth_ok"), F.lit(False)
    )
    return g.select("playoff_year", "games_won", "games_lost", "series", "champions", "finalists",
                    ok.alias("ok"))


# ---- money ---------------------------------------------------------------------------------


def order_totals_in_dollars(lineitem: DataFrame) -> DataFrame:
    """Per order, line prices summed exactly in whole cents, then shown as dollars."""
    cents = F.round(F.col("l_extendedprice") * F.lit(100)).cast("bigint")
    totals = lineitem.groupBy(F.col("l_orderkey").alias("order_key")).agg(F.sum(cents).alias("total_cents"))
    return totals.withColumn("total_dollars", cents_to_dollars(F.col("total_cents")))


ORDER_TOTALS_IN_DOLLARS_SQL = """
select l_orderkey as order_key, cast(sum(cast(round(l_extendedprice * 100) as bigint)) as bigint) as total_cents,
       cast(cast(sum(cast(round(l_extendedprice * 100) as bigint)) as decimal(38, 0)) / 100 as decimal(16, 2))
         as total_dollars
from lineitem group by l_orderkey
"""


# ---- builds and lookups --------------------------------------------------------------------


CROSSWALKS_SQL = """
select distinct 'simple' as crosswalk, old_id as source_id, cast(null as varchar) as source_first_name,
       new_id as target_id
from allstar_id_corrections
union
select distinct 'composite' as crosswalk, source_id, source_first_name, canonical_id as target_id
from player_id_composite_corrections
"""
