"""What coaches add to a team's win rate, apart from the team's own strength.

The win rate of a team season is explained by one term for the team plus one
for the coach, with the least sum of squared errors. Coach terms follow from
the team terms (a coach's mean of what the teams leave unexplained), so only the
team terms are unknown. They are found by conjugate gradients: each step is two
joins and two sums over the distinct team and coach pairs, and no task or
driver ever holds all of them. The pairs are dealt out by coach once and stay
where they are; a step sends them the teams' values and moves only sums per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.operators import broadcast_if_small
from hardwood.session import reliable_checkpoint

#: The solver stops at this root mean square of what a team's mean error still is.
TOLERANCE = 1e-6
MOST_STEPS = 500
PAIRS_PER_PARTITION = 50_000


def coached_seasons(coach_info: DataFrame, reg_season: DataFrame) -> DataFrame:
    """Team seasons with one first-stint coach and one record: team_id, season_year, coach_id, win_rate."""
    keys = ["team_id", "season_year"]
    only = F.count(F.lit(1)) == 1
    coaches = coach_info.where(F.col("stint") == 1).groupBy(*keys).agg(F.min("coach_id").alias("coach_id"), only.alias("only")).where("only")
    rates = (
        reg_season.where(F.col("games_played") > 0).groupBy(*keys)
        .agg(F.min(F.col("wins") / F.col("games_played")).alias("win_rate"), only.alias("only")).where("only")
    )
    return coaches.drop("only").join(rates.drop("only"), keys).select(*keys, "coach_id", "win_rate")


def _dealt_by_coach(pairs: DataFrame) -> DataFrame:
    """``pairs`` kept with all of a coach's in one partition, where sums and joins per coach find them."""
    # At least two: joins would deal a single partition out again.
    partitions = 2 + pairs.count() // PAIRS_PER_PARTITION
    dealt = pairs.select("team_id", "coach_id", "n").repartition(partitions, "coach_id").persist()
    dealt.count()  # Joins planned before the rows are kept would deal them out again.
    return dealt


def _beside_coaches(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Per team: the sum over its seasons of the mean that ``value`` has over all seasons of their coach."""
    means = pairs.join(broadcast_if_small(values), "team_id").groupBy("coach_id").agg((F.sum(F.col("n") * F.col(value)) / F.sum("n")).alias("mean"))
    return pairs.join(means, "coach_id").groupBy("team_id").agg(F.sum(F.col("n") * F.col("mean")).alias("beside"))


def team_terms(seasons: DataFrame) -> DataFrame:
    """The term of every team in the least-squares fit: team_id, term."""
    pairs = reliable_checkpoint(seasons.groupBy("team_id", "coach_id").agg(F.count(F.lit(1)).alias("n"), F.sum("win_rate").alias("total")))
    coach_means = pairs.groupBy("coach_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    # What a team's seasons have beyond the mean of their coaches, in sum.
    start = pairs.join(coach_means, "coach_id").groupBy("team_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("error"),
    )
    state = reliable_checkpoint(start.select("team_id", "n", F.lit(0.0).alias("term"), "error", (F.col("error") / F.col("n")).alias("way")))
    size, teams = state.agg(F.sum(F.col("error") * F.col("error") / F.col("n")), F.count(F.lit(1))).first()
    steps = 0
    by_coach = _dealt_by_coach(pairs)
    while teams and size > teams * TOLERANCE ** 2 and steps < MOST_STEPS:
        beside = _beside_coaches(by_coach, state.select("team_id", "way"), "way")
        state = reliable_checkpoint(state.join(beside, "team_id").withColumn("change", F.col("n") * F.col("way") - F.col("beside")))
        along = state.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        if along <= 0:
            break
        length = size / along
        error = F.col("error") - length * F.col("change")
        left = state.agg(F.sum(error * error / F.col("n"))).first()[0]
        state = state.select(
            "team_id", "n", (F.col("term") + length * F.col("way")).alias("term"), error.alias("error"),
            (error / F.col("n") + left / size * F.col("way")).alias("way"),
        )
        size, steps = left, steps + 1
    by_coach.unpersist()
    return state.select("team_id", "term")


def coach_contribution(seasons: DataFrame) -> DataFrame:
    """Team seasons with their win rate, the team's mean and the fit by team and coach.

    Within each team and within each coach, the fit has the same mean as the
    win rate. It is not clipped to 0..1.
    """
    seasons = reliable_checkpoint(seasons)
    means = seasons.groupBy("team_id").agg(F.avg("win_rate").alias("team_fit"))
    rows = seasons.join(means, "team_id").join(team_terms(seasons), "team_id")
    coaches = rows.groupBy("coach_id").agg(F.avg(F.col("win_rate") - F.col("term")).alias("coach_term"))
    return rows.join(coaches, "coach_id").select(
        "team_id", "season_year", "coach_id", "win_rate", "team_fit", (F.col("term") + F.col("coach_term")).alias("team_coach_fit")
    )


def explained_variance(fitted: DataFrame) -> DataFrame:
    """One row: the share of win-rate variance explained by team alone, and by team with coach."""
    left = lambda fit: F.sum((F.col("win_rate") - F.col(fit)) * (F.col("win_rate") - F.col(fit)))
    whole = F.var_pop("win_rate") * F.count("win_rate")
    return fitted.agg(
        F.when(whole > 0, 1 - left("team_fit") / whole).alias("team_share"),
        F.when(whole > 0, 1 - left("team_coach_fit") / whole).alias("team_coach_share"),
    )
