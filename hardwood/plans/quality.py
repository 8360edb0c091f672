"""Data-quality checks: violations as DataFrames and a pass/fail report.

A check passes when it finds no violations.  ``quality_report`` runs many
checks at once: all not-NULL and accepted-value checks of one model share a
single aggregate over that model, and the unique and relationship checks
each add one grouped count or anti join.  The audit queries below return the
offending rows themselves so they can be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.plans.staging import ACCEPTED_ROUND_CODES, HOF_CATEGORIES


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL keys seen more than once, with their counts."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 1
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``field`` of the parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``test`` is not_null, unique, accepted_values or relationships."""

    model: str
    column: str
    test: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None


def _nn(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in cols]


# The declared suite: 19 not-NULL, 3 unique, 3 accepted-values and 3 relationship checks.
DEFAULT_CHECKS: list[Check] = [
    *_nn("stg_coach_info", "coach_id", "team_id", "season_year"),
    Check("stg_coach_info", "team_id", "relationships", parent="stg_reg_season", parent_field="team_id"),
    *_nn("stg_reg_season", "team_id", "season_year"),
    Check("stg_reg_season", "conference_id", "accepted_values", values=("E", "W")),
    *_nn("stg_playoffs", "winner_team_id", "loser_team_id"),
    Check("stg_playoffs", "playoff_round", "accepted_values", values=tuple(ACCEPTED_ROUND_CODES)),
    *_nn("stg_bios", "bio_id"),
    Check("stg_bios", "bio_id", "unique"),
    *_nn("stg_player_awards", "player_id"),
    Check("stg_player_awards", "player_id", "relationships", parent="stg_bios", parent_field="bio_id"),
    *_nn("stg_allstars", "player_id"),
    Check("stg_allstars", "player_id", "relationships", parent="stg_bios", parent_field="bio_id"),
    *_nn("stg_drafts", "draft_overall_pick", "team_id"),
    *_nn("stg_hof", "hof_id"),
    Check("stg_hof", "category", "accepted_values", values=tuple(HOF_CATEGORIES)),
    *_nn("build_coach_performance", "coach_id"),
    Check("build_coach_performance", "coach_id", "unique"),
    *_nn("build_player_accolades", "player_id"),
    *_nn("build_draft_performance", "player_id", "draft_overall_pick"),
    Check("build_draft_performance", "player_id", "unique"),
    *_nn("build_playoff_trends", "team_id", "playoff_year"),
]


def quality_report(models: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """One row per check: model, column_name, test, failures and status.

    ``failures`` counts NULL rows (not_null), distinct repeated values
    (unique), distinct values outside the list (accepted_values) or child
    rows without a parent (relationships).  A check on a column the model
    lacks reports status ``error`` with NULL failures.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        by_model.setdefault(chk.model, []).append(chk)

    def row(chk: Check, failures) -> DataFrame:
        return failures.select(
            F.lit(chk.model).alias("model"), F.lit(chk.column).alias("column_name"),
            F.lit(chk.test).alias("test"), F.col("failures").cast("bigint").alias("failures"),
        )

    for model, group in by_model.items():
        df = models[model]
        present = set(df.columns)
        inline = [c for c in group if c.test in ("not_null", "accepted_values") and c.column in present]
        if inline:
            aggs = []
            for i, chk in enumerate(inline):
                col = F.col(chk.column)
                if chk.test == "not_null":
                    aggs.append(F.count_if(col.isNull()).alias(f"f{i}"))
                else:
                    outside = F.when(col.isNotNull() & ~col.isin(list(chk.values)), col)
                    aggs.append(F.count_distinct(outside).alias(f"f{i}"))
            wide = df.agg(*aggs)
            stack = ", ".join(
                f"'{chk.column}', '{chk.test}', f{i}" for i, chk in enumerate(inline)
            )
            parts.append(wide.selectExpr(
                f"'{model}' as model",
                f"stack({len(inline)}, {stack}) as (column_name, test, failures)",
            ).select("model", "column_name", "test", F.col("failures").cast("bigint")))
        for chk in group:
            if chk.column not in present:
                parts.append(df.sparkSession.range(1).select(
                    F.lit(chk.model).alias("model"), F.lit(chk.column).alias("column_name"),
                    F.lit(chk.test).alias("test"), F.lit(None).cast("bigint").alias("failures"),
                ))
            elif chk.test == "unique":
                dup = check_unique(df, [chk.column])
                parts.append(row(chk, dup.agg(F.count(F.lit(1)).alias("failures"))))
            elif chk.test == "relationships":
                orphans = check_relationships(df, chk.column, models[chk.parent], chk.parent_field)
                parts.append(row(chk, orphans.agg(F.count(F.lit(1)).alias("failures"))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (F.when(F.col("failures").isNull(), F.lit("error"))
              .when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    return report.withColumn("status", status)


def dq_duplicate_bios(bios: DataFrame) -> DataFrame:
    """People ids that occur in two or more staged register rows."""
    return check_unique(bios, ["bio_id"])


def dq_redrafted_players(scoped_drafts: DataFrame) -> DataFrame:
    """Players with several raw draft entries, before the one-pick rule."""
    return (
        scoped_drafts.where(F.col("playerID").isNotNull())
        .groupBy(F.col("playerID").alias("player_id"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("draftYear").alias("first_year"),
            F.max("draftYear").alias("last_year"),
            F.count_if(F.col("draftRound") == F.lit(99)).alias("dispersal_entries"),
        )
        .where(F.col("entries") >= 2)
    )


def dq_allstar_orphans(allstars_with_raw: DataFrame, bios: DataFrame) -> DataFrame:
    """Repaired all-star ids that match no person, with rows, seasons and raw ids."""
    orphans = check_relationships(allstars_with_raw, "player_id", bios, "bio_id")
    return orphans.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count_distinct("raw_player_id").alias("raw_ids"),
    )


def suggest_id_corrections(allstars: DataFrame, people: DataFrame, bios: DataFrame, known: DataFrame) -> DataFrame:
    """Crosswalk entries to consider: people who bear the name of an all-star id that nobody has.

    ``allstars`` are all-star rows with ids as found, ``people`` the raw register
    (an entry without a name still makes its id known), ``bios`` the staged one
    and ``known`` the crosswalk in use. Names are compared without outer blanks
    and in lower case. An id without candidates keeps one row.
    """
    plain = lambda c: F.lower(F.trim(F.col(c)))
    missing = allstars.join(people.select(F.col("bioID").alias("player_id")), "player_id", "left_anti")
    missing = missing.select(F.col("player_id").alias("source_id"), plain("first_name").alias("first"), plain("last_name").alias("last")).distinct()
    names = bios.select(F.col("bio_id").alias("candidate_id"), plain("last_name").alias("last"), F.explode(F.array(plain("first_name"), plain("preferred_name"))).alias("first"))
    found = missing.join(names, ["last", "first"]).select("source_id", "candidate_id").distinct()
    counts = found.groupBy("source_id").agg(F.count(F.lit(1)).alias("candidates"))
    targets = known.select(F.col("old_id").alias("source_id"), F.col("new_id").alias("current_target")).distinct()
    rows = missing.select("source_id").distinct().join(found, "source_id", "left").join(counts, "source_id", "left").join(targets, "source_id", "left")
    return rows.select(
        "source_id", "candidate_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.levenshtein("source_id", "candidate_id").cast("bigint").alias("id_distance"), "current_target",
    )


def dq_award_orphans(awards: DataFrame, bios: DataFrame) -> DataFrame:
    """Award player ids that match no person, with rows and distinct award texts."""
    orphans = check_relationships(awards, "player_id", bios, "bio_id")
    return orphans.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("award").alias("awards")
    )


def dq_coach_team_orphans(coach_info: DataFrame, reg_season: DataFrame) -> DataFrame:
    """Coaching stints whose team code appears in no staged team season."""
    return check_relationships(coach_info, "team_id", reg_season, "team_id").select(
        "coach_id", "season_year", "team_id", "stint"
    )


def dq_conference_codes(reg_season: DataFrame) -> DataFrame:
    """Conference codes other than E and W, with their row counts."""
    return check_accepted_values(reg_season, "conference_id", ["E", "W"])


def dq_playoff_round_codes(playoffs: DataFrame) -> DataFrame:
    """Playoff round codes outside the accepted list, with their row counts."""
    return check_accepted_values(playoffs, "playoff_round", ACCEPTED_ROUND_CODES)


def dq_hof_categories(hall_of_fame: DataFrame) -> DataFrame:
    """Raw Hall of Fame categories dropped by staging, NULL included, with id gaps."""
    cat = F.col("category")
    return (
        hall_of_fame.where(cat.isNull() | ~cat.isin(HOF_CATEGORIES))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("hofID").isNull()).alias("missing_ids"))
    )


def dq_dual_inductees(hof: DataFrame) -> DataFrame:
    """People inducted both as a player and as a coach, with the first year of each."""
    is_player = F.col("category") == F.lit("Player")
    is_coach = F.col("category") == F.lit("Coach")
    return (
        hof.groupBy("hof_id")
        .agg(
            F.count_if(is_player).alias("_players"),
            F.count_if(is_coach).alias("_coaches"),
            F.min(F.when(is_player, F.col("induction_year"))).alias("player_year"),
            F.min(F.when(is_coach, F.col("induction_year"))).alias("coach_year"),
        )
        .where((F.col("_players") > 0) & (F.col("_coaches") > 0))
        .select("hof_id", "player_year", "coach_year")
    )


def dq_drafted_missing_bios(drafts: DataFrame, bios: DataFrame) -> DataFrame:
    """Kept draft picks whose player id has no people-register row."""
    return check_relationships(drafts, "player_id", bios, "bio_id").select(
        "player_id", "draft_year", "team_id", "first_name"
    )


def dq_home_away_mismatch(reg_season: DataFrame) -> DataFrame:
    """Team seasons whose home, away and neutral results do not add up to the record."""
    split_wins = F.col("home_wins") + F.col("away_wins") + F.coalesce(F.col("neutral_wins"), F.lit(0))
    split_losses = F.col("home_losses") + F.col("away_losses") + F.coalesce(F.col("neutral_losses"), F.lit(0))
    complete = F.lit(True)
    for c in ("home_wins", "away_wins", "wins", "home_losses", "away_losses", "losses"):
        complete = complete & F.col(c).isNotNull()
    return (
        reg_season.where(complete)
        .withColumns({"split_wins": split_wins, "split_losses": split_losses})
        .where((F.col("split_wins") != F.col("wins")) | (F.col("split_losses") != F.col("losses")))
        .select("team_id", "season_year", "wins", "losses", "split_wins", "split_losses")
    )


def audit_id_collisions(scoped_allstars: DataFrame, bios: DataFrame) -> DataFrame:
    """Raw all-star ids seen under several names or under a name that differs from bios.

    ``name_variants`` counts distinct (first, last) pairs with NULL as a
    value; ``bio_name_match`` is whether some register row with that id has
    the same first and last name.
    """
    pairs = scoped_allstars.select("player_id", "first_name", "last_name").distinct()
    variants = pairs.groupBy("player_id").agg(F.count(F.lit(1)).alias("name_variants"))
    people = bios.select(F.col("bio_id").alias("player_id"), "first_name", "last_name")
    in_bios = people.select("player_id").distinct().withColumn("in_bios", F.lit(True))
    matched = (
        pairs.join(people.distinct(), ["player_id", "first_name", "last_name"], "inner")
        .select("player_id").distinct().withColumn("bio_name_match", F.lit(True))
    )
    out = (
        variants.join(in_bios, "player_id", "left")
        .join(matched, "player_id", "left")
        .withColumns({
            "in_bios": F.coalesce(F.col("in_bios"), F.lit(False)),
            "bio_name_match": F.coalesce(F.col("bio_name_match"), F.lit(False)),
        })
    )
    return out.where((F.col("name_variants") > 1) | ~F.col("bio_name_match")).select(
        "player_id", "name_variants", "in_bios", "bio_name_match"
    )
