"""Scalar column functions: parsing, labels, ratios and weighted scores.

All of them are compositions of built-in expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Playoff round codes and their depth, shallowest to deepest; other codes are 0.
ROUND_ORDER: dict[str, int] = {
    "RR": 1,
    "QF": 2,
    "DSF": 2,
    "DF": 3,
    "SF": 3,
    "CFR": 4,
    "CSF": 5,
    "CF": 6,
    "F": 7,
}

# Points per accolade in the draft pick score; total_awards counts every award again.
DRAFT_SCORE_WEIGHTS: dict[str, int] = {
    "mvp_awards": 20,
    "finals_mvp_awards": 15,
    "all_nba_selections": 10,
    "all_star_appearances": 5,
    "all_rookie_selections": 3,
    "sixth_man_awards": 3,
    "total_awards": 3,
}

# Points per item in the coach score.
COACH_SCORE_WEIGHTS: dict[str, int] = {
    "coach_of_year_awards": 20,
    "playoff_appearances": 5,
    "finals_appearances": 10,
}

# Win-rate bonus tiers for the coach score: (rate strictly above, bonus), first match wins.
COACH_WIN_RATE_TIERS: list[tuple[float, int]] = [(0.600, 15), (0.500, 5)]

# Bonus for a Hall of Fame induction, in both scores.
HOF_BONUS = 50

# Decade labels: below 1960 is one early era, then one label per decade to the 2000s.
_DECADE_EDGES = [(1960, "1940s-1950s"), (1970, "1960s"), (1980, "1970s"),
                 (1990, "1980s"), (2000, "1990s"), (2010, "2000s")]
_LAST_DECADE = "2010s"


def presence_flag(c: Column) -> Column:
    """True when ``c`` is non-NULL and not the empty string (no trimming)."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def parse_date(c: Column, fmt: str = "yyyy/M/d", strict: bool = True) -> Column:
    """Parse date text such as ``1960/3/7`` or ``1960/03/07``.

    NULL stays NULL.  With ``strict`` any other text that is not a valid
    calendar date fails the job, whatever the session's ANSI setting;
    otherwise it becomes NULL.
    """
    parsed = F.try_to_date(c, fmt)
    if not strict:
        return parsed
    bad = F.raise_error(F.concat(F.lit("not a valid date: "), c))
    return F.when(c.isNotNull() & parsed.isNull(), bad).otherwise(parsed)


def display_name(first: Column, last: Column, fallback: Column | None = None) -> Column:
    """``first + ' ' + last``; NULL if either is NULL.

    With ``fallback``, a NULL first name gives the fallback instead.
    """
    name = F.concat(first, F.lit(" "), last)
    if fallback is None:
        return name
    return F.when(first.isNotNull(), name).otherwise(fallback)


def matches_pattern(c: Column, fragment: str) -> Column:
    """Case-sensitive substring test, as SQL ``LIKE '%fragment%'``."""
    return c.contains(fragment)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default on the named columns only, keeping column order."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def safe_ratio(num: Column, den: Column, scale: int | None = 3) -> Column:
    """``num / den`` rounded half-up to ``scale`` places; NULL on a 0 or NULL denominator."""
    ratio = F.try_divide(num.cast("double"), den)
    return ratio if scale is None else F.round(ratio, scale)


def decade_bucket(year: Column) -> Column:
    """Era label of a year; NULL and years from 2010 on are ``2010s``."""
    expr = None
    for edge, label in _DECADE_EDGES:
        cond = year < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(_LAST_DECADE)


def ordinal_map(c: Column, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Map exact codes to integers; anything else (NULL included) is ``default``."""
    expr = None
    for code, value in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)).cast("bigint")


def normalize_conference(
    conference: Column,
    division: Column,
    team: Column,
    year: Column,
    overrides: Sequence[tuple[str, int, str]] = (("LAL", 1983, "WC"),),
) -> Column:
    """Conference label for a playoff run, first match wins.

    A non-NULL conference code is kept as it is (even ``''``); division ``ED``
    gives ``EC``; ``WD`` or ``CD`` give ``WC``; then the (team, year) overrides;
    else ``Unknown``.
    """
    expr = (
        F.when(conference.isNotNull(), conference)
        .when(division == F.lit("ED"), F.lit("EC"))
        .when(division.isin("WD", "CD"), F.lit("WC"))
    )
    for team_id, yr, label in overrides:
        expr = expr.when((team == F.lit(team_id)) & (year == F.lit(yr)), F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def weighted_sum(weights: Mapping[str, int]) -> Column:
    """Sum of ``weight * column`` with NULL counted as 0."""
    terms = [F.coalesce(F.col(c), F.lit(0)) * F.lit(w) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def tiered_bonus(value: Column, tiers: Sequence[tuple[float, int]]) -> Column:
    """First bonus whose threshold ``value`` strictly exceeds; 0 otherwise or for NULL."""
    expr = None
    for threshold, bonus in tiers:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(bonus)) if expr is None else expr.when(cond, F.lit(bonus))
    return expr.otherwise(F.lit(0))


def draft_pick_score(
    weights: Mapping[str, int] = DRAFT_SCORE_WEIGHTS,
    hof_flag: str = "inducted_to_hof",
    hof_bonus: int = HOF_BONUS,
) -> Column:
    """Weighted career score of a drafted player."""
    hof = F.when(F.col(hof_flag), F.lit(hof_bonus)).otherwise(F.lit(0))
    return (weighted_sum(weights) + hof).cast("bigint")


def coach_score(
    weights: Mapping[str, int] = COACH_SCORE_WEIGHTS,
    hof_flag: str = "inducted_to_hof",
    win_rate: str = "career_win_pct",
    tiers: Sequence[tuple[float, int]] = COACH_WIN_RATE_TIERS,
    hof_bonus: int = HOF_BONUS,
) -> Column:
    """Weighted coach score plus a bonus on the rounded career win rate."""
    hof = F.when(F.col(hof_flag), F.lit(hof_bonus)).otherwise(F.lit(0))
    return (weighted_sum(weights) + hof + tiered_bonus(F.col(win_rate), tiers)).cast("bigint")


def cents_to_dollars(c: Column) -> Column:
    """Whole cents to dollars with two decimals, exact (``decimal(16,2)``)."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(16,2)")
