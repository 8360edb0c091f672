"""Column-level functions shared by the staging and mart plans."""

from hardwood.functions.scalar import (
    DRAFT_SCORE_WEIGHTS,
    COACH_SCORE_WEIGHTS,
    COACH_WIN_RATE_TIERS,
    HOF_BONUS,
    ROUND_ORDER,
    cents_to_dollars,
    coach_score,
    decade_bucket,
    display_name,
    draft_pick_score,
    fill_defaults,
    matches_pattern,
    normalize_conference,
    ordinal_map,
    parse_date,
    presence_flag,
    safe_ratio,
    tiered_bonus,
    weighted_sum,
)

__all__ = [
    "DRAFT_SCORE_WEIGHTS",
    "COACH_SCORE_WEIGHTS",
    "COACH_WIN_RATE_TIERS",
    "HOF_BONUS",
    "ROUND_ORDER",
    "cents_to_dollars",
    "coach_score",
    "decade_bucket",
    "display_name",
    "draft_pick_score",
    "fill_defaults",
    "matches_pattern",
    "normalize_conference",
    "ordinal_map",
    "parse_date",
    "presence_flag",
    "safe_ratio",
    "tiered_bonus",
    "weighted_sum",
]
