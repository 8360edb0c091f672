"""Reusable DataFrame operators, parameterised by column names."""

from hardwood.operators.aggregates import (
    career_totals,
    category_counts,
    distinct_per_period,
    event_span,
    representative_row,
)
from hardwood.operators.joins import (
    MAX_BROADCAST_BYTES,
    KeySet,
    broadcast_if_small,
    gated_left_join,
    left_enrich,
    membership_flag,
    period_offset_join,
    remap_ids,
)
from hardwood.operators.relational import derive_measures, keep_any_match, keep_values, rename_columns, scope_rows
from hardwood.operators.setops import unpivot_matchups, unpivot_sides
from hardwood.operators.topk import top_k_labels, top_n
from hardwood.operators.windows import (
    align_to_group_max,
    attach_group_stats,
    cohort_stats,
    dedupe_by_priority,
    peer_count,
)

__all__ = [
    "KeySet",
    "MAX_BROADCAST_BYTES",
    "align_to_group_max",
    "attach_group_stats",
    "broadcast_if_small",
    "career_totals",
    "category_counts",
    "cohort_stats",
    "dedupe_by_priority",
    "derive_measures",
    "distinct_per_period",
    "event_span",
    "gated_left_join",
    "keep_any_match",
    "keep_values",
    "left_enrich",
    "membership_flag",
    "peer_count",
    "period_offset_join",
    "remap_ids",
    "rename_columns",
    "representative_row",
    "scope_rows",
    "top_k_labels",
    "top_n",
    "unpivot_matchups",
    "unpivot_sides",
]
