"""Unpivoting a two-sided record into one row per side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, keep: Sequence[str], sides: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Emit one output row per side of every input row, in a single scan.

    Each side maps output column names to expressions over the input row;
    all sides must give the same names and types.  Duplicates are kept.
    """
    structs = [F.struct(*[F.col(c) for c in keep], *[e.alias(n) for n, e in s.items()]) for s in sides]
    return df.select(F.inline(F.array(*structs)))


def unpivot_matchups(
    df: DataFrame,
    keep: Sequence[str],
    winner: str,
    loser: str,
    wins: str,
    losses: str,
) -> DataFrame:
    """Turn each series into a winner row and a loser row.

    The winner gets ``series_won = 1`` and its games won and lost; the loser
    gets 0, with the opponent's id and the two game counts swapped.
    """
    win_side = {
        "team_id": F.col(winner), "opponent_id": F.col(loser), "series_won": F.lit(1).cast("bigint"),
        "games_won": F.col(wins), "games_lost": F.col(losses),
    }
    lose_side = {
        "team_id": F.col(loser), "opponent_id": F.col(winner), "series_won": F.lit(0).cast("bigint"),
        "games_won": F.col(losses), "games_lost": F.col(wins),
    }
    return unpivot_sides(df, keep, [win_side, lose_side])
