"""Structured Streaming versions of the jobs whose inputs keep arriving."""

from hardwood.streaming.jobs import stream_allstar_repair, stream_player_award_counts, stream_team_playoff_runs
from hardwood.streaming.sources import stream_source

__all__ = ["stream_source", "stream_allstar_repair", "stream_player_award_counts", "stream_team_playoff_runs"]
