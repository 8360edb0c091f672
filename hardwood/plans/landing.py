"""A landing location's staged sources and marts, built lazily.

``Landing`` reads each raw source once with its declared schema, exposes
the nine staging steps as published session views and builds the four marts
on demand.  Nothing runs until a result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hardwood.plans import coaching, players, playoffs, staging
from hardwood.sources import materialize_view, scan_source


class Landing:
    """Staged sources and marts over one landing ``location``.

    ``frames`` supplies raw sources directly (for example everything
    received so far); sources not given are scanned from ``location``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        league: str = staging.DEFAULT_LEAGUE,
        fmt: str = "parquet",
        publish_views: bool = True,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.league = league
        self.fmt = fmt
        self.publish_views = publish_views
        self._raw: dict[str, DataFrame] = dict(frames or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = scan_source(self.spark, self.location, name, self.fmt)
        return self._raw[name]

    def replacing(self, frames: dict[str, DataFrame]) -> "Landing":
        """This landing with some raw sources replaced by ``frames``."""
        return Landing(self.spark, self.location, self.league, self.fmt, self.publish_views, self._raw | frames)

    def for_league(self, league: str) -> "Landing":
        """The same sources, staged for another league and without session views."""
        return Landing(self.spark, self.location, league, self.fmt, publish_views=False, frames=self._raw)

    def with_people(self, people: DataFrame) -> "Landing":
        """The same sources with ``people`` as the staged register, such as one with a single row per person."""
        out = Landing(self.spark, self.location, self.league, self.fmt, publish_views=False, frames=self._raw)
        out.stg_bios = people.select(*self.stg_bios.columns)
        return out

    def _view(self, df: DataFrame, name: str) -> DataFrame:
        return materialize_view(df, name) if self.publish_views else df

    # ---- staging ---------------------------------------------------------------------

    @cached_property
    def stg_bios(self) -> DataFrame:
        return self._view(staging.stg_bios(self.raw("bios")), "stg_bios")

    @cached_property
    def stg_player_awards(self) -> DataFrame:
        return self._view(staging.stg_player_awards(self.raw("player_awards"), self.league), "stg_player_awards")

    @cached_property
    def stg_allstars(self) -> DataFrame:
        df = staging.stg_allstars(self.raw("all_star_data"), self.raw("allstar_id_corrections"),
                                  self.raw("player_id_composite_corrections"), self.league)
        return self._view(df, "stg_allstars")

    @cached_property
    def allstars_with_raw_ids(self) -> DataFrame:
        return staging.stg_allstars(self.raw("all_star_data"), self.raw("allstar_id_corrections"),
                                    self.raw("player_id_composite_corrections"), self.league, keep_raw_id=True)

    @cached_property
    def scoped_allstars(self) -> DataFrame:
        return staging.scope_allstars(self.raw("all_star_data"), self.league)

    @cached_property
    def scoped_drafts(self) -> DataFrame:
        return staging.scope_drafts(self.raw("drafts"), self.league)

    @cached_property
    def stg_drafts(self) -> DataFrame:
        return self._view(staging.stg_drafts(self.raw("drafts"), self.league), "stg_drafts")

    @cached_property
    def stg_hof(self) -> DataFrame:
        return self._view(staging.stg_hof(self.raw("hall_of_fame")), "stg_hof")

    @cached_property
    def stg_coach_info(self) -> DataFrame:
        return self._view(staging.stg_coach_info(self.raw("coaches"), self.league), "stg_coach_info")

    @cached_property
    def stg_coach_awards(self) -> DataFrame:
        return self._view(staging.stg_coach_awards(self.raw("coach_awards"), self.league), "stg_coach_awards")

    @cached_property
    def stg_reg_season(self) -> DataFrame:
        return self._view(staging.stg_reg_season(self.raw("team_results"), self.league), "stg_reg_season")

    @cached_property
    def stg_playoffs(self) -> DataFrame:
        return self._view(staging.stg_playoffs(self.raw("playoff_results"), self.league), "stg_playoffs")

    STAGING_MODELS = [
        "stg_bios", "stg_player_awards", "stg_allstars", "stg_drafts", "stg_hof",
        "stg_coach_info", "stg_coach_awards", "stg_reg_season", "stg_playoffs",
    ]

    def staged(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.STAGING_MODELS}

    # ---- marts -----------------------------------------------------------------------

    def player_accolades(self) -> DataFrame:
        return players.fct_player_accolades(self.stg_bios, self.stg_player_awards, self.stg_allstars,
                                            self.stg_drafts, self.stg_hof)

    def scored_drafts(self) -> DataFrame:
        """The draft mart's rows without its class and pick context, built lazily.

        One row per draft mart row with the same player, draft and score
        columns; analyses that need nothing else read this instead of
        building the whole mart.
        """
        return players.score_drafted_players(self.stg_drafts, self.stg_bios, self.player_accolades())

    def draft_performance(self, accolades: DataFrame | None = None) -> DataFrame:
        acc = accolades if accolades is not None else self.player_accolades()
        return players.fct_draft_performance(self.stg_drafts, self.stg_bios, acc)

    def coach_performance(self) -> DataFrame:
        return coaching.fct_coach_performance(self.stg_coach_info, self.stg_reg_season,
                                              self.stg_coach_awards, self.stg_hof, self.stg_bios)

    def playoff_trends(self) -> DataFrame:
        return playoffs.fct_playoff_trends(self.stg_playoffs, self.stg_reg_season, self.stg_coach_info)

    MART_VIEWS = ["fct_player_accolades", "fct_draft_performance", "fct_coach_performance", "fct_playoff_trends"]

    def publish_marts(self) -> dict[str, DataFrame]:
        """Publish the four marts as session views for SQL use, without storing them."""
        accolades = self.player_accolades()
        marts = {
            "fct_player_accolades": accolades,
            "fct_draft_performance": self.draft_performance(accolades),
            "fct_coach_performance": self.coach_performance(),
            "fct_playoff_trends": self.playoff_trends(),
        }
        for name, df in marts.items():
            materialize_view(df, name)
        return marts
