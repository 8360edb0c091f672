"""Incremental refresh: merge a batch of new raw rows into the stored marts.

After a batch is applied every stored mart equals a full rebuild over all
raw rows received so far, but only the keys the batch touches are rebuilt:

- people whose bios, awards, all-star games, draft picks or Hall of Fame rows
  arrived (every person, if crosswalk rows arrived), for the accolades and
  the draft rows of those people;
- the draft years and picks those people were or are in, whose class and
  pick context is recomputed; it is stored apart from the draft rows;
- coaches whose stints, awards, names or Hall of Fame rows arrived, or who
  started a team season that arrived;
- playoff years with new series, or whose preceding season's team or coach
  rows arrived.

Only the buckets that hold these keys are written anew.  The batch's raw rows are kept beside the marts, where full builds read them too,
and a batch counts as merged only after all four marts are written. What a
stopped run left unmerged is merged by the next one, so replays, restarts and
rebuilds all yield the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.operators import KeySet, broadcast_if_small
from hardwood.plans import coaching, players, playoffs, staging
from hardwood.plans.landing import Landing
from hardwood.plans.marts import ACCOLADES, COACHES, DRAFT_COLUMNS, DRAFTS, MART_TABLES, PLAYOFFS, store_accolades, store_drafts
from hardwood.schemas import SOURCES
from hardwood.session import reliable_checkpoint
from hardwood.sources import ReceivedRows, TableStore
from hardwood.sources.crosswalks import CROSSWALKS, distinct_crosswalks

def mart_counts(store: TableStore) -> DataFrame:
    """One row per stored mart: the build query's name and its row count."""
    parts = [store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(model).alias("model"), "row_count")
             for model, table in MART_TABLES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keys(frames: list[DataFrame], name: str = "k") -> KeySet:
    """Distinct non-NULL keys from single-column frames."""
    out = frames[0].toDF(name)
    for f in frames[1:]:
        out = out.unionByName(f.toDF(name))
    return KeySet(reliable_checkpoint(out.where(F.col(name).isNotNull()).distinct()))


class MartRefresher:
    """Applies raw-row batches to the marts stored for one landing location."""

    def __init__(self, spark: SparkSession, landing: str, store: TableStore):
        self.spark = spark
        self.landing = landing
        self.store = store
        self.received = ReceivedRows(store)

    def apply(self, batch_location: str, batch_id: str) -> DataFrame:
        """Merge the batch at ``batch_location`` (a folder of raw sources) into the marts."""
        self.received.add(batch_location, batch_id)
        waiting = reliable_checkpoint(self.received.unmerged())
        if waiting.isEmpty():
            return mart_counts(self.store)
        batch = {name: rows for name in SOURCES if (rows := self.received.rows(name, waiting)) is not None}
        full = Landing(self.spark, self.landing, publish_views=False, frames=distinct_crosswalks(self.received.with_landing(self.landing)))
        with ThreadPoolExecutor(max_workers=3) as pool:
            steps = [pool.submit(step, full, batch) for step in (self._refresh_people, self._refresh_coaches, self._refresh_playoff_years)]
            for step in steps:
                step.result()
        self.received.mark_merged(waiting)
        return mart_counts(self.store)

    # ---- people: accolades and draft rows ----------------------------------------------

    def _people(self, full: Landing, batch: dict[str, DataFrame]) -> KeySet | None:
        if any(c in batch and not batch[c].isEmpty() for c in CROSSWALKS):
            return None
        ids = []
        for name, col in (("bios", "bioID"), ("player_awards", "playerID"), ("drafts", "playerID"),
                          ("hall_of_fame", "hofID")):
            if name in batch:
                ids.append(batch[name].select(col))
        if "all_star_data" in batch:
            repaired = staging.stg_allstars(batch["all_star_data"], full.raw(CROSSWALKS[0]), full.raw(CROSSWALKS[1]))
            ids.append(repaired.select("player_id"))
        if not ids:
            return KeySet(self.spark.createDataFrame([], "k string"))
        return _keys(ids)

    def _refresh_people(self, full: Landing, batch: dict[str, DataFrame]) -> None:
        people = self._people(full, batch)
        if people is None:
            store_drafts(full, self.store, store_accolades(full, self.store))
            return
        bios = reliable_checkpoint(people.within(full.stg_bios, "bio_id"))
        # A player's pick depends on the player's own rows alone, so most others are left out before it is chosen.
        drafts = reliable_checkpoint(people.within(staging.stg_drafts(people.likely(full.raw("drafts"), "playerID")), "player_id"))
        fresh_accolades = reliable_checkpoint(players.fct_player_accolades(
            bios,
            people.within(full.stg_player_awards, "player_id"),
            people.within(full.stg_allstars, "player_id"),
            drafts,
            people.within(full.stg_hof, "hof_id"),
        ))
        self.store.keyed(ACCOLADES).merge(fresh_accolades, people.keys)
        table = self.store.keyed(DRAFTS)
        fresh = reliable_checkpoint(players.score_from_accolades(drafts, fresh_accolades).select(*DRAFT_COLUMNS))
        before = people.within(table.rows(), "player_id")
        touched = reliable_checkpoint(before.unionByName(fresh).select(*players.DRAFT_CONTEXT).distinct())

        def context(rows: DataFrame) -> dict[str, DataFrame]:
            """The stored context, worked out anew for touched years and picks."""
            out = {}
            for column, summary in players.DRAFT_CONTEXT.items():
                keys = broadcast_if_small(touched.select(F.col(column).alias("k")).distinct())
                old = table.shared(column)
                out[column] = old.join(keys, old[column].eqNullSafe(keys["k"]), "left_anti").unionByName(
                    summary(rows.join(keys, rows[column].eqNullSafe(keys["k"]), "left_semi")))
            return out

        table.merge(fresh, people.keys, context)

    # ---- coaches -------------------------------------------------------------------------

    def _refresh_coaches(self, full: Landing, batch: dict[str, DataFrame]) -> None:
        ids = []
        for name, col in (("coaches", "coachID"), ("coach_awards", "coachID"), ("hall_of_fame", "hofID"),
                          ("bios", "bioID")):
            if name in batch:
                ids.append(batch[name].select(col))
        if "team_results" in batch:
            seasons = batch["team_results"].select(F.col("tmID").alias("team_id"), F.col("year").alias("season_year"))
            ids.append(full.stg_coach_info.join(seasons.distinct(), ["team_id", "season_year"], "left_semi")
                       .select("coach_id"))
        if not ids:
            return
        coaches = _keys(ids)
        stints = coaches.within(full.stg_coach_info, "coach_id")
        fresh = coaching.fct_coach_performance(
            stints, full.stg_reg_season,
            coaches.within(full.stg_coach_awards, "coach_id"),
            coaches.within(full.stg_hof, "hof_id"),
            coaches.within(full.stg_bios, "bio_id"),
        )
        self.store.keyed(COACHES).merge(fresh, coaches.keys)

    # ---- playoff years -------------------------------------------------------------------

    def _refresh_playoff_years(self, full: Landing, batch: dict[str, DataFrame]) -> None:
        years = [batch[name].select(F.col("year") + F.lit(1))
                 for name in ("playoff_results", "team_results", "coaches") if name in batch]
        if not years:
            return
        keys = _keys(years)
        before = KeySet(keys.keys.select(F.col("k") - F.lit(1)))
        fresh = playoffs.fct_playoff_trends(
            keys.within(full.stg_playoffs, "playoff_year"),
            before.within(full.stg_reg_season, "season_year"),
            before.within(full.stg_coach_info, "season_year"),
        )
        self.store.keyed(PLAYOFFS).merge(fresh, keys.keys)


def apply_batch(
    spark: SparkSession, landing: str, batch_location: str, batch_id: str, store: TableStore
) -> DataFrame:
    """Merge one batch of raw rows into the marts stored in ``store``; return their row counts."""
    return MartRefresher(spark, landing, store).apply(batch_location, batch_id)
