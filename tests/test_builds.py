"""Stored marts: full builds, reruns, half-written versions and the check report."""

from __future__ import annotations

import os

import pytest

from hardwood import jobs
from hardwood.plans.landing import Landing
from hardwood.plans.quality import DEFAULT_CHECKS
from hardwood.sources import TableStore
from hardwood.sources.crosswalks import validate_crosswalks
from tests.compare import normalise
from tests.conftest import data_dir
from tests.rows import raw


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_build_all_marts_reports_thirteen_models(spark, warehouse):
    loc = data_dir("sf0.001")
    wh = os.path.join(warehouse, "all")
    report = {r.model: (r.materialization, r.row_count) for r in jobs.build_all_marts(spark, loc, wh).collect()}
    assert len(report) == 13
    p = Landing(spark, loc, publish_views=False)
    for name in Landing.STAGING_MODELS:
        assert report[name] == ("view", getattr(p, name).count())
    store = TableStore(spark, wh)
    for model, table in jobs.MART_TABLES.items():
        assert report[model] == ("table", store.read(table).count())


def test_rebuild_gives_identical_tables(spark, warehouse):
    loc = data_dir("sf0.001")
    wh = os.path.join(warehouse, "rerun")
    first = _rows(jobs.build_draft_performance(spark, loc, wh))
    second = _rows(jobs.build_draft_performance(spark, loc, wh))
    assert first == second
    assert len(TableStore(spark, wh).versions("fct_draft_performance")) == 2


def test_half_written_version_is_never_read(spark, warehouse):
    wh = os.path.join(warehouse, "half")
    store = TableStore(spark, wh)
    good = spark.range(3).toDF("x")
    store.write(good, "t")
    # A later version folder without its completion marker, as a stopped write leaves it.
    stopped = os.path.join(wh, "t", "v99999999999999999999-stopped")
    os.makedirs(stopped)
    spark.range(10).toDF("x").write.parquet(os.path.join(stopped, "part"))
    assert store.read("t").count() == 3


def test_crosswalks_load_distinct_and_reject_conflicts(spark, warehouse):
    loc = data_dir("sf0.01")
    got = jobs.load_crosswalks(spark, loc, os.path.join(warehouse, "cw"))
    assert got.columns == ["crosswalk", "source_id", "source_first_name", "target_id"]
    assert got.where("crosswalk = 'simple'").count() == 13 and got.where("crosswalk = 'composite'").count() == 3
    simple = raw(spark, "allstar_id_corrections", [{"old_id": "a", "new_id": "b"}, {"old_id": "a", "new_id": "b"},
                                                   {"old_id": "q", "new_id": "b"}])
    composite = raw(spark, "player_id_composite_corrections", [])
    assert validate_crosswalks(simple, composite).count() == 2
    clash = raw(spark, "allstar_id_corrections", [{"old_id": "a", "new_id": "b"}, {"old_id": "a", "new_id": "c"}])
    with pytest.raises(ValueError):
        validate_crosswalks(clash, composite)


def test_data_tests_report_every_declared_check(spark, warehouse):
    loc = data_dir("sf0.01")
    report = jobs.run_data_tests(spark, loc, os.path.join(warehouse, "dq")).collect()
    assert len(report) == len(DEFAULT_CHECKS) == 28
    by_key = {(r.model, r.column_name, r.test): r for r in report}
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in report)
    conf = by_key[("stg_reg_season", "conference_id", "accepted_values")]
    assert conf.failures == jobs.dq_conference_codes(spark, loc).count()
    dup = by_key[("stg_bios", "bio_id", "unique")]
    assert dup.failures == jobs.dq_duplicate_bios(spark, loc).count()
    orphans = by_key[("stg_coach_info", "team_id", "relationships")]
    assert orphans.failures == jobs.dq_coach_team_orphans(spark, loc).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scored_rows_are_the_draft_mart_rows(spark, folder):
    p = Landing(spark, data_dir(folder), publish_views=False)
    cols = ["player_id", "first_name", "last_name", "draft_year", "draft_overall_pick", "team_id",
            "drafted_from", "draft_decade", "all_star_appearances", "inducted_to_hof", "draft_pick_score"]
    assert _rows(p.scored_drafts().select(*cols)) == _rows(p.draft_performance().select(*cols))


def test_partitioned_versions_keep_column_order(spark, warehouse):
    store = TableStore(spark, os.path.join(warehouse, "parts"))
    df = jobs.build_playoff_trends(spark, data_dir("sf0.001"), os.path.join(warehouse, "p0"))
    back = store.write(df, "trends", partition_by=["playoff_decade"])
    assert back.columns == df.columns
    assert _rows(back) == _rows(df)


def test_marts_are_published_for_sql(spark):
    Landing(spark, data_dir("sf0.001")).publish_marts()
    n = spark.sql("select count(*) from fct_coach_performance where coach_score > 0").first()[0]
    assert n > 0
