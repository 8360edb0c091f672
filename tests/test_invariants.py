"""Laws the marts keep on the real tables, and independence from input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hardwood.plans.landing import Landing
from hardwood.schemas import SOURCES
from tests.compare import normalise
from tests.conftest import data_dir


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_scores_sum_to_the_class_total(spark, folder):
    mart = Landing(spark, data_dir(folder), publish_views=False).draft_performance()
    per_year = mart.groupBy("draft_year").agg(
        F.sum("draft_pick_score").alias("s"), F.min("total_class_score").alias("lo"),
        F.max("total_class_score").alias("hi"), F.count(F.lit(1)).alias("n"), F.max("class_size").alias("size"),
    )
    assert per_year.where((F.col("s") != F.col("lo")) | (F.col("lo") != F.col("hi"))
                          | (F.col("n") != F.col("size"))).count() == 0


def test_repartitioned_input_changes_nothing(spark):
    folder = data_dir("odd")
    base = Landing(spark, folder, publish_views=False)
    shuffled = Landing(spark, folder, publish_views=False,
                       frames={n: base.raw(n).repartition(7) for n in SOURCES})
    for build in ("player_accolades", "draft_performance", "coach_performance", "playoff_trends"):
        assert _rows(getattr(shuffled, build)()) == _rows(getattr(base, build)()), build
