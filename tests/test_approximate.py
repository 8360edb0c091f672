"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from hardwood import jobs
from hardwood.plans.landing import Landing
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pick_score_quantiles_are_within_one_percent_of_rank(spark, folder):
    got = jobs.approx_pick_score_quantiles(spark, data_dir(folder)).toPandas()
    scores = (Landing(spark, data_dir(folder), publish_views=False).draft_performance()
              .select("draft_overall_pick", "draft_pick_score").toPandas())
    scores = scores[scores.draft_overall_pick.notna()]
    groups = {k: sorted(g.draft_pick_score) for k, g in scores.groupby("draft_overall_pick")}
    assert set(got.draft_overall_pick) == set(groups)
    for row in got.itertuples():
        values = groups[row.draft_overall_pick]
        n = len(values)
        assert row.players == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.median_score), (0.9, row.p90_score)):
            target = math.ceil(q * n)  # 1-based rank of the exact quantile
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (row.draft_overall_pick, q, value)
            assert min(abs(r - target) for r in ranks) <= tol, (row.draft_overall_pick, q)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_schools_within_five_percent(spark, folder):
    got = jobs.approx_distinct_colleges_by_decade(spark, data_dir(folder)).toPandas().set_index("decade")
    rows = Landing(spark, data_dir(folder)).scoped_drafts.select("draftYear", "draftFrom").toPandas()
    edges = [(1960, "1940s-1950s"), (1970, "1960s"), (1980, "1970s"), (1990, "1980s"), (2000, "1990s"),
             (2010, "2000s")]

    def decade(y):
        return next((label for edge, label in edges if y < edge), "2010s")

    rows["decade"] = rows.draftYear.map(decade)
    exact = rows.groupby("decade").agg(rows=("draftYear", "size"), schools=("draftFrom", "nunique"))
    assert set(got.index) == set(exact.index)
    for d, e in exact.iterrows():
        assert got.loc[d, "rows"] == e.rows
        assert abs(got.loc[d, "schools"] - e.schools) <= 0.05 * e.schools
