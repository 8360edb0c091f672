"""Jobs against reference SQL over the raw tables, run by DuckDB.

Each runs on the small and the medium tables and on the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import tempfile

import pytest

from hardwood import jobs
from hardwood.plans import analyses
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

def _scratch() -> str:
    return tempfile.mkdtemp(prefix="hardwood-oracle-")


CASES = {
    "load_crosswalks": (lambda s, d: jobs.load_crosswalks(s, d, _scratch()), analyses.CROSSWALKS_SQL),
    "order_totals_in_dollars": (jobs.order_totals_in_dollars, analyses.ORDER_TOTALS_IN_DOLLARS_SQL),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    cons = {}
    yield lambda folder: cons.setdefault(folder, duck_over(data_dir(folder)))
    for c in cons.values():
        c.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, ducks, name, folder):
    job, sql = CASES[name]
    con = ducks(folder)
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = job(spark, data_dir(folder))
    assert_same_rows(got, expected, expected_columns=rel.columns)
