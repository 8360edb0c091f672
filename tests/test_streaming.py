"""Streaming jobs end equal to their batch jobs, across batches and restarts.

Each test lands a real table in two appends into its own folder: the first
half, one streaming run, then the rest (including rows for years already
seen) and another run.  A third run with nothing new must change nothing.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hardwood import streaming
from hardwood.plans.landing import Landing
from tests.compare import normalise
from tests.conftest import data_dir
from tests.rows import raw


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _land(spark, source, name, landing, part):
    df = Landing(spark, source).raw(name)
    df.where(part).repartition(2).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def _copy(spark, source, name, landing):
    Landing(spark, source).raw(name).write.parquet(os.path.join(landing, f"{name}.parquet"))


def test_allstar_repair_stream_equals_batch(spark):
    source = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="hardwood-land-")
    out = tempfile.mkdtemp(prefix="hardwood-stream-")
    for lookup in ("allstar_id_corrections", "player_id_composite_corrections"):
        _copy(spark, source, lookup, landing)
    first = F.coalesce(F.col("season_id") % 2 == 0, F.lit(True))
    _land(spark, source, "all_star_data", landing, first)
    streaming.stream_allstar_repair(spark, landing, out, max_files_per_trigger=1)
    _land(spark, source, "all_star_data", landing, ~first)
    got = streaming.stream_allstar_repair(spark, landing, out, max_files_per_trigger=1)
    expected = Landing(spark, source, publish_views=False).stg_allstars
    assert _rows(got) == _rows(expected)
    again = streaming.stream_allstar_repair(spark, landing, out)
    assert _rows(again) == _rows(expected)
