"""Raw rows that arrived after the first landing, kept beside the stored marts.

The rows of a batch are written under a fresh attempt name, then the attempt
is recorded as received. Readers see recorded attempts only, so a batch that
stopped while its rows were being written is invisible until it is sent
again. A second record says which attempts have been merged into the marts.
One process at a time may add or merge batches in a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood.schemas import SOURCES
from hardwood.sources.raw import scan_source
from hardwood.sources.sinks import TableStore, path_exists

_RECORD = "batch_id string, attempt string"


class ReceivedRows:
    """The batches received by one table store."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self.root = f"{store.root}/received"

    def _record(self, step: str) -> DataFrame:
        path = f"{self.root}/{step}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _RECORD)
        return self.spark.read.schema(_RECORD).parquet(path)

    def add(self, location: str, batch_id: str) -> None:
        """Keep the rows at ``location`` as batch ``batch_id``; a batch already received stays as it is."""
        if not self._record("batches").where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
            return
        attempt = uuid.uuid4().hex
        for name in SOURCES:
            if path_exists(self.spark, f"{location.rstrip('/')}/{name}.parquet"):
                scan_source(self.spark, location, name).write.parquet(f"{self.root}/rows/{name}/attempt={attempt}", compression="zstd")
        record = self.spark.createDataFrame([(batch_id, attempt)], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/batches")

    def unmerged(self) -> DataFrame:
        """Received batches that the marts may still lack: batch_id, attempt."""
        return self._record("batches").join(self._record("merged"), ["batch_id", "attempt"], "left_anti")

    def mark_merged(self, batches: DataFrame) -> None:
        """Record that the marts hold ``batches``."""
        batches.coalesce(1).write.mode("append").parquet(f"{self.root}/merged")

    def rows(self, name: str, batches: DataFrame | None = None) -> DataFrame | None:
        """Received rows of source ``name``, of ``batches`` or of all; None if no batch ever had any."""
        path = f"{self.root}/rows/{name}"
        if not path_exists(self.spark, path):
            return None
        schema = T.StructType([*SOURCES[name].fields, T.StructField("attempt", T.StringType())])
        chosen = batches if batches is not None else self._record("batches")
        rows = self.spark.read.schema(schema).parquet(path)
        return rows.join(chosen.select("attempt"), "attempt", "left_semi").select(*SOURCES[name].fieldNames())

    def with_landing(self, location: str) -> dict[str, DataFrame]:
        """Every raw source as received so far: the rows at ``location`` and those of all batches."""
        frames = {}
        for name in SOURCES:
            landed, later = scan_source(self.spark, location, name), self.rows(name)
            frames[name] = landed if later is None else landed.unionByName(later)
        return frames
