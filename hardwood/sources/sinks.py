"""Publishing staged frames as views and storing marts as versioned tables.

A stored table is a folder of versions.  Every write goes to a fresh version
folder, and Spark's output committer marks it complete with ``_SUCCESS``
only after every task has committed.  Readers resolve the newest complete
version, so a build stopped midway never exposes a half-written table and a
rerun simply adds a new, identical version.  Old versions are left in place
for the operator's retention policy; nothing here deletes data.

A ``KeyedTable`` spreads its rows over buckets by a hash of their key. Each
of its versions holds only the buckets that changed and a manifest that says
in which version every bucket lies, so a merge costs what it touches. A
retention policy must keep the versions that the newest manifest names.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood.operators import KeySet
from hardwood.session import shared_folder


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view called ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_folder(spark) + "/hardwood/warehouse").rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, sorted; none if it does not exist."""
        p, fs = self._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def _is_complete(self, version: str) -> bool:
        return any(path_exists(self.spark, f"{version}/{marker}") for marker in ("_SUCCESS", "manifest/_SUCCESS"))

    def versions(self, name: str) -> list[str]:
        """Complete versions of table ``name``, oldest first."""
        return [n for n in self.folders(f"{self.root}/{name}") if self._is_complete(f"{self.root}/{name}/{n}")]

    def latest_path(self, name: str) -> str | None:
        """Path of the newest complete version, checking markers from the newest down."""
        paths = (f"{self.root}/{name}/{n}" for n in reversed(self.folders(f"{self.root}/{name}")))
        return next(filter(self._is_complete, paths), None)

    def new_path(self, name: str) -> str:
        """A fresh version folder of ``name`` that sorts after all earlier ones."""
        return f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def keyed(self, name: str) -> "KeyedTable":
        """Table ``name`` as one whose rows can be replaced by key."""
        return KeyedTable(self, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` in full as a new version of ``name``; return it read back.

        With ``partition_by`` the version is laid out in one folder per value,
        so readers filtering on those columns skip the other folders; the
        frame read back keeps ``df``'s column order.
        """
        path = self.new_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of table {name!r} under {self.root}")
        if path_exists(self.spark, f"{path}/manifest"):
            return self.keyed(name).read()
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None


BUCKET = "key_bucket"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000

# From all rows of a table, the values that rows share, by the column they share them by.
SharedValues = Callable[[DataFrame], dict[str, DataFrame]]


def bucket_count(rows: int) -> int:
    """Buckets for a table of about ``rows`` rows."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


class KeyedTable:
    """A stored table in buckets of one key column, whose rows can be replaced by key.

    Values that many rows share, such as the mean of a row's class, are stored
    once per class and joined on when the table is read. A change of them
    therefore rewrites none of the rows.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.spark = store.spark
        self.name = name

    def manifest(self) -> dict:
        """Where the newest version has its buckets, with the table's key, schema and column order."""
        path = self.store.latest_path(self.name)
        if path is None or not path_exists(self.spark, f"{path}/manifest"):
            raise FileNotFoundError(f"table {self.name!r} under {self.store.root} is not stored by key; build it first")
        return json.loads(self.spark.read.text(f"{path}/manifest").first()[0])

    def write(self, rows: DataFrame, key: str, buckets: int, shared: SharedValues | None = None, columns: list[str] | None = None) -> DataFrame:
        """Store ``rows`` in full; reading gives ``columns``, by default those of ``rows``."""
        layout = {"key": key, "buckets": buckets, "schema": rows.schema.jsonValue(), "columns": columns or rows.columns, "versions": {}}
        return self._commit(rows, layout, shared)

    def merge(self, rows: DataFrame, keys: DataFrame, shared: SharedValues | None = None) -> DataFrame:
        """Replace all rows whose key is in ``keys``, a column of distinct values, by ``rows``.

        Only the buckets of these keys are read and written. Rows without a key stay.
        """
        old = self.manifest()
        key = F.col(keys.columns[0]).cast(T.StructType.fromJson(old["schema"])[old["key"]].dataType)
        # At most one number per bucket comes to the driver.
        touched = {str(r[0]) for r in keys.select(self._bucket(key, old["buckets"])).distinct().toLocalIterator()}
        if not touched:
            return self.read()
        versions = {b: v for b, v in old["versions"].items() if b not in touched}
        before = self._rows(old, touched)
        kept = KeySet(keys).without(before, old["key"])
        return self._commit(kept.unionByName(rows), old | {"versions": versions}, shared)

    def rows(self) -> DataFrame:
        """All rows, without the values they share."""
        return self._rows(self.manifest())

    def shared(self, column: str) -> DataFrame:
        """The values that rows with an equal ``column`` share."""
        return self._shared(self.manifest(), column)

    def read(self) -> DataFrame:
        return self._read(self.manifest())

    def _bucket(self, key, buckets: int):
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _rows(self, manifest: dict, buckets: set[str] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(manifest["schema"])
        paths = [f"{self.store.root}/{self.name}/{v}/rows/{BUCKET}={b}" for b, v in manifest["versions"].items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _shared(self, manifest: dict, column: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.store.root}/{self.name}/{manifest['shared'][column]}/shared/{column}")

    def _read(self, manifest: dict) -> DataFrame:
        out = self._rows(manifest)
        for column in manifest["shared"]:
            values = self._shared(manifest, column).withColumnRenamed(column, "_shared_by")
            out = out.join(values, out[column].eqNullSafe(values["_shared_by"]), "left").drop("_shared_by")
        return out.select(*manifest["columns"])

    def _commit(self, rows: DataFrame, manifest: dict, shared: SharedValues | None) -> DataFrame:
        """Write ``rows`` into their buckets, then the manifest that makes them visible."""
        path = self.store.new_path(self.name)
        spread = rows.withColumn(BUCKET, self._bucket(F.col(manifest["key"]), manifest["buckets"]))
        # Every task writes its own file into each bucket, so the rows need not be moved once more.
        spread.write.partitionBy(BUCKET).parquet(f"{path}/rows", compression="zstd")
        version = path.rsplit("/", 1)[1]
        written = {folder.split("=")[1]: version for folder in self.store.folders(f"{path}/rows") if folder.startswith(BUCKET)}
        manifest = manifest | {"versions": manifest["versions"] | written, "shared": {}}
        for column, values in (shared(self._rows(manifest)) if shared else {}).items():
            values.write.parquet(f"{path}/shared/{column}")
            manifest["shared"][column] = version
        self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(f"{path}/manifest")
        return self._read(manifest)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
