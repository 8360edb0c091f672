"""Session-level helpers: the shared folder and reliable checkpoints.

Stored tables, stream checkpoints and lineage checkpoints all live under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
storage every executor can reach, so a lost executor never loses a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, without a trailing slash."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/lineage")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Used where a frame feeds several later stages (so it is computed once)
    or where a size check must run before a join is planned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
