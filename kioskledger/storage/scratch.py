"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kioskledger.storage.folders import Folder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kioskledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Folder(spark, shared_folder(spark)).temporary_child(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics without an extra Spark job."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return checkpointed, observation.get


def materialize_as_table(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but via Parquet, so downstream plans get accurate size statistics.

    Use this in loops: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    path = f"{scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
