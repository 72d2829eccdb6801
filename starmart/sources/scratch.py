"""Materialize intermediate results on shared storage so executor loss cannot change them."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.folders import TemporaryFolder


class ScratchSpace(TemporaryFolder):
    """A job's own folder below the cluster's ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_checkpoint_dir(spark))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so it is computed only once.

        Unlike ``checkpoint()``, Parquet gives downstream steps column pruning and size
        statistics for choosing a join strategy.
        """
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the application's lifetime, so returned DataFrames can depend on it."""
    return ScratchSpace(df.sparkSession).materialize(df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()
