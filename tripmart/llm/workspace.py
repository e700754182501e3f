"""Intermediate tables in the cluster's shared folder, so that later steps reread them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import new_workspace


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return it read back.

    The files outlive lost executors and give the optimiser real sizes to choose joins by.
    """
    path = f"{new_workspace(spark, 'llm')}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
