"""Table sinks: create-or-replace a table or view in a layer, and append rows to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, root: str, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Create or replace ``layer.name`` as a Parquet table under ``root`` or as a temporary view.

    Returns the table read back (or the view), so later steps read what was stored.
    """
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df.sparkSession.table(f"{layer}_{name}")
    if kind != "table":
        raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
    path = f"{root}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the Parquet table at ``path``; earlier rows are never rewritten."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)
