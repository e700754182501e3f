"""Data layout for fast filters and lookups on plain Parquet.

Clustering rewrites a table range-partitioned and sorted on a column, so each file and
row group covers a narrow range of it and Parquet min/max statistics let a filter skip
the rest. An equality index is a Parquet bloom filter on a key column, which lets a
point lookup skip row groups whose min/max range is too wide to help.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files target about this many rows (a few hundred MB of fact rows).
ROWS_PER_FILE = 5_000_000


def cluster_table(
    df: DataFrame,
    cols: list[str],
    path: str,
    bloom_columns: tuple[str, ...] = (),
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int | None = None,
    row_group_bytes: int | None = None,
) -> DataFrame:
    """Rewrite ``df`` to ``path`` ordered by ``cols``, optionally with bloom filters; return it read back.

    The number of files follows the row count (``rows_per_file``) with a floor of a
    eight files per core, so small tables still split into skippable pieces.
    """
    spark = df.sparkSession
    n_rows = df.count()
    floor = min_files if min_files is not None else 8 * spark.sparkContext.defaultParallelism
    n_files = max(floor, math.ceil(n_rows / rows_per_file), 1)
    writer = (
        df.repartitionByRange(n_files, *[F.col(c).asc_nulls_last() for c in cols])
        .sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
    )
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option(
            f"parquet.bloom.filter.expected.ndv#{c}", str(max(1, math.ceil(n_rows / n_files)))
        )
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    writer.parquet(path)
    return spark.read.parquet(path)


def drop_index(spark: SparkSession, path: str, cols: list[str], new_path: str) -> DataFrame:
    """Rewrite a clustered table without its bloom filters (same order, same rows)."""
    return cluster_table(spark.read.parquet(path), cols, new_path)


def point_lookup(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """Rows of the table at ``path`` whose ``key`` equals ``value`` (pushed to the Parquet reader)."""
    return spark.read.parquet(path).filter(F.col(key) == F.lit(value))


def file_ranges(spark: SparkSession, path: str, col: str) -> DataFrame:
    """Per stored file: its size and the min and max of ``col`` (reads only that column)."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes"), col)
        .groupBy("file_path", "size_bytes")
        .agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))
    )


def pruning_report(spark: SparkSession, tables: dict[str, str], col: str, value) -> DataFrame:
    """How many files and bytes could hold ``col = value``, out of the total, per named table."""
    frames = []
    for name, path in tables.items():
        r = file_ranges(spark, path, col)
        could = (F.col("min_value") <= F.lit(value)) & (F.col("max_value") >= F.lit(value))
        frames.append(
            r.agg(
                F.count(F.lit(1)).alias("total_files"),
                F.count(F.when(could, F.lit(1))).alias("candidate_files"),
                F.sum("size_bytes").alias("total_bytes"),
                F.coalesce(F.sum(F.when(could, F.col("size_bytes"))), F.lit(0)).alias("candidate_bytes"),
            ).select(
                F.lit(name).alias("layout"),
                F.lit(col).alias("column_name"),
                F.lit(str(value)).alias("value"),
                "total_files",
                "candidate_files",
                "total_bytes",
                "candidate_bytes",
                F.round(F.lit(100.0) * (1 - F.col("candidate_bytes") / F.col("total_bytes")), 1).alias("pct_bytes_skipped"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
