"""Dense surrogate ids 1..N in the order of a column, without a single-partition sort.

The rows are written range-partitioned and sorted on the order column, with a random
tie-break so that rows sharing one value (even a third of the table) spread over many
files. Each file then holds a disjoint, sorted slice of the order. A second pass reads
only the file name, row position and order column to count rows per file; a running
sum over that small per-file table gives each file's offset, and a row's id is its
file's offset plus its position in the file (``_metadata.row_index``) plus one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import known_small

_SALT = "_order_salt"
# Parts that one hot value can be split into. Few distinct salts compress well in the shuffle.
_SALTS = 4096
# Rows that one task should sort at most, all of them in memory.
ROWS_PER_TASK = 1_000_000
# Cap on rows per written file; a task holding more writes several contiguous files.
MAX_ROWS_PER_FILE = 5_000_000
# Offsets of up to this many files are broadcast; more fall back to a shuffle join.
MAX_OFFSET_FILES = 2_000_000


def _sorting_tasks(df: DataFrame) -> int | None:
    """How many tasks have to sort the rows; None if the session's shuffle partitions are enough."""
    needed = -(-df.count() // ROWS_PER_TASK)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def write_ordered(
    df: DataFrame,
    order_col: str,
    path: str,
    seed: int = 17,
    partitions: int | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda ordered: ordered,
) -> None:
    """Write ``df`` to ``path`` as files holding disjoint, sorted ranges of ``order_col``.

    ``finish`` selects the columns to store from the ordered rows, one row for each. Columns that it derives or
    leaves out aren't shuffled. Without ``partitions``, their number follows the number of rows.

    Ties on the order column are split by a seeded random salt, so one hot value
    cannot pile up in a single task.
    """
    partitions = partitions or _sorting_tasks(df)
    salted = df.withColumn(_SALT, (F.rand(seed) * _SALTS).cast("int"))
    keys = [F.col(order_col).asc_nulls_last(), F.col(_SALT)]
    ranged = salted.repartitionByRange(partitions, *keys) if partitions else salted.repartitionByRange(*keys)
    finish(ranged.sortWithinPartitions(*keys).drop(_SALT)).write.mode("overwrite").option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    ).option("compression", "zstd").parquet(path)


def number_ordered_files(spark: SparkSession, path: str, order_col: str, id_col: str) -> DataFrame:
    """Read a table written by :func:`write_ordered` with ids 1..N following ``order_col``."""
    table = spark.read.parquet(path)
    rows = table.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = rows.groupBy("_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order_col).alias("_lo"),
        F.max(order_col).alias("_hi"),
    )
    before = Window.orderBy(
        F.col("_lo").asc_nulls_last(), F.col("_hi").asc_nulls_last(), "_file"
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per stored file: the file listing bounds the table without a count.
    small = known_small(offsets) if len(table.inputFiles()) <= MAX_OFFSET_FILES else offsets
    numbered = rows.join(small, "_file")
    data_cols = table.columns
    return numbered.select((F.col("_offset") + F.col("_row") + 1).alias(id_col), *data_cols)


def assign_dense_id(df: DataFrame, order_col: str, id_col: str, scratch_path: str) -> DataFrame:
    """``df`` with ids 1..N such that a smaller ``order_col`` always has a smaller id.

    Rows sharing an order value get ids in an open order. The rows are materialized once
    under ``scratch_path`` (a folder in the shared checkpoint area).
    """
    write_ordered(df, order_col, scratch_path)
    return number_ordered_files(df.sparkSession, scratch_path, order_col, id_col)
