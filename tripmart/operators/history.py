"""Table changes that keep history: deletes, point-in-time reads and branches.

A table with history carries ``_valid_from`` and ``_valid_to`` per row; a delete closes
rows instead of removing them, so any earlier state stays readable. A branch is an
editable view of a base table that stores only its own deletions, so the base files
are never copied or rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import ntz


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false or NULL (a NULL predicate keeps the row)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def with_history(df: DataFrame, valid_from: str) -> DataFrame:
    """Start a history: every row live since ``valid_from``."""
    return df.select("*", ntz(valid_from).alias("_valid_from"), F.lit(None).cast("timestamp_ntz").alias("_valid_to"))


def delete_with_history(history: DataFrame, predicate: Column, at: str) -> DataFrame:
    """Close the live rows matching ``predicate`` at instant ``at``; nothing is physically removed."""
    live = F.col("_valid_to").isNull() & (F.col("_valid_from") <= ntz(at))
    closes = live & F.coalesce(predicate, F.lit(False))
    return history.withColumn("_valid_to", F.when(closes, ntz(at)).otherwise(F.col("_valid_to")))


def read_as_of(history: DataFrame, ts: str) -> DataFrame:
    """The table's rows as of instant ``ts``."""
    at = ntz(ts)
    visible = (F.col("_valid_from") <= at) & (F.col("_valid_to").isNull() | (F.col("_valid_to") > at))
    return history.filter(visible).drop("_valid_from", "_valid_to")


def create_branch(spark: SparkSession, base_path: str, branch_path: str) -> None:
    """Start a branch of the table at ``base_path``: a manifest naming the base and no deletions yet."""
    spark.createDataFrame([(base_path, None)], "base_path string, deleted_where string").write.mode(
        "overwrite"
    ).parquet(branch_path)


def delete_from_branch(spark: SparkSession, branch_path: str, predicate_sql: str) -> None:
    """Record a delete on the branch only; the base table is untouched."""
    base = spark.read.parquet(branch_path).select("base_path").first()["base_path"]
    spark.createDataFrame([(base, predicate_sql)], "base_path string, deleted_where string").write.mode(
        "append"
    ).parquet(branch_path)


def read_branch(spark: SparkSession, branch_path: str) -> DataFrame:
    """The branch's rows: the base table minus every row a recorded delete matched.

    The manifest is one row per delete statement, so it is small by construction.
    """
    log = spark.read.parquet(branch_path).collect()
    base = spark.read.parquet(log[0]["base_path"])
    for row in log:
        if row["deleted_where"]:
            base = delete_where(base, F.expr(row["deleted_where"]))
    return base
