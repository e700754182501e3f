"""Streaming versions of the staging table and the daily trips report.

Both take landed trip files of any layout as they arrive and keep their progress in a
checkpoint, so a stop at any point followed by a restart neither loses nor repeats
rows: each micro-batch has its own folder, which a repeated batch replaces. Without a
trigger they take whatever has landed and stop; with a processing-time trigger they run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.columns import cents
from tripmart.operators.staging import clean_trips
from tripmart.sources.landing import load_raw_trips, start_landing_stream
from tripmart.sources.tables import table_exists

_DAYS = "trip_date date, trips bigint, revenue_cents bigint, batch bigint"


def start_cleaning(
    spark: SparkSession, landing: str, staging_path: str, checkpoint: str, files_per_batch: int = 1, trigger: dict | None = None
) -> StreamingQuery:
    """Append the valid trips of newly landed files to the staging table, in folders ``load_batch=<id>``."""

    def clean(paths: list[str], batch_id: int) -> None:
        clean_trips(load_raw_trips(spark, paths)).write.mode("overwrite").parquet(f"{staging_path}/load_batch={batch_id}")

    return start_landing_stream(spark, landing, checkpoint, clean, max_files_per_batch=files_per_batch, trigger=trigger)


def clean_stream_to_staging(spark: SparkSession, landing: str, staging_path: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the landing folder into the staging table and return the table."""
    start_cleaning(spark, landing, staging_path, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(staging_path).drop("load_batch")


def start_daily_report(
    spark: SparkSession,
    landing: str,
    report_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep per-day trips and revenue (in cents) up to date as trips arrive, however late.

    Each micro-batch writes what it adds to its days to ``changes/batch=<id>``. Every
    ``compact_every`` batches the sums so far are written as ``snapshots/batch=<id>``, so a
    reader needs the newest snapshot and the few change folders after it, however long the
    stream has run.
    """

    def add_days(paths: list[str], batch_id: int) -> None:
        days = clean_trips(load_raw_trips(spark, paths)).groupBy(F.col("pickup_date").alias("trip_date"))
        added = days.agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("revenue_cents"))
        added.write.mode("overwrite").parquet(f"{report_path}/changes/batch={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            _summed_days(spark, report_path, batch_id).write.mode("overwrite").parquet(f"{report_path}/snapshots/batch={batch_id}")

    return start_landing_stream(spark, landing, checkpoint, add_days, max_files_per_batch=files_per_batch, trigger=trigger)


def _summed_days(spark: SparkSession, report_path: str, upto: int | None = None) -> DataFrame:
    """Each day's sums up to a batch: the newest earlier snapshot and the changes after it."""

    def batches(name: str) -> DataFrame:
        path = f"{report_path}/{name}"
        return spark.read.schema(_DAYS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _DAYS)

    snapshots, changes = batches("snapshots"), batches("changes")
    if upto is not None:
        snapshots, changes = snapshots.where(F.col("batch") < upto), changes.where(F.col("batch") <= upto)
    newest = snapshots.agg(F.max("batch")).first()[0]
    if newest is not None:
        changes = changes.where(F.col("batch") > newest).unionByName(snapshots.where(F.col("batch") == newest))
    return changes.groupBy("trip_date").agg(F.sum("trips").alias("trips"), F.sum("revenue_cents").alias("revenue_cents"))


def read_daily_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The daily report: each day's sums over all batches."""
    return _summed_days(spark, report_path).select(
        "trip_date",
        "trips",
        (F.col("revenue_cents") / F.lit(100.0)).cast("double").alias("revenue"),
    ).orderBy("trip_date")


def daily_report_stream(spark: SparkSession, landing: str, report_path: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the landing folder through the streaming daily report and return the report."""
    start_daily_report(spark, landing, report_path, checkpoint, files_per_batch).awaitTermination()
    return read_daily_report(spark, report_path)
