"""Refreshing stored reports from newly loaded trips alone, instead of building them anew."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import cents, ntz
from tripmart.operators.model import dim_date, dim_payment_type, fact_columns
from tripmart.operators.reporting import bi_daily_trips, bi_trip_summary, dollars
from tripmart.operators.staging import clean_trips
from tripmart.plans.inputs import fact_rows, late_raw_trips, zones
from tripmart.session import new_workspace
from tripmart.sources.landing import files_of, read_raw_batches
from tripmart.sources.tables import table_exists

_REPORT = "trips bigint, revenue double, trip_date date"
_FILES = "file_name string, load_batch bigint"
SUMMARY_KEYS = ["year", "month", "borough", "payment_type", "pickup_hour"]


def picked_up_on(days: list[dt.date]) -> Column:
    """Whether a raw trip was picked up on one of the days.

    Neighbouring days form one time range, so Parquet can skip files and row groups that lie outside.
    """
    starts = [d for d in days if d - dt.timedelta(days=1) not in days]
    ends = [d + dt.timedelta(days=1) for d in days if d + dt.timedelta(days=1) not in days]
    pickup = F.col("tpep_pickup_datetime")
    return reduce(or_, ((pickup >= ntz(f"{a} 00:00:00")) & (pickup < ntz(f"{b} 00:00:00")) for a, b in zip(sorted(starts), sorted(ends))))


def read_stored_days(spark: SparkSession, report_path: str) -> DataFrame:
    """The stored daily report: ``trip_date, trips, revenue``."""
    return spark.read.schema(_REPORT).parquet(report_path).select("trip_date", "trips", "revenue")


def refresh_daily_report(spark: SparkSession, raw_path: str, report_path: str, included_path: str) -> list[dt.date] | None:
    """Bring the stored daily report up to date with the raw table; returns the days written, None for all.

    Only days on which a trip of a newly loaded batch was picked up are summed again, from all their trips, and
    only their stored rows are replaced. ``included_path`` lists the loaded files that the report
    holds; it is written last, so a refresh stopped anywhere is simply repeated by the next one.
    """
    if not table_exists(spark, files_of(raw_path)):
        return []
    files = spark.read.schema(_FILES).parquet(files_of(raw_path))
    known = spark.read.schema(_FILES).parquet(included_path) if table_exists(spark, included_path) else None
    last = known.agg(F.max("load_batch")).first()[0] if known else None
    new_files = files if last is None else files.where(F.col("load_batch") > last)
    if new_files.isEmpty():
        return []
    raw = read_raw_batches(spark, raw_path)
    days = None
    # Without an earlier report every day is new.
    if last is not None:
        touched = clean_trips(raw.where(F.col("load_batch") > last)).select("pickup_date").distinct()
        days = sorted(r.pickup_date for r in touched.collect())  # at most the days of a year
        raw = raw.where(picked_up_on(days)) if days else raw
    if days != []:
        report = bi_daily_trips(fact_columns(clean_trips(raw)))
        report.repartition("trip_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(report_path)
    new_files.select("file_name", "load_batch").coalesce(1).write.mode("append").parquet(included_path)
    return days


def restated_groups(summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """The groups of a stored trip summary that new trips add or change, with their figures before and after.

    ``new_summary`` is the summary of the new trips alone. Trips and cents add up, so the earlier trips aren't read again.
    """
    new = new_summary.select(*(F.col(k).alias(f"_{k}") for k in SUMMARY_KEYS), F.col("trips").alias("_trips"), cents("revenue").alias("_cents"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SUMMARY_KEYS))
    return new.join(summary.select(*SUMMARY_KEYS, "trips", "revenue"), same, "left").select(
        *(F.col(f"_{k}").alias(k) for k in SUMMARY_KEYS),
        F.when(F.col("trips").isNull(), "added").otherwise("changed").alias("change"),
        F.col("trips").alias("trips_before"),
        (F.coalesce("trips", F.lit(0)) + F.col("_trips")).alias("trips_after"),
        F.col("revenue").alias("revenue_before"),
        dollars(F.coalesce(cents("revenue"), F.lit(0)) + F.col("_cents")).alias("revenue_after"),
    )


def dashboard_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary rows that the late files add or change."""
    dims = dim_date(spark), zones(spark, tables_dir), dim_payment_type(spark)
    stored = f"{new_workspace(spark, 'restatement')}/bi_trip_summary"
    bi_trip_summary(fact_rows(spark, tables_dir), *dims).write.parquet(stored)
    late = fact_columns(clean_trips(late_raw_trips(spark, tables_dir)))
    return restated_groups(spark.read.parquet(stored), bi_trip_summary(late, *dims))
