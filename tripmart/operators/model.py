"""The star schema: trip fact and its five dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import calendar_names, calendar_parts
from tripmart.operators.ids import number_ordered_files, write_ordered
from tripmart.operators.joins import known_small
from tripmart.operators.staging import clean_trips, filter_valid_trips, staging_columns
from tripmart.sources.zone_csv import SEED_NAMES

# Rate codes of the trip records (RatecodeID) and their descriptions.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Unknown"),
]

# Payment types of the trip records (payment_type) and their descriptions.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Meter vendors of the trip records (VendorID) and their names.
VENDORS = [
    (1, "Creative Mobile Technologies"),
    (2, "VeriFone"),
]


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return known_small(spark.createDataFrame(RATE_CODES, "rate_code_id bigint, rate_code_desc string"))


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return known_small(spark.createDataFrame(PAYMENT_TYPES, "payment_type_id bigint, payment_type_desc string"))


def dim_vendor(spark: SparkSession) -> DataFrame:
    return known_small(spark.createDataFrame(VENDORS, "vendor_id bigint, vendor_name string"))


def dim_zone(zones: DataFrame) -> DataFrame:
    """The zone dimension from parsed lookup rows, under its own column names or those of the lookup file."""
    named = zones.toDF(*(SEED_NAMES.get(c.lower(), c) for c in zones.columns))
    return named.select(F.col("zone_id").cast("bigint").alias("zone_id"), "borough", "zone_name", "service_zone")


def dim_date(spark: SparkSession, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """A gap-free calendar over [start, end) with ISO week numbers and three-letter names."""
    n = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    year, month, day, week, quarter = calendar_parts(d)
    day_name, month_name, weekend = calendar_names(d)
    return known_small(spark.range(0, max(n, 0), numPartitions=1).select(
        d.alias("full_date"),
        year.alias("year"),
        month.alias("month"),
        month_name.alias("month_name"),
        day.alias("day_of_month"),
        day_name.alias("day_name"),
        weekend.alias("is_weekend"),
        week.alias("week_of_year"),
        quarter.alias("quarter"),
    ))


def fact_columns(clean: DataFrame) -> DataFrame:
    """Clean trips under the fact's key names, without the trip id (for jobs that never read it)."""
    return clean.select(
        F.col("pickup_date").alias("date_key"),
        F.col("pulocationid").alias("pickup_zone_id"),
        F.col("dolocationid").alias("dropoff_zone_id"),
        F.col("ratecodeid").alias("rate_code_id"),
        F.col("payment_type").alias("payment_type_id"),
        F.col("vendorid").alias("vendor_id"),
        "pickup_at",
        "dropoff_at",
        "pickup_hour",
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_duration_min",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "tip_pct",
    )


def write_staging(raw: DataFrame, path: str) -> DataFrame:
    """Write the staging table of raw trips in pickup order (disjoint sorted ranges per file) and read it back."""
    write_ordered(filter_valid_trips(raw), "tpep_pickup_datetime", path, finish=staging_columns)
    return raw.sparkSession.read.schema(clean_trips(raw).schema).parquet(path)


def fct_trips_from_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The fact from a staging table written by :func:`write_staging`: ids 1..N by pickup time."""
    numbered = number_ordered_files(spark, staging_path, "pickup_at", "trip_id")
    return _fact_from_numbered(numbered)


def _fact_from_numbered(numbered: DataFrame) -> DataFrame:
    cols = fact_columns(numbered).columns
    renamed = {
        "date_key": "pickup_date",
        "pickup_zone_id": "pulocationid",
        "dropoff_zone_id": "dolocationid",
        "rate_code_id": "ratecodeid",
        "payment_type_id": "payment_type",
        "vendor_id": "vendorid",
    }
    return numbered.select("trip_id", *[F.col(renamed.get(c, c)).alias(c) for c in cols])
