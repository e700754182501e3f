"""Cleaning raw trips into the staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import date_and_hour, day_name, duration_minutes, ntz, tip_percent, zero_to_null

YEAR_START = "2024-01-01 00:00:00"
YEAR_END = "2025-01-01 00:00:00"


def _rules(start: str, end: str) -> Column:
    """Distance > 0, fare >= 0, total >= 0, dropoff after pickup and pickup in [start, end); may be NULL."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return (
        (F.col("trip_distance") > 0)
        & (F.col("fare_amount") >= 0)
        & (F.col("total_amount") >= 0)
        & (dropoff > pickup)
        & (pickup >= ntz(start))
        & (pickup < ntz(end))
    )


def validity_condition(start: str = YEAR_START, end: str = YEAR_END) -> Column:
    """Whether a trip passes every validity rule. A NULL in any compared column makes it invalid."""
    return F.coalesce(_rules(start, end), F.lit(False))


def filter_valid_trips(raw: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Raw trips that pass every validity rule; copies stay.

    A filter drops NULL by itself, and the bare rules can be pushed into the Parquet scan.
    """
    return raw.filter(_rules(start, end))


def clean_trips(raw: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """The staging rows: valid trips with pickup date, hour, weekday, duration and tip percent.

    Zero passengers become NULL (unknown); the five surcharge columns are dropped.
    """
    return staging_columns(filter_valid_trips(raw, start, end))


def staging_columns(valid: DataFrame) -> DataFrame:
    """The staging columns of raw trips that are known to be valid."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    pickup_date, pickup_hour = date_and_hour(pickup)
    return valid.select(
        "vendorid",
        "ratecodeid",
        "payment_type",
        "pulocationid",
        "dolocationid",
        "store_and_fwd_flag",
        pickup.alias("pickup_at"),
        dropoff.alias("dropoff_at"),
        pickup_date.alias("pickup_date"),
        pickup_hour.alias("pickup_hour"),
        day_name(pickup).alias("pickup_dow"),
        zero_to_null("passenger_count").alias("passenger_count"),
        "trip_distance",
        duration_minutes(pickup, dropoff).alias("trip_duration_min"),
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        tip_percent("tip_amount", "fare_amount").alias("tip_pct"),
    )
