"""Declared schemas of the warehouse tables.

Every column is nullable. Names are lower snake case; input files are matched to
them by name, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw trip table, in column order, as the loads produce it.
RAW_TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_COLUMNS])

CLEAN_TRIP_COLUMNS = [
    "vendorid", "ratecodeid", "payment_type", "pulocationid", "dolocationid", "store_and_fwd_flag",
    "pickup_at", "dropoff_at", "pickup_date", "pickup_hour", "pickup_dow", "passenger_count",
    "trip_distance", "trip_duration_min", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
    "tip_pct",
]

FACT_COLUMNS = [
    "trip_id", "date_key", "pickup_zone_id", "dropoff_zone_id", "rate_code_id", "payment_type_id",
    "vendor_id", "pickup_at", "dropoff_at", "pickup_hour", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_duration_min", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
    "tip_pct",
]

ZONE_COLUMNS = ["zone_id", "borough", "zone_name", "service_zone"]
