"""Reading the warehouse's input tables from a folder of Parquet tables.

``tables_dir`` holds one ``<name>.parquet`` per input table: the landed trip records
(``trip_records``, and a re-sent batch ``trip_records_late``), the zone lookup CSV as
numbered lines, role entitlements and the usage histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.model import fact_columns
from tripmart.operators.staging import clean_trips
from tripmart.sources.landing import load_raw_trips
from tripmart.sources.zone_csv import zones_from_lines


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table: the landed monthly records loaded by name, timestamps converted."""
    return load_raw_trips(spark, [table_path(tables_dir, "trip_records")])


def late_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-sent batch in its drifted layout, loaded into the same raw schema."""
    return load_raw_trips(spark, [table_path(tables_dir, "trip_records_late")])


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(raw_trips(spark, tables_dir))


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows without the trip id, for reports that never read it (no numbering pass needed)."""
    return fact_columns(clean(spark, tables_dir))


def zone_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_lookup_lines").select("line_no", "line")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension parsed from the lookup CSV's lines, its size checked once for broadcasting."""
    return broadcast_if_small(zones_from_lines(zone_lines(spark, tables_dir)))


# DuckDB SQL stating the same inputs, over views named like the input tables. The
# zone lines are parsed with one regular expression for four comma-separated fields,
# each either double-quoted or free of quotes and commas.
RAW_TRIPS_SQL = """
raw AS (
  SELECT CAST(VendorID AS BIGINT) AS vendorid,
         make_timestamp(tpep_pickup_datetime) AS tpep_pickup_datetime,
         make_timestamp(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
         CAST(RatecodeID AS BIGINT) AS ratecodeid, store_and_fwd_flag,
         CAST(PULocationID AS BIGINT) AS pulocationid, CAST(DOLocationID AS BIGINT) AS dolocationid,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee
  FROM trip_records
)"""

CLEAN_TRIPS_SQL = RAW_TRIPS_SQL + """,
clean AS (
  SELECT vendorid, ratecodeid, payment_type, pulocationid, dolocationid, store_and_fwd_flag,
         tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         strftime(tpep_pickup_datetime, '%a') AS pickup_dow,
         NULLIF(passenger_count, 0) AS passenger_count, trip_distance,
         CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60.0 AS trip_duration_min,
         fare_amount, tip_amount, tolls_amount, total_amount,
         round(tip_amount / NULLIF(fare_amount, 0) * 100, 2) AS tip_pct
  FROM raw
  WHERE trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
),
fact AS (
  SELECT pickup_date AS date_key, pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id,
         ratecodeid AS rate_code_id, payment_type AS payment_type_id, vendorid AS vendor_id,
         pickup_at, dropoff_at, pickup_hour, store_and_fwd_flag, passenger_count, trip_distance,
         trip_duration_min, fare_amount, tip_amount, tolls_amount, total_amount, tip_pct,
         CAST(round(total_amount * 100) AS BIGINT) AS total_c, CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
         CAST(round(tip_amount * 100) AS BIGINT) AS tip_c, CAST(round(trip_distance * 100) AS BIGINT) AS dist_c
  FROM clean
)"""

_FIELD = r'\s*("[^"]*"|[^",]*?)\s*'
_FOUR_FIELDS = "^" + _FIELD + "," + _FIELD + "," + _FIELD + "," + _FIELD + "$"
ZONE_LINES_SQL = """
zone_fields AS (
  SELECT line_no, line,
         regexp_matches(line, '""" + _FOUR_FIELDS + """') AS four,
         regexp_extract(line, '""" + _FOUR_FIELDS + """', ['f1', 'f2', 'f3', 'f4']) AS f
  FROM zone_lookup_lines
  WHERE line_no > 1 AND length(trim(line)) > 0
),
zone_parsed AS (
  SELECT line_no, line, four,
         trim(CASE WHEN f.f1 LIKE '"%"' THEN f.f1[2:-2] ELSE f.f1 END) AS id_text,
         CASE WHEN f.f2 LIKE '"%"' THEN f.f2[2:-2] ELSE f.f2 END AS borough,
         CASE WHEN f.f3 LIKE '"%"' THEN f.f3[2:-2] ELSE f.f3 END AS zone_name,
         CASE WHEN f.f4 LIKE '"%"' THEN f.f4[2:-2] ELSE f.f4 END AS service_zone
  FROM zone_fields
),
zone_checked AS (
  SELECT *, CASE WHEN NOT four THEN 'field_count'
                 WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+') THEN 'bad_value' END AS reason
  FROM zone_parsed
),
zones AS (
  SELECT CAST(id_text AS BIGINT) AS zone_id, borough, zone_name, service_zone FROM zone_checked WHERE reason IS NULL
)"""
