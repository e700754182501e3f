"""Jobs that profile, clean, model and test the trip data of one folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import model as M
from tripmart.operators.checks import check_not_null, check_unique, orphan_keys
from tripmart.operators.governance import role_map, sample_rows
from tripmart.operators.quality import column_range, profile_quality, profile_report, retention_summary, row_counts
from tripmart.plans.builds import Warehouse, build_fact, build_staging, built_fact, role_boroughs
from tripmart.plans.inputs import (
    CLEAN_TRIPS_SQL,
    RAW_TRIPS_SQL,
    ZONE_LINES_SQL,
    raw_trips,
    table_path,
    zone_lines,
    zones,
)
from tripmart.session import new_workspace
from tripmart.sources.landing import trip_conversions
from tripmart.sources.zone_csv import zone_rejects, zones_from_lines, zones_from_seed_lines


def trip_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count and the rows breaking each validity rule, in one row."""
    return profile_quality(raw_trips(spark, tables_dir))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality profile as a count row and a percent-of-total row."""
    return profile_report(raw_trips(spark, tables_dir))


def quality_by_landing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality profile per landing file named in the records' ``source_file`` column."""
    landed = spark.read.parquet(table_path(tables_dir, "trip_records"))
    return profile_quality(raw_with_source_file(landed), by=["source_file"])


def raw_with_source_file(landed: DataFrame) -> DataFrame:
    """Landed records converted to the raw schema, keeping the name of the file that carried them."""
    cols, failures = trip_conversions(landed.drop("source_file"))
    ok = F.lit(True)
    for f in failures:
        ok = ok & f.isNull()
    return landed.filter(ok).select(*cols, "source_file")


def trip_staging_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw trips and write the staging table ``trips_clean``; return it read back."""
    wh = Warehouse(new_workspace(spark, "staging"))
    return build_staging(spark, wh, raw_trips(spark, tables_dir))


def trip_retention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean trip counts, rows dropped and their percent."""
    return retention_summary(raw_trips(spark, tables_dir))


def pickup_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest raw pickup."""
    return column_range(raw_trips(spark, tables_dir), "tpep_pickup_datetime", "min_pickup", "max_pickup")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw, staging and fact tables after a build."""
    wh = Warehouse(new_workspace(spark, "row_counts"))
    raw = wh.write(raw_trips(spark, tables_dir), "raw", "yellow_trips")
    staging = build_staging(spark, wh, raw)
    fact = build_fact(spark, wh)
    return row_counts({"yellow_trips": raw, "trips_clean": staging, "fct_trips": fact})


def trip_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A few raw rows, unchanged, to eyeball a load."""
    return raw_trips(spark, tables_dir).limit(n)


def trip_sample(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A uniform, seeded sample of n fact trips."""
    fact = built_fact(spark, tables_dir)
    return sample_rows(fact, n, "trip_id", seed).select(
        "trip_id", "date_key", "pickup_zone_id", "payment_type_id", "fare_amount", "total_amount"
    )


def fact_trips_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact: clean trips numbered 1..N by pickup time, keys renamed; written as ``fct_trips``."""
    return built_fact(spark, tables_dir)


def _write_dim(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Warehouse(new_workspace(spark, name)).write(df, "marts", name)


def dim_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate-code dimension, written as ``dim_rate_code``."""
    return _write_dim(spark, M.dim_rate_code(spark), "dim_rate_code")


def dim_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment-type dimension, written as ``dim_payment_type``."""
    return _write_dim(spark, M.dim_payment_type(spark), "dim_payment_type")


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor dimension, written as ``dim_vendor``."""
    return _write_dim(spark, M.dim_vendor(spark), "dim_vendor")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2024 calendar dimension, written as ``dim_date``."""
    return _write_dim(spark, M.dim_date(spark), "dim_date")


def zone_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension loaded by position from the lookup CSV, bad lines skipped; written as ``dim_zone``."""
    return _write_dim(spark, zones_from_lines(zone_lines(spark, tables_dir)), "dim_zone")


def zone_dim_from_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension with its columns found by the lookup CSV's header names; written as ``dim_zone``."""
    return _write_dim(spark, zones_from_seed_lines(zone_lines(spark, tables_dir)), "dim_zone")


def zone_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the lookup CSV that the zone load skipped, with the reason class."""
    return zone_rejects(zone_lines(spark, tables_dir))


def role_map_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role map: its literal entry, then the administrators' entitlement rows appended."""
    wh = Warehouse(new_workspace(spark, "role_map"))
    wh.write(role_map(spark), "marts", "role_borough_map")
    return wh.write(role_boroughs(spark, tables_dir), "marts", "role_borough_map", mode="append").select(
        "role_name", "borough"
    )


def trip_schema_drift_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files of two layouts loaded by name into one raw table in the declared schema."""
    from tripmart.sources.landing import load_raw_trips

    return load_raw_trips(spark, [table_path(tables_dir, "trip_records"), table_path(tables_dir, "trip_records_late")])


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids listed more than once in the zone dimension."""
    return check_unique(zones(spark, tables_dir), "zone_id")


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a NULL rate code."""
    return check_not_null(built_fact(spark, tables_dir), "rate_code_id").select(
        "trip_id", "date_key", "pickup_zone_id", "rate_code_id", "payment_type_id", "total_amount"
    )


def relationship_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact pickup zones with no zone row, with their trip counts."""
    from tripmart.plans.inputs import fact_rows

    return orphan_keys(fact_rows(spark, tables_dir), "pickup_zone_id", zones(spark, tables_dir), "zone_id")




# DuckDB SQL stating what these jobs return, over views named like the input tables.
_PROFILE = """COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE trip_distance <= 0) AS zero_or_neg_distance,
       COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE passenger_count = 0 OR passenger_count IS NULL) AS zero_or_null_passengers,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
                           OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00') AS pickup_outside_range"""

QUALITY_PROFILE_SQL = "WITH " + RAW_TRIPS_SQL + "\nSELECT " + _PROFILE + " FROM raw"

QUALITY_BY_FILE_SQL = "WITH " + RAW_TRIPS_SQL.replace(
    "Airport_fee AS airport_fee", "Airport_fee AS airport_fee, source_file"
) + "\nSELECT source_file, " + _PROFILE + " FROM raw GROUP BY source_file"


def _pct(col: str) -> str:
    return f"CASE WHEN total_rows > 0 THEN ((20000 * {col} + total_rows) // (2 * total_rows)) / 100.0 END"


QUALITY_REPORT_SQL = "WITH " + RAW_TRIPS_SQL + ", p AS (SELECT " + _PROFILE + " FROM raw)\n" + (
    "SELECT 'count' AS metric, CAST(total_rows AS DOUBLE) AS total_rows, CAST(zero_or_neg_distance AS DOUBLE) AS "
    "zero_or_neg_distance, CAST(negative_fare AS DOUBLE) AS negative_fare, CAST(negative_total AS DOUBLE) AS "
    "negative_total, CAST(zero_or_null_passengers AS DOUBLE) AS zero_or_null_passengers, "
    "CAST(dropoff_before_pickup AS DOUBLE) AS dropoff_before_pickup, CAST(pickup_outside_range AS DOUBLE) AS "
    "pickup_outside_range FROM p\nUNION ALL\nSELECT 'pct_of_total', 100.0, "
    + ", ".join(_pct(c) for c in [
        "zero_or_neg_distance", "negative_fare", "negative_total", "zero_or_null_passengers",
        "dropoff_before_pickup", "pickup_outside_range"])
    + " FROM p"
)

RETENTION_SQL = "WITH " + CLEAN_TRIPS_SQL + """,
c AS (SELECT (SELECT COUNT(*) FROM raw) AS total_trips, (SELECT COUNT(*) FROM clean) AS clean_trips)
SELECT total_trips, clean_trips, total_trips - clean_trips AS dropped_trips,
       CASE WHEN total_trips > 0 THEN ((20000 * (total_trips - clean_trips) + total_trips) // (2 * total_trips)) / 100.0
       END AS pct_dropped
FROM c"""

PICKUP_RANGE_SQL = "WITH " + RAW_TRIPS_SQL + """
SELECT MIN(tpep_pickup_datetime) AS min_pickup, MAX(tpep_pickup_datetime) AS max_pickup FROM raw"""

STAGING_SQL = "WITH " + CLEAN_TRIPS_SQL + "\nSELECT * FROM clean"

TABLE_ROW_COUNTS_SQL = "WITH " + CLEAN_TRIPS_SQL + """
SELECT 'yellow_trips' AS table_name, COUNT(*) AS row_count FROM raw
UNION ALL SELECT 'trips_clean', COUNT(*) FROM clean
UNION ALL SELECT 'fct_trips', COUNT(*) FROM clean"""

ZONES_SQL = "WITH " + ZONE_LINES_SQL + "\nSELECT * FROM zones"

ZONE_REJECTS_SQL = "WITH " + ZONE_LINES_SQL + "\nSELECT line_no, line, reason FROM zone_checked WHERE reason IS NOT NULL"

DUPLICATE_ZONE_IDS_SQL = "WITH " + ZONE_LINES_SQL + """
SELECT zone_id, COUNT(*) AS n_records FROM zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING COUNT(*) > 1"""

ORPHAN_PICKUP_ZONES_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
SELECT f.pickup_zone_id, COUNT(*) AS trips FROM fact f
WHERE f.pickup_zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = f.pickup_zone_id)
GROUP BY f.pickup_zone_id"""

ROLE_MAP_SQL = """SELECT 'ANALYST' AS role_name, 'Manhattan' AS borough
UNION ALL SELECT role_name, borough FROM role_boroughs"""

RATE_CODES_SQL = """SELECT CAST(rate_code_id AS BIGINT) AS rate_code_id, rate_code_desc FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
  (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')) t(rate_code_id, rate_code_desc)"""

PAYMENT_TYPES_SQL = """SELECT CAST(payment_type_id AS BIGINT) AS payment_type_id, payment_type_desc FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
  (5, 'Unknown'), (6, 'Voided trip')) t(payment_type_id, payment_type_desc)"""

VENDORS_SQL = """SELECT CAST(vendor_id AS BIGINT) AS vendor_id, vendor_name FROM (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone')) t(vendor_id, vendor_name)"""

CALENDAR_SQL = """SELECT CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%b') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%a') AS day_name,
  strftime(d, '%a') IN ('Sat', 'Sun') AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  CAST(quarter(d) AS INTEGER) AS quarter
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)"""

SCHEMA_DRIFT_SQL = "WITH " + RAW_TRIPS_SQL + """
SELECT * FROM raw
UNION ALL
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(round(passenger_count) AS BIGINT), trip_distance,
       CAST(round(ratecodeid) AS BIGINT), store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(NULL AS DOUBLE)
FROM trip_records_late"""


def landing_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, rows whose pickup month is earlier or later than the file's month."""
    from tripmart.operators.quality import landing_month_mismatch as mismatch

    landed = spark.read.parquet(table_path(tables_dir, "trip_records"))
    return mismatch(raw_with_source_file(landed))


def resent_trip_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips sent more than once (exact copies), with their number of copies."""
    from tripmart.operators.quality import resent_copies

    return resent_copies(raw_trips(spark, tables_dir))


LANDING_MONTH_MISMATCH_SQL = "WITH " + RAW_TRIPS_SQL.replace(
    "Airport_fee AS airport_fee", "Airport_fee AS airport_fee, source_file"
) + """
SELECT source_file, COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) <> '' AND tpep_pickup_datetime IS NOT NULL
                    AND strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS same_month_rows,
  COUNT(*) FILTER (WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) <> '' AND tpep_pickup_datetime IS NOT NULL
                    AND strftime(tpep_pickup_datetime, '%Y-%m') < regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS earlier_month_rows,
  COUNT(*) FILTER (WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) <> '' AND tpep_pickup_datetime IS NOT NULL
                    AND strftime(tpep_pickup_datetime, '%Y-%m') > regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS later_month_rows
FROM raw GROUP BY source_file"""

RESENT_COPIES_SQL = "WITH " + RAW_TRIPS_SQL + """
SELECT *, COUNT(*) AS copies FROM raw GROUP BY ALL HAVING COUNT(*) > 1"""
