"""Building the warehouse: staging, star schema, reporting marts and the governed extract.

A :class:`Warehouse` is a root folder with one sub-folder per layer (raw, staging,
marts). Builds replace their tables, so a rebuild gives the same tables and counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reporting as R
from tripmart.operators.checks import MART_TESTS, run_checks
from tripmart.operators.governance import role_map, secure_extract
from tripmart.operators.model import (
    dim_date,
    dim_payment_type,
    dim_rate_code,
    dim_vendor,
    dim_zone,
    fct_trips_from_staging,
    write_staging,
)
from tripmart.operators.policies import bind_policy, read_role_map, write_role_map
from tripmart.operators.quality import profile_report, retention_summary, row_counts
from tripmart.operators.staging import clean_trips
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, ZONE_LINES_SQL, raw_trips, read_table, zones
from tripmart.session import new_workspace
from tripmart.sources.landing import read_raw_table, topup_raw_trips
from tripmart.sources.tables import table_exists


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> DataFrame:
        df.write.mode(mode).option("compression", "zstd").parquet(self.path(layer, table))
        if mode == "overwrite":
            return df.sparkSession.read.schema(df.schema).parquet(self.path(layer, table))
        return df.sparkSession.read.parquet(self.path(layer, table))

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))


def build_staging(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean raw trips into ``staging/trips_clean``, stored in pickup order."""
    return write_staging(raw, wh.path("staging", "trips_clean"))


def build_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Number the staged trips by pickup time into ``marts/fct_trips``."""
    return wh.write(fct_trips_from_staging(spark, wh.path("staging", "trips_clean")), "marts", "fct_trips")


def build_dimensions(spark: SparkSession, wh: Warehouse, zone_rows: DataFrame) -> dict[str, DataFrame]:
    """Write the five dimensions to the marts layer."""
    return {
        "dim_zone": wh.write(dim_zone(zone_rows), "marts", "dim_zone"),
        "dim_date": wh.write(dim_date(spark), "marts", "dim_date"),
        "dim_rate_code": wh.write(dim_rate_code(spark), "marts", "dim_rate_code"),
        "dim_payment_type": wh.write(dim_payment_type(spark), "marts", "dim_payment_type"),
        "dim_vendor": wh.write(dim_vendor(spark), "marts", "dim_vendor"),
    }


def build_star_schema(spark: SparkSession, wh: Warehouse, raw: DataFrame, zone_rows: DataFrame) -> dict[str, DataFrame]:
    """Staging, fact and five dimensions; the staging model is also published as a view."""
    staging = build_staging(spark, wh, raw)
    clean_trips(raw).createOrReplaceTempView("stg_yellow_trips")
    fact = build_fact(spark, wh)
    return {"stg_yellow_trips": staging, "fct_trips": fact, **build_dimensions(spark, wh, zone_rows)}


def mart_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The twelve declared tests on the fact and dimensions."""
    return run_checks(tables, MART_TESTS)


def build_reporting(spark: SparkSession, wh: Warehouse, fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the three dashboard tables."""
    return {
        "bi_trip_summary": wh.write(
            R.bi_trip_summary(fact, dims["dim_date"], dims["dim_zone"], dims["dim_payment_type"]), "marts", "bi_trip_summary"
        ),
        "bi_daily_trips": wh.write(R.bi_daily_trips(fact), "marts", "bi_daily_trips"),
        "bi_zone_revenue": wh.write(R.bi_zone_revenue(fact, dims["dim_zone"]), "marts", "bi_zone_revenue"),
    }


def build_secure(spark: SparkSession, wh: Warehouse, fact: DataFrame, entitlements: DataFrame) -> dict[str, DataFrame]:
    """Publish the sampled extract with its license mask and borough policy, and the role map that the policy reads.

    ``marts/dim_zone`` must be stored already.
    """
    extract = wh.write(secure_extract(fact), "marts", "trips_secure")
    roles = wh.path("marts", "role_borough_map")
    write_role_map(spark, roles, role_map(spark, entitlements))
    bind_policy(spark, wh.path("marts", "trips_secure"), wh.path("marts", "dim_zone"), roles, masked=("driver_license",))
    return {"trips_secure": extract, "role_borough_map": read_role_map(spark, roles)}


def build_all(spark: SparkSession, wh: Warehouse, raw: DataFrame, zone_rows: DataFrame, entitlements: DataFrame) -> dict[str, DataFrame]:
    """Raw table through star schema, tests, reporting marts and governed extract."""
    raw_t = wh.write(raw, "raw", "yellow_trips")
    wh.write(profile_report(raw_t), "audit", "trip_quality_report")
    wh.write(retention_summary(raw_t), "audit", "trip_retention_summary")
    star = build_star_schema(spark, wh, raw_t, zone_rows)
    dims = {k: v for k, v in star.items() if k.startswith("dim_")}
    tests = mart_tests({"fct_trips": star["fct_trips"], **dims})
    wh.write(tests, "audit", "data_test_results")
    reports = build_reporting(spark, wh, star["fct_trips"], dims)
    secure = build_secure(spark, wh, star["fct_trips"], entitlements)
    return {"yellow_trips": raw_t, "trips_clean": star["stg_yellow_trips"], "fct_trips": star["fct_trips"], **dims, **reports, **secure}


# Jobs over a folder of input tables.


def built_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw trips, write staging and the numbered fact in a fresh workspace; return the fact."""
    wh = Warehouse(new_workspace(spark, "fact"))
    build_staging(spark, wh, raw_trips(spark, tables_dir))
    return build_fact(spark, wh)


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build staging, fact and five dimensions, run the declared tests, and count each model."""
    wh = Warehouse(new_workspace(spark, "star_schema"))
    star = build_star_schema(spark, wh, raw_trips(spark, tables_dir), zones(spark, tables_dir))
    wh.write(mart_tests({k: v for k, v in star.items() if k != "stg_yellow_trips"}), "marts", "data_test_results")
    return row_counts(star, name_col="model")


def reporting_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the three dashboard tables from the star schema and count their rows."""
    wh = Warehouse(new_workspace(spark, "reporting"))
    build_staging(spark, wh, raw_trips(spark, tables_dir))
    fact = build_fact(spark, wh)
    dims = build_dimensions(spark, wh, zones(spark, tables_dir))
    return row_counts(build_reporting(spark, wh, fact, dims))


def files_to_reports_from(spark: SparkSession, raw: DataFrame, zone_rows: DataFrame, entitlements: DataFrame, root: str) -> DataFrame:
    """The whole warehouse from a raw-trip DataFrame; one row per written table with its row count."""
    tables = build_all(spark, Warehouse(root), raw, zone_rows, entitlements)
    return row_counts(tables)


def mart_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve declared data tests with their failure counts."""
    fact = built_fact(spark, tables_dir)
    dims = {
        "dim_zone": dim_zone(zones(spark, tables_dir)),
        "dim_payment_type": dim_payment_type(spark),
        "dim_rate_code": dim_rate_code(spark),
        "dim_vendor": dim_vendor(spark),
    }
    return mart_tests({"fct_trips": fact, **dims})


def role_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The administrators' role-to-borough entitlement rows."""
    return read_table(spark, tables_dir, "role_boroughs").select("role_name", "borough")


def refresh_marts(spark: SparkSession, wh: Warehouse, landing: str, zone_rows: DataFrame) -> int:
    """Top up the raw table from the landing folder; rebuild the marts unless they hold its last batch.

    Staging, fact and the three reporting tables are rebuilt from the whole raw table,
    so they always equal a full rebuild (trip ids may change). Returns how many new
    files were loaded. A run that stopped between the top-up and the end of the rebuild is made
    up for by the next one.
    """
    new_files = topup_raw_trips(spark, landing, wh.path("raw", "yellow_trips"), wh.path("_state", "raw_topup"))
    if not table_exists(spark, wh.path("raw", "yellow_trips")):
        return 0
    loaded = spark.read.parquet(wh.path("raw", "yellow_trips")).agg(F.max("load_batch").cast("long").alias("batch"))
    built = wh.path("_state", "marts_built")
    last = loaded.first().batch
    if table_exists(spark, built) and spark.read.parquet(built).where(F.col("batch") == last).count():
        return new_files
    raw = read_raw_table(spark, wh.path("raw", "yellow_trips"))
    build_staging(spark, wh, raw)
    fact = build_fact(spark, wh)
    dims = build_dimensions(spark, wh, zone_rows)
    build_reporting(spark, wh, fact, dims)
    spark.range(1).select(F.lit(last).alias("batch")).write.mode("append").parquet(built)
    return new_files


# DuckDB SQL stating what the build reports return.
STAR_SCHEMA_COUNTS_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
SELECT 'stg_yellow_trips' AS model, COUNT(*) AS row_count FROM clean
UNION ALL SELECT 'fct_trips', COUNT(*) FROM clean
UNION ALL SELECT 'dim_zone', COUNT(*) FROM zones
UNION ALL SELECT 'dim_date', 366 UNION ALL SELECT 'dim_rate_code', 7
UNION ALL SELECT 'dim_payment_type', 6 UNION ALL SELECT 'dim_vendor', 2"""

MART_TEST_RESULTS_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
SELECT 'fct_trips' AS table_name, 'trip_id' AS column_name, 'unique' AS test, 0 AS failures
UNION ALL SELECT 'fct_trips', 'trip_id', 'not_null', 0
UNION ALL SELECT 'fct_trips', 'pickup_zone_id', 'not_null', COUNT(*) FILTER (WHERE pickup_zone_id IS NULL) FROM fact
UNION ALL SELECT 'fct_trips', 'pickup_zone_id', 'relationships', COUNT(*) FROM fact f
  WHERE f.pickup_zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = f.pickup_zone_id)
UNION ALL SELECT 'dim_zone', 'zone_id', 'unique', COUNT(*) FROM (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL
  GROUP BY zone_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'dim_zone', 'zone_id', 'not_null', COUNT(*) FILTER (WHERE zone_id IS NULL) FROM zones
UNION ALL SELECT 'dim_payment_type', 'payment_type_id', 'unique', 0
UNION ALL SELECT 'dim_payment_type', 'payment_type_id', 'not_null', 0
UNION ALL SELECT 'dim_rate_code', 'rate_code_id', 'unique', 0
UNION ALL SELECT 'dim_rate_code', 'rate_code_id', 'not_null', 0
UNION ALL SELECT 'dim_vendor', 'vendor_id', 'unique', 0
UNION ALL SELECT 'dim_vendor', 'vendor_id', 'not_null', 0"""

REPORTING_COUNTS_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
SELECT 'bi_trip_summary' AS table_name, COUNT(*) AS row_count FROM (
  SELECT DISTINCT year(f.date_key), month(f.date_key), z.borough, f.payment_type_id, f.pickup_hour
  FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id WHERE f.payment_type_id BETWEEN 1 AND 6)
UNION ALL SELECT 'bi_daily_trips', COUNT(DISTINCT date_key) FROM fact
UNION ALL SELECT 'bi_zone_revenue', COUNT(*) FROM (SELECT DISTINCT z.borough, z.zone_name
  FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id)"""
