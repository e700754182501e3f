"""Report jobs over the trip warehouse, each reading the input tables of one folder.

Reports that never read ``trip_id`` aggregate the fact's rows directly from the
cleaned trips, in one scan with no numbering pass; the built tables are written to a
fresh workspace under the shared checkpoint folder and returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import reporting as R
from tripmart.operators.model import dim_date, dim_payment_type
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, ZONE_LINES_SQL, fact_rows, zones
from tripmart.session import new_workspace


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips go from each zone to each other, what they earn and how long they usually take."""
    return R.zone_pair_times(fact_rows(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten zones with the most pickups, and what they earn."""
    return R.top_zones(fact_rows(spark, tables_dir), zones(spark, tables_dir), k)


def monthly_zone_stats(spark: SparkSession, tables_dir: str, zone_id: int = 132) -> DataFrame:
    """Monthly trips and mean fare for pickups at the airport zone (the benchmark query)."""
    return R.monthly_zone_stats(fact_rows(spark, tables_dir), zone_id)


def trip_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined to date, pickup zone and payment type dimensions."""
    from tripmart.plans.builds import built_fact

    return R.star_view(built_fact(spark, tables_dir), dim_date(spark), zones(spark, tables_dir), dim_payment_type(spark))


def bi_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary by month, borough, payment type and hour, written to the marts layer."""
    df = R.bi_trip_summary(fact_rows(spark, tables_dir), dim_date(spark), zones(spark, tables_dir), dim_payment_type(spark))
    return _write_read(df, f"{new_workspace(spark, 'bi_trip_summary')}/marts/bi_trip_summary")


def bi_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and revenue over the whole fact, written to the marts layer."""
    df = R.bi_daily_trips(fact_rows(spark, tables_dir))
    return _write_read(df, f"{new_workspace(spark, 'bi_daily_trips')}/marts/bi_daily_trips").orderBy("trip_date")


def bi_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by pickup borough and zone name, written to the marts layer."""
    df = R.bi_zone_revenue(fact_rows(spark, tables_dir), zones(spark, tables_dir))
    return _write_read(df, f"{new_workspace(spark, 'bi_zone_revenue')}/marts/bi_zone_revenue")


# DuckDB SQL stating what the reports return, over views named like the input tables.
ZONE_REVENUE_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
SELECT z.borough, z.zone_name, COUNT(*) AS trips, SUM(f.total_c) / 100.0 AS revenue
FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id
GROUP BY z.borough, z.zone_name"""

TOP_PICKUP_ZONES_SQL = ZONE_REVENUE_SQL + "\nORDER BY trips DESC, borough, zone_name LIMIT 10"

MONTHLY_AIRPORT_STATS_SQL = "WITH " + CLEAN_TRIPS_SQL + """
SELECT date_trunc('month', pickup_at) AS month, COUNT(*) AS trips,
       ((2 * SUM(fare_c) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_fare
FROM fact WHERE pickup_zone_id = 132 GROUP BY 1 ORDER BY 1"""

DAILY_TRIPS_SQL = "WITH " + CLEAN_TRIPS_SQL + """
SELECT date_key AS trip_date, COUNT(*) AS trips, SUM(total_c) / 100.0 AS revenue
FROM fact GROUP BY date_key ORDER BY date_key"""

# The dashboard summary, shared by the dashboard datasets' SQL.
TRIP_SUMMARY_CTE = CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """,
payments AS (
  SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                        (6, 'Voided trip')) t(payment_type_id, payment_type_desc)
),
summary AS (
  SELECT CAST(year(f.date_key) AS INTEGER) AS year, CAST(month(f.date_key) AS INTEGER) AS month,
         strftime(f.date_key, '%b') AS month_name, z.borough, p.payment_type_desc AS payment_type, f.pickup_hour,
         COUNT(*) AS trips, SUM(f.total_c) / 100.0 AS revenue, SUM(f.tip_c) / 100.0 AS tips,
         SUM(f.fare_c) / 100.0 AS fares,
         ((2 * SUM(f.dist_c) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_distance
  FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id
       JOIN payments p ON f.payment_type_id = p.payment_type_id
  GROUP BY 1, 2, 3, 4, 5, 6
)"""

TRIP_SUMMARY_SQL = "WITH " + TRIP_SUMMARY_CTE + "\nSELECT * FROM summary"

ZONE_PAIR_TIMES_SQL = "WITH " + CLEAN_TRIPS_SQL + """
SELECT pickup_zone_id, dropoff_zone_id, COUNT(*) AS trips, SUM(total_c) / 100.0 AS revenue,
       quantile_disc(trip_duration_min, 0.5) AS median_duration_min, quantile_disc(trip_duration_min, 0.9) AS p90_duration_min
FROM fact GROUP BY 1, 2"""
