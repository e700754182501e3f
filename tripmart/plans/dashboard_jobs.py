"""Dashboard datasets and forecasts, built from the trip summary or the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import dashboard as D
from tripmart.operators import reporting as R
from tripmart.operators.joins import subset_of
from tripmart.operators.model import dim_date, dim_payment_type
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, ZONE_LINES_SQL, fact_rows, zones
from tripmart.plans.reports import TRIP_SUMMARY_CTE


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary (by month, borough, payment type and hour) the datasets read."""
    return R.bi_trip_summary(fact_rows(spark, tables_dir), dim_date(spark), zones(spark, tables_dir), dim_payment_type(spark))


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline trips, revenue, tips, fares, mean fare and tip rate."""
    return D.kpi_totals(trip_summary(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per month."""
    return D.monthly_trend(trip_summary(spark, tables_dir))


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip rate per payment type as total tips over total fares."""
    return D.tip_rate_by_payment(trip_summary(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour."""
    return D.trips_by_hour(trip_summary(spark, tables_dir))


def revenue_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and trips at total, borough and zone level."""
    return D.revenue_drilldown(R.bi_zone_revenue(fact_rows(spark, tables_dir), zones(spark, tables_dir)))


SLICER_BOROUGHS = ["Manhattan", "Queens"]
SLICER_MONTHS = [6, 7, 8]
SLICER_PAYMENTS = ["Credit card", "Cash"]


def sliced_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for a borough, month and payment-type slicer selection."""
    summary = D.slice_summary(trip_summary(spark, tables_dir), SLICER_BOROUGHS, SLICER_MONTHS, SLICER_PAYMENTS)
    return D.kpi_totals(summary)


def daily_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips forecast for the 30 days after 2024: linear trend plus weekday effect."""
    daily = fact_rows(spark, tables_dir).groupBy(F.col("date_key").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    return D.forecast_daily_trips(daily).orderBy("forecast_date")


def borough_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same forecast per pickup borough (inner join to zones; every borough with a trip)."""
    zone_rows = zones(spark, tables_dir)
    z = subset_of(zone_rows, zone_rows.select(F.col("zone_id").alias("_zid"), "borough"))
    daily = (
        fact_rows(spark, tables_dir)
        .select("pickup_zone_id", "date_key")
        .join(z, F.col("pickup_zone_id") == z["_zid"])
        .groupBy("borough", F.col("date_key").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return D.forecast_daily_trips(daily, by=["borough"]).orderBy("borough", "forecast_date")


# DuckDB SQL stating what the dashboard datasets return.
_TOTALS = """SELECT CAST(COALESCE(SUM(trips), 0) AS BIGINT) AS trips, SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue,
       SUM(CAST(round(tips * 100) AS BIGINT)) / 100.0 AS tips, SUM(CAST(round(fares * 100) AS BIGINT)) / 100.0 AS fares,
       CASE WHEN SUM(trips) > 0 THEN ((2 * SUM(CAST(round(fares * 100) AS BIGINT)) + SUM(trips))
            // (2 * SUM(trips))) / 100.0 END AS avg_fare,
       CASE WHEN SUM(CAST(round(fares * 100) AS BIGINT)) > 0 THEN
            sign(SUM(CAST(round(tips * 100) AS BIGINT))) *
            ((2 * 10000 * abs(SUM(CAST(round(tips * 100) AS BIGINT))) + SUM(CAST(round(fares * 100) AS BIGINT)))
             // (2 * SUM(CAST(round(fares * 100) AS BIGINT)))) / 100.0 END AS tip_rate
FROM summary"""

KPI_TOTALS_SQL = "WITH " + TRIP_SUMMARY_CTE + "\n" + _TOTALS

SLICED_DASHBOARD_SQL = "WITH " + TRIP_SUMMARY_CTE + "\n" + _TOTALS + """
WHERE borough IN ('Manhattan', 'Queens') AND month IN (6, 7, 8) AND payment_type IN ('Credit card', 'Cash')"""

MONTHLY_TREND_SQL = "WITH " + TRIP_SUMMARY_CTE + """
SELECT year, month, CAST(SUM(trips) AS BIGINT) AS trips, SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue
FROM summary GROUP BY year, month ORDER BY year, month"""

TIP_RATE_BY_PAYMENT_SQL = "WITH " + TRIP_SUMMARY_CTE + """
SELECT payment_type, CAST(SUM(trips) AS BIGINT) AS trips, SUM(CAST(round(tips * 100) AS BIGINT)) / 100.0 AS tips,
       SUM(CAST(round(fares * 100) AS BIGINT)) / 100.0 AS fares,
       CASE WHEN SUM(CAST(round(fares * 100) AS BIGINT)) > 0 THEN
            sign(SUM(CAST(round(tips * 100) AS BIGINT))) *
            ((2 * 10000 * abs(SUM(CAST(round(tips * 100) AS BIGINT))) + SUM(CAST(round(fares * 100) AS BIGINT)))
             // (2 * SUM(CAST(round(fares * 100) AS BIGINT)))) / 100.0 END AS tip_rate
FROM summary GROUP BY payment_type"""

TRIPS_BY_HOUR_SQL = "WITH " + TRIP_SUMMARY_CTE + """
SELECT pickup_hour, CAST(SUM(trips) AS BIGINT) AS trips FROM summary GROUP BY pickup_hour ORDER BY pickup_hour"""

REVENUE_DRILLDOWN_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """,
zr AS (
  SELECT z.borough, z.zone_name, COUNT(*) AS trips, SUM(f.total_c) AS rev_c
  FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id GROUP BY z.borough, z.zone_name
)
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS borough, CAST(NULL AS VARCHAR) AS zone_name, CAST(SUM(trips) AS BIGINT) AS trips, SUM(rev_c) / 100.0 AS revenue FROM zr
UNION ALL
SELECT 'borough', borough, NULL, CAST(SUM(trips) AS BIGINT), SUM(rev_c) / 100.0 FROM zr GROUP BY borough
UNION ALL
SELECT 'zone', borough, zone_name, trips, rev_c / 100.0 FROM zr"""

_FORECAST = """,
calendar AS (
  SELECT CAST(d AS DATE) AS d, CAST(date_diff('day', DATE '2024-01-01', CAST(d AS DATE)) AS BIGINT) AS t,
         isodow(CAST(d AS DATE)) AS w
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
),
k AS (
  SELECT COUNT(*) AS n, SUM(t) AS st, SUM(t * t) AS stt,
""" + ",\n".join(
    f"         COUNT(*) FILTER (WHERE w = {w}) AS n{w}, SUM(t) FILTER (WHERE w = {w}) AS st{w}" for w in range(1, 8)
) + """
  FROM calendar
),
sums AS (
  SELECT g, SUM(trips) AS sy, SUM(trips * t) AS sty,
""" + ",\n".join(f"         COALESCE(SUM(trips) FILTER (WHERE w = {w}), 0) AS sy{w}" for w in range(1, 8)) + """
  FROM obs GROUP BY g
),
fit AS (
  SELECT s.*, CAST((SELECT n FROM k) * s.sty - (SELECT st FROM k) * s.sy AS DOUBLE)
              / CAST((SELECT n * stt - st * st FROM k) AS DOUBLE) AS b
  FROM sums s
),
fit2 AS (
  SELECT *, (CAST(sy AS DOUBLE) - b * CAST((SELECT st FROM k) AS DOUBLE)) / CAST((SELECT n FROM k) AS DOUBLE) AS a
  FROM fit
),
resid AS (
  SELECT g, a, b,
""" + ",\n".join(
    f"         CAST(sy{w} AS DOUBLE) / CAST((SELECT n{w} FROM k) AS DOUBLE) - a"
    f" - b * (CAST((SELECT st{w} FROM k) AS DOUBLE) / CAST((SELECT n{w} FROM k) AS DOUBLE)) AS r{w}"
    for w in range(1, 8)
) + """
  FROM fit2
),
future AS (
  SELECT g, a, b, r1, r2, r3, r4, r5, r6, r7,
         CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-30', INTERVAL 1 DAY)) AS DATE) AS forecast_date
  FROM resid
)
SELECT g, forecast_date,
       a + b * CAST(date_diff('day', DATE '2024-01-01', forecast_date) AS DOUBLE)
         + CASE isodow(forecast_date) WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4
                                      WHEN 5 THEN r5 WHEN 6 THEN r6 ELSE r7 END AS forecast_trips
FROM future"""

_OBS = """,
obs AS (
  SELECT {g} AS g, date_key, CAST(date_diff('day', DATE '2024-01-01', date_key) AS BIGINT) AS t,
         isodow(date_key) AS w, COUNT(*) AS trips
  FROM fact {join} WHERE date_key >= DATE '2024-01-01' AND date_key < DATE '2025-01-01'
  GROUP BY 1, 2, 3, 4
)"""

DAILY_TRIP_FORECAST_SQL = "SELECT forecast_date, forecast_trips FROM (WITH " + CLEAN_TRIPS_SQL + _OBS.format(
    g="'all'", join=""
) + _FORECAST + ") ORDER BY forecast_date"

BOROUGH_TRIP_FORECAST_SQL = "SELECT g AS borough, forecast_date, forecast_trips FROM (WITH " + CLEAN_TRIPS_SQL + "," + (
    ZONE_LINES_SQL
) + _OBS.format(g="z.borough", join="f JOIN zones z ON f.pickup_zone_id = z.zone_id") + _FORECAST + ") ORDER BY 1, 2"
