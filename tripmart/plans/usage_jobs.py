"""Usage and cost reports over the metering and query-history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import usage as U
from tripmart.plans.inputs import read_table

AS_OF = "2025-01-01 00:00:00"


def warehouse_credits_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per compute warehouse over the last seven days, largest first."""
    return U.credits_by_warehouse(read_table(spark, tables_dir, "warehouse_metering"), AS_OF, 7)


def total_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credits over the whole metering history."""
    return U.total_credits(read_table(spark, tables_dir, "warehouse_metering"))


def slowest_queries_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest recent queries on the project's warehouses."""
    return U.slowest_queries(read_table(spark, tables_dir, "query_log"), AS_OF, days=7, k=10)


def service_credits_14d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per service type over the last fourteen days, largest first."""
    return U.credits_by_service(read_table(spark, tables_dir, "service_metering"), AS_OF, 14)


def budget_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each month's spend first reached 50, 80, 100 and 105 percent of a 100-credit quota."""
    return U.budget_alerts(read_table(spark, tables_dir, "warehouse_metering"), quota=100)


def warehouse_credit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each warehouse's metered credits by the users whose queries ran, and what was spent idle."""
    return U.attribute_credits(read_table(spark, tables_dir, "warehouse_metering"), read_table(spark, tables_dir, "query_log"))


def warehouse_running_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each warehouse ran, if it is suspended after a minute without queries, and how long it was idle."""
    return U.running_periods(read_table(spark, tables_dir, "query_log"))


# DuckDB SQL stating what the usage reports return.
WAREHOUSE_CREDITS_7D_SQL = """SELECT warehouse_name, CAST(round(SUM(credits_used), 2) AS DECIMAL(38, 2)) AS credits_used
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2024-12-25 00:00:00'
GROUP BY warehouse_name ORDER BY credits_used DESC"""

TOTAL_CREDITS_SQL = """SELECT CAST(round(SUM(credits_used), 2) AS DECIMAL(38, 2)) AS total_credits_used FROM warehouse_metering"""

SLOWEST_QUERIES_7D_SQL = """SELECT left(query_text, 60) AS query_snippet, warehouse_name,
       ((2 * total_elapsed_time + 100) // 200) / 10.0 AS seconds,
       ((20 * bytes_scanned + 1048576) // 2097152) / 10.0 AS mb_scanned
FROM query_log
WHERE start_time >= TIMESTAMP '2024-12-25 00:00:00' AND warehouse_name IN ('LOAD_WH', 'TRANSFORM_WH', 'BI_WH')
ORDER BY total_elapsed_time DESC LIMIT 10"""

SERVICE_CREDITS_14D_SQL = """SELECT service_type, CAST(round(SUM(credits_used), 3) AS DECIMAL(38, 3)) AS credits
FROM service_metering WHERE start_time >= TIMESTAMP '2024-12-18 00:00:00'
GROUP BY service_type ORDER BY credits DESC"""

BUDGET_ALERTS_SQL = """WITH per_instant AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_time, SUM(credits_used) AS spend
  FROM warehouse_metering GROUP BY 1, 2
), running AS (
  SELECT month, start_time,
         SUM(spend) OVER (PARTITION BY month ORDER BY start_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS to_date
  FROM per_instant
), triggers AS (
  SELECT * FROM (VALUES (50, 'NOTIFY'), (80, 'NOTIFY'), (100, 'SUSPEND'), (105, 'SUSPEND_IMMEDIATE')) t(pct, action)
)
SELECT r.month, CAST(t.pct AS INTEGER) AS threshold_pct, t.action, MIN(r.start_time) AS reached_at,
       CAST(arg_min(r.to_date, r.start_time) AS DECIMAL(38, 9)) AS credits_to_date
FROM running r JOIN triggers t ON r.to_date >= t.pct
GROUP BY r.month, t.pct, t.action"""

_RUNS_SQL = """runs AS (
  SELECT warehouse_name, any_value(user_name) AS user_name, any_value(start_time) AS s,
         greatest(any_value(start_time), any_value(end_time)) AS e
  FROM query_log WHERE warehouse_name IS NOT NULL GROUP BY query_id, warehouse_name
)"""

CREDIT_ATTRIBUTION_SQL = "WITH " + _RUNS_SQL + """, metered AS (
  SELECT row_number() OVER () AS id, warehouse_name, start_time, end_time, credits_used FROM warehouse_metering
), shares AS (
  SELECT m.id, r.user_name, epoch_us(least(r.e, m.end_time)) - epoch_us(greatest(r.s, m.start_time)) AS t
  FROM metered m JOIN runs r ON r.warehouse_name = m.warehouse_name AND r.s < m.end_time AND r.e > m.start_time
  WHERE least(r.e, m.end_time) > greatest(r.s, m.start_time)
), totals AS (SELECT id, SUM(t) AS total FROM shares GROUP BY id)
SELECT m.warehouse_name, s.user_name, SUM(CAST(m.credits_used AS DOUBLE) * coalesce(s.t / t.total, 1)) AS credits
FROM metered m LEFT JOIN shares s ON s.id = m.id LEFT JOIN totals t ON t.id = m.id GROUP BY 1, 2"""

RUNNING_PERIODS_SQL = "WITH " + _RUNS_SQL + """, reached AS (
  SELECT *, max(e) OVER (PARTITION BY warehouse_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM runs
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR s > before + INTERVAL 60 SECOND)
    OVER (PARTITION BY warehouse_name ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS period FROM reached
)
SELECT warehouse_name, min(s) AS resumed_at, max(e) + INTERVAL 60 SECOND AS suspended_at, COUNT(*) AS queries,
       60 + SUM(CASE WHEN s > before AND s <= before + INTERVAL 60 SECOND THEN epoch_us(s) - epoch_us(before) ELSE 0 END) / 1e6 AS idle_seconds
FROM numbered GROUP BY warehouse_name, period"""
