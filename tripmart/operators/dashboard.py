"""Dashboard datasets over the pre-aggregated trip summary, and daily-trip forecasts.

Summary money columns are already rounded to cents, so they are re-summed in whole
cents (exact); ratios are rounded half up on the exact quotient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import cents, percent_half_up, ratio_half_up


def _money_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.sum(cents("revenue")).alias("_rev"),
        F.sum(cents("tips")).alias("_tips"),
        F.sum(cents("fares")).alias("_fares"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _dollars(c: str) -> F.Column:
    return (F.col(c) / F.lit(100.0)).cast("double")


def kpi_totals(summary: DataFrame) -> DataFrame:
    """Trips, revenue, tips, fares, mean fare and tip rate (tips over fares, in percent)."""
    return _money_totals(summary, []).select(
        "trips",
        _dollars("_rev").alias("revenue"),
        _dollars("_tips").alias("tips"),
        _dollars("_fares").alias("fares"),
        ratio_half_up(F.col("_fares"), F.col("trips") * F.lit(100), 2).alias("avg_fare"),
        percent_half_up(F.col("_tips"), F.col("_fares")).alias("tip_rate"),
    )


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Trips and revenue per (year, month) present in the summary."""
    return (
        summary.groupBy("year", "month")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum(cents("revenue")).alias("_rev"))
        .select("year", "month", "trips", _dollars("_rev").alias("revenue"))
        .orderBy("year", "month")
    )


def tip_rate_by_payment(summary: DataFrame) -> DataFrame:
    """Tip rate per payment type as total tips over total fares, not a mean of per-trip rates."""
    return _money_totals(summary, ["payment_type"]).select(
        "payment_type",
        "trips",
        _dollars("_tips").alias("tips"),
        _dollars("_fares").alias("fares"),
        percent_half_up(F.col("_tips"), F.col("_fares")).alias("tip_rate"),
    )


def revenue_drilldown(zone_revenue: DataFrame) -> DataFrame:
    """Trips and revenue at total, borough and zone level, told apart by ``level``.

    An empty input still has its total row, with zero trips and revenue.
    """
    sums = [F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"), F.coalesce(F.sum(cents("revenue")), F.lit(0)).alias("_rev")]
    level = F.when(F.grouping_id() == 1, F.lit("borough")).otherwise(F.lit("zone"))
    parts = zone_revenue.rollup("borough", "zone_name").agg(*sums, level.alias("level"), F.grouping_id().alias("_id")).where("_id < 3")
    total = zone_revenue.agg(*sums).withColumn("level", F.lit("total"))
    return (
        total.unionByName(parts.drop("_id"), allowMissingColumns=True)
        .select("level", "borough", "zone_name", "trips", _dollars("_rev").alias("revenue"))
    )


def trips_by_hour(summary: DataFrame) -> DataFrame:
    """Trips per pickup hour present in the summary."""
    return summary.groupBy("pickup_hour").agg(F.sum("trips").cast("bigint").alias("trips")).orderBy("pickup_hour")


def slice_summary(summary: DataFrame, boroughs=None, months=None, payments=None) -> DataFrame:
    """Summary rows within the slicer selections (exact text); an empty selection keeps nothing."""
    out = summary
    if boroughs is not None:
        out = out.filter(F.col("borough").isin(list(boroughs)))
    if months is not None:
        out = out.filter(F.col("month").isin(list(months)))
    if payments is not None:
        out = out.filter(F.col("payment_type").isin(list(payments)))
    return out


def _calendar_constants(start: str, end: str) -> dict:
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    ts = list(range((d1 - d0).days))
    by_dow: dict[int, list[int]] = {}
    for t in ts:
        by_dow.setdefault((d0 + dt.timedelta(days=t)).isoweekday(), []).append(t)
    return {
        "n": len(ts),
        "st": sum(ts),
        "stt": sum(t * t for t in ts),
        "dow_n": {w: len(v) for w, v in by_dow.items()},
        "dow_st": {w: sum(v) for w, v in by_dow.items()},
    }


def forecast_daily_trips(
    daily: DataFrame,
    date_col: str = "trip_date",
    count_col: str = "trips",
    by: list[str] | None = None,
    start: str = "2024-01-01",
    end: str = "2025-01-01",
    horizon: int = 30,
) -> DataFrame:
    """Forecast trips for ``horizon`` days after ``end``: linear trend plus mean weekday residual.

    The fit runs over every date in [start, end), a missing date counting 0 trips. Sums
    over the calendar are constants, and missing dates add nothing to the sums of trips,
    so each group's fit needs only its observed daily counts: no zero-filled calendar is
    built. Weekdays are ISO (1 = Monday).
    """
    by = by or []
    k = _calendar_constants(start, end)
    d0 = F.lit(start).cast("date")
    t = F.datediff(F.col(date_col), d0).cast("bigint")
    dow = ((F.dayofweek(F.col(date_col)) + 5) % 7) + 1
    obs = daily.filter((F.col(date_col) >= d0) & (F.col(date_col) < F.lit(end).cast("date")))
    y = F.col(count_col).cast("bigint")
    sums = obs.groupBy(*by).agg(
        F.sum(y).alias("sy"),
        F.sum(y * t).alias("sty"),
        *[F.coalesce(F.sum(F.when(dow == w, y)), F.lit(0)).alias(f"sy{w}") for w in range(1, 8)],
    )
    n, st, stt = k["n"], k["st"], k["stt"]
    num = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")).cast("double")
    den = float(n * stt - st * st)
    b = num / F.lit(den)
    a = (F.col("sy").cast("double") - b * F.lit(float(st))) / F.lit(float(n))
    resid = {
        w: F.col(f"sy{w}").cast("double") / F.lit(float(k["dow_n"][w])) - a - b * (F.lit(float(k["dow_st"][w])) / F.lit(float(k["dow_n"][w])))
        for w in range(1, 8)
        if k["dow_n"].get(w)
    }
    fitted = sums.select(*by, a.alias("_a"), b.alias("_b"), *[r.alias(f"_r{w}") for w, r in resid.items()])
    end_d = F.lit(end).cast("date")
    days = fitted.select(
        *by, "_a", "_b", *[f"_r{w}" for w in resid],
        F.explode(F.sequence(end_d, F.date_add(end_d, horizon - 1))).alias("forecast_date"),
    )
    ft = F.datediff(F.col("forecast_date"), d0).cast("double")
    fdow = ((F.dayofweek(F.col("forecast_date")) + 5) % 7) + 1
    r = F.lit(0.0)
    for w in resid:
        r = F.when(fdow == w, F.col(f"_r{w}")).otherwise(r)
    return days.select(*by, "forecast_date", (F.col("_a") + F.col("_b") * ft + r).alias("forecast_trips"))
