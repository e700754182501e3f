"""Usage and cost analytics over metering and query-history tables.

Time windows have an inclusive lower bound ``as_of - days`` and no upper bound.
Credits are summed as decimals, so totals are exact before rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ntz, ratio_half_up, text_prefix

# Monthly quota triggers: percent of quota reached and the action due.
BUDGET_TRIGGERS = [(50, "NOTIFY"), (80, "NOTIFY"), (100, "SUSPEND"), (105, "SUSPEND_IMMEDIATE")]
# The project's three compute warehouses.
PROJECT_WAREHOUSES = ("LOAD_WH", "TRANSFORM_WH", "BI_WH")


def _since(as_of: str, days: int):
    start = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
    return F.col("start_time") >= ntz(start)


def credits_by_warehouse(metering: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Credits per warehouse since ``as_of - days`` (2 places, half up), largest first."""
    return (
        metering.filter(_since(as_of, days))
        .groupBy("warehouse_name")
        .agg(F.round(F.sum("credits_used"), 2).cast("decimal(38,2)").alias("credits_used"))
        .orderBy(F.col("credits_used").desc_nulls_last(), "warehouse_name")
    )


def total_credits(metering: DataFrame) -> DataFrame:
    """All credits ever used (2 places, half up); NULL for an empty table."""
    return metering.agg(F.round(F.sum("credits_used"), 2).cast("decimal(38,2)").alias("total_credits_used"))


def slowest_queries(history: DataFrame, as_of: str, warehouses=PROJECT_WAREHOUSES, days: int = 7, k: int = 10) -> DataFrame:
    """The k slowest queries since ``as_of - days`` on the given warehouses, slowest first."""
    return (
        history.filter(_since(as_of, days) & F.col("warehouse_name").isin(list(warehouses)))
        .orderBy(F.col("total_elapsed_time").desc_nulls_last(), "query_id")
        .limit(k)
        .select(
            text_prefix("query_text", 60).alias("query_snippet"),
            "warehouse_name",
            ratio_half_up(F.col("total_elapsed_time"), F.lit(1000), 1).alias("seconds"),
            ratio_half_up(F.col("bytes_scanned"), F.lit(1024 * 1024), 1).alias("mb_scanned"),
            F.col("total_elapsed_time").alias("_elapsed"),
        )
        .orderBy(F.col("_elapsed").desc_nulls_last())
        .drop("_elapsed")
    )


def credits_by_service(metering: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Credits per service type since ``as_of - days`` (3 places, half up), largest first."""
    return (
        metering.filter(_since(as_of, days))
        .groupBy("service_type")
        .agg(F.round(F.sum("credits_used"), 3).cast("decimal(38,3)").alias("credits"))
        .orderBy(F.col("credits").desc_nulls_last(), "service_type")
    )


def budget_alerts(metering: DataFrame, quota: float = 100, triggers=BUDGET_TRIGGERS) -> DataFrame:
    """Per calendar month, when spend to date first reached each trigger of the quota.

    Spend is first summed per metered instant (a month has at most one row per hour
    after that), then a running sum per month gives spend to date. Each trigger's first
    instant is a conditional minimum, so no join against the trigger list is needed.
    """
    per_instant = metering.groupBy(
        F.trunc(F.col("start_time").cast("date"), "month").alias("month"), "start_time"
    ).agg(F.sum("credits_used").alias("spend"))
    w = Window.partitionBy("month").orderBy("start_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_instant.withColumn("to_date", F.sum("spend").over(w).cast("decimal(38,9)"))
    aggs = []
    for i, (pct, _) in enumerate(triggers):
        reached = F.col("to_date") >= F.lit(pct / 100 * quota).cast("decimal(38,9)")
        aggs.append(F.min(F.when(reached, F.col("start_time"))).alias(f"_at{i}"))
        aggs.append(F.min_by(F.col("to_date"), F.when(reached, F.col("start_time"))).alias(f"_c{i}"))
    firsts = running.groupBy("month").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(pct).cast("int").alias("threshold_pct"),
            F.lit(action).alias("action"),
            F.col(f"_at{i}").alias("reached_at"),
            F.col(f"_c{i}").alias("credits_to_date"),
        )
        for i, (pct, action) in enumerate(triggers)
    ])
    return (
        firsts.select("month", F.inline(rows))
        .filter(F.col("reached_at").isNotNull())
        .select("month", "threshold_pct", "action", F.col("reached_at").cast("timestamp_ntz").alias("reached_at"),
                "credits_to_date")
    )


def _hours(start: Column, end: Column) -> Column:
    """The whole hours, counted from 1970, that an interval touches."""
    hour = [F.floor(F.unix_micros(t.cast("timestamp")) / 3_600_000_000) for t in (start, end)]
    return F.sequence(*hour)


def _microseconds(start: Column, end: Column) -> Column:
    return F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))


def _runs(history: DataFrame) -> DataFrame:
    """Each query on a warehouse once, an end before the start counted as the start."""
    end = F.greatest("start_time", "end_time").alias("end_time")
    return history.dropDuplicates(["query_id"]).where("warehouse_name is not null").select("warehouse_name", "user_name", "start_time", end)


def attribute_credits(metering: DataFrame, history: DataFrame) -> DataFrame:
    """``warehouse_name, user_name, credits``: metered credits divided by running time; a null user holds what was spent idle.

    Metering rows of one warehouse and span are summed first. Queries meet the spans of the hours that
    they touch, so a busy warehouse is spread over many tasks.
    """
    span = ["warehouse_name", "start_time", "end_time"]
    metered = metering.groupBy(*span).agg(F.sum("credits_used").alias("credits_used"))
    spans = metered.select(*(F.col(c).alias(f"_{c}") for c in span), F.explode(_hours(F.col("start_time"), F.greatest("start_time", "end_time"))).alias("hour"))
    runs = _runs(history).select("*", F.explode(_hours(F.col("start_time"), F.col("end_time"))).alias("hour"))
    start, end = F.greatest("start_time", "_start_time"), F.least("end_time", "_end_time")
    # A pair that shares several hours counts in the first of them.
    first_shared = F.col("hour") == _hours(start, start)[0]
    shares = runs.join(spans, (F.col("warehouse_name") == F.col("_warehouse_name")) & (runs.hour == spans.hour)).drop(runs.hour).where((start < end) & first_shared)
    shares = shares.groupBy(*(F.col(f"_{c}").alias(c) for c in span), "user_name").agg(F.sum(_microseconds(start, end)).alias("time"))
    shares = shares.withColumn("total", F.sum("time").over(Window.partitionBy(*span)))
    charged = metered.join(shares, span, "left").select("warehouse_name", "user_name", (F.col("credits_used").cast("double") * F.coalesce(F.col("time") / F.col("total"), F.lit(1.0))).alias("credits"))
    return charged.groupBy("warehouse_name", "user_name").agg(F.sum("credits").alias("credits"))


def running_periods(history: DataFrame, suspend_after: int = 60) -> DataFrame:
    """``warehouse_name, resumed_at, suspended_at, queries, idle_seconds`` per period in which a warehouse ran.

    A warehouse is suspended ``suspend_after`` seconds after its last query ended; a query starting exactly then keeps it running.
    Queries are cut at full hours. What runs in one hour is merged in one task and leaves few rows, whatever the number of queries; only
    these are put in order over the whole history.
    """
    limit = suspend_after * 1_000_000
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start_time", "end_time"))
    parts = _runs(history).select("warehouse_name", start.alias("run_start"), end.alias("run_end"), F.explode(_hours(F.col("start_time"), F.col("end_time"))).alias("hour"))
    parts = parts.select(
        "warehouse_name",
        "hour",
        F.greatest("run_start", F.col("hour") * 3_600_000_000).alias("start"),
        F.least("run_end", (F.col("hour") + 1) * 3_600_000_000).alias("end"),
        (F.floor(F.col("run_start") / 3_600_000_000) == F.col("hour")).cast("int").alias("queries"),
    )
    before = F.max("end").over(Window.partitionBy("warehouse_name", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("before", "start")))
    parts = parts.withColumn("before", before).withColumn("busy", covered)
    merged = _merged(parts, ["warehouse_name", "hour"], limit)
    before = F.max("end").over(Window.partitionBy("warehouse_name").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    periods = _merged(merged.withColumn("before", before), ["warehouse_name"], limit)
    return periods.select(
        "warehouse_name",
        F.timestamp_micros("start").cast("timestamp_ntz").alias("resumed_at"),
        F.timestamp_micros(F.col("end") + limit).cast("timestamp_ntz").alias("suspended_at"),
        "queries",
        ((F.col("end") + limit - F.col("start") - F.col("busy")) / 1e6).alias("idle_seconds"),
    )


def _merged(intervals: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Intervals joined with those that start at most ``limit`` after the latest end ``before`` them."""
    begins = (F.col("before").isNull() | (F.col("start") > F.col("before") + limit)).cast("int")
    number = F.sum(begins).over(Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    grouped = intervals.withColumn("number", number).groupBy(*keys, "number")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("busy").alias("busy"), F.sum("queries").alias("queries")).drop("number")
