"""Dashboard marts and the standing trip reports over the fact.

Money is summed in whole cents (exact) and divided back at the end; means are the
exact quotient rounded half up. Dimensions are joined by broadcast, so the fact is
never shuffled; only partial aggregates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import cents, mean_cents_half_up, month_start
from tripmart.operators.joins import broadcast_if_small, subset_of


def dollars(sum_cents_col) -> F.Column:
    """Whole cents back to dollars; exact sums rounded to 2 places are exactly this."""
    return (sum_cents_col / F.lit(100.0)).cast("double")


def exact_mean_2dp(c) -> F.Column:
    """Exact mean of any double column rounded half up to 2 places (decimal arithmetic)."""
    return F.round(F.avg(F.col(c).cast("decimal(30,10)")), 2).cast("double")


def star_view(fact: DataFrame, dates: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """The fact joined (inner) to date, pickup zone and payment type, for slicing."""
    dates, zones, payments = broadcast_if_small(dates), broadcast_if_small(zones), broadcast_if_small(payments)
    d = subset_of(dates, dates.select("full_date", "year", "month", "month_name"))
    z = subset_of(zones, zones.select(F.col("zone_id").alias("_zone_id"), "borough", "zone_name"))
    p = subset_of(payments, payments.select(F.col("payment_type_id").alias("_payment_id"), "payment_type_desc"))
    return (
        fact.join(d, fact["date_key"] == d["full_date"])
        .join(z, fact["pickup_zone_id"] == z["_zone_id"])
        .join(p, fact["payment_type_id"] == p["_payment_id"])
        .select(
            *(["trip_id"] if "trip_id" in fact.columns else []),
            "year",
            "month",
            "month_name",
            "borough",
            "zone_name",
            F.col("payment_type_desc").alias("payment_type"),
            "pickup_hour",
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "total_amount",
        )
    )


def bi_trip_summary(fact: DataFrame, dates: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips, revenue, tips, fares and mean distance by month, borough, payment type and hour."""
    keys = ["year", "month", "month_name", "borough", "payment_type", "pickup_hour"]
    return (
        star_view(fact, dates, zones, payments)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(cents("total_amount")).alias("_rev"),
            F.sum(cents("tip_amount")).alias("_tips"),
            F.sum(cents("fare_amount")).alias("_fares"),
            exact_mean_2dp("trip_distance").alias("avg_distance"),
        )
        .select(
            *keys,
            "trips",
            dollars(F.col("_rev")).alias("revenue"),
            dollars(F.col("_tips")).alias("tips"),
            dollars(F.col("_fares")).alias("fares"),
            "avg_distance",
        )
    )


def bi_daily_trips(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date over the whole fact; days without trips are absent."""
    return (
        fact.groupBy(F.col("date_key").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("_rev"))
        .select("trip_date", "trips", dollars(F.col("_rev")).alias("revenue"))
    )


def bi_zone_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough and zone name (ids sharing a name form one group)."""
    zones = broadcast_if_small(zones)
    z = subset_of(zones, zones.select(F.col("zone_id").alias("_zone_id"), "borough", "zone_name"))
    return (
        fact.select("pickup_zone_id", "total_amount")
        .join(z, F.col("pickup_zone_id") == z["_zone_id"])
        .groupBy("borough", "zone_name")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("_rev"))
        .select("borough", "zone_name", "trips", dollars(F.col("_rev")).alias("revenue"))
    )


def zone_pair_times(fact: DataFrame) -> DataFrame:
    """Trips, revenue, median and 90th percentile of the duration from each zone to each other.

    Both percentiles are durations that occur. Trips are first counted per distinct duration, so a busy pair of zones is
    summed in many tasks and only its distinct durations are put in order.
    """
    pair = ["pickup_zone_id", "dropoff_zone_id"]
    counts = fact.groupBy(*pair, "trip_duration_min").agg(F.count("*").alias("n"), F.sum(cents("total_amount")).alias("_rev"))
    ordered = Window.partitionBy(*pair).orderBy("trip_duration_min").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.select("*", F.sum("n").over(ordered).alias("upto"), F.sum("n").over(Window.partitionBy(*pair)).alias("total"))

    def reached(tenths: int) -> Column:
        return F.min(F.when(10 * F.col("upto") >= tenths * F.col("total"), F.col("trip_duration_min")))

    sums = counts.groupBy(*pair).agg(F.sum("n").alias("trips"), F.sum("_rev").alias("_rev"), reached(5).alias("median_duration_min"), reached(9).alias("p90_duration_min"))
    return sums.select(*pair, "trips", dollars(F.col("_rev")).alias("revenue"), "median_duration_min", "p90_duration_min")


def top_zones(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup (borough, zone name) groups with their revenue, most trips first."""
    return bi_zone_revenue(fact, zones).orderBy(
        F.col("trips").desc(), F.col("borough").asc_nulls_last(), F.col("zone_name").asc_nulls_last()
    ).limit(k)


def monthly_zone_stats(fact: DataFrame, zone_id: int = 132) -> DataFrame:
    """Trips and mean fare per calendar month for pickups at one zone, in month order."""
    return (
        fact.filter(F.col("pickup_zone_id") == F.lit(zone_id))
        .groupBy(month_start("pickup_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("fare_amount")).alias("_fares"))
        .select("month", "trips", mean_cents_half_up(F.col("_fares"), F.col("trips")).alias("avg_fare"))
        .orderBy("month")
    )
