from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import base_trip, raw_frame
from tripmart.functions.columns import add_days, cast_value, ratio_half_up
from tripmart.operators.dashboard import revenue_drilldown
from tripmart.operators.staging import filter_valid_trips
from tripmart.plans.builds import Warehouse, refresh_marts
from tripmart.sources.landing import topup_raw_trips
from tripmart.sources.zone_csv import zone_rejects, zones_from_lines
from tripmart.streaming.trips import clean_stream_to_staging


def test_ratios_just_below_a_tie_round_down(spark):
    rows = [(12_504_999_999, 10**9), (12_505_000_000, 10**9), (125_049_999_999_999, 10**13), (-12_504_999_999, 10**9), (4_999_999, 10**9)]
    frame = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in rows], "n decimal(38,0), d decimal(38,0)")
    assert [r.v for r in frame.select(ratio_half_up("n", "d", 2).alias("v")).collect()] == [12.5, 12.51, 12.5, -12.5, 0.0]


def test_large_whole_numbers_and_dates_keep_value_and_type(spark):
    row = spark.range(1).select(
        cast_value(F.lit("9007199254740993"), "bigint").alias("n"),
        add_days(F.lit(dt.date(2024, 2, 28)), 2).alias("day"),
        add_days(F.lit("2024-02-28 07:30:00").cast("timestamp_ntz"), -1).alias("at"),
    ).first()
    assert tuple(row) == (9007199254740993, dt.date(2024, 3, 1), dt.datetime(2024, 2, 27, 7, 30))


def test_validity_rules_reach_the_parquet_scan(spark, tmp):
    raw_frame(spark, [base_trip(), base_trip(fare_amount=None), base_trip(trip_distance=0.0)]).write.parquet(f"{tmp}/raw")
    valid = filter_valid_trips(spark.read.parquet(f"{tmp}/raw"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    pushed = valid._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert all(f"GreaterThan{rule}" in pushed for rule in ("(trip_distance,0.0)", "OrEqual(fare_amount,0.0)", "OrEqual(total_amount,0.0)"))
    assert valid.count() == 1


def test_doubled_quotes_and_backslashes_in_zone_lines(spark):
    """The zone names are invented."""
    lines = [(1, "header"), (2, '7,"Queens","The ""Old"" Mill","Zone"'), (3, '8,"Queens","Back\\","Zone"')]
    frame = spark.createDataFrame(lines, "line_no long, line string")
    assert [r.zone_name for r in zones_from_lines(frame).orderBy("zone_id").collect()] == ['The "Old" Mill', "Back\\"]
    assert zone_rejects(frame).count() == 0


def test_drilldown_of_an_empty_report_has_its_total(spark):
    empty = spark.createDataFrame([], "borough string, zone_name string, trips long, revenue double")
    assert [tuple(r) for r in revenue_drilldown(empty).collect()] == [("total", None, None, 0, 0.0)]


def test_stream_takes_late_files_with_old_times(spark, tmp):
    landing = f"{tmp}/landing"
    os.makedirs(landing)

    def land(name: str, age_days: int) -> None:
        trip = raw_frame(spark, [base_trip()])
        times = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
        stored = [F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in times else F.col(c) for c in trip.columns]
        trip.select(stored).coalesce(1).write.parquet(f"{tmp}/{name}")
        part = next(f for f in os.listdir(f"{tmp}/{name}") if f.endswith(".parquet"))
        os.rename(f"{tmp}/{name}/{part}", f"{landing}/{name}.parquet")
        then = time.time() - age_days * 86_400
        os.utime(f"{landing}/{name}.parquet", (then, then))

    land("new", 0)
    assert clean_stream_to_staging(spark, landing, f"{tmp}/staging", f"{tmp}/state").count() == 1
    land("late", 30)
    assert clean_stream_to_staging(spark, landing, f"{tmp}/staging", f"{tmp}/state").count() == 2


def test_refresh_makes_up_for_a_run_that_stopped_before_the_rebuild(spark, tmp):
    landing, wh = f"{tmp}/landing", Warehouse(f"{tmp}/warehouse")
    zones = spark.createDataFrame([(132, "Queens", "Airport", "Airports"), (236, "Manhattan", "Park", "Yellow")], "zone_id long, borough string, zone_name string, service_zone string")

    def trips() -> int:
        return spark.read.parquet(wh.path("marts", "bi_daily_trips")).agg(F.sum("trips")).first()[0]

    raw_frame(spark, [base_trip()] * 3).coalesce(1).write.parquet(landing)
    assert refresh_marts(spark, wh, landing, zones) == 1 and trips() == 3
    raw_frame(spark, [base_trip()] * 4).coalesce(1).write.mode("append").parquet(landing)
    assert topup_raw_trips(spark, landing, wh.path("raw", "yellow_trips"), wh.path("_state", "raw_topup")) == 1
    assert refresh_marts(spark, wh, landing, zones) == 0 and trips() == 7
