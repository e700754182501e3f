import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.columns import (
    cents,
    duration_minutes,
    epoch_micros_to_timestamp,
    month_start,
    percent_half_up,
    ratio_half_up,
    synthetic_number,
    text_prefix,
    tip_percent,
    to_whole_number,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_epoch_micros_keep_wall_clock(spark):
    assert one(spark, epoch_micros_to_timestamp(F.lit(1704067200123456))) == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_whole_numbers_round_half_away_from_zero(spark):
    vals = [(1.5,), (2.5,), (-1.5,), (0.4,), (None,)]
    got = [r.v for r in spark.createDataFrame(vals, "x double").select(to_whole_number("x").alias("v")).collect()]
    assert got == [2, 3, -2, 0, None]


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 8, 0, 0, 900000), dt.datetime(2024, 1, 15, 8, 0, 1, 100000))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(duration_minutes("a", "b").alias("v")).first().v == 1 / 60


def test_tip_percent_null_on_zero_fare(spark):
    df = spark.createDataFrame([(2.0, 10.0), (1.0, 0.0), (-1.0, 10.0)], "tip double, fare double")
    assert [r.v for r in df.select(tip_percent("tip", "fare").alias("v")).collect()] == [20.0, None, -10.0]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (2, 3), (1, 0)], "n bigint, d bigint")
    got = [r.v for r in df.select(ratio_half_up("n", "d", 2).alias("v")).collect()]
    assert got == [0.13, -0.13, 0.01, 0.67, None]


def test_percent_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (7, 7)], "k bigint, n bigint")
    assert [r.v for r in df.select(percent_half_up("k", "n").alias("v")).collect()] == [33.33, None, 100.0]


def test_cents_month_start_prefix_and_synthetic(spark):
    assert one(spark, cents(F.lit(0.29))) == 29
    assert one(spark, month_start(F.lit("2024-03-17 10:11:12").cast("timestamp_ntz"))) == dt.datetime(2024, 3, 1)
    assert one(spark, text_prefix(F.lit("  héllo wörld"), 5)) == "  hél"
    vals = spark.range(2000).select(synthetic_number("id", 7, 1_000_000, 9_999_999).alias("v")).collect()
    assert all(1_000_000 <= r.v <= 9_999_999 for r in vals)


def test_wall_clock_functions_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = dt.datetime(2024, 3, 10, 2, 30)  # does not exist on New York clocks
        assert one(spark, epoch_micros_to_timestamp(F.lit(1710037800000000))) == gap
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 57, 10), dt.datetime(2024, 3, 10, 2, 14, 24))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(duration_minutes("a", "b").alias("d"), month_start("b").alias("m"), F.hour("b").alias("h")).first()
        assert (row.d, row.m, row.h) == (1034 / 60, dt.datetime(2024, 3, 1), 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
