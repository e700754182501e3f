from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import base_trip, duck, raw_frame
from tripmart.operators import policies as P
from tripmart.operators.model import dim_date, dim_payment_type, dim_zone, fact_columns
from tripmart.operators.reporting import bi_daily_trips, bi_trip_summary, zone_pair_times
from tripmart.operators.staging import clean_trips
from tripmart.operators.usage import attribute_credits, running_periods
from tripmart.plans.refresh import read_stored_days, refresh_daily_report, restated_groups
from tripmart.plans.usage_jobs import CREDIT_ATTRIBUTION_SQL, warehouse_credit_attribution
from tripmart.sources.landing import read_raw_table, topup_raw_trips
from tripmart.sources.zone_csv import load_seed, zones_from_lines, zones_from_seed_lines


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-01 {text}")


def trip(day: str, **changes) -> dict:
    start = dt.datetime.fromisoformat(f"{day} 08:00:00")
    return base_trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=5), **changes)


def test_refresh_sums_only_days_with_new_trips(spark, tmp, monkeypatch):
    landing, raw, report, included = (f"{tmp}/{n}" for n in ("landing", "raw", "report", "included"))

    def land(*rows: dict) -> None:
        raw_frame(spark, list(rows)).coalesce(1).write.mode("append").parquet(landing)
        topup_raw_trips(spark, landing, raw, f"{tmp}/state")

    def stored() -> list[tuple]:
        return sorted(map(tuple, read_stored_days(spark, report).collect()))

    assert refresh_daily_report(spark, raw, report, included) == []
    land(trip("2024-01-01"), trip("2024-01-02"), trip("2024-01-02"), trip("2024-06-01"))
    assert refresh_daily_report(spark, raw, report, included) is None
    # A stored row that a rebuild would change shows that the day was left alone.
    marked = spark.createDataFrame([(99, 1.0, dt.date(2024, 6, 1))], "trips long, revenue double, trip_date date")
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(report)
    land(trip("2024-01-02", total_amount=0.07), trip("2024-01-04"), trip("2025-01-01"), trip("2024-06-01", fare_amount=-1.0))
    # A run that stops before it notes the files is made up for by the next.
    with monkeypatch.context() as m:
        m.setattr("pyspark.sql.DataFrameWriter.partitionBy", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_daily_report(spark, raw, report, included)
    assert refresh_daily_report(spark, raw, report, included) == [dt.date(2024, 1, 2), dt.date(2024, 1, 4)]
    assert refresh_daily_report(spark, raw, report, included) == []
    rebuilt = sorted(map(tuple, bi_daily_trips(fact_columns(clean_trips(read_raw_table(spark, raw)))).collect()))
    assert stored() == [*rebuilt[:-1], (dt.date(2024, 6, 1), 99, 1.0)]
    assert rebuilt[1] == (dt.date(2024, 1, 2), 3, 27.07)


def test_restated_groups_turn_the_earlier_summary_into_the_later(spark):
    zones = spark.createDataFrame([(132, "Queens", "Airport"), (132, "Queens", "Airport"), (7, None, "Astoria")], "zone_id long, borough string, zone_name string")
    dims = dim_date(spark), zones, dim_payment_type(spark)

    def summary(rows: list[dict]):
        return bi_trip_summary(fact_columns(clean_trips(raw_frame(spark, rows))), *dims)

    old = [trip("2024-01-01"), trip("2024-01-05", pulocationid=7), trip("2024-02-01")]
    new = [trip("2024-01-09", total_amount=0.0), trip("2024-01-05", pulocationid=7, total_amount=0.1), trip("2024-03-01"), trip("2024-02-01", payment_type=0)]
    found = {(r.month, r.borough): tuple(r)[5:] for r in restated_groups(summary(old), summary(new)).collect()}
    assert found == {(1, "Queens"): ("changed", 2, 4, 27.0, 27.0), (1, None): ("changed", 1, 2, 13.5, 13.6), (3, "Queens"): ("added", None, 2, None, 27.0)}
    later = {(r.month, r.borough): (r.trips, r.revenue) for r in summary(old + new).collect()}
    earlier = {(r.month, r.borough): (r.trips, r.revenue) for r in summary(old).collect()}
    assert earlier | {k: (v[2], v[4]) for k, v in found.items()} == later


def test_readers_follow_changed_entitlements_of_a_stored_table(spark, tmp):
    table, zones, roles = f"{tmp}/trips", f"{tmp}/zones", f"{tmp}/roles"
    spark.createDataFrame([(1, 10, "DL-1"), (2, 20, "DL-2"), (3, 30, None)], "trip_id long, pickup_zone_id long, driver_license string").write.parquet(table)
    spark.createDataFrame([(10, "Queens"), (10, "Queens"), (20, "Bronx")], "zone_id long, borough string").write.parquet(zones)
    P.write_role_map(spark, roles, spark.createDataFrame([("ANALYST", "Queens"), ("ANALYST", "Queens"), (None, "Bronx")], "role_name string, borough string"))
    with pytest.raises(PermissionError):
        P.read_governed(spark, table, "ACCOUNTADMIN")
    P.bind_policy(spark, table, zones, roles, masked=("driver_license",))

    def seen(role: str) -> list[tuple]:
        return sorted((r.trip_id, r.driver_license) for r in P.read_governed(spark, table, role).collect())

    begun = P.read_governed(spark, table, "analyst")
    assert seen("analyst") == [(1, "MASKED")] and seen("PLANNER") == []
    assert seen("ACCOUNTADMIN") == [(1, "DL-1"), (2, "DL-2"), (3, None)]
    P.change_entitlements(spark, roles, grant=[("ANALYST", "Bronx"), ("PLANNER", "Bronx")], revoke=[("ANALYST", "Queens")])
    assert seen("ANALYST") == seen("PLANNER") == [(2, "MASKED")]
    assert [r.trip_id for r in begun.collect()] == [1]
    assert P.read_role_map(spark, roles).count() == 3


HISTORY = "query_id string, user_name string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz"


def test_credits_are_shared_by_running_time(spark):
    metering = [("A", at("10:00"), at("11:00"), 6.0), ("A", at("10:00"), at("11:00"), 3.0), ("A", at("11:00"), at("12:00"), 1.0), ("a", at("10:00"), at("11:00"), 2.0), ("B", at("10:00"), at("13:00"), 4.0)]
    history = [
        ("1", "ann", "A", at("10:10"), at("10:20")),
        ("1", "ann", "A", at("10:10"), at("10:20")),
        ("2", "bob", "A", at("10:15"), at("10:35")),
        ("3", "ann", "A", at("11:30"), at("11:30")),
        ("4", "cat", None, at("10:00"), at("11:00")),
        ("5", "dan", "B", at("09:00"), at("12:30")),
        ("6", "eve", "B", at("12:30"), at("14:00")),
    ]
    found = attribute_credits(
        spark.createDataFrame(metering, "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, credits_used double").withColumn("credits_used", F.col("credits_used").cast("decimal(38,9)")),
        spark.createDataFrame(history, HISTORY),
    )
    shares = {(r.warehouse_name, r.user_name): round(r.credits, 9) for r in found.collect()}
    assert shares == {("A", "ann"): 3.0, ("A", "bob"): 6.0, ("A", None): 1.0, ("a", None): 2.0, ("B", "dan"): round(10 / 3, 9), ("B", "eve"): round(2 / 3, 9)}


def test_attribution_of_stored_tables_equals_its_sql(spark, data_dir):
    for tables in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        found = {(r.warehouse_name, r.user_name): r.credits for r in warehouse_credit_attribution(spark, tables).collect()}
        assert found == pytest.approx({row[:2]: row[2] for row in duck(tables, CREDIT_ATTRIBUTION_SQL)})


def periods_by_hand(runs: list[tuple[dt.datetime, dt.datetime]]) -> list[tuple]:
    out, minute = [], dt.timedelta(seconds=60)
    for start, end in sorted((s, max(s, e)) for s, e in runs):
        if out and start <= out[-1][1] + minute:
            first, latest, n, idle = out[-1]
            out[-1] = (first, max(latest, end), n + 1, idle + max(0.0, (start - latest).total_seconds()))
        else:
            out.append((start, end, 1, 60.0))
    return [(a, b + minute, n, round(idle, 6)) for a, b, n, idle in out]


def test_running_periods_equal_going_through_the_queries(spark):
    draw = random.Random(4)
    runs = [(at("10:00"), at("13:00")), (at("13:01"), at("13:01")), (at("13:02:00.000001"), at("13:02")), (at("14:59:30"), at("15:00")), (at("15:01"), at("15:02"))]
    for _ in range(300):
        start = at("16:00") + dt.timedelta(seconds=draw.randrange(20_000), microseconds=draw.randrange(10**6))
        runs.append((start, start + dt.timedelta(seconds=draw.choice([0, 3, 40, 40, 5000 * (draw.random() < 0.05)]))))
    rows = [(str(i), "u", "W", *run) for i, run in enumerate(runs)]
    found = running_periods(spark.createDataFrame(rows + rows[:9] + [("x", "u", None, *runs[0])], HISTORY)).orderBy("resumed_at").collect()
    assert [(r.resumed_at, r.suspended_at, r.queries, round(r.idle_seconds, 6)) for r in found] == periods_by_hand(runs)


def test_zone_pair_percentiles_are_durations_that_occur(spark):
    rows = [(1, 2, float(m), 0.1) for m in (1, 2, 2, 3, 4, 5, 6, 7, 8, 9)] + [(2, 1, 5.0, 1.0), (None, 1, 1.5, 2.0), (None, 1, 0.5, 2.0)]
    fact = spark.createDataFrame(rows, "pickup_zone_id long, dropoff_zone_id long, trip_duration_min double, total_amount double")
    assert set(map(tuple, zone_pair_times(fact).collect())) == {(1, 2, 10, 1.0, 4.0, 8.0), (2, 1, 1, 1.0, 5.0, 5.0), (None, 1, 2, 4.0, 0.5, 1.5)}


def test_zone_dimension_by_header_names_in_any_column_order(spark, tmp):
    """The zones are invented."""
    rows = [("LocationID", "Borough", "Zone", "service_zone"), ("7", "Queens", '"Mill, ""Old"""', "N/A"), (" 8 ", "Unknown", "Park", "Zone"), ("x", "Q", "Bad", "Z"), ("8.5", "Q", "Bad", "Z")]

    def lines(order: list[int]):
        return spark.createDataFrame([*((n, ",".join(r[i] for i in order)) for n, r in enumerate(rows, 1)), (9, "9,too,few"), (10, "")], "line_no long, line string")

    straight = zones_from_lines(lines([0, 1, 2, 3])).collect()
    assert sorted(straight) == sorted(zones_from_seed_lines(lines([0, 1, 2, 3])).collect()) == sorted(zones_from_seed_lines(lines([2, 3, 0, 1])).collect())
    assert sorted(map(tuple, straight)) == [(7, "Queens", 'Mill, "Old"', "N/A"), (8, "Unknown", "Park", "Zone")]
    with open(f"{tmp}/zones.csv", "w") as file:
        file.write("\n".join(",".join(r) for r in rows[:3]))
    assert sorted(map(tuple, dim_zone(load_seed(spark, f"{tmp}/zones.csv")).collect())) == sorted(map(tuple, straight))
