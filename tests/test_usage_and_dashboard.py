import datetime as dt
from decimal import Decimal

import numpy as np

from tripmart.operators.dashboard import forecast_daily_trips, kpi_totals, revenue_drilldown, slice_summary
from tripmart.operators.usage import budget_alerts, credits_by_warehouse, slowest_queries

METER = "start_time timestamp_ntz, warehouse_name string, credits_used decimal(38,9)"


def test_budget_alerts_first_crossings(spark):
    rows = [
        (dt.datetime(2024, 3, 1, 0), "A", Decimal("30")),
        (dt.datetime(2024, 3, 1, 1), "B", Decimal("25")),
        (dt.datetime(2024, 3, 1, 1), "A", Decimal("0")),
        (dt.datetime(2024, 3, 2, 5), "A", Decimal("50")),
        (dt.datetime(2024, 4, 1, 0), "A", Decimal("10")),
    ]
    out = budget_alerts(spark.createDataFrame(rows, METER), quota=100).collect()
    got = {(r.month, r.threshold_pct): (r.action, r.reached_at, r.credits_to_date) for r in out}
    assert got == {
        (dt.date(2024, 3, 1), 50): ("NOTIFY", dt.datetime(2024, 3, 1, 1), Decimal("55")),
        (dt.date(2024, 3, 1), 80): ("NOTIFY", dt.datetime(2024, 3, 2, 5), Decimal("105")),
        (dt.date(2024, 3, 1), 100): ("SUSPEND", dt.datetime(2024, 3, 2, 5), Decimal("105")),
        (dt.date(2024, 3, 1), 105): ("SUSPEND_IMMEDIATE", dt.datetime(2024, 3, 2, 5), Decimal("105")),
    }


def test_windows_have_inclusive_lower_bound(spark):
    rows = [(dt.datetime(2024, 12, 25), "A", Decimal("1.005")), (dt.datetime(2024, 12, 24, 23, 59), "A", Decimal("5"))]
    (r,) = credits_by_warehouse(spark.createDataFrame(rows, METER), "2025-01-01 00:00:00", 7).collect()
    assert r.credits_used == Decimal("1.01")


def test_slowest_queries_round_and_filter(spark):
    rows = [("q1", "x" * 100, "BI_WH", dt.datetime(2024, 12, 30), 1250, 1572864), ("q2", "y", None, dt.datetime(2024, 12, 30), 9999, 0)]
    df = spark.createDataFrame(rows, "query_id string, query_text string, warehouse_name string, start_time timestamp_ntz, total_elapsed_time bigint, bytes_scanned bigint")
    (r,) = slowest_queries(df, "2025-01-01 00:00:00").collect()
    assert (len(r.query_snippet), r.seconds, r.mb_scanned) == (60, 1.3, 1.5)


def test_forecast_matches_brute_force_least_squares(spark):
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i), (i * 37) % 11 + (5 if i % 7 == 3 else 0)) for i in range(366) if i % 9 != 0]
    daily = spark.createDataFrame(days, "trip_date date, trips bigint")
    got = {r.forecast_date: r.forecast_trips for r in forecast_daily_trips(daily).collect()}
    y = np.zeros(366)
    for d, n in days:
        y[(d - start).days] = n
    t = np.arange(366)
    b, a = np.polyfit(t, y, 1)
    wd = np.array([(start + dt.timedelta(days=int(i))).isoweekday() for i in t])
    resid = {w: float(np.mean((y - a - b * t)[wd == w])) for w in range(1, 8)}
    assert len(got) == 30
    for i in range(30):
        d = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        assert abs(got[d] - (a + b * (366 + i) + resid[d.isoweekday()])) < 1e-9


def test_kpis_on_empty_and_sliced_summary(spark):
    schema = "borough string, month int, payment_type string, trips bigint, revenue double, tips double, fares double"
    empty = kpi_totals(spark.createDataFrame([], schema)).first()
    assert empty.trips == 0 and empty.revenue is None and empty.avg_fare is None
    summ = spark.createDataFrame([("Queens", 6, "Cash", 3, 30.0, 1.5, 20.0), ("Bronx", 6, "Cash", 1, 5.0, 0.0, 4.0)], schema)
    k = kpi_totals(slice_summary(summ, ["Queens"], [6], ["Cash"])).first()
    assert (k.trips, k.revenue, k.avg_fare, k.tip_rate) == (3, 30.0, 6.67, 7.5)
    assert kpi_totals(slice_summary(summ, [], [6], ["Cash"])).first().trips == 0


def test_drilldown_levels_tell_labels_from_rollup_nulls(spark):
    zr = spark.createDataFrame([("N/A", "Unknown", 2, 3.0), ("Queens", "Z", 1, 1.5)], "borough string, zone_name string, trips bigint, revenue double")
    rows = {(r.level, r.borough, r.zone_name): (r.trips, r.revenue) for r in revenue_drilldown(zr).collect()}
    assert rows[("total", None, None)] == (3, 4.5)
    assert rows[("borough", "N/A", None)] == (2, 3.0)
    assert rows[("zone", "N/A", "Unknown")] == (2, 3.0)
