import datetime as dt

from tests.conftest import base_trip, raw_frame
from tripmart.operators.quality import profile_quality, profile_report, retention_summary
from tripmart.operators.staging import clean_trips

T = dt.datetime


def cleaned(spark, rows):
    return clean_trips(raw_frame(spark, rows)).collect()


def test_base_trip_derivations(spark):
    (r,) = cleaned(spark, [base_trip()])
    assert (r.pickup_dow, r.pickup_hour, r.trip_duration_min, r.tip_pct) == ("Mon", 8, 10.5, 20.0)
    assert r.pickup_date == dt.date(2024, 1, 15)


def test_kept_edge_cases(spark):
    rows = [
        base_trip(passenger_count=0),
        base_trip(passenger_count=None),
        base_trip(fare_amount=0.0),
        base_trip(tip_amount=-1.0),
        base_trip(tpep_pickup_datetime=T(2024, 1, 1), tpep_dropoff_datetime=T(2024, 1, 1, 0, 5)),
        base_trip(tpep_pickup_datetime=T(2024, 12, 31, 23, 59, 59), tpep_dropoff_datetime=T(2025, 1, 1, 0, 10)),
        base_trip(tpep_pickup_datetime=T(2024, 3, 10, 2, 30), tpep_dropoff_datetime=T(2024, 3, 10, 2, 40)),
    ]
    out = cleaned(spark, rows)
    assert len(out) == 7
    assert out[0].passenger_count is None and out[1].passenger_count is None
    assert out[2].tip_pct is None
    assert out[3].tip_pct == -10.0
    assert (out[6].pickup_hour, out[6].trip_duration_min) == (2, 10.0)


def test_dropped_edge_cases_and_their_counts(spark):
    rows = [
        base_trip(trip_distance=0.0),
        base_trip(fare_amount=-1.0),
        base_trip(total_amount=-1.0),
        base_trip(trip_distance=None),
        base_trip(tpep_dropoff_datetime=T(2024, 1, 15, 8, 0, 0)),
        base_trip(tpep_pickup_datetime=T(2025, 1, 1), tpep_dropoff_datetime=T(2025, 1, 1, 0, 10)),
    ]
    raw = raw_frame(spark, rows)
    assert clean_trips(raw).count() == 0
    p = profile_quality(raw).first()
    assert (p.total_rows, p.zero_or_neg_distance, p.negative_fare, p.negative_total) == (6, 1, 1, 1)
    assert (p.dropoff_before_pickup, p.pickup_outside_range, p.zero_or_null_passengers) == (1, 1, 0)
    r = retention_summary(raw).first()
    assert (r.total_trips, r.clean_trips, r.dropped_trips, r.pct_dropped) == (6, 0, 6, 100.0)


def test_copies_stay(spark):
    assert len(cleaned(spark, [base_trip(), base_trip()])) == 2


def test_empty_input_profiles(spark):
    raw = raw_frame(spark, [])
    p = profile_quality(raw).collect()
    assert len(p) == 1 and all(v == 0 for v in p[0])
    rep = {r.metric: r for r in profile_report(raw).collect()}
    assert rep["count"].total_rows == 0.0 and rep["pct_of_total"].total_rows == 100.0
    assert rep["pct_of_total"].negative_fare is None
    assert retention_summary(raw).first().pct_dropped is None
