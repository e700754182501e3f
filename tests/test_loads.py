import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.sources.landing import (
    list_landing_files,
    load_raw_trips,
    load_rejects,
    read_raw_table,
    reload_raw_trips,
    scan_field,
    quarantine_of,
    read_quarantine,
    start_raw_load,
    topup_raw_trips,
)

EPOCH_2024 = 1704067200000000


def monthly_file(path, n, start=0):
    """A made-up monthly-layout file: mixed-case names, int32 zones, epoch microseconds, no airport fee."""
    t = pa.table({
        "VendorID": pa.array([1] * n, pa.int32()),
        "tpep_pickup_datetime": pa.array([EPOCH_2024 + (start + i) * 60_000_000 for i in range(n)], pa.int64()),
        "tpep_dropoff_datetime": pa.array([EPOCH_2024 + (start + i) * 60_000_000 + 600_000_000 for i in range(n)], pa.int64()),
        "passenger_count": pa.array([1] * n, pa.int64()),
        "trip_distance": pa.array([1.5] * n),
        "PULocationID": pa.array([132] * n, pa.int32()),
        "fare_amount": pa.array([10.0] * n),
        "total_amount": pa.array([12.0] * n),
        "source_file": pa.array([os.path.basename(path)] * n),
    })
    pq.write_table(t, path)


def late_file(path, n):
    """A made-up later layout: lower-case names, real timestamps, double passenger counts, an extra column."""
    ts = [dt.datetime(2024, 12, 20, 10) + dt.timedelta(minutes=i) for i in range(n)]
    t = pa.table({
        "vendorid": pa.array([2] * n, pa.int64()),
        "tpep_pickup_datetime": pa.array(ts, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([x + dt.timedelta(minutes=5) for x in ts], pa.timestamp("us")),
        "passenger_count": pa.array([2.0] * n),
        "ratecodeid": pa.array([1.0] * n),
        "pulocationid": pa.array([4] * n, pa.int64()),
        "total_amount": pa.array([9.0] * n),
        "cbd_congestion_fee": pa.array([0.75] * n),
    })
    pq.write_table(t, path)


def test_listing_and_stored_field(spark, tmp):
    monthly_file(f"{tmp}/a.parquet", 3)
    monthly_file(f"{tmp}/b.parquet", 2)
    names = sorted(r.file_name for r in list_landing_files(spark, tmp).collect())
    assert names == ["a.parquet", "b.parquet"]
    raw = sorted(r.raw_pickup for r in scan_field(spark, tmp, "TPEP_PICKUP_DATETIME", "raw_pickup").collect())
    assert raw[0] == EPOCH_2024


def test_drifting_layouts_load_into_one_schema(spark, tmp):
    monthly_file(f"{tmp}/m.parquet", 4)
    late_file(f"{tmp}/l.parquet", 3)
    raw = load_raw_trips(spark, tmp)
    assert raw.count() == 7
    rows = raw.collect()
    assert all(r.airport_fee is None for r in rows)
    late = [r for r in rows if r.vendorid == 2]
    assert late[0].passenger_count == 2 and late[0].tpep_pickup_datetime == dt.datetime(2024, 12, 20, 10)
    first = min(r.tpep_pickup_datetime for r in rows if r.vendorid == 1)
    assert first == dt.datetime(2024, 1, 1)
    assert "cbd_congestion_fee" not in raw.columns and "source_file" not in raw.columns


def test_uncastable_rows_are_skipped_and_reported(spark, tmp):
    # A deliberately broken file, made up for the test: one timestamp cannot be read.
    t = pa.table({"tpep_pickup_datetime": pa.array([str(EPOCH_2024), "2024-01-01 10:00:00"]), "payment_type": pa.array(["1", "2"])})
    pq.write_table(t, f"{tmp}/bad.parquet")
    assert load_raw_trips(spark, tmp).count() == 1
    rej = load_rejects(spark, tmp).collect()
    assert [(r.column_name, r.rejected_rows) for r in rej] == [("tpep_pickup_datetime", 1)]


def test_reload_replaces_and_never_doubles(spark, tmp):
    land = f"{tmp}/landing"
    os.makedirs(land)
    monthly_file(f"{land}/m.parquet", 5)
    target = f"{tmp}/raw"
    reload_raw_trips(spark, land, target)
    assert reload_raw_trips(spark, land, target).count() == 5


def test_topup_takes_each_file_once(spark, tmp):
    land, raw, state = f"{tmp}/landing", f"{tmp}/raw", f"{tmp}/state"
    os.makedirs(land)
    monthly_file(f"{land}/2024-01.parquet", 5)
    assert topup_raw_trips(spark, land, raw, state) == 1
    assert topup_raw_trips(spark, land, raw, state) == 0
    late_file(f"{land}/2025-01.parquet", 3)
    monthly_file(f"{land}/2024-01.parquet", 9, start=100)  # rewritten under a loaded name: never read again
    assert topup_raw_trips(spark, land, raw, state) == 1
    assert read_raw_table(spark, raw).count() == 8


def test_many_files_group_by_footer_in_tasks(spark, tmp, monkeypatch):
    import tripmart.sources.landing as landing

    monkeypatch.setattr(landing, "DRIVER_FOOTER_LIMIT", 2)
    for i in range(4):
        monthly_file(f"{tmp}/m{i}.parquet", 3, start=10 * i)
    for i in range(3):
        late_file(f"{tmp}/l{i}.parquet", 2)
    paths = landing.file_paths(spark, tmp)
    in_tasks = landing._footer_groups_in_tasks(spark, paths)
    assert in_tasks is not None and sorted(len(f) for f in in_tasks.values()) == [3, 4]
    layouts = landing._layouts(spark, paths)
    assert sorted(len(files) for _, files in layouts.values()) == [3, 4]
    assert load_raw_trips(spark, tmp).count() == 18


def test_topup_resumes_after_a_failed_batch(spark, tmp):
    import pytest

    land, raw, state = f"{tmp}/landing", f"{tmp}/raw", f"{tmp}/state"
    os.makedirs(land)
    monthly_file(f"{land}/2024-01.parquet", 3)
    time.sleep(1.1)
    # A deliberately broken landing file, made up for the test: the run stops on it.
    with open(f"{land}/2024-02.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    with pytest.raises(Exception):
        topup_raw_trips(spark, land, raw, state, max_files_per_batch=1)
    monthly_file(f"{land}/2024-02.parquet", 4, start=50)
    topup_raw_trips(spark, land, raw, state, max_files_per_batch=1)
    assert read_raw_table(spark, raw).count() == 7
    assert topup_raw_trips(spark, land, raw, state, max_files_per_batch=1) == 0


def text_file(path, **columns):
    """A made-up file in which every value is text."""
    pq.write_table(pa.table({name: pa.array(values, pa.string()) for name, values in columns.items()}), path)


def test_text_values_convert_only_if_plain_numbers(spark, tmp):
    good = {"VendorID": " 2 ", "tpep_pickup_datetime": str(EPOCH_2024 + 123456), "fare_amount": "-.50", "payment_type": "+1.5", "store_and_fwd_flag": " n/a "}
    bad = [
        {"tpep_pickup_datetime": "2024-01-01 00:00:00"},
        {"fare_amount": "$5.00"},
        {"fare_amount": "1e3"},
        {"fare_amount": ""},
        {"VendorID": "n/a"},
        {"VendorID": "9" * 19},
        {"tpep_pickup_datetime": "9" * 18},
        {"fare_amount": "9" * 400},
        {"payment_type": "٣"},
    ]
    rows = [good, {"VendorID": "0.4999999999999"}, *bad]
    text_file(f"{tmp}/t.parquet", **{name: [r.get(name) for r in rows] for name in good})
    raw = reload_raw_trips(spark, f"{tmp}/t.parquet", f"{tmp}/raw").select("vendorid", "tpep_pickup_datetime", "fare_amount", "payment_type", "store_and_fwd_flag")
    first = (2, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), -0.5, 2, " n/a ")
    assert sorted(map(tuple, raw.collect())) == [(0, None, None, None, None), first]
    aside = read_quarantine(spark, f"{tmp}/raw").collect()
    assert sorted(r.failed_columns[0] for r in aside) == sorted(next(iter(r)).lower() for r in bad)
    assert all(r.file_name == "t.parquet" and {k: v for k, v in r.original.items() if v is not None} in bad for r in aside)


def test_stream_of_all_layouts_keeps_every_row_after_a_restart(spark, tmp):
    land, raw, state = f"{tmp}/landing", f"{tmp}/raw", f"{tmp}/state"
    os.makedirs(land)
    monthly_file(f"{land}/monthly.parquet", 4)
    late_file(f"{land}/late.parquet", 3)
    text_file(f"{land}/text.parquet", VendorID=["1", "one", None])
    os.utime(f"{land}/text.parquet", (0, 0))
    query = start_raw_load(spark, land, raw, state, max_files_per_batch=1, trigger={"processingTime": "0 seconds"})
    while query.isActive and not query.recentProgress:
        time.sleep(0.05)
    query.stop()
    start_raw_load(spark, land, raw, state, max_files_per_batch=1).awaitTermination()
    start_raw_load(spark, land, raw, state, max_files_per_batch=1).awaitTermination()
    assert (read_raw_table(spark, raw).count(), read_quarantine(spark, raw).count()) == (9, 1)
    assert spark.read.parquet(quarantine_of(raw)).where("file_name = 'text.parquet'").first().original == {"VendorID": "one"}
