import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from tripmart.functions.columns import cast_value
from tripmart.operators.model import dim_date
from tripmart.operators.relational import filter_equals, preview, sort_rows
from tripmart.sources.csv_files import load_csv, load_skip_bad_rows
from tripmart.sources.landing import scan_fields
from tripmart.sources.tables import append_rows, materialize

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_by_position_and_bad_rows(spark, tmp):
    # Lookup lines made up for the test: a quoted comma, padding, literal N/A, a bad id and a short line.
    write(f"{tmp}/z.csv", '"id","b","z","s"\n1,"EWR","Field, North","EWR"\n 2 , "Queens" , "N/A" , "Boro Zone" \n"x9","Bronx","Bad","Boro Zone"\n4,"Bronx","Short"\n')
    good, bad = load_skip_bad_rows(spark, f"{tmp}/z.csv", ZONE_SCHEMA)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "EWR", "Field, North", "EWR"), (2, "Queens", "N/A", "Boro Zone")]
    assert bad.count() == 2
    write(f"{tmp}/ok.csv", '"id","b","z","s"\n1,"EWR","Field, North","EWR"\n')
    assert load_csv(spark, f"{tmp}/ok.csv", ZONE_SCHEMA).count() == 1


def test_scan_fields_by_name_across_layouts(spark, tmp):
    pq.write_table(pa.table({"PULocationID": pa.array([1, 2], pa.int32())}), f"{tmp}/a.parquet")
    pq.write_table(pa.table({"pulocationid": pa.array([3], pa.int32()), "extra": pa.array([0.5])}), f"{tmp}/b.parquet")
    got = sorted(r.pulocationid for r in scan_fields(spark, tmp, ["pulocationid"]).collect())
    assert got == [1, 2, 3]


def test_materialize_append_and_views(spark, tmp):
    df = spark.createDataFrame([("ANALYST", "Manhattan")], "role_name string, borough string")
    t = materialize(df, tmp, "marts", "role_borough_map")
    assert t.count() == 1
    assert append_rows(df, f"{tmp}/marts/role_borough_map").count() == 2
    assert materialize(df, tmp, "staging", "roles", kind="view").count() == 1


def test_sort_filter_preview_and_casts(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0)], "k bigint, v double")
    assert [r.k for r in sort_rows(df, [("v", "asc")]).collect()] == [3, 2, 1]
    assert [r.k for r in sort_rows(df, [("v", "desc")]).collect()] == [1, 2, 3]
    assert [r.k for r in filter_equals(df, "k", 2).collect()] == [2]
    assert [r.k for r in preview(df, 2, ["k"]).collect()] == [1, 2]
    vals = spark.createDataFrame([("1.5",), ("-2.5",), ("abc",)], "s string").select(cast_value("s", "bigint").alias("v"))
    assert [r.v for r in vals.collect()] == [2, -3, None]


def test_calendar(spark):
    rows = {r.full_date: r for r in dim_date(spark).collect()}
    assert len(rows) == 366 and sum(r.is_weekend for r in rows.values()) == 104
    assert rows[dt.date(2024, 12, 30)].week_of_year == 1 and rows[dt.date(2024, 12, 30)].year == 2024
    assert (rows[dt.date(2024, 1, 15)].day_name, rows[dt.date(2024, 1, 15)].month_name) == ("Mon", "Jan")


def test_bad_rows_stay_out_when_few_columns_are_read(spark, tmp):
    write(f"{tmp}/z.csv", '"id","b","z","s"\n1,"EWR","Field","EWR"\n4,"Bronx","Short"\n')
    good, _ = load_skip_bad_rows(spark, f"{tmp}/z.csv", ZONE_SCHEMA)
    assert [r.zone_id for r in good.select("zone_id").collect()] == [1]
