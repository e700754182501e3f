import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import base_trip, raw_frame
from tripmart.operators import ids, model
from tripmart.operators.ids import assign_dense_id
from tripmart.operators.staging import clean_trips


def check_dense(rows, order="t"):
    ids = sorted(r.trip_id for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(rows, key=lambda r: r.trip_id)
    assert all(by_id[i][order] <= by_id[i + 1][order] for i in range(len(by_id) - 1))


def test_ids_dense_and_ordered(spark, tmp):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 1000).alias("t"), "id")
    check_dense(assign_dense_id(df, "t", "trip_id", f"{tmp}/ordered").collect())


def test_ids_with_hot_value_and_exact_copies(spark, tmp):
    # A third of the rows share one timestamp and are exact copies of each other.
    hot = spark.range(0, 3000).select(F.lit(dt.datetime(2024, 5, 1, 12)).cast("timestamp_ntz").alias("t"), F.lit(0).alias("v"))
    rest = spark.range(0, 6000).select(
        F.timestamp_add("SECOND", F.col("id"), F.lit("2024-05-01 00:00:00").cast("timestamp_ntz")).alias("t"),
        F.col("id").alias("v"),
    )
    rows = assign_dense_id(hot.union(rest).repartition(5), "t", "trip_id", f"{tmp}/hot").collect()
    check_dense(rows)
    assert len(rows) == 9000


def test_ids_independent_of_partitioning(spark, tmp):
    df = spark.range(0, 3000).select((F.col("id") % 97).alias("t"))
    a = assign_dense_id(df.repartition(1), "t", "trip_id", f"{tmp}/a").collect()
    b = assign_dense_id(df.repartition(11), "t", "trip_id", f"{tmp}/b").collect()
    check_dense(a)
    check_dense(b)
    assert sorted((r.trip_id, r.t) for r in a) == sorted((r.trip_id, r.t) for r in b)


def test_empty_input_gets_no_ids(spark, tmp):
    df = spark.createDataFrame([], "t bigint")
    assert assign_dense_id(df, "t", "trip_id", f"{tmp}/empty").count() == 0


def test_ids_when_tasks_split_into_several_files(spark, tmp, monkeypatch):
    import os

    import tripmart.operators.ids as ids

    monkeypatch.setattr(ids, "MAX_ROWS_PER_FILE", 150)
    df = spark.range(0, 5000, numPartitions=3).select(((F.col("id") * 7919) % 300).alias("t"))
    rows = ids.assign_dense_id(df, "t", "trip_id", f"{tmp}/split").collect()
    assert len([f for f in os.listdir(f"{tmp}/split") if f.endswith(".parquet")]) > 8
    check_dense(rows)


def test_more_rows_are_sorted_by_more_tasks(spark, tmp, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_TASK", 100)
    df = spark.range(0, 5000, numPartitions=3).select(((F.col("id") * 7919) % 5000).alias("t"))
    check_dense(assign_dense_id(df, "t", "trip_id", f"{tmp}/sized").collect())
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp}/sized").groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) > 40 and max(sizes) < 300


def test_staging_derives_its_columns_after_the_shuffle(spark, tmp, monkeypatch):
    shuffled, write_ordered = [], ids.write_ordered

    def ordered(df, *args, **kwargs):
        shuffled.extend(df.columns)
        write_ordered(df, *args, **kwargs)

    monkeypatch.setattr(model, "write_ordered", ordered)
    raw = raw_frame(spark, [base_trip(), base_trip(tip_amount=None), base_trip(trip_distance=0.0)])
    staged = model.write_staging(raw, f"{tmp}/staging")
    expected = clean_trips(raw)
    assert staged.dtypes == expected.dtypes
    assert sorted(map(str, staged.collect())) == sorted(map(str, expected.collect()))
    assert not {"pickup_date", "pickup_dow", "trip_duration_min", "tip_pct"} & set(shuffled)
