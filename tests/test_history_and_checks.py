from pyspark.sql import functions as F

from tripmart.operators import history as H
from tripmart.operators.checks import MART_TESTS, check_not_null, check_relationships, check_unique, orphan_keys, run_checks
from tripmart.operators.model import dim_payment_type, dim_rate_code, dim_vendor


def test_delete_keeps_history_six_three_six(spark):
    hist = H.with_history(dim_payment_type(spark), "2024-06-01 12:00:00")
    after = H.delete_with_history(hist, F.col("payment_type_id") > 3, "2024-06-01 12:05:00")
    assert after.count() == 6
    assert H.read_as_of(after, "2024-06-01 12:04:30").count() == 6
    assert H.read_as_of(after, "2024-06-01 12:05:00").count() == 3
    assert H.read_as_of(after, "2024-06-01 13:05:00").count() == 3


def test_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "k bigint")
    assert sorted(r.k or 0 for r in H.delete_where(df, F.col("k") > 3).collect()) == [0, 1]


def test_branch_deletes_leave_base_intact(spark, tmp):
    spark.range(0, 100).select((F.col("id") % 10).alias("zone"), "id").write.parquet(f"{tmp}/base")
    before = sorted(spark.read.parquet(f"{tmp}/base").inputFiles())
    H.create_branch(spark, f"{tmp}/base", f"{tmp}/branch")
    H.delete_from_branch(spark, f"{tmp}/branch", "zone = 3")
    assert H.read_branch(spark, f"{tmp}/branch").count() == 90
    assert spark.read.parquet(f"{tmp}/base").count() == 100
    assert sorted(spark.read.parquet(f"{tmp}/base").inputFiles()) == before


def test_checks_fire_on_bad_input(spark):
    fact = spark.createDataFrame([(1, 10), (2, 11), (2, None), (None, 99)], "trip_id bigint, pickup_zone_id bigint")
    zones = spark.createDataFrame([(10,), (11,), (11,), (None,)], "zone_id bigint")
    assert [(r.trip_id, r.n_records) for r in check_unique(fact, "trip_id").collect()] == [(2, 2)]
    assert check_not_null(fact, "pickup_zone_id").count() == 1
    assert [r.pickup_zone_id for r in check_relationships(fact, "pickup_zone_id", zones, "zone_id").collect()] == [99]
    assert [(r.pickup_zone_id, r.trips) for r in orphan_keys(fact, "pickup_zone_id", zones, "zone_id").collect()] == [(99, 1)]
    tables = {
        "fct_trips": fact, "dim_zone": zones, "dim_payment_type": dim_payment_type(spark),
        "dim_rate_code": dim_rate_code(spark), "dim_vendor": dim_vendor(spark),
    }
    got = {(r.table_name, r.column_name, r.test): r.failures for r in run_checks(tables, MART_TESTS).collect()}
    assert len(got) == 12
    assert got[("fct_trips", "trip_id", "unique")] == 1
    assert got[("fct_trips", "trip_id", "not_null")] == 1
    assert got[("fct_trips", "pickup_zone_id", "not_null")] == 1
    assert got[("fct_trips", "pickup_zone_id", "relationships")] == 1
    assert got[("dim_zone", "zone_id", "unique")] == 1
    assert got[("dim_zone", "zone_id", "not_null")] == 1
    assert got[("dim_vendor", "vendor_id", "unique")] == 0
