from pyspark.sql import functions as F

from tripmart.operators.governance import filter_rows_for_role, governed_view, mask_column, role_map, sample_rows, secure_extract


def zones(spark):
    return spark.createDataFrame(
        [(1, "Manhattan"), (2, "Manhattan"), (3, "Queens"), (4, "Brooklyn")], "zone_id bigint, borough string"
    )


def extract(spark):
    # Made-up extract rows with fabricated license numbers, for the tests only.
    rows = [(i, 1 + i % 4, 1, 10.0, 12.0, None if i == 0 else f"DL-{1000000 + i}") for i in range(40)]
    return spark.createDataFrame(
        rows, "trip_id bigint, pickup_zone_id bigint, payment_type_id bigint, fare_amount double, total_amount double, driver_license string"
    )


def test_privileged_roles_see_everything_unmasked(spark):
    roles = role_map(spark)
    for role in ["DATA_ENGINEER", "accountadmin"]:
        view = governed_view(extract(spark), role, roles, zones(spark))
        assert view.count() == 40
        assert view.filter(F.col("driver_license") == "MASKED").count() == 0


def test_mapped_role_sees_its_borough_once_and_masked(spark):
    # ANALYST is mapped to Manhattan twice; each visible row must still appear once.
    roles = role_map(spark, spark.createDataFrame([("ANALYST", "Manhattan")], "role_name string, borough string"))
    view = governed_view(extract(spark), "analyst", roles, zones(spark)).collect()
    assert len(view) == 20 and {r.pickup_zone_id for r in view} == {1, 2}
    assert {r.driver_license for r in view} == {"MASKED"}


def test_unmapped_and_sloppy_entries_see_nothing(spark):
    ent = spark.createDataFrame([("auditor", "Queens"), ("FINANCE", "Manhattan "), ("PLANNER", None)], "role_name string, borough string")
    roles = role_map(spark, ent)
    for role in ["FINANCE", "AUDITOR", "PLANNER", "NOBODY"]:
        assert filter_rows_for_role(extract(spark), "pickup_zone_id", role, roles, zones(spark)).count() == 0


def test_mask_never_removes_rows(spark):
    assert mask_column(extract(spark), "driver_license", "ANALYST").count() == 40


def test_sample_is_exact_reproducible_and_seeded(spark):
    df = spark.range(0, 2000, numPartitions=6).withColumnRenamed("id", "trip_id")
    a = {r.trip_id for r in sample_rows(df, 100, "trip_id", 1).collect()}
    b = {r.trip_id for r in sample_rows(df.repartition(3), 100, "trip_id", 1).collect()}
    c = {r.trip_id for r in sample_rows(df, 100, "trip_id", 2).collect()}
    assert len(a) == 100 and a == b and a != c
    assert sample_rows(df.limit(30), 100, "trip_id", 1).count() == 30


def test_extract_licenses_in_range(spark):
    fact = spark.range(0, 300).select(
        F.col("id").alias("trip_id"), F.lit(1).cast("bigint").alias("pickup_zone_id"), F.lit(1).cast("bigint").alias("payment_type_id"),
        F.lit(5.0).alias("fare_amount"), F.lit(6.0).alias("total_amount"),
    )
    rows = secure_extract(fact, n=50).collect()
    assert len(rows) == 50
    assert all(r.driver_license.startswith("DL-") and 1000000 <= int(r.driver_license[3:]) <= 9999999 for r in rows)


def test_sample_equals_brute_force_smallest_hashes(spark):
    df = spark.range(0, 50000, numPartitions=8).withColumnRenamed("id", "trip_id")
    got = sorted(r.trip_id for r in sample_rows(df, 700, "trip_id", 9).collect())
    rank = F.xxhash64(F.lit(9), F.col("trip_id"))
    want = sorted(r.trip_id for r in df.orderBy(rank, "trip_id").limit(700).collect())
    assert got == want
