"""Jobs whose exact rows are open (trip ids, samples): checked against brute-force facts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tripmart.plans import governed_jobs, layout_jobs, reports, staging_jobs
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, ZONE_LINES_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def scalar(tables, sql):
    return duck(tables, sql)[0][0]


def test_preview_is_a_sub_multiset_of_raw(spark, tables):
    rows = staging_jobs.trip_preview(spark, tables).collect()
    assert len(rows) == 20
    raw = spark.createDataFrame(rows).exceptAll(staging_jobs.raw_trips(spark, tables))
    assert raw.count() == 0


def test_sample_rows_are_distinct_fact_rows(spark, tables):
    sample = staging_jobs.trip_sample(spark, tables)
    rows = sample.collect()
    assert len(rows) == 5000 and len({r.trip_id for r in rows}) == 5000
    again = {r.trip_id for r in staging_jobs.trip_sample(spark, tables).collect()}
    assert again == {r.trip_id for r in rows}


def test_star_view_row_count(spark, tables):
    want = scalar(tables, "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
        SELECT COUNT(*) FROM fact f JOIN zones z ON f.pickup_zone_id = z.zone_id
        WHERE f.payment_type_id BETWEEN 1 AND 6""")
    assert reports.trip_star_view(spark, tables).count() == want


def test_not_null_check_finds_every_missing_rate_code(spark, tables):
    want = scalar(tables, "WITH " + CLEAN_TRIPS_SQL + " SELECT COUNT(*) FROM fact WHERE rate_code_id IS NULL")
    assert staging_jobs.not_null_check(spark, tables).count() == want


def test_row_filter_shows_exactly_manhattan_pickups(spark, tables):
    want = scalar(tables, "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """
        SELECT COUNT(*) FROM fact f WHERE EXISTS
          (SELECT 1 FROM zones z WHERE z.zone_id = f.pickup_zone_id AND z.borough = 'Manhattan')""")
    rows = governed_jobs.borough_row_filter(spark, tables)
    assert rows.count() == want
    assert rows.select("trip_id").distinct().count() == want


def test_delete_removes_only_airport_pickups(spark, tables):
    want = scalar(tables, "WITH " + CLEAN_TRIPS_SQL + " SELECT COUNT(*) FROM fact WHERE pickup_zone_id IS DISTINCT FROM 132")
    kept = layout_jobs.delete_trips_where(spark, tables)
    assert kept.count() == want and kept.filter(F.col("pickup_zone_id") == 132).count() == 0


def test_clustered_copy_keeps_every_row(spark, tables):
    copy = layout_jobs.clustered_fact_build(spark, tables)
    assert copy.count() == scalar(tables, "WITH " + CLEAN_TRIPS_SQL + " SELECT COUNT(*) FROM fact")
    assert copy.select("trip_id").distinct().count() == copy.count()


def test_point_lookup_returns_the_middle_trip(spark, tables):
    n = scalar(tables, "WITH " + CLEAN_TRIPS_SQL + " SELECT COUNT(*) FROM fact")
    assert [r.trip_id for r in layout_jobs.trip_point_lookup(spark, tables).collect()] == [n // 2]


def test_governed_views_and_counts_agree(spark, tables):
    view = governed_jobs.governed_trip_view(spark, tables)
    by_role = {r.role_name: r["count"] for r in view.groupBy("role_name").count().collect()}
    counts = {r.role_name: r.visible_rows for r in governed_jobs.governed_row_counts(spark, tables).collect()}
    assert by_role["ACCOUNTADMIN"] == by_role["DATA_ENGINEER"] == counts["ACCOUNTADMIN"] == 5000
    # The entitlement is stored in lower case, so the upper-cased role never matches it.
    assert counts["AUDITOR"] == 0 and "AUDITOR" not in by_role
    for role in ["ANALYST", "ANALYST_OUTER", "FINANCE"]:
        assert by_role.get(role, 0) == counts[role]
    assert counts["ANALYST"] + counts["ANALYST_QUEENS"] + counts["ANALYST_OUTER"] <= 5000
    masked = view.filter(F.col("role_name").isin("ANALYST", "ANALYST_OUTER")).select("driver_license").distinct().collect()
    assert [r.driver_license for r in masked] == ["MASKED"]

