import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tripmart.operators import reporting as R
from tripmart.operators.layout import cluster_table, point_lookup, pruning_report
from tripmart.plans import builds, dashboard_jobs, governed_jobs, layout_jobs, reports, staging_jobs, usage_jobs
from tripmart.streaming.trips import read_daily_report, start_cleaning, start_daily_report


def test_clustering_keeps_rows_and_prunes(spark, tmp):
    df = spark.range(0, 20000, numPartitions=4).select((F.col("id") * 7 % 200).alias("zone"), F.col("id").alias("trip_id"))
    df.write.parquet(f"{tmp}/plain")
    c = cluster_table(df, ["zone"], f"{tmp}/clustered", bloom_columns=("trip_id",), min_files=20)
    assert sorted(c.collect()) == sorted(df.collect())
    rep = {r.layout: r for r in pruning_report(spark, {"plain": f"{tmp}/plain", "clustered": f"{tmp}/clustered"}, "zone", 13).collect()}
    assert rep["plain"].candidate_files == rep["plain"].total_files
    assert rep["clustered"].candidate_files <= 2 < rep["clustered"].total_files
    assert [r.trip_id for r in point_lookup(spark, f"{tmp}/clustered", "trip_id", 777).collect()] == [777]


def landing(tmp, sf_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = f"{tmp}/landing"
    os.makedirs(folder)
    table = pq.read_table(f"{sf_dir}/trip_records.parquet")
    for name in sorted(set(table.column("source_file").to_pylist()))[:4]:
        pq.write_table(table.filter(pc.equal(table.column("source_file"), name)), f"{folder}/{name}")
    return folder


def test_streams_survive_a_stop_and_restart(spark, tmp, sf01):
    from tripmart.operators.staging import clean_trips
    from tripmart.sources.landing import load_raw_trips

    folder = landing(tmp, sf01)
    q = start_cleaning(spark, folder, f"{tmp}/stg", f"{tmp}/ck1", files_per_batch=1, trigger={"processingTime": "1 second"})
    for _ in range(240):
        if q.recentProgress or not q.isActive:
            break
        q.awaitTermination(0.5)
    q.stop()
    start_cleaning(spark, folder, f"{tmp}/stg", f"{tmp}/ck1", files_per_batch=1).awaitTermination()
    expected = clean_trips(load_raw_trips(spark, folder))
    got = spark.read.parquet(f"{tmp}/stg").drop("load_batch")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    start_daily_report(spark, folder, f"{tmp}/daily", f"{tmp}/ck2", files_per_batch=1, compact_every=3).awaitTermination()
    start_daily_report(spark, folder, f"{tmp}/daily", f"{tmp}/ck2", files_per_batch=1, compact_every=3).awaitTermination()
    assert os.path.isdir(f"{tmp}/daily/snapshots/batch=2")
    want = sorted(tuple(r) for r in R.bi_daily_trips(expected.withColumnRenamed("pickup_date", "date_key")).collect())
    assert sorted(tuple(r) for r in read_daily_report(spark, f"{tmp}/daily").collect()) == want


ORACLES = [
    (usage_jobs.warehouse_running_periods, usage_jobs.RUNNING_PERIODS_SQL),
    (reports.zone_pair_travel_times, reports.ZONE_PAIR_TIMES_SQL),
    (staging_jobs.trip_quality_report, staging_jobs.QUALITY_REPORT_SQL),
    (staging_jobs.trip_staging_build, staging_jobs.STAGING_SQL),
    (staging_jobs.quality_by_landing_file, staging_jobs.QUALITY_BY_FILE_SQL),
    (staging_jobs.zone_csv_rejects, staging_jobs.ZONE_REJECTS_SQL),
    (staging_jobs.landing_month_mismatch, staging_jobs.LANDING_MONTH_MISMATCH_SQL),
    (staging_jobs.resent_trip_copies, staging_jobs.RESENT_COPIES_SQL),
    (staging_jobs.trip_schema_drift_load, staging_jobs.SCHEMA_DRIFT_SQL),
    (reports.top_pickup_zones, reports.TOP_PICKUP_ZONES_SQL),
    (reports.monthly_zone_stats, reports.MONTHLY_AIRPORT_STATS_SQL),
    (reports.bi_trip_summary, reports.TRIP_SUMMARY_SQL),
    (layout_jobs.clustered_zone_stats, reports.MONTHLY_AIRPORT_STATS_SQL),
    (layout_jobs.fact_clone_branch, layout_jobs.BRANCH_COUNTS_SQL),
    (builds.mart_data_tests, builds.MART_TEST_RESULTS_SQL),
    (builds.reporting_marts_build, builds.REPORTING_COUNTS_SQL),
    (dashboard_jobs.kpi_totals, dashboard_jobs.KPI_TOTALS_SQL),
    (dashboard_jobs.borough_trip_forecast, dashboard_jobs.BOROUGH_TRIP_FORECAST_SQL),
    (governed_jobs.visible_boroughs, governed_jobs.VISIBLE_BOROUGHS_SQL),
    (usage_jobs.slowest_queries_7d, usage_jobs.SLOWEST_QUERIES_7D_SQL),
    (usage_jobs.budget_threshold_alerts, usage_jobs.BUDGET_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_its_sql(spark, data_dir, job, sql):
    for sf in ["sf0.01", "odd"]:
        tables = os.path.join(data_dir, sf)
        got = sorted((tuple(r) for r in job(spark, tables).collect()), key=repr)
        want = sorted(duck(tables, sql), key=repr)
        assert [tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in got] == [
            tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in want
        ]


def test_fact_ids_are_dense_and_follow_pickup(spark, sf01):
    fact = staging_jobs.fact_trips_build(spark, sf01)
    n = fact.count()
    stats = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).first()
    assert tuple(stats) == (1, n, n)
    bad = fact.alias("a").join(fact.alias("b"), F.col("a.trip_id") + 1 == F.col("b.trip_id")).filter(
        F.col("a.pickup_at") > F.col("b.pickup_at")
    )
    assert bad.count() == 0
