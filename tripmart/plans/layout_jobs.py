"""Jobs for layout tuning, table history and branches over the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import history as H
from tripmart.operators import reporting as R
from tripmart.operators.layout import cluster_table, point_lookup, pruning_report
from tripmart.operators.model import dim_payment_type
from tripmart.operators.quality import row_counts
from tripmart.plans.builds import Warehouse, build_fact, build_staging
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, raw_trips
from tripmart.session import new_workspace

AIRPORT_ZONE = 132


def _fact_in(spark: SparkSession, tables_dir: str, job: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(new_workspace(spark, job))
    build_staging(spark, wh, raw_trips(spark, tables_dir))
    return wh, build_fact(spark, wh)


def _clustered(spark: SparkSession, wh: Warehouse, fact: DataFrame, index: bool = False) -> DataFrame:
    # trip_id as a second key splits a hot zone over several files while keeping zone order.
    return cluster_table(
        fact,
        ["pickup_zone_id", "trip_id"],
        wh.path("marts", "fct_trips_clustered"),
        bloom_columns=("trip_id",) if index else (),
    )


def clustered_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rewritten ordered by pickup zone, as ``fct_trips_clustered``, read back."""
    wh, fact = _fact_in(spark, tables_dir, "clustered")
    return _clustered(spark, wh, fact)


def clustered_zone_stats(spark: SparkSession, tables_dir: str, zone_id: int = AIRPORT_ZONE) -> DataFrame:
    """Monthly airport-zone statistics on the clustered copy; the zone filter skips other files."""
    wh, fact = _fact_in(spark, tables_dir, "clustered_stats")
    return R.monthly_zone_stats(_clustered(spark, wh, fact), zone_id)


def trip_point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trip by id (the middle id) from the zone-ordered copy written with a trip-id bloom filter."""
    wh, fact = _fact_in(spark, tables_dir, "lookup")
    n = fact.count()
    _clustered(spark, wh, fact, index=True)
    return point_lookup(spark, wh.path("marts", "fct_trips_clustered"), "trip_id", n // 2).select(
        "trip_id", "date_key", "pickup_zone_id", "pickup_at", "fare_amount", "total_amount"
    )


def zone_pruning_report(spark: SparkSession, tables_dir: str, zone_id: int = AIRPORT_ZONE) -> DataFrame:
    """Files and bytes that could hold the airport zone, before and after clustering."""
    wh, fact = _fact_in(spark, tables_dir, "pruning")
    _clustered(spark, wh, fact)
    return pruning_report(
        spark,
        {"fct_trips": wh.path("marts", "fct_trips"), "fct_trips_clustered": wh.path("marts", "fct_trips_clustered")},
        "pickup_zone_id",
        zone_id,
    )


def delete_trips_where(spark: SparkSession, tables_dir: str, zone_id: int = AIRPORT_ZONE) -> DataFrame:
    """A copy of the fact after deleting the airport pickups, written as the new table state."""
    wh, fact = _fact_in(spark, tables_dir, "delete")
    kept = H.delete_where(fact, F.col("pickup_zone_id") == F.lit(zone_id))
    return wh.write(kept, "marts", "fct_trips_copy").select(
        "trip_id", "date_key", "pickup_zone_id", "payment_type_id", "fare_amount", "total_amount"
    )


def fact_clone_branch(spark: SparkSession, tables_dir: str, zone_id: int = AIRPORT_ZONE) -> DataFrame:
    """Branch the fact, delete the airport pickups from the branch only, and count both."""
    wh, fact = _fact_in(spark, tables_dir, "branch")
    branch = wh.path("marts", "fct_trips_clone")
    H.create_branch(spark, wh.path("marts", "fct_trips"), branch)
    H.delete_from_branch(spark, branch, f"pickup_zone_id = {int(zone_id)}")
    return row_counts({"fct_trips": wh.read(spark, "marts", "fct_trips"), "fct_trips_clone": H.read_branch(spark, branch)})


HISTORY_START = "2024-06-01 12:00:00"
HISTORY_DELETE = "2024-06-01 12:05:00"


def _payment_history(spark: SparkSession) -> DataFrame:
    hist = H.with_history(dim_payment_type(spark), HISTORY_START)
    return H.delete_with_history(hist, F.col("payment_type_id") > 3, HISTORY_DELETE)


def delete_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment-type dimension's history after deleting ids above 3; earlier states stay readable."""
    return Warehouse(new_workspace(spark, "history")).write(_payment_history(spark), "marts", "tt_demo")


def table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the history read 30 seconds before the delete, at it, and an hour after."""
    hist = Warehouse(new_workspace(spark, "as_of")).write(_payment_history(spark), "marts", "tt_demo")
    instants = ["2024-06-01 12:04:30", HISTORY_DELETE, "2024-06-01 13:05:00"]
    frames = [
        H.read_as_of(hist, ts).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(ts).cast("timestamp_ntz").alias("as_of"), "row_count"
        )
        for ts in instants
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB SQL stating what the history and branch jobs return.
PAYMENT_HISTORY_SQL = """SELECT CAST(payment_type_id AS BIGINT) AS payment_type_id, payment_type_desc, TIMESTAMP '2024-06-01 12:00:00' AS _valid_from,
       CASE WHEN payment_type_id > 3 THEN TIMESTAMP '2024-06-01 12:05:00' END AS _valid_to
FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
             (6, 'Voided trip')) t(payment_type_id, payment_type_desc)"""

PAYMENT_HISTORY_AS_OF_SQL = """SELECT as_of, CAST(row_count AS BIGINT) AS row_count FROM (VALUES (TIMESTAMP '2024-06-01 12:04:30', 6), (TIMESTAMP '2024-06-01 12:05:00', 3),
  (TIMESTAMP '2024-06-01 13:05:00', 3)) t(as_of, row_count)"""

BRANCH_COUNTS_SQL = "WITH " + CLEAN_TRIPS_SQL + """
SELECT 'fct_trips' AS table_name, COUNT(*) AS row_count FROM fact
UNION ALL SELECT 'fct_trips_clone', COUNT(*) FROM fact WHERE pickup_zone_id IS DISTINCT FROM 132"""
