"""Jobs publishing the governed extract and proving what each role can read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reporting as R
from tripmart.operators.governance import (
    distinct_boroughs,
    filter_rows_for_role,
    governed_view,
    mask_column,
    normalize_role,
    role_map,
)
from tripmart.operators.joins import broadcast_if_small, known_small
from tripmart.operators.policies import bind_policy, change_entitlements, read_governed, read_role_map
from tripmart.plans.builds import Warehouse, build_fact, build_secure, build_staging, built_fact, role_boroughs
from tripmart.plans.inputs import CLEAN_TRIPS_SQL, ZONE_LINES_SQL, fact_rows, raw_trips, zones
from tripmart.session import new_workspace, shared_root


def checked_role_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role map (literal entry plus entitlements), its size checked once for broadcasting."""
    return broadcast_if_small(role_map(spark, role_boroughs(spark, tables_dir)))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _published_extract(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(new_workspace(spark, "secure"))
    build_staging(spark, wh, raw_trips(spark, tables_dir))
    fact = build_fact(spark, wh)
    wh.write(zones(spark, tables_dir), "marts", "dim_zone")
    return wh, build_secure(spark, wh, fact, role_boroughs(spark, tables_dir))["trips_secure"]


def _roles(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return broadcast_if_small(read_role_map(spark, wh.path("marts", "role_borough_map")))


def secure_trip_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled extract with its fabricated license column, as a privileged role reads it."""
    wh, _ = _published_extract(spark, tables_dir)
    return read_governed(spark, wh.path("marts", "trips_secure"), "ACCOUNTADMIN")


def visible_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough, each once even if its zone row is repeated; trips of unknown zones are left out."""
    named = zones.where("borough is not null").select(F.col("zone_id").alias("pickup_zone_id"), "borough").distinct()
    return trips.join(named, "pickup_zone_id").groupBy("borough").agg(F.count("*").alias("trips"))


def stored_policy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible trips per role and borough before and after a change of entitlements, read from the same stored fact."""
    wh, _ = _published_extract(spark, tables_dir)
    fact, roles, zone_path = wh.path("marts", "fct_trips"), wh.path("marts", "role_borough_map"), wh.path("marts", "dim_zone")
    bind_policy(spark, fact, zone_path, roles)

    def phase(name: str) -> DataFrame:
        counts = [
            visible_by_borough(read_governed(spark, fact, role), spark.read.parquet(zone_path)).select(F.lit(name).alias("phase"), F.lit(role).alias("role_name"), "borough", "trips")
            for role in ("ACCOUNTADMIN", "ANALYST", "ANALYST_OUTER", "PLANNER")
        ]
        return _union(counts)

    before = phase("before")
    change_entitlements(spark, roles, grant=[("ANALYST", "Queens")], revoke=[("ANALYST_OUTER", "Bronx")])
    return before.unionByName(phase("after"))


def license_masking(spark: SparkSession, tables_dir: str, role: str = "ANALYST") -> DataFrame:
    """The extract's license column as ``role`` sees it (masked unless privileged); no rows removed."""
    _, extract = _published_extract(spark, tables_dir)
    return mask_column(extract, "driver_license", role).select("trip_id", "driver_license")


def borough_row_filter(spark: SparkSession, tables_dir: str, role: str = "ANALYST") -> DataFrame:
    """Fact rows ``role`` may see: pickups in its mapped boroughs (all rows for privileged roles)."""
    fact = built_fact(spark, tables_dir)
    roles = checked_role_map(spark, tables_dir)
    return filter_rows_for_role(fact, "pickup_zone_id", role, roles, zones(spark, tables_dir)).select(
        "trip_id", "pickup_zone_id", "payment_type_id", "fare_amount", "total_amount"
    )


GOVERNED_ROLES = ["ACCOUNTADMIN", "DATA_ENGINEER", "ANALYST", "ANALYST_OUTER", "FINANCE", "auditor"]


def governed_trip_view(spark: SparkSession, tables_dir: str, roles: list[str] | None = None) -> DataFrame:
    """The extract as each role may read it, one governed table per role, stacked with the role name."""
    wh, extract = _published_extract(spark, tables_dir)
    rmap, z = _roles(spark, wh), zones(spark, tables_dir)
    views = []
    for role in roles or GOVERNED_ROLES:
        view = wh.write(governed_view(extract, role, rmap, z), "governed", normalize_role(role).lower())
        views.append(view.select(F.lit(normalize_role(role)).alias("role_name"), *extract.columns))
    return _union(views)


COUNTED_ROLES = ["ACCOUNTADMIN", "DATA_ENGINEER", "ANALYST", "ANALYST_QUEENS", "ANALYST_OUTER", "FINANCE", "PLANNER", "auditor"]


def governed_row_counts(spark: SparkSession, tables_dir: str, roles: list[str] | None = None) -> DataFrame:
    """Extract rows each role can read (0 allowed), proving restricted roles see fewer.

    Every role's governed view is stacked into one table and counted in a single
    aggregation; roles that see nothing still get a row, with 0.
    """
    wh, extract = _published_extract(spark, tables_dir)
    rmap, z = _roles(spark, wh), zones(spark, tables_dir)
    names = [normalize_role(r) for r in roles or COUNTED_ROLES]
    visible = _union([
        governed_view(extract, role, rmap, z).select(F.lit(normalize_role(role)).alias("role_name"))
        for role in roles or COUNTED_ROLES
    ]).groupBy("role_name").agg(F.count(F.lit(1)).alias("visible_rows"))
    listed = known_small(spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "role_name string"))
    return listed.join(visible, "role_name", "left").select(
        "role_name", F.coalesce(F.col("visible_rows"), F.lit(0)).cast("bigint").alias("visible_rows")
    )


BOROUGH_ROLES = ["ACCOUNTADMIN", "ANALYST", "ANALYST_OUTER", "PLANNER", "FINANCE"]


def visible_boroughs(spark: SparkSession, tables_dir: str, roles: list[str] | None = None) -> DataFrame:
    """Distinct pickup boroughs of the fact rows each role can see.

    Which boroughs a role sees depends only on which pickup zones carry trips, so the
    fact is reduced once to its distinct pickup zones (partial aggregation keeps the
    shuffle to at most one row per zone per task). That small result is checkpointed to
    the shared checkpoint folder, so every role's policy runs on it without the optimizer
    pushing each role's filter back into its own scan of the fact.
    """
    shared_root(spark)
    used_zones = fact_rows(spark, tables_dir).select("pickup_zone_id").distinct().checkpoint(eager=True)
    rmap, z = checked_role_map(spark, tables_dir), zones(spark, tables_dir)
    return _union([
        distinct_boroughs(filter_rows_for_role(used_zones, "pickup_zone_id", role, rmap, z), z).select(
            F.lit(normalize_role(role)).alias("role_name"), "borough"
        )
        for role in roles or BOROUGH_ROLES
    ])


def governed_zone_revenue(spark: SparkSession, tables_dir: str, role: str = "ANALYST_OUTER") -> DataFrame:
    """Zone revenue as ``role`` sees it: the row policy applied before the aggregation."""
    rmap, z = checked_role_map(spark, tables_dir), zones(spark, tables_dir)
    visible = filter_rows_for_role(fact_rows(spark, tables_dir), "pickup_zone_id", role, rmap, z)
    return R.bi_zone_revenue(visible, z)


# DuckDB SQL stating what the role-scoped reports return.
def _visible_branch(role: str) -> str:
    if role in ("ACCOUNTADMIN", "DATA_ENGINEER"):
        return f"SELECT '{role}' AS role_name, pickup_zone_id FROM fact"
    return (
        f"SELECT '{role}' AS role_name, f.pickup_zone_id FROM fact f WHERE EXISTS (SELECT 1 FROM role_map m "
        f"JOIN zones z ON z.borough = m.borough WHERE m.role_name = '{role}' AND z.zone_id = f.pickup_zone_id)"
    )


_ROLE_MAP_CTE = """,
role_map AS (SELECT 'ANALYST' AS role_name, 'Manhattan' AS borough UNION ALL SELECT role_name, borough FROM role_boroughs),
visible AS (
""" + "\nUNION ALL\n".join(_visible_branch(r) for r in ["ACCOUNTADMIN", "ANALYST", "ANALYST_OUTER", "PLANNER", "FINANCE"]) + """
)"""

VISIBLE_BOROUGHS_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + _ROLE_MAP_CTE + """
SELECT DISTINCT v.role_name, z.borough FROM visible v JOIN zones z ON v.pickup_zone_id = z.zone_id"""

ANALYST_OUTER_ZONE_REVENUE_SQL = "WITH " + CLEAN_TRIPS_SQL + "," + ZONE_LINES_SQL + """,
role_map AS (SELECT 'ANALYST' AS role_name, 'Manhattan' AS borough UNION ALL SELECT role_name, borough FROM role_boroughs),
seen AS (
  SELECT * FROM fact f WHERE EXISTS (SELECT 1 FROM role_map m JOIN zones z ON z.borough = m.borough
                                     WHERE m.role_name = 'ANALYST_OUTER' AND z.zone_id = f.pickup_zone_id)
)
SELECT z.borough, z.zone_name, COUNT(*) AS trips, SUM(s.total_c) / 100.0 AS revenue
FROM seen s JOIN zones z ON s.pickup_zone_id = z.zone_id GROUP BY z.borough, z.zone_name"""
