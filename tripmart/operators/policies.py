"""Policies stored beside a table, so that a reader names only the table and its role.

A policy says which column holds the pickup zone, which columns are masked, and where the zones and the role map are. The role map is
kept in versions: a change writes a new one and never touches the governed table, and a read that has begun keeps the version it found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.governance import governed_view
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.tables import table_exists

_POLICY = "zone_column string, masked array<string>, zones_path string, role_map_path string"
_ROLE_MAP = "role_name string, borough string"


def policy_of(table_path: str) -> str:
    """Where the policy of the table at ``table_path`` is stored."""
    return f"{table_path.rstrip('/')}_policy"


def bind_policy(
    spark: SparkSession, table_path: str, zones_path: str, role_map_path: str, zone_column: str = "pickup_zone_id", masked: tuple[str, ...] = ()
) -> None:
    """Store the borough row policy and the column masks beside a table, in place of an earlier policy."""
    policy = spark.createDataFrame([(zone_column, list(masked), zones_path, role_map_path)], _POLICY)
    policy.coalesce(1).write.mode("overwrite").parquet(policy_of(table_path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    if not table_exists(spark, path):
        return []
    # One row a version; the map itself isn't read.
    return sorted(r.version for r in spark.read.schema(f"{_ROLE_MAP}, version int").parquet(path).select("version").distinct().collect())


def read_role_map(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of the role-to-borough map."""
    return spark.read.schema(_ROLE_MAP).parquet(f"{path}/version={_versions(spark, path)[-1]}")


def write_role_map(spark: SparkSession, path: str, entries: DataFrame) -> None:
    """Make ``entries`` the latest version of the role map; they may be derived from the earlier one."""
    version = max(_versions(spark, path), default=0) + 1
    # One file appears at once, so no reader sees half a version.
    entries.select("role_name", "borough").coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")


def change_entitlements(spark: SparkSession, path: str, grant: list[tuple[str, str]] = (), revoke: list[tuple[str, str]] = ()) -> None:
    """Add (role, borough) entries to the role map and remove every row of others."""
    entries = read_role_map(spark, path)
    for role, borough in revoke:
        entries = entries.where(~(F.col("role_name").eqNullSafe(F.lit(role)) & F.col("borough").eqNullSafe(F.lit(borough))))
    if grant:
        entries = entries.unionByName(spark.createDataFrame(list(grant), _ROLE_MAP))
    write_role_map(spark, path, entries)


def read_governed(spark: SparkSession, table_path: str, role: str) -> DataFrame:
    """The table at ``table_path`` as ``role`` may read it now; a table without a policy is refused."""
    if not table_exists(spark, policy_of(table_path)):
        raise PermissionError(f"no policy is bound to {table_path}")
    policy = spark.read.schema(_POLICY).parquet(policy_of(table_path)).first()
    roles, zones = read_role_map(spark, policy.role_map_path), spark.read.parquet(policy.zones_path)
    return governed_view(spark.read.parquet(table_path), role, broadcast_if_small(roles), broadcast_if_small(zones), policy.zone_column, tuple(policy.masked))
