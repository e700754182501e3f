"""Column masks, role-based row filters and the sampled secure extract.

Policies are table operations, applied to every read of a governed table before the
reader's own filters, joins and counts. They shape per-role views and extracts;
access control over the underlying files belongs to the deployment.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import synthetic_number
from tripmart.operators.joins import broadcast_if_small, known_small, semi_join_allowed, subset_of

# Roles that see every row and every unmasked value.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "DATA_ENGINEER")
MASK_TOKEN = "MASKED"
# The literal entitlement the role map starts with.
DEFAULT_ROLE_MAP = [("ANALYST", "Manhattan")]


def normalize_role(role: str) -> str:
    return role.upper()


def is_privileged(role: str, privileged=PRIVILEGED_ROLES) -> bool:
    return normalize_role(role) in privileged


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly min(n, count) rows, each with equal chance, reproducible for a seed.

    Every row gets a seeded hash of its key; the sample is the n rows with the smallest
    (hash, key). Hashes are uniform, so the n smallest lie below a cut-off that keeps
    about n rows plus a safety margin: rows are filtered against that cut-off on the
    executors, and only the few survivors are sorted. If too few survive, the cut-off
    widens and the filter runs again, so the result is always exactly the n smallest.
    """
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    total = df.count()
    if total <= n:
        return df
    unit = (F.shiftright(rank, 11).cast("double") + F.lit(2.0 ** 52)) / F.lit(2.0 ** 53)
    frac = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
    while True:
        candidates = df.filter(unit < F.lit(frac)) if frac < 1.0 else df
        if frac >= 1.0 or candidates.count() >= n:
            return candidates.orderBy(rank, F.col(key)).limit(n)
        frac = min(1.0, frac * 2)


def secure_extract(fact: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A sample of five fact columns plus a fabricated driver license 'DL-' + 1000000..9999999."""
    license_no = synthetic_number("trip_id", seed, 1_000_000, 9_999_999, salt="driver_license")
    return sample_rows(fact, n, "trip_id", seed).select(
        "trip_id",
        "pickup_zone_id",
        "payment_type_id",
        "fare_amount",
        "total_amount",
        F.concat(F.lit("DL-"), license_no.cast("string")).alias("driver_license"),
    )


def mask_column(df: DataFrame, col: str, role: str, privileged=PRIVILEGED_ROLES, token: str = MASK_TOKEN) -> DataFrame:
    """Privileged roles see ``col``; every other role sees ``token``, also in place of NULL."""
    if is_privileged(role, privileged):
        return df
    return df.withColumn(col, F.lit(token))


def role_map(spark, entitlements: DataFrame | None = None, literal=DEFAULT_ROLE_MAP) -> DataFrame:
    """The role-to-borough map: its literal rows followed by the appended entitlement rows, unchanged."""
    base = spark.createDataFrame(literal, "role_name string, borough string")
    if entitlements is None:
        return known_small(base)
    return base.unionByName(entitlements.select("role_name", "borough"))


def allowed_zones(role: str, roles: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids in the boroughs mapped to ``role`` (role upper-cased, map entries compared exactly)."""
    roles, zones = broadcast_if_small(roles), broadcast_if_small(zones)
    mapped = subset_of(roles, roles.filter(F.col("role_name") == F.lit(normalize_role(role))).select("borough").distinct())
    return subset_of(zones, zones.join(mapped, "borough", "left_semi").select("zone_id"))


def filter_rows_for_role(
    df: DataFrame, zone_col: str, role: str, roles: DataFrame, zones: DataFrame, privileged=PRIVILEGED_ROLES
) -> DataFrame:
    """Rows visible to ``role``: all for privileged roles, else rows whose zone lies in a mapped borough."""
    if is_privileged(role, privileged):
        return df
    return semi_join_allowed(df, zone_col, allowed_zones(role, roles, zones), "zone_id")


def governed_view(
    df: DataFrame,
    role: str,
    roles: DataFrame,
    zones: DataFrame,
    zone_col: str = "pickup_zone_id",
    masked: tuple[str, ...] = ("driver_license",),
) -> DataFrame:
    """``df`` as ``role`` may read it: the row policy first, then the column masks."""
    out = filter_rows_for_role(df, zone_col, role, roles, zones)
    for c in masked:
        if c in out.columns:
            out = mask_column(out, c, role)
    return out


def distinct_boroughs(trips: DataFrame, zones: DataFrame, zone_col: str = "pickup_zone_id") -> DataFrame:
    """Distinct pickup boroughs of ``trips`` (inner join to zones)."""
    zones = broadcast_if_small(zones)
    z = subset_of(zones, zones.select(F.col("zone_id").alias("_zid"), "borough"))
    return trips.select(zone_col).join(z, F.col(zone_col) == z["_zid"]).select("borough").distinct()
