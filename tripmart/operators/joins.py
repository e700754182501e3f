"""Join helpers: dimension joins that broadcast only a side of checked size.

A side is broadcast only when its size is bounded: either by construction (a fixed
list or a calendar of known length, marked with :func:`known_small`) or by a bounded
row count taken once with :func:`broadcast_if_small`. Subsets of a checked side
(filters, projections, distinct values) keep its bound, so they are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions and entitlement sets are broadcast only up to this many rows; beyond it
# the join falls back to Spark's shuffle join (and AQE may still pick a broadcast).
MAX_BROADCAST_ROWS = 1_000_000
_BOUNDED = "_tripmart_bounded"


def known_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint, for a side whose row count is bounded by construction."""
    out = F.broadcast(df)
    setattr(out, _BOUNDED, True)
    return out


def is_bounded(df: DataFrame) -> bool:
    return bool(getattr(df, _BOUNDED, False))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The row count is checked with a limited scan (at most ``max_rows + 1`` rows are
    counted), so the check stays cheap even when the side is unexpectedly large. A side
    already known to be small is returned as it is.
    """
    if is_bounded(df):
        return df
    n = df.limit(max_rows + 1).count()
    return known_small(df) if n <= max_rows else df


def subset_of(source: DataFrame, derived: DataFrame) -> DataFrame:
    """``derived`` (a filter, projection or distinct of ``source``), broadcast if ``source`` is bounded."""
    return known_small(derived) if is_bounded(source) else broadcast_if_small(derived)


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner") -> DataFrame:
    """Equality join of a fact to a dimension; NULL and unmatched keys drop out for inner joins."""
    d = broadcast_if_small(dim)
    return fact.join(d, fact[fk] == d[pk], how)


def semi_join_allowed(df: DataFrame, key: str, allowed: DataFrame, allowed_key: str) -> DataFrame:
    """Rows of ``df`` whose key is in ``allowed`` (an EXISTS test); never duplicates a row."""
    a = subset_of(allowed, allowed.select(F.col(allowed_key).alias("_allowed_key")).distinct())
    return df.join(a, df[key] == a["_allowed_key"], "left_semi")
