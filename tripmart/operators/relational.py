"""Small relational building blocks: equality filters, previews, total orders and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.reporting import star_view


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (a number, string or date); pushed into Parquet scans."""
    return df.filter(F.col(col) == F.lit(value))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Up to n rows; with ``order_by`` the first n in that order (top-k, never a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sort_rows(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """A total order on (column, 'asc' | 'desc') keys; NULLs sort as the largest value either way."""
    cols = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_first() for c, d in keys]
    return df.orderBy(*cols)


def star_join(fact: DataFrame, dates: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """The fact joined to date, pickup zone and payment type by broadcast hash joins."""
    return star_view(fact, dates, zones, payments)
