"""Declared data tests: uniqueness, not-null and referential integrity.

Each check returns the violating rows (empty means pass); ``run_checks`` reports
failure counts for a list of declared tests, one row per test, passing or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small, subset_of


def check_unique(df: DataFrame, col: str, count_col: str = "n_records") -> DataFrame:
    """Non-NULL values of ``col`` found in more than one row, with their row counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row with that ``pk``."""
    parent = broadcast_if_small(parent)
    keys = subset_of(parent, parent.select(F.col(pk).alias("_pk")).distinct())
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["_pk"], "left_anti")


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, count_col: str = "trips") -> DataFrame:
    """Each distinct orphan key of ``child.fk`` with how many child rows carry it."""
    return check_relationships(child, fk, parent, pk).groupBy(fk).agg(F.count(F.lit(1)).alias(count_col))


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    test: str  # 'unique', 'not_null' or 'relationships'
    parent: str | None = None
    parent_column: str | None = None


def run_checks(tables: dict[str, DataFrame], tests: list[DataTest]) -> DataFrame:
    """Failure counts of declared tests as (table_name, column_name, test, failures).

    unique counts distinct non-NULL values found more than once; not_null counts NULL
    rows; relationships counts child rows whose non-NULL key has no parent. The
    not-null and relationship tests of one table share a single pass over it.
    """
    spark = next(iter(tables.values())).sparkSession
    rows: list[DataFrame] = []
    for table in dict.fromkeys(t.table for t in tests):
        df = tables[table]
        single_pass, aggs = [], []
        for t in [t for t in tests if t.table == table]:
            if t.test == "unique":
                n = check_unique(df, t.column).agg(F.count(F.lit(1)).alias("failures"))
                rows.append(n.select(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"),
                                     F.lit(t.test).alias("test"), "failures"))
            elif t.test == "not_null":
                single_pass.append(t)
                aggs.append(F.count(F.when(F.col(t.column).isNull(), F.lit(1))))
            elif t.test == "relationships":
                key = f"_parent_{len(single_pass)}"
                source = broadcast_if_small(tables[t.parent])
                parent = subset_of(source, source.select(F.col(t.parent_column).alias(key)).distinct())
                df = df.join(parent, df[t.column] == parent[key], "left")
                single_pass.append(t)
                aggs.append(F.count(F.when(F.col(t.column).isNotNull() & F.col(key).isNull(), F.lit(1))))
            else:
                raise ValueError(f"unknown test {t.test!r}")
        if single_pass:
            counts = df.agg(*[a.alias(f"_f{i}") for i, a in enumerate(aggs)])
            stacked = F.array(*[
                F.struct(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"),
                         F.lit(t.test).alias("test"), F.col(f"_f{i}").alias("failures"))
                for i, t in enumerate(single_pass)
            ])
            rows.append(counts.select(F.inline(stacked)))
    if not rows:
        return spark.createDataFrame([], "table_name string, column_name string, test string, failures bigint")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# The twelve tests declared on the marts.
MART_TESTS = [
    DataTest("fct_trips", "trip_id", "unique"),
    DataTest("fct_trips", "trip_id", "not_null"),
    DataTest("fct_trips", "pickup_zone_id", "not_null"),
    DataTest("fct_trips", "pickup_zone_id", "relationships", "dim_zone", "zone_id"),
    DataTest("dim_zone", "zone_id", "unique"),
    DataTest("dim_zone", "zone_id", "not_null"),
    DataTest("dim_payment_type", "payment_type_id", "unique"),
    DataTest("dim_payment_type", "payment_type_id", "not_null"),
    DataTest("dim_rate_code", "rate_code_id", "unique"),
    DataTest("dim_rate_code", "rate_code_id", "not_null"),
    DataTest("dim_vendor", "vendor_id", "unique"),
    DataTest("dim_vendor", "vendor_id", "not_null"),
]
