"""Data-quality profiles of raw trips, computed in one pass each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ntz, percent_half_up
from tripmart.operators.staging import YEAR_END, YEAR_START, validity_condition


def quality_rules(start: str = YEAR_START, end: str = YEAR_END) -> list[tuple[str, Column]]:
    """The defect rules, in report order. A NULL in a compared column does not count, except for passengers."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return [
        ("zero_or_neg_distance", F.col("trip_distance") <= 0),
        ("negative_fare", F.col("fare_amount") < 0),
        ("negative_total", F.col("total_amount") < 0),
        ("zero_or_null_passengers", (F.col("passenger_count") == 0) | F.col("passenger_count").isNull()),
        ("dropoff_before_pickup", dropoff <= pickup),
        ("pickup_outside_range", (pickup < ntz(start)) | (pickup >= ntz(end))),
    ]


MEASURES = [
    "total_rows",
    "zero_or_neg_distance",
    "negative_fare",
    "negative_total",
    "zero_or_null_passengers",
    "dropoff_before_pickup",
    "pickup_outside_range",
]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def profile_quality(raw: DataFrame, by: list[str] | None = None, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Total rows and the rows breaking each rule, as one row (or one row per ``by`` group)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [_count_if(c).alias(n) for n, c in quality_rules(start, end)]
    return raw.groupBy(*by).agg(*aggs) if by else raw.agg(*aggs)


def profile_report(raw: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """The profile as a 'count' row and a 'pct_of_total' row (2 places, half up on the exact ratio)."""
    prof = profile_quality(raw, start=start, end=end)
    counts = F.struct(F.lit("count").alias("metric"), *[F.col(m).cast("double").alias(m) for m in MEASURES])
    pcts = F.struct(
        F.lit("pct_of_total").alias("metric"),
        F.lit(100.0).alias("total_rows"),
        *[percent_half_up(F.col(m), F.col("total_rows")).alias(m) for m in MEASURES[1:]],
    )
    return prof.select(F.inline(F.array(counts, pcts)))


def retention_summary(raw: DataFrame, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Raw and clean counts, rows dropped and the dropped percent, from one scan of the raw table.

    Clean rows are exactly the raw rows meeting the staging validity rule, so both
    counts come from the same pass.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("total_trips"), _count_if(validity_condition(start, end)).alias("clean_trips")
    ).select(
        "total_trips",
        "clean_trips",
        (F.col("total_trips") - F.col("clean_trips")).alias("dropped_trips"),
        percent_half_up(F.col("total_trips") - F.col("clean_trips"), F.col("total_trips")).alias("pct_dropped"),
    )


def column_range(df: DataFrame, col: str, lo: str = "min_value", hi: str = "max_value") -> DataFrame:
    """Smallest and largest value of a column, as one row (NULLs for empty input)."""
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per named table with its row count."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_month_mismatch(landed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landing file: rows whose pickup month differs from the month the file name carries.

    Monthly files are named ``..._YYYY-MM[...].parquet``; a row with a pickup in another
    month was filed late (or early). Rows without a pickup, and files whose name has no
    month, count as neither matching nor mismatched.
    """
    year_month = F.regexp_extract(F.col(file_col), r"(\d{4})-(\d{2})", 0)
    file_month = F.when(
        year_month != "",
        F.regexp_extract(F.col(file_col), r"(\d{4})-(\d{2})", 1).cast("int") * 100
        + F.regexp_extract(F.col(file_col), r"(\d{4})-(\d{2})", 2).cast("int"),
    )
    pickup = F.col("tpep_pickup_datetime")
    pickup_month = F.year(pickup) * 100 + F.month(pickup)
    known = file_month.isNotNull() & pickup_month.isNotNull()
    return landed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(known & (pickup_month == file_month)).alias("same_month_rows"),
        _count_if(known & (pickup_month < file_month)).alias("earlier_month_rows"),
        _count_if(known & (pickup_month > file_month)).alias("later_month_rows"),
    )


def resent_copies(raw: DataFrame) -> DataFrame:
    """Groups of raw rows that are exact copies of each other, with how many times each was sent.

    Grouping on every column with map-side partial aggregation: a group of copies holding
    even a large share of the rows is combined inside each task before the shuffle.
    """
    cols = raw.columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*cols, "copies")
    )
