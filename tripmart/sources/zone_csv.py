"""The taxi-zone lookup CSV: positional load into the zone dimension, rejects, and a seed load.

A CSV file is handled as a table of numbered text lines, so every parsed row keeps
its line number and rejected lines can be reported exactly. Fields are parsed by
Spark's own CSV parser (``from_csv``): commas inside double quotes do not split,
enclosing quotes are removed, and spaces around a field are trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FIELDS = "f1 STRING, f2 STRING, f3 STRING, f4 STRING, _malformed STRING"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as (line_no, line), numbering lines from 1 in file order.

    Lines are numbered per input split: one small aggregate counts lines per split,
    and a running sum over that tiny table gives each split's offset.
    """
    text = spark.read.text(path).select(
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    text = text.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_split").cast("bigint"), 33))
    counts = text.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_split",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return text.join(F.broadcast(offsets), "_split").select(
        (F.col("_offset") + F.col("_pos") + 1).alias("line_no"), "line"
    )


def _parsed_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Body lines (after the header, not blank) with their four fields and a reject reason."""
    body = lines.filter((F.col("line_no") > header_lines) & (F.length(F.trim(F.col("line"))) > 0))
    parsed = body.select("line_no", "line", F.from_csv(F.col("line"), _FIELDS, _CSV_OPTIONS).alias("r"))
    zone_id = F.trim(F.col("r.f1"))
    reason = (
        F.when(F.col("r._malformed").isNotNull(), F.lit("field_count"))
        .when(~zone_id.rlike(r"^[+-]?[0-9]+$") | zone_id.try_cast("bigint").isNull(), F.lit("bad_value"))
    )
    return parsed.select(
        "line_no",
        "line",
        zone_id.try_cast("bigint").alias("zone_id"),
        F.col("r.f2").alias("borough"),
        F.col("r.f3").alias("zone_name"),
        F.col("r.f4").alias("service_zone"),
        reason.alias("reason"),
    )


def zones_from_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """The zone dimension from the lookup CSV's numbered lines, bad lines skipped.

    Columns are taken by position: zone_id, borough, zone_name, service_zone. A repeated
    line gives repeated rows; ``N/A`` and ``Unknown`` are values, never NULL.
    """
    return (
        _parsed_lines(lines, header_lines)
        .filter(F.col("reason").isNull())
        .select("zone_id", "borough", "zone_name", "service_zone")
    )


#: The lookup file's header names, in lower case, and the zone dimension's columns.
SEED_NAMES = {"locationid": "zone_id", "borough": "borough", "zone": "zone_name", "service_zone": "service_zone"}


def zones_from_seed_lines(lines: DataFrame) -> DataFrame:
    """The zone dimension from the lookup CSV's numbered lines, its columns found by the names in line 1.

    Lines without four fields or without a whole number as id are left out, and don't change a column's type.
    """
    header = lines.where("line_no = 1").select(F.from_csv("line", _FIELDS, _CSV_OPTIONS).alias("r")).select("r.*").first()
    places = {SEED_NAMES.get((name or "").lower()): f"r.f{i}" for i, name in enumerate(header[:4] if header else [], 1)}
    if missing := [c for c in SEED_NAMES.values() if c not in places]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    fields = lines.where("line_no > 1").select(F.from_csv("line", _FIELDS, _CSV_OPTIONS).alias("r")).where("r._malformed is null")
    zone_id = F.trim(places["zone_id"])
    whole = F.when(zone_id.rlike(r"^[+-]?[0-9]+$"), zone_id).try_cast("bigint")
    return fields.select(whole.alias("zone_id"), *(F.col(places[c]).alias(c) for c in ("borough", "zone_name", "service_zone"))).where("zone_id is not null")


def zone_rejects(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Lines the zone load skips: 'field_count' (not four fields) or 'bad_value' (id not whole)."""
    return _parsed_lines(lines, header_lines).filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def load_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension from a lookup CSV file."""
    return zones_from_lines(read_text_lines(spark, path))


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """A lookup CSV loaded by its header names with inferred types; names lower-cased."""
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    return df.toDF(*[c.strip().lower() for c in df.columns])
