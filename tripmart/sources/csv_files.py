"""Generic CSV loads: by position with a declared schema, keeping or reporting bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BAD = "_corrupt_record"


def _reader(spark: SparkSession, schema: T.StructType, header: bool):
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _BAD)
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """A CSV file read by position into ``schema``: one header line skipped, quotes removed, spaces trimmed.

    A value that does not fit its column fails the load (as a declared-schema load should).
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_skip_bad_rows(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """The good rows of a CSV file, and the skipped ones as raw text.

    A row is bad when its field count differs from the schema or a value cannot be cast.
    """
    with_bad = T.StructType(list(schema.fields) + [T.StructField(_BAD, T.StringType())])
    rows = _reader(spark, with_bad, header).csv(path)
    # Both tests read every column (the length condition is always true): a parse pruned to
    # fewer columns misses short rows, and Spark will not scan a CSV for its corrupt-record
    # column alone.
    every = F.length(F.concat_ws("", F.col(_BAD), *[F.col(f.name).cast("string") for f in schema.fields])) >= 0
    good = rows.filter(F.col(_BAD).isNull() & every).drop(_BAD)
    bad = rows.filter(F.col(_BAD).isNotNull() & every).select(F.col(_BAD).alias("line"))
    return good, bad
