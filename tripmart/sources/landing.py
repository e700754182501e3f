"""Landed trip files: list them, peek at stored fields, and load them into the raw table.

Files are matched to the declared raw schema by column name, ignoring case. Files
may drift in layout (names, physical types, extra or missing columns), so each
distinct layout is read as its own scan, converted, and the scans are unioned:
no shuffle, one pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.columns import epoch_micros_to_timestamp
from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
# Epoch microseconds that map to years 0001-9999; anything else cannot be a timestamp.
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999
QUARANTINE_SCHEMA = "file_name string, failed_columns array<string>, original map<string, string>"
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_landing_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """One row per file in a landing folder: path, base name, size and modification time.

    Only file metadata is read; the binary content column is pruned away.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(
            F.col("path"),
            F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )


def file_paths(spark: SparkSession, source: str | list[str], pattern: str = "*.parquet") -> list[str]:
    """Paths of the files to load: a folder is listed, a list is taken as given."""
    if isinstance(source, (list, tuple)):
        return list(source)
    rows = list_landing_files(spark, source, pattern).select("path").orderBy("path").collect()
    return [r.path for r in rows]


def scan_field(spark: SparkSession, source: str | list[str], field: str, alias: str | None = None) -> DataFrame:
    """Read one stored field straight from landed Parquet files, without any conversion.

    The field is found by name ignoring case, so files that spell it differently can be
    mixed. Only that column is read from each file.
    """
    out = []
    for layout, paths in _group_by_layout(spark, file_paths(spark, source)).items():
        names = {name.lower(): name for name, _ in layout}
        if field.lower() not in names:
            continue
        out.append(spark.read.parquet(*paths).select(F.col(names[field.lower()]).alias(alias or field)))
    if not out:
        raise ValueError(f"no landed file has a field named {field!r}")
    return _union(out)


def scan_fields(spark: SparkSession, source: str | list[str], fields: list[str]) -> DataFrame:
    """Read several stored fields straight from landed files, matched by name ignoring case; no conversion.

    A field missing from a file's layout reads as NULL for that file's rows.
    """
    out = []
    for layout, paths in _group_by_layout(spark, file_paths(spark, source)).items():
        names = {name.lower(): name for name, _ in layout}
        cols = [F.col(f"`{names[f.lower()]}`").alias(f) if f.lower() in names else F.lit(None).alias(f) for f in fields]
        out.append(spark.read.parquet(*paths).select(*cols))
    if not out:
        raise ValueError("no landed file to read")
    return _union(out)


def _group_by_layout(spark: SparkSession, paths: list[str]) -> dict[tuple, list[str]]:
    """Group files by their footer schema (names and physical types)."""
    return {key: files for key, (_, files) in _layouts(spark, paths).items()}


# Up to this many files, footers are read on the driver; beyond it, inside Spark tasks.
DRIVER_FOOTER_LIMIT = 32


def _layouts(spark: SparkSession, paths: list[str]) -> dict[tuple, tuple[T.StructType, list[str]]]:
    """Files grouped by footer schema: layout key -> (Spark schema, files).

    A few files have their footers read on the driver. Many files are spread over Spark
    tasks that read only each file's footer with Arrow; the driver then infers one Spark
    schema per distinct layout, so the work on the driver follows the number of layouts,
    not the number of files.
    """
    if len(paths) > DRIVER_FOOTER_LIMIT:
        by_footer = _footer_groups_in_tasks(spark, paths)
        if by_footer is not None:
            groups: dict[tuple, tuple[T.StructType, list[str]]] = {}
            for files in by_footer.values():
                schema = spark.read.parquet(files[0]).schema
                key = tuple((f.name, f.dataType.simpleString()) for f in schema.fields)
                groups.setdefault(key, (schema, []))[1].extend(files)
            return groups

    def schema_of(path: str) -> T.StructType:
        return spark.read.parquet(path).schema

    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(schema_of, paths))
    groups = {}
    for path, schema in zip(paths, schemas):
        key = tuple((f.name, f.dataType.simpleString()) for f in schema.fields)
        groups.setdefault(key, (schema, []))[1].append(path)
    return groups


def _read_footer_layouts(batches):
    """Arrow footer schema of each file path in the batch (runs inside Spark tasks)."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        layouts = []
        for path in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
            schema = pq.read_schema(inner, filesystem=fs)
            layouts.append("|".join(f"{f.name}:{f.type}" for f in schema))
        yield pdf.assign(layout=layouts)


def _footer_groups_in_tasks(spark: SparkSession, paths: list[str]) -> dict[str, list[str]] | None:
    """Footer layout -> files, with footers read inside Spark tasks; None where Arrow cannot open the paths."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    try:
        rows = files.mapInPandas(_read_footer_layouts, "path string, layout string").collect()
    except Exception:
        return None
    groups: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: r.path):
        groups.setdefault(r.layout, []).append(r.path)
    return groups


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _whole_number(src: Column, src_type: T.DataType) -> Column:
    """A fractional or text value as bigint, rounded half away from zero; NULL if it is no number or out of range.

    Nine decimals of a text are enough: the first one decides the rounding.
    """
    if isinstance(src_type, T.StringType):
        src = F.regexp_extract(_plain_number(src), r"^[+-]?[0-9]*\.?[0-9]{0,9}", 0).try_cast("decimal(38,9)")
    return F.round(src, 0).try_cast("bigint")


def _plain_number(text: Column) -> Column:
    """The text without surrounding spaces if it is a plain decimal number, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), trimmed)


def _convert(src: Column, src_type: T.DataType, name: str, target: T.DataType) -> tuple[Column, bool]:
    """Convert one stored column to its declared type.

    Returns the expression (NULL where the value cannot be cast) and whether the
    conversion can fail at all; widening casts cannot, so their columns stay out of
    the reject check and column pruning still reaches the scan.
    """
    if name in TIMESTAMP_COLUMNS:
        if isinstance(src_type, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            return src.cast("timestamp_ntz"), False
        micros = src.cast("bigint") if isinstance(src_type, T.IntegralType) else _whole_number(src, src_type)
        return F.when((micros >= _MIN_MICROS) & (micros <= _MAX_MICROS), epoch_micros_to_timestamp(micros)), True
    if isinstance(target, T.LongType):
        if isinstance(src_type, T.IntegralType):
            return src.cast("bigint"), False
        return _whole_number(src, src_type), True
    if isinstance(target, T.DoubleType):
        if isinstance(src_type, T.NumericType):
            return src.cast("double"), False
        number = _plain_number(src).try_cast("double")
        return F.when(F.abs(number) < float("inf"), number), True
    if isinstance(target, T.StringType):
        return src.cast("string"), False
    return src.try_cast(target), True


def trip_conversions(df: DataFrame) -> tuple[list[Column], list[Column]]:
    """Raw-schema columns for one layout's scan, and a failure test per column that can fail."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols, failures = [], []
    for name, target in RAW_TRIP_COLUMNS:
        field = by_lower.get(name)
        if field is None:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        src = F.col(f"`{field.name}`")
        value, can_fail = _convert(src, field.dataType, name, target)
        cols.append(value.alias(name))
        if can_fail:
            failures.append(F.when(src.isNotNull() & value.isNull(), F.lit(name)))
    return cols, failures


def convert_trip_frame(df: DataFrame) -> DataFrame:
    """Raw-schema rows from a DataFrame in any trip-file layout, skipping rows whose casts fail."""
    cols, failures = trip_conversions(df)
    ok = F.lit(True)
    for f in failures:
        ok = ok & f.isNull()
    return df.filter(ok).select(*cols)


def _rejected_rows(df: DataFrame) -> DataFrame:
    cols, failures = trip_conversions(df)
    errors = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array().cast("array<string>")
    return df.select(F.col("_metadata.file_name").alias("file_name"), errors.alias("_errors")).filter(
        F.size("_errors") > 0
    )


def _layout_scans(spark: SparkSession, source: str | list[str]) -> list[DataFrame]:
    paths = file_paths(spark, source)
    return [spark.read.schema(schema).parquet(*files) for schema, files in _layouts(spark, paths).values()]


def load_raw_trips(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Rows of every landed file in the raw schema, skipping rows with a value that cannot be cast."""
    scans = _layout_scans(spark, source)
    if not scans:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    return _union([convert_trip_frame(df) for df in scans])


def load_rejects(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """The rows a raw load skips, per file and failed column, with how many rows failed."""
    scans = _layout_scans(spark, source)
    if not scans:
        return spark.createDataFrame([], "file_name string, column_name string, rejected_rows bigint")
    return (
        _union([_rejected_rows(df) for df in scans])
        .select("file_name", F.explode("_errors").alias("column_name"))
        .groupBy("file_name", "column_name")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def load_check(raw: DataFrame) -> DataFrame:
    """Row count and the earliest and latest pickup of a raw trip table, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )


def _set_aside(df: DataFrame) -> DataFrame:
    """The rows of one layout that a raw load skips, as they are stored: file, failed columns and all values as text."""
    _, failures = trip_conversions(df)
    errors = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array().cast("array<string>")
    values = F.create_map(*(c for name in df.columns for c in (F.lit(name), F.col(f"`{name}`").cast("string"))))
    return df.select(F.col("_metadata.file_name").alias("file_name"), errors.alias("failed_columns"), values.alias("original")).where(F.size("failed_columns") > 0)


def load_with_quarantine(spark: SparkSession, source: str | list[str], raw_path: str, quarantine_path: str) -> None:
    """Replace the table at ``raw_path`` with the rows that convert, and that at ``quarantine_path`` with the others.

    The number of skipped rows is observed while loading, so only layouts that have any are read again.
    """
    scans, loads, skipped = _layout_scans(spark, source), [], []
    for scan in scans:
        cols, failures = trip_conversions(scan)
        failed = F.coalesce(*failures).isNotNull() if failures else F.lit(False)
        skipped.append(Observation())
        loads.append(scan.select(*cols, failed.alias("_failed")).observe(skipped[-1], F.count_if("_failed").alias("rows")).where("not _failed").drop("_failed"))
    (_union(loads) if loads else spark.createDataFrame([], RAW_TRIP_SCHEMA)).write.mode("overwrite").option("compression", "zstd").parquet(raw_path)
    aside = [_set_aside(scan) for scan, seen in zip(scans, skipped) if seen.get["rows"]]
    (_union(aside) if aside else spark.createDataFrame([], QUARANTINE_SCHEMA)).write.mode("overwrite").parquet(quarantine_path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as a Parquet table (replace or append) and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_of(raw_path: str) -> str:
    """Where loads into the raw table at ``raw_path`` put the rows they can't convert."""
    return f"{raw_path.rstrip('/')}_quarantine"


def files_of(raw_path: str) -> str:
    """Where top-ups of the raw table at ``raw_path`` note which files each batch held."""
    return f"{raw_path.rstrip('/')}_files"


def reload_raw_trips(spark: SparkSession, source: str | list[str], raw_path: str) -> DataFrame:
    """Empty the raw table and its quarantine and load every landed file again, loaded before or not."""
    load_with_quarantine(spark, source, raw_path, quarantine_of(raw_path))
    return read_raw_table(spark, raw_path)


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by loads and top-ups, in the declared schema."""
    df = spark.read.schema(RAW_TRIP_SCHEMA).parquet(raw_path)
    return df.select([n for n, _ in RAW_TRIP_COLUMNS])


def read_raw_batches(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by top-ups, with ``load_batch``, the batch that loaded each row."""
    return spark.read.schema(T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("load_batch", T.LongType())])).parquet(raw_path)


def read_quarantine(spark: SparkSession, raw_path: str) -> DataFrame:
    """``file_name, failed_columns, original`` of the rows set aside by loads into the raw table at ``raw_path``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_of(raw_path)).select("file_name", "failed_columns", "original")


def start_landing_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    take: Callable[[list[str], int], None],
    pattern: str = "*.parquet",
    max_files_per_batch: int = 64,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Call ``take(paths, batch_id)`` for the files that land, each once, whatever their layout and modification time.

    ``checkpoint`` records by name which files were taken. A batch stopped midway is taken again with the
    same id and files, so ``take`` must replace what it wrote for that id. Without a trigger the stream ends when
    all landed files are taken.
    """
    new_files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_batch)
        # By default files a week older than the newest are passed over, and late files often are.
        .option("maxFileAge", "36500d")
        .option("fileNameOnly", "true")
        .load(landing)
        .select("path")
    )

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        if paths := [r.path for r in batch.select("path").collect()]:
            take(paths, batch_id)

    writer = new_files.writeStream.foreachBatch(take_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _raw_batch_loader(spark: SparkSession, raw_path: str) -> Callable[[list[str], int], None]:
    def load(paths: list[str], batch_id: int) -> None:
        load_with_quarantine(spark, paths, f"{raw_path}/load_batch={batch_id}", f"{quarantine_of(raw_path)}/load_batch={batch_id}")
        # Noted last, so that every noted batch is complete.
        names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "file_name string")
        names.write.mode("overwrite").parquet(f"{files_of(raw_path)}/load_batch={batch_id}")

    return load


def start_raw_load(spark: SparkSession, landing: str, raw_path: str, checkpoint: str, max_files_per_batch: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Load files of any layout into the raw table as they land; rows that can't be converted go to its quarantine.

    Every landed row ends in one of the two, also after a stop and restart: each micro-batch has its own
    folder ``load_batch=<id>`` in both tables, which a repeated batch replaces.
    """
    return start_landing_stream(spark, landing, checkpoint, _raw_batch_loader(spark, raw_path), max_files_per_batch=max_files_per_batch, trigger=trigger)


def topup_raw_trips(spark: SparkSession, landing: str, raw_path: str, checkpoint: str, pattern: str = "*.parquet", max_files_per_batch: int = 64) -> int:
    """Append to the raw table only the landed files not loaded before; returns the new files' count."""
    load, taken = _raw_batch_loader(spark, raw_path), []

    def take(paths: list[str], batch_id: int) -> None:
        load(paths, batch_id)
        taken.extend(paths)

    start_landing_stream(spark, landing, checkpoint, take, pattern, max_files_per_batch).awaitTermination()
    return len(taken)
