"""Benchmark decontamination with DataFrame functions: find windows of test words in training texts.

Each benchmark item yields its runs of ten words. Any place where a training text repeats ten words
also holds, at a position divisible by five, five whole words of the item. So only every fifth
position is tested, against a small bit table of the benchmark's five-word runs; the windows around
what passes are compared with the exact test windows in a join. Each document stays one row until
it has a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.workspace import stored

WINDOW_WORDS = 10

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The bit table has 2**20 bits (128 KB) whatever the benchmark's size; a fuller table only lets more through to the join.
_TABLE_BITS = 20


def plain_words(text: Column) -> Column:
    """Words of a text in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _phrase(start: Column, width: int | Column) -> Column:
    """The words from 1-based ``start`` on, joined by spaces, A-Z lower-cased."""
    joined = F.array_join(F.slice("words", start, width), " ")
    return F.translate(joined, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _anchor_words(width: int | Column) -> int | Column:
    """Words so few that any ``width`` words in a row hold an aligned run of them."""
    return F.floor((width + 1) / 2).cast("int") if isinstance(width, Column) else (width + 1) // 2


def _table_bit(start: Column, width: int | Column) -> Column:
    return F.pmod(F.xxhash64(F.lower(F.array_join(F.slice("words", start, width), " "))), F.lit(1 << _TABLE_BITS))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``item_id, width, phrase, bits``: each run of ``size`` words of an item, or a shorter item whole.

    ``bits`` are the places in the bit table of the shorter runs inside the window. Items without
    words or without an id have no windows.
    """
    words = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words")).where("size(words) > 0")
    words = words.withColumn("width", F.least(F.lit(size), F.size("words"))).withColumn("anchor", _anchor_words(F.col("width")))
    windows = words.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)).alias("start"))
    anchors = F.sequence(F.col("start"), F.col("start") + F.col("width") - F.col("anchor"))
    bits = F.transform(anchors, lambda i: _table_bit(i, F.col("anchor")))
    return windows.select("item_id", "width", _phrase(F.col("start"), F.col("width")).alias("phrase"), bits.alias("bits")).distinct()


def _bit_table(windows: DataFrame) -> Column:
    """A constant array of longs in which every bit named by a window is set."""
    bits = windows.select(F.explode("bits").alias("bit")).select(F.shiftright("bit", 6).alias("cell"), (F.col("bit") % 64).cast("int").alias("bit"))
    table = ["0"] * (1 << (_TABLE_BITS - 6))
    for cell, value in bits.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)"))).collect():
        table[cell] = str(value)
    return F.split(F.lit(",".join(table)), ",").cast("array<long>")


def _suspects(width: int, table: Column) -> Column:
    """Starts and phrases of the windows of ``width`` words around aligned runs that the table knows."""
    anchor, count = _anchor_words(width), F.size("words")

    def known(i: Column) -> Column:
        bit = _table_bit(i, anchor)
        return F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

    anchors = F.filter(F.sequence(F.lit(1), count - anchor + 1, F.lit(anchor)), known)
    around = F.transform(anchors, lambda i: F.sequence(F.greatest(i - (width - anchor), F.lit(1)), F.greatest(F.least(i, count - width + 1), F.lit(1))))
    starts = F.array_distinct(F.flatten(around))
    found = F.transform(starts, lambda i: F.struct((i - 1).alias("start"), _phrase(i, width).alias("phrase")))
    return F.when(count >= width, found).otherwise(F.array().cast("array<struct<start:int,phrase:string>>"))


def find_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """One row per document: its columns, ``n_words``, ``hit_words`` (0-based positions) and ``items``.

    ``items`` are the sorted ids, as text, of the benchmark items with a window in the document.
    Null and empty texts have no words; input columns with the new names are replaced. The column
    ``text`` itself is left out; a struct field such as ``document.text`` keeps its struct.
    """
    spark = documents.sparkSession
    windows = stored(spark, benchmark_windows(benchmark, size), "windows")
    widths = [r.width for r in windows.select("width").distinct().collect()]
    table = _bit_table(windows)
    columns = [c for c in documents.columns if c not in ("n_words", "hit_words", "items", text)]
    document = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in columns))
    rows = stored(
        spark,
        documents.select(document.alias("kept"), plain_words(F.col(text)).alias("words")).select(
            F.monotonically_increasing_id().alias("row"),
            "kept",
            F.size("words").cast("long").alias("n_words"),
            F.concat(F.array().cast("array<struct<start:int,phrase:string>>"), *(_suspects(w, table) for w in widths)).alias("suspects"),
        ),
        "scanned",
    )
    hits = (
        rows.where("size(suspects) > 0")
        .select("row", F.explode("suspects").alias("suspect"))
        .select("row", "suspect.*")
        .join(windows.drop("bits"), "phrase")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "width")).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .select("row", "items", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.width - 1)))).alias("hit_words"))
    )
    return rows.join(hits, "row", "left").select(
        *(F.col(f"kept.`{c}`") for c in columns),
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _with_document(documents: DataFrame) -> DataFrame:
    return documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    hits = find_hits(_with_document(documents), benchmark, size, "document.text")
    return hits.where("size(items) = 0").select("document.*")


def remove_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``, together with the separators after its words."""
    hits = find_hits(_with_document(documents), benchmark, size, "document.text")
    text, separator = F.col("document.text"), SEPARATORS.removesuffix("+")
    # Text that begins with separators has them as a part of their own before the first word.
    shift = F.when(text.rlike(f"^{separator}"), 1).otherwise(0)
    parts = F.split(text, f"(?<={separator})(?!{separator})")
    kept = F.filter(parts, lambda _, i: ~F.array_contains("hit_words", i - shift))
    cleaned = F.when(F.size("hit_words") > 0, F.array_join(kept, "")).otherwise(text)
    return hits.select(*(cleaned.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))
