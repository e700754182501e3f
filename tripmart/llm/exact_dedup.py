"""Exact deduplication with DataFrame functions: group by a 128-bit content hash, compare bytes inside the groups.

Texts are equal when they match after deleting white space. Only hashes and ids are shuffled for
all rows; whole texts meet only where a hash repeats, and are combined per task first, so one text
copied into a third of the table stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.workspace import stored


def without_white_space(text: Column) -> Column:
    """The text without spaces and the characters tab to carriage return; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text.cast("binary")))


def _preference() -> list[Column]:
    """Of equal texts the longest original stays, then the smallest id (null ids last)."""
    return [(-F.char_length(F.coalesce("text", F.lit("")))).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")]


def mark_copies(documents: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays of all rows with an equal text. Exactly one row
    of a group is kept, also among repeated rows with one id. Null texts equal empty ones.
    """
    spark = documents.sparkSession
    squeezed = without_white_space(F.col("text"))
    texts = documents.select("doc_id", "text", squeezed.alias("squeezed")).withColumn("digest", hash_of(F.col("squeezed")))
    rows = stored(
        spark,
        texts.select(
            "digest",
            F.sha2(F.col("squeezed").cast("binary"), 256).alias("text_sha256"),
            F.struct(*_preference(), F.monotonically_increasing_id().alias("row")).alias("rank"),
        ),
        "digests",
    )
    repeated = stored(spark, rows.groupBy(F.xxhash64("digest").alias("digest_hash")).count().where("count > 1").select("digest_hash"), "repeated")
    collided = (
        texts.withColumn("digest_hash", F.xxhash64("digest"))
        .join(repeated, "digest_hash", "left_semi")
        .groupBy("digest")
        .agg(F.min("squeezed").alias("lowest"), F.max("squeezed").alias("highest"))
        .where("lowest <> highest")
        .select("digest", F.lit(True).alias("collided"))
    )
    # Where one hash stands for different bytes, the longer hash keeps the texts apart.
    rows = rows.join(stored(spark, collided, "collided"), "digest", "left").withColumn("part", F.when(F.col("collided"), F.col("text_sha256")).otherwise(""))
    groups = rows.groupBy("digest", "part").agg(F.min("rank").alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, ["digest", "part"]).select(
        "rank.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: all columns of the row that stays of each group of equal texts."""
    spark, columns = documents.sparkSession, documents.columns
    whole = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("document"), "text", "doc_id")
    keyed = whole.withColumn("squeezed", without_white_space(F.col("text"))).withColumn("digest", content_hash(F.col("squeezed")))
    hashed = keyed.withColumn("digest_hash", F.xxhash64("digest"))
    repeated = stored(spark, hashed.groupBy("digest_hash").count().where("count > 1").select("digest_hash"), "repeated")
    single = hashed.join(repeated, "digest_hash", "left_anti").select("document")
    copied = (
        hashed.join(repeated, "digest_hash", "left_semi")
        .groupBy("digest", "squeezed")
        .agg(F.min_by("document", F.struct(*_preference())).alias("document"))
        .select("document")
    )
    return single.unionAll(copied).select("document.*")
