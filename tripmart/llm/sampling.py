"""Shared steps of the text classifiers: splits by id, bounded labelled samples, fitted outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> DataFrame:
    """Ids, texts and 0/1 labels of at most ``max_rows`` labelled documents that satisfy ``learn``.

    The ids are drawn uniformly by hash from the labels alone, so only the drawn texts are
    gathered. An id with several labels takes the largest; null ids and labels are ignored.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn)
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
