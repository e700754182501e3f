"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised once. Each is cut into full sequences and one shorter rest; the histogram of
the rests (as many bins as a sequence has tokens) goes to the cutting-stock solver on the driver.
Its patterns say which ranks of each length share a sequence, so pieces find their place by
their rank among pieces of equal length, in a join with the small pattern table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta
from tripmart.llm.cutting_stock import plan_sequences
from tripmart.llm.tokenizer import fast_encoding
from tripmart.llm.workspace import stored

SEQUENCE_TOKENS = 1024


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: each document's ids and an end id, cut every ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_encoding(tokenizer_json)
        for batch in ta.text_slices(batches, "text"):
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids))
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *numbers], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def _slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Per length and pattern: first and last rank, first sequence, pieces a sequence, first offset."""
    slots, used, sequence = [], {}, 0
    for pattern, uses in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            first = used.get(length, 0)
            used[length] = first + copies * uses
            slots.append((length, first, used[length] - 1, sequence, copies, offset))
            offset += length * copies
        sequence += uses
    return slots


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset`` beside :func:`token_pieces`' columns.

    Every id lies in exactly one piece; the pieces of a sequence follow each other without gaps and
    only the sequence's end is left to pad. Null and empty texts are the end id alone.
    """
    spark = documents.sparkSession
    pieces = stored(spark, token_pieces(documents, tokenizer_json, capacity, end_id), "pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    names = "length long, first long, last long, sequence long, copies long, place long"
    slots = spark.createDataFrame(_slots(histogram, capacity), names)

    # Ranks are counted within shares of a length, so one frequent length is spread over many tasks.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32"))
    ranked = dealt.withColumn("own_rank", within).join(bases, ["length", "share"]).withColumn("rank", F.col("base") + F.col("own_rank") - 1)
    turn = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("rank between first and last")
        .select(
            *pieces.columns,
            (F.col("sequence") + F.floor(turn / F.col("copies"))).cast("long").alias("sequence_id"),
            (F.col("place") + turn % F.col("copies") * F.col("length")).cast("long").alias("offset"),
        )
    )
