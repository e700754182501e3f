"""The corpus pipeline: from raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import jobs
from tripmart.llm.decontamination import remove_contaminated
from tripmart.llm.exact_dedup import drop_copies
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality_classifier import score_quality, train_quality_model
from tripmart.llm.similarity_join import similar_documents
from tripmart.llm.workspace import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality_model(docs, jobs.table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= jobs.THRESHOLD).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return drop_copies(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar documents; ids may be shared or null, as each row has its own key."""
    keyed = stored(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")
    groups = similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("doc_id > component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(stored(spark, dropped, "dropped"), "_row", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1,024 ids, as pieces of documents with their places."""
    return pack_documents(docs, jobs.byte_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_duplicate),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read back as the next one's input."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
