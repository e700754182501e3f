"""Jobs over a folder of corpus tables: each applies one operator to its whole table.

Every job takes ``(spark, tables_dir)``. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_hits
from tripmart.llm.exact_dedup import mark_copies
from tripmart.llm.language_model import score_language, train_language_model
from tripmart.llm.license_scan import find_licenses
from tripmart.llm.outlier_rules import apply_quality_rules
from tripmart.llm.packing import pack_documents
from tripmart.llm.pseudonyms import pseudonymise
from tripmart.llm.quality_classifier import score_quality, train_quality_model
from tripmart.llm.sampling import id_remainder
from tripmart.llm.similarity_join import similar_documents
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.tokenizer import read_tokenizer
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model

#: A score from here on predicts class 1.
THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_tokenizer() -> str:
    """The 50,000-token byte-level tokenizer's file as text."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ids; the rest is held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    scored = score_quality(documents.select("doc_id", "text"), train_quality_model(documents, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of similar documents for every document."""
    return similar_documents(table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return mark_copies(table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of nine tenths of them; the rest is held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    model, rare = train_language_model(documents.where(~held_out))
    scored = score_language(documents, model, rare)
    train_tokens = F.lit(model.n_tokens).cast("long")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens.alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ids; the rest is held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    scored = score_toxicity(documents.select("doc_id", "text"), train_toxicity_model(documents, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), byte_tokenizer())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wordings found in the documents, with the line on which each begins."""
    return find_licenses(table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; pseudonyms stay the same between runs only if ``PSEUDONYM_KEY`` holds their secret key."""
    key = os.environ["PSEUDONYM_KEY"].encode() if os.environ.get("PSEUDONYM_KEY") else secrets.token_bytes(32)
    replaced = pseudonymise(table(spark, tables_dir, "documents").select("doc_id", "text"), key)
    return replaced.select("doc_id", "text", F.size("kinds").alias("n_replaced"), F.array_sort(F.array_distinct("kinds")).alias("kinds"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, byte_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    hits = find_hits(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the fixed limits and its language and source let it stay."""
    judged = apply_quality_rules(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
