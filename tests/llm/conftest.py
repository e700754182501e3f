from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tripmart.llm.tokenizer import read_tokenizer

SCHEMA = "doc_id long, text string, score string, items int"


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession):
    """Made-up rows: nulls, empty and long texts, ties, repeated rows, and columns named like the operators' own."""
    rows = [
        (1, "One small text, told twice over here.", "x", 1),
        (1, "One small text, told twice over here.", "x", 1),
        (2, "One small  text,\ttold twice over here.", "y", 2),
        (3, None, None, None),
        (4, "", "z", 4),
        (None, "A row without an id.", None, None),
        (5, "word " * 30_000, "long", 5),
        (6, "ÀÉ unicode ñandú 日本語 🙂", "u", 6),
        (7, "\x0b\x0c \n", "blank", 7),
    ]
    return spark.createDataFrame(rows, SCHEMA)
