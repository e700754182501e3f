"""Token counts with a whole-token shortcut.

A byte-level BPE first splits a text into pre-tokens, then merges each one's bytes. Encoding every
vocabulary string once shows which pre-tokens end as a single token; those are counted by a table
lookup, and only the others are merged, once for each distinct pre-token a worker meets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta
from tripmart.llm.tokenizer import SPLIT_PATTERN, fast_encoding

#: White space as Unicode defines it; Python's ``\s`` also takes the separators 0x1C to 0x1F.
_SPACE = r"\t-\r \x85\xa0  -     　"

#: Distinct merged pre-tokens that a worker remembers before it starts over.
_REMEMBERED = 500_000


class PreTokenLengths(dict):
    """Tokens of each pre-token: the proven single tokens, and merged ones as they come up."""

    def __init__(self, tokenizer_json: str):
        self.encoding = fast_encoding(tokenizer_json)
        self.single = whole_tokens(tokenizer_json)
        super().__init__(self.single)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.single) + _REMEMBERED:
            self.clear()
            self.update(self.single)
        self[piece] = count = len(self.encoding._encode_single_piece(piece))
        return count


def whole_tokens(tokenizer_json: str) -> dict[str, int]:
    """Vocabulary strings that encode alone as exactly one token, each with the count 1."""
    encoding = fast_encoding(tokenizer_json)
    single = {}
    for token in range(encoding.n_vocab):
        try:
            text = encoding.decode_single_token_bytes(token).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            continue
        if encoding.encode_ordinary(text) == [token]:
            single[text] = 1
    return single


def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s+(?!\S)", f"[{_SPACE}]+(?![^{_SPACE}])").replace(r"|\s+", f"|[{_SPACE}]+"))


@functools.lru_cache(maxsize=1)
def _counter(tokenizer_json: str):
    return PreTokenLengths(tokenizer_json), _splitter()


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for the whole ``text``.

    Null counts as empty: no bytes, no tokens. Special strings inside a text count as the
    tokenizer treats them, as one token. Input columns with the new names are replaced.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, splitter = _counter(tokenizer_json)
        specials = lengths.encoding.special_tokens_set
        for batch in ta.text_slices(batches, "text"):
            n_tokens = []
            for text in batch.column("text").to_pylist():
                if text and any(s in text for s in specials):
                    n_tokens.append(len(lengths.encoding.encode_to_numpy(text, allowed_special="all")))
                else:
                    n_tokens.append(sum(map(lengths.__getitem__, splitter.findall(text or ""))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_tokens, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    documents = documents.drop("n_bytes", "n_tokens", "over_limit")
    counted = documents.mapInArrow(count, documents.withColumn("n_tokens", F.lit(0).cast("long")).schema)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.withColumns({"n_bytes": n_bytes, "over_limit": F.col("n_tokens") > limit})
