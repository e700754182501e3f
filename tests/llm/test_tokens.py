from __future__ import annotations

import zlib

import numpy as np
import pytest
import tokenizers

from tests.llm.conftest import SCHEMA
from tripmart.llm.cutting_stock import plan_sequences
from tripmart.llm.packing import pack_documents
from tripmart.llm.token_counts import count_tokens

ODD_TEXTS = ["", "a\x1cb  \x1f c", "x<|endoftext|>y", "  lead", "tab\t\tq \n\n z ", "   　 é", "don't I'LL", "日本語 テキスト", "🙂🙂 ok", "½ ² ٣", "\x85 \xa0\xa0b", "a" * 3000]


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return tokenizers.Tokenizer.from_str(tokenizer_json)


def test_counts_equal_the_tokenizer_library(spark, tokenizer_json, library, odd_documents):
    documents = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(ODD_TEXTS)], SCHEMA).unionAll(odd_documents)
    for r in count_tokens(documents, tokenizer_json, limit=10).collect():
        expected = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len((r.text or "").encode()), expected > 10)


def test_packed_pieces_rebuild_every_document(spark, tokenizer_json, library):
    texts = ODD_TEXTS + [" ".join(f"{i} word {k}" for k in range(i * 7)) for i in range(60)] + [None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(documents, tokenizer_json, capacity=256).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id").length
    assert (filled.cumsum() - pieces.length == pieces.offset).all() and filled.sum().max() <= 256
    assert pack_documents(documents.limit(0), tokenizer_json).count() == 0


@pytest.mark.parametrize("pieces", [0, 1, 30, 3000, 60_000])
def test_a_plan_places_every_piece_once_with_little_padding(pieces):
    lengths = np.random.default_rng(pieces).gamma(2, 60, pieces).astype(int) % 255 + 1
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    placed: dict[int, int] = {}
    plan = plan_sequences(histogram, 256)
    for pattern, uses in plan:
        assert uses > 0 and sum(n * c for n, c in pattern.items()) <= 256
        for n, c in pattern.items():
            placed[n] = placed.get(n, 0) + c * uses
    assert placed == histogram
    assert sum(u for _, u in plan) <= 1.02 * lengths.sum() / 256 + 2


def test_lengths_that_cannot_fill_a_sequence_still_pack_well():
    assert sum(u for _, u in plan_sequences({600: 1000, 500: 10}, 1024)) == 1005
