"""Byte-level BPE tokenizers read from a ``tokenizer.json`` file, in a form that encodes fast inside tasks."""

from __future__ import annotations

import functools
import json
from pathlib import Path

import tiktoken

#: The split pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; tasks get the text, since they may not see the driver's files."""
    return Path(path).read_text(encoding="utf-8")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def fast_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The same byte-level BPE as ranks: a merge's priority is its token's id.

    Only vocabularies whose merges are listed in the order of their tokens' ids qualify; others
    raise ``ValueError``.
    """
    model = json.loads(tokenizer_json)
    byte_of = byte_characters()
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    vocabulary = model["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    made = [vocabulary[a + b] for a, b in merges]
    if any(x >= y for x, y in zip(made, made[1:])) or len(ranks) != len(made) + 256:
        raise ValueError("the vocabulary's ids don't follow its merges")
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
