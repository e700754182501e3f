"""License scans by conditional compression.

Words around a mention of licensing or copying form a block, wherever the lines break. Each block is
compressed with every known wording as a raw dictionary. Wordings that shrink it are looked at, the most
helpful first; a word-by-word comparison confirms each one and names what differs. A name of a few words may
save nothing in a long block, so names are compared in any case.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripmart.llm import textarrays as ta
from tripmart.llm.license_notices import NOTICES

_CUE = re.compile(r"licen[cs]|copyright|permi[st]|redistribut|creative commons|\b(?:apache|mozilla|bsd|cc|cc0|l?gpl|mpl)(?:\b|v\d)", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")

#: Words on either side of a mention that belong to its block; blocks that meet are joined.
REACH = 30

#: Names up to this many words must be exact; of longer wordings this share may be lacking or changed, but no number.
NAME_WORDS, MAX_CHANGED = 9, 0.12


class Match(NamedTuple):
    license: str
    start: int
    end: int
    saved: float
    changed: list[str]


def words_of(text: str) -> tuple[str, ...]:
    return tuple(_WORD.findall(text.lower()))


@functools.cache
def _runs(wording: tuple[str, ...]) -> dict[tuple[str, ...], int]:
    """First place of each run of four words."""
    return {wording[i : i + 4]: i for i in reversed(range(len(wording) - 3))}


def _places(wording: tuple[str, ...], words: Sequence[str]) -> Iterator[int]:
    """Where the whole wording may begin: exact places of a name, and where runs of four words of a longer one point to."""
    if len(wording) <= NAME_WORDS:
        name, text = f" {' '.join(wording)} ", f" {' '.join(words)} "
        at = text.find(name)
        while at >= 0:
            yield text.count(" ", 0, at)
            at = text.find(name, at + 1)
        return
    runs = _runs(wording)
    for i, run in enumerate(zip(words, words[1:], words[2:], words[3:])):
        if run in runs:
            yield max(0, i - runs[run])


def compare(wording: tuple[str, ...], words: Sequence[str]) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and changes of each place in ``words`` that holds the wording.

    Changes are words the place lacks (``-``) and words put between the wording's own (``+``).
    """
    slack, done, tried = int(MAX_CHANGED * len(wording)), 0, -1
    for place in _places(wording, words):
        if place < done or place <= tried:
            continue
        if len(wording) <= NAME_WORDS:
            yield place, place + len(wording), []
            done = place + len(wording)
            continue
        tried, begin = place, max(done, place - slack)
        window = words[begin : place + len(wording) + slack]
        steps = difflib.SequenceMatcher(None, wording, window, autojunk=False).get_opcodes()
        equal = [s for s in steps if s[0] == "equal"]
        inner = [s for s in steps if s[0] != "equal" and not (s[1] == s[2] and s[1] in (0, len(wording)))]
        lacking = [w for _, a, b, _, _ in inner for w in wording[a:b]]
        added = [w for _, a, b, c, d in inner if 0 < a and b < len(wording) for w in window[c:d]]
        if equal and max(len(lacking), len(added)) <= slack and not any(w[0].isdigit() for w in lacking):
            done = begin + equal[-1][4]
            yield begin + equal[0][3], done, ["-" + w for w in lacking] + ["+" + w for w in added]


class LicenseMatcher:
    """Finds the wordings that a text holds; ``notices`` gives the wordings of each license."""

    def __init__(self, notices: dict[str, list[str]]):
        self.wordings = [(license, words_of(wording)) for license, wordings in notices.items() for wording in wordings]
        self.packers = [self._packer(" ".join(words)) for _, words in self.wordings]
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)

    @staticmethod
    def _packer(wording: str) -> zstandard.ZstdCompressor:
        # The last bytes of a dictionary can't begin a match, so blank lines follow the wording.
        raw = zstandard.ZstdCompressionDict(wording.encode() + b"\n" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False)

    def ranked(self, block: list[str]) -> list[tuple[float, int]]:
        """Share of the block's compressed size that each name and each helpful longer wording saves, largest first."""
        data = " ".join(block).encode()
        size = len(self.plain.compress(data))
        saved = [(1 - len(packer.compress(data)) / size, i) for i, packer in enumerate(self.packers)]
        return sorted((s for s in saved if s[0] > 0 or len(self.wordings[s[1]][1]) <= NAME_WORDS), reverse=True)

    def find(self, text: str) -> list[tuple[int, Match]]:
        """Line and match of every confirmed wording; of overlapping ones of a license, the longest."""
        spans = [(m.start(), m.group().lower()) for m in _WORD.finditer(text)]
        words, found = [w for _, w in spans], []
        for a, b in _blocks(text, [s for s, _ in spans]):
            own: list[Match] = []
            for saved, i in self.ranked(words[a:b]):
                license, wording = self.wordings[i]
                own += [Match(license, a + start, a + end, saved, changed) for start, end, changed in compare(wording, words[a:b])]
            own.sort(key=lambda m: (m.start - m.end, m.start, m.license))
            kept: dict[str, list[Match]] = {}
            for match in own:
                if all(match.end <= k.start or k.end <= match.start for k in kept.get(match.license, [])):
                    kept.setdefault(match.license, []).append(match)
            found += [m for matches in kept.values() for m in matches]
        found.sort(key=lambda m: (m.start, m.license))
        lines, at, line = [], 0, 0
        for match in found:
            line += text.count("\n", at, spans[match.start][0])
            at = spans[match.start][0]
            lines.append((line, match))
        return lines


def _blocks(text: str, starts: list[int]) -> Iterator[tuple[int, int]]:
    """Word ranges around the mentions in the text."""
    begin = end = word = 0
    for cue in _CUE.finditer(text):
        while word + 1 < len(starts) and starts[word + 1] <= cue.start():
            word += 1
        if not end or word - REACH > end:
            if end:
                yield begin, end
            begin = max(0, word - REACH)
        end = min(len(starts), word + REACH + 1)
    if end:
        yield begin, end


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``doc_id, line, license, saved, changed`` for each license wording in every whole text.

    ``line`` (from 0) is where the wording begins; ``saved`` is the share of its block's compressed size that
    the wording saves; ``changed`` lists differences and is empty for an exact one. Null and empty texts give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(notices)
        for batch in ta.text_slices(batches, "text"):
            found = [(row, *hit) for row, text in enumerate(batch.column("text").to_pylist()) if text and _CUE.search(text) for hit in matcher.find(text)]
            ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
            columns = [ids, pa.array([f[1] for f in found], pa.int32()), pa.array([f[2].license for f in found], pa.string())]
            columns += [pa.array([f[2].saved for f in found], pa.float64()), pa.array([f[2].changed for f in found], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line", "license", "saved", "changed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, line int, license string, saved double, changed array<string>")
