"""Restoring of disguised words: a noisy channel over characters, decoded by Viterbi's algorithm.

Each character of a suspicious stretch may stand for itself, for a letter it resembles, for a repeat
of the letter before it, or for a separator, which may part words or
nothing. A letter trigram model of the corpus picks the
most likely reading. Words made of plain letters have one reading only and are never touched.
"""

from __future__ import annotations

import functools

import numpy as np
import regex

#: Letters that digits and signs are used for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c"}
SEPARATORS = " .-_*~'"

#: Costs, in nats, of the channel's steps away from writing a letter as itself.
SWAP_COST, REPEAT_COST, SEPARATOR_COST = 1.0, 0.5, 0.3

_SIGNS = regex.escape("".join(LOOKALIKES))
_UNIT, _NO_WORD_BEFORE, _NO_WORD_AFTER = rf"[A-Za-z{_SIGNS}]", r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_ENDINGS, _GAPS = "$" + "".join(filter(str.isdigit, LOOKALIKES)), r"[ .\-_*~]++"
#: Single characters set apart (three of them with a letter, or more), letters with look-alikes among them or
#: at their end (where most signs, and rows of dollar signs, are punctuation), or a letter written three times and more.
SUSPICIOUS = regex.compile(
    rf"(?<![A-Za-z])(?:{_NO_WORD_BEFORE}(?:"
    rf"(?=(?:(?:[{_SIGNS}]{_GAPS})*+[A-Za-z]|(?:{_UNIT}{_GAPS}){{3}}{_UNIT}){_NO_WORD_AFTER})(?:{_UNIT}{_GAPS}){{2,}}{_UNIT}{_NO_WORD_AFTER}"
    rf"|(?=[A-Za-z]*+[{_SIGNS}])(?=\S{{3,24}}(?:\s|$))(?:[A-Za-z{_SIGNS}]*[{_SIGNS}][A-Za-z][A-Za-z{_SIGNS}]*"
    rf"|[A-Za-z]++(?!\$\$\$)[{_ENDINGS}](?:[{_SIGNS}]*[{_ENDINGS}])?{_NO_WORD_AFTER}))"
    r"|[A-Za-z]*?([A-Za-z])\1\1[A-Za-z]*)"
)

_LETTERS = 27


def letter_codes(data: np.ndarray) -> np.ndarray:
    """1 to 26 for the letters of either case, 0 for every other byte."""
    low = data | np.uint8(32)
    return np.where((low >= 97) & (low <= 122), low - np.uint8(96), np.uint8(0)).astype(np.int64)


def count_trigrams(data: np.ndarray) -> np.ndarray:
    """How often each letter follows each pair; everything but a letter is one boundary sign."""
    codes = letter_codes(data)
    return np.bincount((codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:], minlength=_LETTERS**3)


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SIGN, _IS_ENDING, _IS_GAP = _table("".join(LOOKALIKES)), _table(_ENDINGS), _table(" .-_*~")


def suspicious_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows whose bytes can match :data:`SUSPICIOUS` at all; the costly pattern runs on these only."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    codes = letter_codes(data)
    letter, sign = codes > 0, _IS_SIGN[data]
    found = [np.flatnonzero(sign[:-1] & letter[1:]), np.flatnonzero(letter[:-1] & _IS_ENDING[data[1:]])]
    found.append(np.flatnonzero(letter[2:] & (codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])))
    written = np.flatnonzero(~_IS_GAP[data])
    unit, apart = (letter | sign)[written], np.diff(written) > 1
    found.append(written[:-2][unit[:-2] & apart[:-1] & unit[1:-1] & apart[1:] & unit[2:]] if len(written) > 2 else written[:0])
    return np.unique(np.searchsorted(offsets, np.concatenate(found), side="right") - 1)


class Restorer:
    """Decodes suspicious stretches of texts under a letter model given by trigram counts."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(_LETTERS, _LETTERS, _LETTERS) + 0.1
        self.costs = -np.log(counts / counts.sum(axis=2, keepdims=True))
        self.decode = functools.lru_cache(maxsize=100_000)(self._decode)

    def _decode(self, stretch: str) -> str:
        paths = {(0, 0): (0.0, "")}
        for character in stretch.lower():
            found: dict[tuple[int, int], tuple[float, str]] = {}

            def offer(state, cost, text):
                if state not in found or cost < found[state][0]:
                    found[state] = cost, text

            for (a, b), (cost, text) in paths.items():
                if character in SEPARATORS:
                    offer((a, b), cost + SEPARATOR_COST, text)
                    offer((b, 0), cost + self.costs[a, b, 0], text + " ")
                    continue
                readings = [(character, 0.0)] if character not in LOOKALIKES else [(c, SWAP_COST) for c in LOOKALIKES[character]]
                for letter, swap in readings:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    offer((b, code), cost + swap + self.costs[a, b, code], text + letter)
                    if text and text[-1] == letter:
                        offer((a, b), cost + swap + REPEAT_COST, text)
            paths = found
        return min((cost + self.costs[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]

    def restore(self, text: str) -> str:
        """The text with each suspicious stretch replaced by its most likely reading."""
        return SUSPICIOUS.sub(lambda m: self.decode(m[0]), text)
