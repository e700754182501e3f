"""Personal data replaced by format-preserving pseudonyms.

Numbers, dates and names are validated, read as an integer within their format's range, permuted
there by a keyed Feistel network and written back in the same format. Equal values get equal
pseudonyms in every document, and different values different ones, without any shared table.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta

ROUNDS = 8

#: Dates from 1900 to 2099 are permuted among themselves.
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

#: Country codes, none of which begins another one. They stay, as does the zero before an area code.
_COUNTRY = r"(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: Usual groupings come first, so that a number that follows a phone number is not taken as its end.
_AMERICAN = r"\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{4}(?!\w)"
_WITH_AREA = r"[1-9](?:(?:[ .-]\d\d){4}(?!\w)|\d{1,3}\)?[ -]\d{3,4}[ -]\d{3,4}(?!\w)|\d{1,4}\)?[ /-]\d{5,8}(?![ -]?\w))"
_ANY_GROUPS = r"(?:(?:[ ./-](?!\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}))?\(?\d\)?){5,13}(?!\w)"

#: Patterns by kind, in the order in which they are tried where a value may begin; ``value`` is replaced.
_NUMBER_PATTERNS = [
    ("secret", r"(?<!\w)(?P<value>[0-9a-f]{32,}|[0-9A-F]{32,}|(?<=password=)\w{8,}|(?<=token=)\w{8,}|(?<=secret=)\w{8,})(?!\w)"),
    ("date", r"(?<![\w./-])(?P<value>\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![\w/-])"),
    ("address", r"(?<![\w.])(?P<value>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\w)"),
    ("phone", rf"(?<!\w)\+(?=(?:\D{{0,3}}\d){{8}}){_COUNTRY}(?:[ ]?\(0\))?(?P<value>[ -]?(?:{_AMERICAN}|{_WITH_AREA}|{_ANY_GROUPS}))"),
    ("phone", rf"(?<![\w.+/-])\(?0(?P<value>{_WITH_AREA})"),
    ("phone", r"(?<![\w.+/-])(?:1[ .-])?(?P<value>(?:\(\d{3}\)[ -]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4})(?!\w)"),
    ("card", r"(?<![\w.])(?P<value>\d(?:[ -]?\d){12,18})(?!\w)"),
]
_NUMBERS = [(kind, re.compile(p)) for kind, p in _NUMBER_PATTERNS]
_ANY_NUMBER = re.compile("|".join(p.replace("?P<value>", "?:") for _, p in _NUMBER_PATTERNS))
_EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)(?=@[\w-]+(?:\.[\w-]+)+)")
_DIGIT = re.compile(r"\d")

#: How a card number is grouped when other numbers stand beside it.
_CARD_GROUPS = re.compile(r"\d{3,}(?:[ -]\d{3,})*")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the integers below ``size``; each kind of value has its own."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            digest = hashlib.blake2b(right.to_bytes(half // 8 + 1, "big"), key=key, person=f"{kind}{turn}".encode(), digest_size=min(64, half // 8 + 9)).digest()
            left, right = right, left ^ int.from_bytes(digest, "big") & mask
        value = left << half | right
        # Results outside the range go round again, which keeps the mapping one to one.
        if value < size:
            return value


def _alphabets(text: str, hexadecimal: bool) -> list[str]:
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    sets = ["0123456789" + letters, "0123456789" + letters.upper()] if hexadecimal else ["0123456789", letters, letters.upper()]
    return [next((s for s in (reversed(sets) if text.isupper() and hexadecimal else sets) if c in s), c) for c in text]


def permute_characters(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """Digits stay digits and letters letters of their case; every other character stays itself."""
    alphabets = _alphabets(text, hexadecimal)
    value = 0
    for c, alphabet in zip(text, alphabets):
        value = value * len(alphabet) + alphabet.index(c)
    value, out = permute(value, math.prod(map(len, alphabets)), key, kind), []
    for alphabet in reversed(alphabets):
        value, digit = divmod(value, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that completes a card number (Luhn's rule)."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_characters(digits[:-1], key, "card")
    fresh = iter(body + check_digit(body))
    return re.sub(r"\d", lambda _: next(fresh), text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    return None if max(parts) > 255 else ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%m/%d/%Y"
    try:
        day = dt.datetime.strptime(text, form).date()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    return (_FIRST_DAY + dt.timedelta(permute((day - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, key, "date"))).strftime(form)


class Pseudonymiser:
    """Replaces the personal data of a text; values met before are remembered."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        self.pseudonym = functools.lru_cache(maxsize=50_000)(self._pseudonym)

    def _pseudonym(self, kind: str, value: str) -> str | None:
        if kind in ("card", "address", "date"):
            return {"card": _card, "address": _address, "date": _date}[kind](value, self.key)
        is_hex = kind == "secret" and bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value))
        return permute_characters(value, self.key, kind, is_hex)

    def _value_at(self, text: str, start: int, alone: bool) -> tuple[str, re.Match, str] | None:
        """Kind, match and pseudonym of the first valid value that begins at ``start``.

        A run of digits may hold a card number and the numbers after it, so shorter parts are tried
        too. Those, and all parts of a run that is not ``alone``, must be grouped like a card number.
        """
        for kind, pattern in _NUMBERS:
            match = pattern.match(text, start)
            while match:
                value = match["value"]
                if kind != "card" or alone or _CARD_GROUPS.fullmatch(value):
                    pseudonym = self.pseudonym(kind, value)
                    if pseudonym is not None:
                        return kind, match, pseudonym
                if kind != "card":
                    break
                alone = False
                end = max(text.rfind(" ", start, match.end()), text.rfind("-", start, match.end()))
                match = pattern.match(text, start, end) if end > start else None
        return None

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kinds of the values replaced."""
        kinds: list[str] = []

        def fresh_name(match: re.Match) -> str:
            kinds.append("email")
            return self.pseudonym("email", match[1])

        if "@" in text:
            text = _EMAIL.sub(fresh_name, text)
        if not _DIGIT.search(text):
            return text, kinds
        parts, done, at, run_end = [], 0, 0, 0
        while candidate := _ANY_NUMBER.search(text, at):
            start = candidate.start()
            found = self._value_at(text, start, start >= run_end)
            if found is None:
                # Another value may begin inside what failed its check.
                at, run_end = start + 1, max(run_end, candidate.end())
                continue
            kind, match, pseudonym = found
            kinds.append(kind)
            parts += [text[done : match.start("value")], pseudonym]
            done = at = match.end("value")
        return "".join([*parts, text[done:]]), kinds


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in the whole ``text`` and add ``kinds``, what was replaced in order of kind of search.

    Covered are e-mail names, card numbers with a right check digit, phone numbers with a
    country code or in a usual national form, IPv4 addresses, dates and secrets such as hexadecimal tokens. What fails its check stays. Null
    texts stay null; every row and other column is kept, an input column ``kinds`` is replaced.
    """
    documents = documents.drop("kinds")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonymiser = Pseudonymiser(key)
        for batch in ta.text_slices(batches, "text"):
            results = [(None, []) if t is None else pseudonymiser.replace(t) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            columns = list(batch.columns)
            columns[at] = pa.array([r[0] for r in results], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([r[1] for r in results], pa.list_(pa.string()))], names=[*batch.schema.names, "kinds"])

    return documents.mapInArrow(replace, documents.withColumn("kinds", F.lit(None).cast("array<string>")).schema)
