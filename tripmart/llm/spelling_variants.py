"""Spelling variants: words one edit apart, grouped around their most frequent form.

Words are compared through an index of variable-length grams:

1. A word, with its ends marked, has a gram from every letter on: two letters, or three where the two
   start a gram that very many words hold. Two-letter grams inside the one before them are left out.
2. One inserted, deleted or replaced letter leaves all grams but a few as they are, moved by at most
   one place. Each word has its own bound for those few.
3. So near words share at least one of their rarest ``bound + 1`` grams, and all letters from there to one
   of their ends. Only these lists are merged, and the edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.workspace import stored

LETTERS = "A-Za-zÀ-ÿ"

#: From this length on, an edit always leaves a gram as it was.
LEAST_LENGTH = 5

#: Two letters in more than one of so many words start a longer gram; so there are at most this many times a word's letters of them.
FREQUENT_SHARE = 500

_START, _END = "\x02", "\x03"
_SLICE = 1 << 20
_HELD_WORDS = 1 << 18


def words_of(text: str, pattern: re.Pattern, other: re.Pattern) -> Iterator[list[str]]:
    """The words of a text in lists, so that a very long one needs little memory."""
    at = 0
    while at < len(text):
        end = other.search(text, at + _SLICE)
        end = end.start() if end else len(text)
        yield pattern.findall(text, at, end)
        at = end


def count_words(documents: DataFrame, letters: str = LETTERS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: all runs of ``letters`` of at least ``least_length`` in whole texts, A-Z lower-cased, with their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, other = re.compile(f"[{letters}]{{{least_length},}}"), re.compile(f"[^{letters}]")
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in pc.ascii_lower(batch.column("text")):
                for words in words_of(text.as_py() or "", pattern, other):
                    counts.update(words)
                if len(counts) > _HELD_WORDS:
                    yield held()
                    counts.clear()
        yield held()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def grams(word: str, frequent: frozenset[str]) -> list[tuple[str, int]]:
    """The word's grams with their places; ``frequent`` holds the pairs of letters that start a longer gram."""
    marked = f"{_START}{word}{_END}"
    found, reached = [], 0
    for at in range(len(marked) - 1):
        end = min(at + 2 + (marked[at : at + 2] in frequent), len(marked))
        if end > reached:
            found.append((marked[at:end], at))
            reached = end
    return found


def most_affected(found: list[tuple[str, int]], length: int) -> int:
    """How many of a word's grams one edit can change at most.

    An edit changes the grams that hold its letter. A gram of two letters may also vanish or grow when the letter
    before or after it changes.
    """
    hit = Counter()
    for gram, at in found:
        hit.update(range(at, at + 3) if len(gram) == 3 else range(at - 1, at + 3))
    return max(hit[place] for place in range(1, length + 1))


def _frequent_pairs(words: DataFrame) -> frozenset[str]:
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(marked, i, F.lit(2)))
    counts = words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count("*").alias("df"))
    return frozenset(r.pair for r in counts.where(F.col("df") * FREQUENT_SHARE > words.count()).select("pair").collect())


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of words exactly one edit apart, in both directions.

    ``words`` is a written table of distinct words with their number ``n``; those shorter than five letters are left out.
    """
    words = words.where(F.length("word") >= LEAST_LENGTH)
    frequent = _frequent_pairs(words)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"word": [], "n": [], "length": [], "affected": [], "gram": [], "place": []}
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                found = grams(word, frequent)
                affected = most_affected(found, len(word))
                for gram, place in found:
                    for column, value in zip(rows.values(), (word, n, len(word), affected, gram, place)):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("word", pa.string()), ("n", pa.int64()), ("length", pa.int32()), ("affected", pa.int32()), ("gram", pa.string()), ("place", pa.int32())]))

    index = words.select("word", "n").mapInArrow(decompose, "word string, n long, length int, affected int, gram string, place int")
    index = stored(words.sparkSession, index, "grams")
    ranked = index.join(index.groupBy("gram").agg(F.count("*").alias("df")), "gram").groupBy("word", "n", "length", "affected")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("df", "gram", "place"))), 1, F.col("affected") + 1)
    lists = stored(words.sparkSession, ranked.agg(rarest.alias("rarest")).select("word", "n", "length", F.inline("rarest")), "lists")

    # The edit lies on one side of the shared gram, so the words are alike from the gram to their other end.
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    parts = F.array(F.left(marked, F.col("place") + F.length("gram")), F.substring(marked, F.col("place") + 1, F.length(marked)))
    parts = lists.select("word", "n", "length", F.explode(parts).alias("part"))
    left = parts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "part", F.col("length").alias("a_length"), F.explode(F.array("length", F.col("length") + 1)).alias("length"))
    right = parts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "part", "length")
    once = (F.col("a_length") < F.col("length")) | (F.col("a") < F.col("b"))
    # One half of the word is untouched by the edit: a cheap test before the edit distance.
    half = F.floor(F.col("a_length") / 2).cast("int")
    halves = (F.left("a", half) == F.left("b", half)) | (F.right("a", F.col("a_length") - half) == F.right("b", F.col("a_length") - half))
    near = left.join(right, ["part", "length"]).where(once & halves & (F.levenshtein("a", "b", 1) == 1))
    near = near.select("a", "a_n", "b", "b_n").distinct()
    both = F.array(*(F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.col(y).alias("other"), F.col(f"{y}_n").alias("other_n")) for x, y in ("ab", "ba")))
    return near.select(F.inline(both))


def group_variants(words: DataFrame, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that occurs at least ``least_count`` times.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first), if it is at least ``dominance``
    times as frequent; ``root`` is where the forms of forms end. ``words`` has distinct ``word``
    with their number ``n``; null and shorter words than five letters are left out.
    """
    if dominance < 2:
        raise ValueError("forms must be at least twice as frequent, or they could form a ring")
    spark = words.sparkSession
    words = stored(spark, words.select("word", "n").where((F.col("n") >= least_count) & (F.length("word") >= LEAST_LENGTH)), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    is_form = -F.col("best.minus") >= dominance * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus")).alias("form_n"),
    )
    forms = stored(spark, forms, "forms")

    # Each round doubles how far a root looks ahead. A form is twice as frequent, so paths are short.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
