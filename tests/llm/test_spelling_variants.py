import random
import re
from collections import Counter

import pytest

from tripmart.llm.spelling_variants import count_words, grams, group_variants, most_affected


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared_with_all(counts: dict[str, int]) -> set[tuple]:
    """Every word compared with every other one."""
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-counts[other], other) for other in counts if one_edit_apart(word, other))
        forms[word] = near[word][0][1] if near[word] and -near[word][0][0] >= 2 * n else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words over four letters, so that many lie one edit apart and grams repeat inside a word."""
    draw = random.Random(3)
    return {"".join(draw.choices("abné", k=draw.randrange(5, 9))): draw.choice([3, 4, 7, 20, 90]) for _ in range(1500)}


def test_variants_equal_comparing_all_words(spark, counts):
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == compared_with_all(counts)


def test_an_edit_changes_no_more_grams_than_the_bound(counts):
    frequent = frozenset({"ab", "bn", "\x02a", "éa"})
    for word in list(counts)[:200]:
        own = grams(word, frequent)
        bound = most_affected(own, len(word))
        assert bound < len(own)
        edits = {word[:i] + x + word[i + k :] for i in range(len(word) + 1) for x in ("", "a", "é") for k in (0, 1)} - {word}
        for edited in edits:
            shift = len(edited) - len(word)
            other = set(grams(edited, frequent))
            assert sum((g, at) in other or (g, at + shift) in other for g, at in own) >= len(own) - bound, (word, edited)


def test_counts_whole_texts(spark, odd_documents):
    text = "ÀBCDE àbcde Abcde_abcde " + "abcdé " * 400_000 + "x" * 1_200_000
    long = spark.createDataFrame([(text,), (None,), ("abcde",)], "text string")
    assert dict(count_words(long).collect()) == {"Àbcde": 1, "àbcde": 1, "abcde": 3, "abcdé": 400_000, "x" * 1_200_000: 1}
    texts = [r.text for r in odd_documents.collect()]
    expected = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    assert dict(count_words(odd_documents).collect()) == expected


def test_empty_table(spark):
    assert group_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
