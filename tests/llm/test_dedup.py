from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import keep_one_near_duplicate
from tests.llm.conftest import SCHEMA
from tripmart.llm.exact_dedup import drop_copies, mark_copies
from tripmart.llm.similarity_join import similar_documents


def test_exact_copies_keep_the_longest_then_the_smallest_id(odd_documents):
    rows = mark_copies(odd_documents).collect()
    assert len(rows) == 9
    small = [r for r in rows if r.doc_id in (1, 2)]
    assert {r.keep_id for r in small} == {2} and {r.group_size for r in small} == {3}
    assert [r.doc_id for r in small if r.kept] == [2]
    blank = [r for r in rows if r.doc_id in (3, 4, 7)]
    assert {r.keep_id for r in blank} == {7} and sum(r.kept for r in blank) == 1


def test_a_weak_hash_never_joins_different_texts(spark):
    documents = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "a b"), (4, "cd")], "doc_id long, text string")
    rows = mark_copies(documents, hash_of=lambda text: F.lit(b"same")).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {1: 3, 2: 2, 3: 3, 4: 2}


def test_dropping_copies_leaves_one_whole_row_each(odd_documents):
    kept = drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0, r["items"]) for r in kept.collect()) == [(0, None), (2, 2), (5, 5), (6, 6), (7, 7)]


def _components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Brute force: every pair of documents is compared."""
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "two words", 3: "Two  words"}
    bases = [[f"w{draw.randrange(400)}" for _ in range(draw.randrange(12, 90))] for _ in range(12)]
    passage = [f"shared{i}" for i in range(40)]
    for i in range(4, 160):
        words = list(draw.choice(bases))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(30)}"
        texts[i] = " ".join(words + passage * (i % 3 == 0))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()} == _components(texts)


def test_near_misses_of_a_large_group_equal_brute_force(spark):
    """Made-up variants of one text, most of them just too different from each other, some linked."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts: dict[int, str | None] = {}
    for i in range(260):
        words = list(base)
        for _ in range(draw.choice([1, 3, 4, 5, 6])):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(200)}"
        texts[i] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    expected = _components(texts)
    assert len({label for _, label in expected.values()}) > 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()} == expected


def test_similar_documents_accept_odd_and_empty_tables(spark, odd_documents):
    rows = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(odd_documents).collect()}
    assert (2, 3, 1) in rows and (3, 0, 3) in rows and (5, 1, 5) in rows
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_near_duplicate_stays_whatever_the_ids(spark):
    near = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"other{i}" for i in range(200))
    rows = [(1, near), (2, near + " end"), (2, other), (None, near + " stop"), (None, near + " last")]
    kept = keep_one_near_duplicate(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 2 and sum(r.text == other for r in kept) == 1
