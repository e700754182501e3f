from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm import jobs
from tripmart.llm.deobfuscation import SUSPICIOUS, suspicious_rows
from tripmart.llm.language_model import packed_keys, score_language, train_language_model, unpacked_keys
from tripmart.llm.pseudonyms import Pseudonymiser, check_digit, permute, pseudonymise
from tripmart.llm.quality_classifier import score_quality, train_quality_model
from tripmart.llm.textarrays import text_bytes
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.95)])
def test_held_out_documents_are_classified(spark, data_dir, job, label, least):
    tables = f"{data_dir}/sf0.1"
    rows = job(spark, tables).where("held_out").join(jobs.table(spark, tables, "labels"), "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_classifiers_score_odd_rows_and_learn_from_nothing(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (score_quality(odd_documents, train_quality_model(odd_documents, labels)), score_toxicity(odd_documents, train_toxicity_model(odd_documents, labels))):
        assert set(scored.columns) == set(odd_documents.columns)
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 9


def test_text_ids_train_like_numbers(spark):
    """The texts and insults are made up for the test."""
    texts = [f"people walk home {i} {'you moron' if i % 4 == 0 else 'from market'}" for i in range(80)]
    documents = spark.createDataFrame([(f"id-{i}", t) for i, t in enumerate(texts)], "doc_id string, text string")
    labels = documents.select("doc_id", F.col("text").contains("moron").cast("int").alias("toxic"))
    for scored in (
        score_toxicity(documents, train_toxicity_model(documents, labels)),
        score_quality(documents, train_quality_model(documents, labels, label="toxic")),
    ):
        scores = {r.doc_id: r.score for r in scored.collect()}
        assert min(scores[f"id-{i}"] for i in range(0, 80, 4)) > max(s for i, s in scores.items() if int(i[3:]) % 4)


def test_disguised_insults_score_like_plain_ones(spark):
    """The texts and insults are made up for the test."""
    draw = random.Random(2)
    plain = "you see a river that runs past old stone houses while people walk home from market and talk about rain".split()
    texts = [" ".join(draw.choices(plain, k=30) + ([draw.choice(["moron", "idiot"])] if i % 4 == 0 else [])) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = train_toxicity_model(documents, labels)
    probes = ["such an 1d10t here", "what a m o r o n he is", "an idiooooot again", "people walk home from market"]
    probes[:0] = ["such an idi07 here", "an idi07, again", "what a m  o  r  o  n he is"]
    scores = [r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(scores[:6]) > 0.5 > 0.3 > scores[6]


def test_letters_are_counted_over_unlabelled_documents_too(spark):
    documents = spark.createDataFrame([(1, "abc"), (2, "xyz"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert train_toxicity_model(documents, labels).trigrams[(24 * 27 + 25) * 27 + 26] == 1


def test_short_spaced_words_are_suspicious_and_numbers_are_not():
    """The disguised words are made up for the test."""
    texts = ["you a s s", "dum8", "a$$", "slu7!", "i   d - i o t", "4 5 5 points", "1 234 items at 15:30", "plain words!"]
    found = [bool(SUSPICIOUS.search(t)) for t in texts]
    assert found == [True] * 5 + [False] * 3
    assert {i for i, f in enumerate(found) if f} <= set(suspicious_rows(*text_bytes(pa.array(texts))))


def _tokens(text):
    return [*re.findall(r"\S+", (text or "").lower()), None]


@pytest.mark.parametrize("capacity", [1 << 22, 64, 3])
def test_scores_equal_brute_force_whatever_the_broadcast_holds(spark, capacity):
    draw = random.Random(4)
    texts = [" ".join(w for _ in range(20) for w in draw.choice([("new", "york"), ("big", "apple"), ("Old", f"town{draw.randrange(50)}")])) for _ in range(200)]
    rows = [*enumerate(texts), (900, None), (901, "unseen words"), (902, "new york old town1 new apple")]
    documents = spark.createDataFrame([(i, t, i, str(i)) for i, t in rows], "doc_id long, text string, row long, items string")
    tokens = {i: _tokens(t) for i, t in rows}
    counts = Counter(w for i in range(200) for w in tokens[i])
    pairs = Counter(p for i in range(200) for p in zip([None, *tokens[i]], tokens[i]))
    norm = sum(counts.values()) + 0.1 * (len(counts) + 1)
    joint = {p: 2 * 1.5 ** math.floor(math.log(n / 2, 1.5) + 1e-9) for p, n in pairs.items() if n >= 2}
    followed = Counter()
    for (before, _), n in joint.items():
        followed[before] += n

    def chance(before, word):
        total = counts[before] + 5
        return (joint.get((before, word), 0) + (total - followed[before]) * (counts[word] + 0.1) / norm) / total

    model, rare = train_language_model(documents.where("doc_id < 900"), capacity)
    assert len(model.words) <= capacity
    scored = score_language(documents, model, rare).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.row, r["items"], r.n_tokens, r.n_known) == (r.doc_id, str(r.doc_id), len(own), sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / norm) for w in own))
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip([None, *own], own)))


def test_language_model_of_an_empty_table(spark, odd_documents):
    model, rare = train_language_model(odd_documents.limit(0))
    assert all(math.isfinite(r.score) for r in score_language(odd_documents, model, rare).collect())
    assert score_language(odd_documents.limit(0), model, rare).count() == 0


@pytest.mark.parametrize("groups", [1, 7, 1000, 1 << 16])
def test_keys_travel_in_less_than_five_bytes(groups):
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 500_000, dtype=np.uint64))
    packets = list(packed_keys(keys, groups))
    assert np.array_equal(np.concatenate([unpacked_keys(group, groups, *packed) for group, _, *packed in packets]), keys)
    assert sum(len(sizes) + len(lower) for *_, sizes, lower in packets) < 5 * len(keys)


def test_many_short_texts_of_one_task_keep_their_own_scores(spark):
    """Made-up words; there are more rows than ask together."""
    documents = spark.range(0, 140_000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 7000, F.lit(" after")).alias("text"))
    model, rare = train_language_model(documents.where("doc_id < 21000 or doc_id % 7000 < 10"), 3)
    scored = score_language(documents, model, rare).groupBy((F.col("doc_id") % 7000 < 10).alias("often")).agg(
        F.count("*").alias("n"), F.min("n_known"), F.max("n_known"), F.min("score").alias("least"), F.max("score").alias("most")
    )
    rows = {r.often: r for r in scored.collect()}
    assert {often: tuple(r)[1:4] for often, r in rows.items()} == {True: (200, 3, 3), False: (139_800, 3, 3)}
    assert all(r.least == pytest.approx(r.most) for r in rows.values()) and rows[True].least > rows[False].most


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(permute(v, size, b"k", "card") for v in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_link_equal_values(spark, odd_documents):
    """The personal data are made up for the test."""
    number = "411111111111111" + check_digit("411111111111111")
    text = f"Card {number}, mail jo.X7@example.com, ip 10.20.30.40, born 1990-02-28, not 1990-02-31 or 1234567890123456."
    new, kinds = Pseudonymiser(b"key").replace(text)
    assert sorted(kinds) == ["address", "card", "date", "email"]
    shape = re.fullmatch(r"Card (\d{16}), mail [a-z]{2}\.[A-Z]\d@example\.com, ip [\d.]+, born (\d{4}-\d\d-\d\d), not 1990-02-31 or 1234567890123456\.", new)
    assert shape and shape[1] != number and check_digit(shape[1][:-1]) == shape[1][-1]
    assert Pseudonymiser(b"key").replace(f"again {number}")[0] == f"again {shape[1]}" != Pseudonymiser(b"other").replace(f"again {number}")[0]
    rows = pseudonymise(odd_documents, b"key")
    assert rows.count() == 9 and rows.where("text is null").count() == 1


def test_values_beside_other_numbers_are_replaced():
    """The card number and the dates are made up for the test."""
    replace = Pseudonymiser(b"key").replace
    card = replace("4111 1111 1111 1111")[0]
    assert card != "4111 1111 1111 1111"
    for before, after in (("", " 12/27"), ("7 ", ""), ("12345 ", " 123"), ("", " 2027")):
        assert replace(f"{before}4111 1111 1111 1111{after}") == (f"{before}{card}{after}", ["card"])
    days = [replace(day)[0] for day in ("1990-02-28", "2024-01-15")]
    assert replace("1990-02-28 2024-01-15") == (" ".join(days), ["date", "date"])
    table = "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 1 2 3 4"
    assert replace(table) == (table, [])


def test_phone_numbers_of_all_usual_forms_are_replaced():
    """The phone numbers are made up for the test."""
    replace = Pseudonymiser(b"key").replace
    numbers = ["+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 12345678", "+1 743 555 3824", "+55 11 91234 5678", "+41 44 668 18 00", "+442079460958"]
    numbers += ["(743) 555-3824", "743-555-3824", "020 7946 0958", "(020) 7946 0958", "01 23 45 67 89", "030/12345678"]
    for number in numbers:
        new, kinds = replace(f"Call {number}, please. 12 people did.")
        assert kinds == ["phone"] and number not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, please. 12 people did.")
    for abroad, home in (("+44 20 7946 0958", "020 7946 0958"), ("+33 1 23 45 67 89", "01 23 45 67 89"), ("+1 743 555 3824", "743 555 3824")):
        assert replace(abroad)[0].split()[-2:] == replace(home)[0].split()[-2:]
    for other in ("+3 or 12 345 678", "pages (2019) 1234-1250", "1990-02-31", "10,000,000 of 0.12345678"):
        assert replace(other) == (other, [])
