from __future__ import annotations

import random
import re

from tests.llm.conftest import SCHEMA
from tripmart.llm.decontamination import find_hits, remove_contaminated, remove_passages


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _brute_force(texts: dict, items: dict) -> dict:
    found = {}
    for i, text in texts.items():
        words, hit, seen = _words(text), set(), set()
        for item, passage in items.items():
            test = _words(passage)
            size = min(10, len(test))
            windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if test else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen.add(str(item))
        found[i] = (len(words), sorted(hit), sorted(seen))
    return found


def test_hits_equal_brute_force(spark):
    draw = random.Random(11)
    items = {k: " ".join(f"t{draw.randrange(60)}" for _ in range(n)) for k, n in enumerate((25, 12, 10, 9, 4, 1))} | {6: "", 7: None, 8: "É bel NIÑO!"}
    texts: dict = {0: None, 1: "", 2: "été É-bel niÑO", 3: "É bel niñO"}
    for i in range(4, 80):
        words = [f"t{draw.randrange(60)}" for _ in range(draw.randrange(40))]
        source = (items[draw.randrange(3)]).split()
        start = draw.randrange(len(source) - 8)
        words[3:3] = [w.upper() + draw.choice(["", ",", " --"]) for w in source[start : start + draw.choice((9, 10, 14))]]
        texts[i] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = find_hits(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hit_words), list(r["items"])) for r in rows} == _brute_force(texts, items)


def test_removal_of_documents_and_passages(spark, odd_documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    dirty = odd_documents.unionAll(spark.createDataFrame([(9, f"(Before) {passage.upper()}; after.", "s", 9)], SCHEMA))
    clean = remove_contaminated(dirty, benchmark)
    assert clean.columns == dirty.columns and clean.count() == 9 and clean.where("doc_id = 9").count() == 0
    cut = remove_passages(dirty, benchmark)
    assert cut.where("doc_id = 9").first().text == "(Before) after."
    assert cut.where("doc_id = 2").first().text == dirty.where("doc_id = 2").first().text
