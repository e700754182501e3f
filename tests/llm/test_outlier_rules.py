import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.llm.outlier_rules import apply_quality_rules, text_statistics


def counted(text: str | None) -> tuple:
    """The statistics of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts over few words, so that windows and lines repeat by chance."""
    draw = random.Random(5)
    made = [draw.choice(["", " "]) + "".join(draw.choice("abÉ#") + draw.choice([" ", "\n", "\t", "  "]) for _ in range(draw.randrange(60))) for _ in range(150)]
    return [None, "", " \n ", "a a a a a a", "one two three four five", "x\n x\nx\nx ", *made]


def test_statistics_equal_counting_word_by_word(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(rows).collect()}
    assert found == {i: counted(text) for i, text in enumerate(texts)}


def test_outliers_of_a_group_go_and_its_usual_texts_stay(spark):
    draw = random.Random(7)

    def prose(length: int) -> str:
        return " ".join("".join(draw.choices("etaoinshr", k=length + draw.randrange(3))) for _ in range(80 + draw.randrange(80)))

    # Made-up prose with short words in one language and long ones in the other; every tenth text is spoiled.
    rows = [(i, prose(3 if i % 2 else 8), "ab"[i % 2], "hot" if i % 3 else None) for i in range(1500)]
    rows = [(i, text.replace(" ", "## ") if i % 10 == 0 else text, lang, source) for i, text, lang, source in rows]
    strays = [(9000, prose(8), "b", "hot"), (9001, prose(3), "a", "rare"), (9002, "too short", "a", "hot"), (None, None, None, None)]
    verdicts = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows + strays, "doc_id long, text string, lang string, source string")).collect()}
    assert len(verdicts) == 1504
    assert not any(verdicts[i] for i in range(0, 1500, 10))
    assert sum(verdicts[i] for i in range(1500) if i % 10) >= 1348
    assert [verdicts[i] for i in (9000, 9001, 9002, None)] == [False, False, False, False]


def test_odd_and_empty_tables(spark, odd_documents):
    odd = odd_documents.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s"), "part": F.lit(1), "distance": F.lit(1)})
    assert apply_quality_rules(odd).count() == odd.count()
    assert apply_quality_rules(odd.limit(0)).count() == 0
