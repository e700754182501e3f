from __future__ import annotations

import random
import textwrap

import pytest

from tests.llm.conftest import SCHEMA
from tripmart.llm.license_notices import NOTICES, TEXTS
from tripmart.llm.license_scan import LicenseMatcher, compare, find_licenses, words_of


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(NOTICES)


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Licensed under the MIT License.", ["MIT"]),
        ("MIT License", ["MIT"]),
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("Licensed under Apache-2.0", ["Apache-2.0"]),
        ("Licensed under the Apache License,\n# Version 2.0.", ["Apache-2.0"]),
        ("Released under the MIT License and licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
        ("this work is licensed under the GNU general public license version 2", ["GPL-2.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("I lost my driving license. Copyright is a hard subject, and a permit costs 4.0 pounds.", []),
    ],
)
def test_usual_wordings_are_named(matcher, text, licenses):
    assert [m.license for _, m in matcher.find(text)] == licenses


@pytest.mark.parametrize("license", TEXTS)
def test_wrapped_and_slightly_changed_texts_are_named(matcher, license):
    words = TEXTS[license].split()
    words[7] = "thing"
    text = "Some tool\n\n" + textwrap.fill(" ".join(words), 60) + "\nint main() {}"
    (line, match), = matcher.find(text)
    assert (line, match.license) == (2, license) and "+thing" in match.changed


def test_ranking_by_compression_loses_no_wording(matcher):
    """Texts mixed from wordings and other words give what comparing every wording with the whole text gives."""
    draw = random.Random(5)
    filler = "the river runs past old stone houses while people talk about rain license terms and copyright".split()
    wordings = [w for own in NOTICES.values() for w in own]
    for _ in range(150):
        text = " ".join(" ".join(draw.choices(filler, k=draw.randrange(1, 40))) + "\n" + draw.choice(wordings) for _ in range(draw.randrange(4)))
        words = words_of(text)
        tried = {license for license, own in NOTICES.items() for w in own if any(compare(words_of(w), words))}
        assert {m.license for _, m in matcher.find(text)} == tried


def test_scan_of_odd_rows(spark, odd_documents):
    text = "Intro\nLicensed under the Apache License, Version 2.0.\nI lost my driving license."
    documents = odd_documents.unionAll(spark.createDataFrame([(20, text, None, None)], SCHEMA))
    assert [(r.doc_id, r.line, r.license, r.changed) for r in find_licenses(documents).collect()] == [(20, 1, "Apache-2.0", [])]
    assert find_licenses(documents.limit(0)).count() == 0
