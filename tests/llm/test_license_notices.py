"""Licence notices against a plain search, and notices with changed words."""

import random
import re

import pytest

from hexscore.llm.license_notices import PHRASES, Notice, find_notices

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(found) -> dict:
    return {r.doc_id: [(n.start, n.label) for n in r.notices] for r in found.collect()}


def test_phrases_equal_a_plain_search(spark, odd_texts):
    rng = random.Random(5)
    made_up = ["cc", "by", "CC BY", "general", "General Public License", "public", "license,", "all", "All rights\nreserved.", "rights", "reserved", "é"]
    texts = dict(odd_texts) | {1000 + i: " ".join(rng.choices(made_up, k=rng.randint(0, 60))) for i in range(80)}
    texts |= {2000: "... cc by", 2001: "cc by " * 3000, 2002: "cc"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, words string, notice int")
    phrases, split = [(n.label, n.words) for n in PHRASES], {i: words(t) for i, t in texts.items()}
    want = {i: sorted((at, label) for label, own in phrases for at in range(len(w)) if w[at : at + len(own)] == own) for i, w in split.items()}
    assert sum(map(len, want.values())) > 3000
    found = find_notices(docs, PHRASES)
    assert places(found) == want
    assert {r.doc_id: r.n_words for r in found.collect()} == {i: len(w) for i, w in split.items()}


def test_changed_words_but_no_changed_key_phrase(spark):
    granted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        1: f"x\n# {granted}",
        2: "y " + granted.replace("software", "program").replace("person", "body"),
        3: granted.replace("hereby", "not"),
        4: "Permission is hereby granted to park here",
        5: "Released under the MIT License.",
        6: "is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    }
    got = places(find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert got == {1: [(1, "mit")], 2: [(1, "mit")], 3: [], 4: [], 5: [(1, "mit")], 6: []}


def test_without_rows_or_notices(spark, odd_docs, no_docs):
    assert find_notices(no_docs).count() == 0
    assert find_notices(odd_docs, ()).where("size(notices) = 0").count() == odd_docs.count()
    twice = spark.createDataFrame([(1, "cc by"), (1, "cc by"), (None, None)], "doc_id long, text string")
    assert sorted(len(r.notices) for r in find_notices(twice).collect()) == [0, 1, 1]


def test_key_phrase_must_be_part_of_the_notice():
    with pytest.raises(ValueError, match="lacks its key phrase"):
        Notice("x", "some words", ("other words",)).fixed
