"""Phrase search in documents and vector search against brute force."""

import random
import re

import numpy as np

from hexscore.llm.decontamination import contamination, near_hits
from hexscore.llm.top_k import most_similar

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination(spark, odd_docs, odd_texts):
    texts = dict(odd_texts)
    items = [("b", texts[60]), ("a", texts[63][40:300]), ("short", "ONE, two"), ("none", None), ("blank", " . "), ("b", "one"), ("absent", "nowhere to be found")]
    phrases = {}
    for name, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 12) if w else 0):
            phrases.setdefault(tuple(w[at : at + 13]), set()).add(name)
    got = {r.doc_id: r for r in contamination(odd_docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(got) == len(odd_texts)
    for i, text in odd_texts:
        w, hit, names = words(text), set(), set()
        for phrase, own in phrases.items():
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at : at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    names |= own
        assert tuple(got[i])[1:] == (len(w), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(w)), i


def test_contamination_without_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(no_docs, none).count() == 0
    assert contamination(odd_docs, none).where("n_hit = 0 AND NOT contaminated").count() == odd_docs.count()


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x Blue"), (2, "blue, red"), (3, "red x x x blue"), (4, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_hits(docs, ["Red", "blue"], 4).collect())) == [(1, 0, 4), (2, 0, 2)]
    assert near_hits(docs, ["red", "green"], 4).count() == near_hits(docs, [], 4).count() == near_hits(docs, [""], 4).count() == 0


def test_every_stretch_with_three_terms(spark):
    rng = random.Random(4)
    texts = ["b x a x x b c", *(" ".join(rng.choices("abcxyz", k=rng.randint(0, 40))) for _ in range(60))]  # made up for the test
    want = []
    for i, text in enumerate(texts):
        w = text.split()
        holds = {(low, high) for high in range(len(w) + 1) for low in range(max(0, high - 5), high) if {"a", "b", "c"} <= set(w[low:high])}
        want += [(i % 50, low, high) for low, high in holds if not {(low + 1, high), (low, high - 1)} & holds]
    docs = spark.createDataFrame([(i % 50, text) for i, text in enumerate(texts)], "doc_id long, text string")
    assert (0, 2, 7) in want and sorted(map(tuple, near_hits(docs, ["a", "b", "c"], 5).collect())) == sorted(want)


def test_most_similar(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (6, 8))
    points = (centres[rng.integers(0, 6, 1500)] + rng.integers(-9, 9, (1500, 8))).tolist() + [[3] * 8] * 400  # many equal vectors
    rows = [(i, p, "x") for i, p in enumerate(points)] + [(5000, None, "x"), (5001, [1, None], "x"), (None, [1] * 8, "x")]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>, rank string")
    got = sorted(map(tuple, most_similar(data, data.where("vec_id % 50 = 0")).collect()))
    want, matrix = [], np.array(points)
    for query in range(0, len(points), 50):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(len(points)), -scores)).tolist() if i != query][:5]
        want += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert got == want


def test_most_similar_with_few_candidates(spark):
    data = spark.createDataFrame([(1, [1, 2]), (2, [3]), (2, [3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, most_similar(data, data).collect())) == [(1, 1, 2, 3), (1, 2, 2, 3), (2, 1, 1, 3)]
    assert most_similar(data.limit(0), data).count() == most_similar(data, data.limit(0)).count() == 0
