"""The deduplication operators against brute force over every window and every pair."""

import random
import re

import numpy as np
import pytest

from hexscore.llm import near_dedup, repeats
from hexscore.llm.near_dedup import near_duplicates
from hexscore.llm.substring_dedup import remove_repeated_passages
from hexscore.llm.suffix_dedup import remove_repeated_bytes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def covered(documents: list[tuple[int, list]], length: int) -> dict[int, list[bool]]:
    first, out = {}, {}
    for doc_id, tokens in sorted(documents):
        out[doc_id] = [False] * len(tokens)
        for at in range(len(tokens) - length + 1):
            if first.setdefault(tuple(tokens[at : at + length]), doc_id) < doc_id:
                out[doc_id][at : at + length] = [True] * length
    return out


def test_repeated_bytes(odd_docs, odd_texts):
    data = {i: (t or "").encode() for i, t in odd_texts}
    gone = covered([(i, list(b)) for i, b in data.items()], 50)
    rows = remove_repeated_bytes(odd_docs).collect()
    assert len(rows) == len(odd_texts) and any(map(any, gone.values()))
    for row in rows:
        i = row.row.doc_id
        assert row.n_bytes == len(data[i]) and row.row["a.b"] == 5
        assert bytes(row.kept) == bytes(b for b, g in zip(data[i], gone[i]) if not g)
        mask = [False] * len(data[i])
        for start, stop in row.spans:
            assert start == 0 or not gone[i][start - 1]
            mask[start:stop] = [True] * (stop - start)
        assert mask == gone[i]


def test_whole_characters_leave_valid_text(odd_docs, odd_texts):
    texts = dict(odd_texts)
    for row in remove_repeated_bytes(odd_docs, whole_characters=True).collect():
        assert set(bytes(row.kept).decode()) <= set(texts[row.row.doc_id] or "")


def test_repeated_passages(odd_docs, odd_texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in odd_texts}
    gone = covered(list(words.items()), 50)
    rows = {r.row.doc_id: r for r in remove_repeated_passages(odd_docs).collect()}
    assert rows.keys() == words.keys() and any(map(any, gone.values()))
    for i, row in rows.items():
        assert (row.n_words, row.n_removed) == (len(words[i]), sum(gone[i]))
        assert row.kept == " ".join(w for w, g in zip(words[i], gone[i]) if not g)


@pytest.mark.parametrize("group_bytes", [0, 64 << 20])
def test_passage_in_most_documents(spark, monkeypatch, group_bytes):
    """Made-up documents around one passage, most with other words at its edges; its suffixes fit in a task or don't."""
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(70)]
    texts = {i: [f"x{rng.randint(0, 3)}" for _ in range(rng.randint(0, 9))] + words[rng.randint(0, 3) :] + [f"y{rng.randint(0, 3)}" for _ in range(rng.randint(0, 9))] for i in range(150)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(4)
    gone = covered(list(texts.items()), 50)
    assert {r.row.doc_id: r.kept for r in remove_repeated_passages(docs).collect()} == {i: " ".join(w for w, g in zip(t, gone[i]) if not g) for i, t in texts.items()}
    data = {i: " ".join(t).encode() for i, t in texts.items()}
    gone = covered([(i, list(b)) for i, b in data.items()], 50)
    assert {r.row.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs).collect()} == {i: bytes(c for c, g in zip(b, gone[i]) if not g) for i, b in data.items()}


def test_lengths_that_are_refused(odd_docs):
    for length in (10, 80):
        with pytest.raises(ValueError, match="length"):
            remove_repeated_bytes(odd_docs, length=length)


def test_near_duplicates(odd_docs, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # labels settle in at most that many rounds
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(sets) - 6


def test_copies_that_only_their_original_links(spark):
    """Each copy has other words changed, so copies are alike to the original only, which has the largest id."""
    words = [f"w{i}" for i in range(200)]
    copies = [[f"new{k}" if i % 50 == k else w for i, w in enumerate(words)] for k in range(5, 45, 5)]
    rows = [(i, " ".join(c)) for i, c in enumerate([*copies, words])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 4):  # copies that meet within one task, and between tasks
        assert {r.component_id for r in near_duplicates(docs.repartition(parts)).collect()} == {0}


@pytest.mark.parametrize("block, sample", [(1000, 1000), (7, 60)])
def test_links_between_groups(spark, monkeypatch, block, sample):
    """Versions of made-up texts, each alike to the one before and the one after only, beside versions that are too far apart."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "SAMPLE", sample)
    rng, texts = random.Random(4), []
    for changes in (3, 4, 5):
        words = [f"w{i}" for i in range(150)]
        for version in range(25):
            for at in rng.sample(range(5, 145, 6), changes):
                words[at] = f"new{changes}x{version}x{at}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    assert 3 < len(set(group)) < 50


def test_samples_of_sets_keep_every_link():
    """Sets of whole numbers made up for the test, from equal to unlike, with all or only the smallest of their numbers."""
    rng = np.random.default_rng(1)
    base = rng.integers(1 << 62, size=3000).astype(np.uint64)
    full = [np.unique(np.r_[base[k * 30 :], rng.integers(1 << 62, size=k * 30).astype(np.uint64)]) for k in range(30)] + [np.unique(base[:200]), np.unique(base[:180])]
    every = np.arange(len(full))
    links = {(i, j) for i, a in enumerate(full) for j, b in enumerate(full) if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))}
    for size in (5000, 1000):
        whole = np.array([len(x) <= size for x in full])
        found = {(int(i), int(j)) for i, js in near_dedup.alike([x[:size] for x in full], whole, every, every, 75) for j in js}
        assert found == links if whole.all() else links <= found and len(found) < 1.5 * len(links)


def test_no_documents(no_docs):
    assert remove_repeated_bytes(no_docs).count() == remove_repeated_passages(no_docs).count() == near_duplicates(no_docs).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted((str(r.row.doc_id), len(r.kept)) for r in remove_repeated_bytes(docs).collect()) == [("1", len(text)), ("1", len(text)), ("None", 0)]
    assert sorted((str(r.row.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect()) == [("1", 0), ("1", 0), ("None", 60)]
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(1, 56, 1, True)]
