"""Token ids, their files, totals and packing."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hexscore.llm import queries
from hexscore.llm.packing import best_fit, pack
from hexscore.llm.token_counts import commit_changes, token_totals
from hexscore.llm.token_files import read_token_files, write_token_files
from hexscore.llm.tokenizer import Encoder, default_tokenizer, with_token_counts
from hexscore.session import scratch_dir


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizer(ids_of):
    rng = random.Random(1)
    parts = [*"ab' \n\t .,;é×÷ñ9'!\x85\x1c漢ß\ŕ ", "<|endoftext|>", "'s", "  ", "\n\n", " the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(4000)] + [None, ""]  # made up for the test
    found = [ids[i:j].tolist() for ids, bounds in Encoder(default_tokenizer()).encode(pa.array(texts)) for i, j in zip(bounds, bounds[1:])]
    assert found == [ids_of(t) for t in texts]


def test_remembered_pieces_take_little_memory():
    texts = pa.array([" ".join(f"{i:x}" for i in range(low, low + 1000)) for low in range(1_000_000, 1_200_000, 1000)])  # made up for the test
    encoder = Encoder(default_tokenizer())
    tracemalloc.start()
    try:
        assert encoder.lengths(texts).min() >= 1000
        encoder.lengths(texts)
        assert len(encoder.known) >= 200_000 and tracemalloc.get_traced_memory()[0] < 60 * len(encoder.known)
    finally:
        tracemalloc.stop()


def test_token_files_round_trip(spark, odd_docs, odd_texts, no_docs, ids_of):
    start, want = 0, []
    for i, text in sorted(odd_texts):
        ids = [*ids_of(text), 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = write_token_files(odd_docs, scratch_dir(spark, "tokens"))
    assert sorted(map(tuple, read_token_files(spark, folder).collect())) == want
    assert read_token_files(spark, write_token_files(no_docs, scratch_dir(spark, "tokens"))).count() == 0


def test_counts_keep_the_other_columns(odd_docs, odd_texts, ids_of):
    got = {r.row.doc_id: r.n_tokens for r in with_token_counts(odd_docs).collect()}
    assert got == {i: len(ids_of(t)) for i, t in odd_texts}


def test_totals_follow_signed_changes(spark):
    store = scratch_dir(spark, "totals")
    kind = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 10, None), (None, "en", "v1", "insert", None, None), ("b", "de", "v1", "insert", 4, None)], kind)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 7, 10), ("b", "de", "v1", "delete", 4, None), ("a", "en", "v2", "insert", 9, None), ("a", "en", "v1", "moved", 99, None)], kind)
    assert token_totals(spark, store).count() == 0
    assert commit_changes(first, store, "1") and commit_changes(second, store, "2")
    assert not commit_changes(second, store, "2")
    want = [("a", "en", "v1", 2, 17), ("a", "en", "v2", 1, 9), (None, "en", "v1", 1, 0)]
    assert sorted(map(tuple, token_totals(spark, store).collect()), key=str) == sorted(want, key=str)


def test_a_batch_written_twice_counts_once(spark):
    store = scratch_dir(spark, "totals")
    sums = spark.createDataFrame([("a", "en", "v1", 1, 5)], "source string, lang string, tokenizer string, n_documents long, n_tokens long")
    for writer in ("x", "y"):  # as two writers that both found the batch missing
        sums.write.parquet(f"{store}/batch/{writer}")
    assert [tuple(r) for r in token_totals(spark, store).collect()] == [("a", "en", "v1", 1, 5)]


def test_best_fit_opens_and_shrinks_sequences():
    sequence, start, size = best_fit(np.array([600, 400, 500, 30]), (512, 1024), 32)
    assert sorted(size.tolist()) == [512, 1024] or size.sum() <= 2048
    ends = {}
    for s, a, n in sorted(zip(sequence.tolist(), start.tolist(), [600, 400, 500, 30])):
        assert a == ends.get(s, 0)  # no gap and no overlap
        ends[s] = a + n
    assert all(n <= size[s] for s, n in ends.items())
    assert best_fit(np.array([100]), (512, 1024), 32)[2].tolist() == [512]


def test_sequences_open_at_the_length_they_can_fill():
    sequence, _, sizes = best_fit(np.array([2000] + [1100] * 9))
    assert sizes[sequence[0]] == 2048 and sorted(sizes) == [2048, 4096, 4096, 4096]


def test_pack_places_every_token(spark):
    rng = random.Random(2)
    lengths = [(i, rng.choice([0, 1, 40, 511, 900, 4096, 4097, 20_000])) for i in range(400)] + [(None, 5), (1000, None), (1, 7), (1, 7)]
    rows = pack(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), group_documents=100).collect()
    total, spans = {}, {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        if r.n_tokens:
            spans.setdefault((r.sequence, r.sequence_length), []).append((r.start, r.start + r.n_tokens))
    want = {}
    for i, n in lengths:
        want[i] = want.get(i, 0) + (n or 0)
    assert total == want
    for (_, size), own in spans.items():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= size and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert sum(want.values()) > 0.95 * sum(size for _, size in spans)
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_packed_sequences_can_be_cut_from_token_files(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    stored = {r.doc_id: r.n_tokens for r in queries.token_file_index(spark, str(tmp_path)).collect()}
    packed = {}
    for r in queries.packed_sequences(spark, str(tmp_path)).collect():
        packed[r.doc_id] = packed.get(r.doc_id, 0) + r.n_tokens
    assert packed == stored
