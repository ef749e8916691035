"""Predict a text's language from averaged embeddings of hashed subwords and a linear softmax.

Subwords are byte sequences of ``SUBWORDS`` lengths, hashed into ``BUCKETS`` embeddings. The model is
trained in numpy by stochastic gradient descent on a fixed number of distinct texts of each language, so
that rare languages are learned too and repeated texts count once. Held-out rows of the sample then set the temperature of the softmax, so that a score is the share of such
predictions that are right, and the score below which a prediction is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm.arrays import ODD, beside_row, eight_bytes
from hexscore.llm.near_dedup import LOWER
from hexscore.llm.tokenizer import slices

BUCKETS = 1 << 13
SUBWORDS = (2, 4)
DIMENSIONS = 16
#: Distinct texts of each language to train on.
SAMPLE = 500
PASSES = 20
#: A score rejects a text only if it is below what this share of held-out right predictions reach.
KEPT_SHARE = 0.999
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has each subword's share in the logits: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.table + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def subword_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the share of each bucket in its subwords."""
    data = LOWER[data]
    view = eight_bytes(data)
    out = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
    hashed = [((view & np.uint64((1 << 8 * n) - 1)) * ODD >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64) for n in SUBWORDS]
    for row, (low, high) in zip(out, zip(bounds.tolist(), bounds[1:].tolist())):
        for n, h in zip(SUBWORDS, hashed):
            if high - low >= n:
                row += np.bincount(h[low : high - n + 1], minlength=BUCKETS)
        row /= max(1.0, row.sum())
    return out


def share_blocks(texts: pa.Array):
    """``subword_shares`` of a few hundred texts at a time."""
    for data, bounds in slices(texts):
        for low in range(0, len(bounds) - 1, 256):
            some = bounds[low : low + 257]
            part = np.concatenate([data[some[0] : some[-1]], np.zeros(8, np.uint8)])
            yield subword_shares(part, some - some[0])


def last_hashes(rows: DataFrame, sample: int) -> dict[str, int]:
    """For each language, the hash up to which it has ``sample`` distinct texts, or all if it has fewer."""
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    # Twice as many as needed by the estimate, and all where that is most of them.
    parts = {lang: (1 << 63) - 1 if n <= 4 * sample else int((2 * sample / n) * 2.0**64) - (1 << 63) for lang, n in counts.items()}
    hashes: dict[str, list[int]] = {}
    for row in up_to(rows, parts).select("lang", "hash").distinct().collect():
        hashes.setdefault(row.lang, []).append(row.hash)
    return {lang: sorted(own)[:sample][-1] for lang, own in hashes.items()}


def up_to(rows: DataFrame, last: dict[str, int]) -> DataFrame:
    """The rows whose hash is at most that of their language."""
    limits = rows.sparkSession.createDataFrame(list(last.items()), "lang string, last long")
    return rows.join(F.broadcast(limits), "lang").where("hash <= last")


def train(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``sample`` distinct texts of each language, chosen by a hash of the text; from all if it has fewer."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text"))

    def features(batches):
        seen = set()
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            batch, at = batch.take(pa.array(new, pa.int64())), 0
            for block in share_blocks(batch.column(0)):
                used = [np.flatnonzero(row) for row in block]
                yield pa.record_batch({
                    "lang": batch.column(1).slice(at, len(block)),
                    "hash": batch.column(2).slice(at, len(block)),
                    "buckets": pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                    "shares": pa.array([row[u].astype("<f2").tobytes() for row, u in zip(block * 1024, used)], pa.binary()),
                })
                at += len(block)

    chosen = up_to(rows, last_hashes(rows, sample)).select("text", "lang", "hash")
    found = chosen.mapInArrow(features, "lang string, hash long, buckets binary, shares binary")
    got = sorted(tuple(r) for r in found.groupBy("lang", "hash").agg(F.min(F.struct("buckets", "shares")).alias("x")).select("lang", "hash", "x.*").collect())
    languages = sorted({r[0] for r in got})
    return fit([r[2:] for r in got], np.array([languages.index(r[0]) for r in got], int), languages)


def dense(texts: list[tuple[bytes, bytes]]) -> np.ndarray:
    """The shares of all buckets, from those that a text has."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (buckets, values) in zip(out, texts):
        row[np.frombuffer(buckets, "<u2")] = np.frombuffer(values, "<f2").astype(np.float32) / 1024
    return out


def fit(texts: list[tuple[bytes, bytes]], wanted: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on four fifths of each language's texts and calibrate on the rest. Without texts, no language is known."""
    rng = np.random.default_rng(seed)
    orders = [rng.permutation(np.flatnonzero(wanted == k)) for k in range(len(languages))]
    held = np.concatenate([np.zeros(0, int), *(o[: len(o) // 5] for o in orders)])
    own = np.concatenate([np.zeros(0, int), *(o[len(o) // 5 :] for o in orders)])
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = np.eye(len(languages), dtype=np.float32)
    for step in range(PASSES):
        rng.shuffle(own)
        for low in range(0, len(own), 32):
            rows = own[low : low + 32]
            x, rate = dense([texts[i] for i in rows]), 1 - step / PASSES
            mean = x @ embeddings
            wrong = (softmax(mean @ weights + bias) - target[wanted[rows]]) / len(rows)
            back = wrong @ weights.T
            weights -= rate * 2.0 * (mean.T @ wrong)
            bias -= rate * 0.1 * wrong.sum(0)
            embeddings -= rate * 200.0 * (x.T @ back)
    table = embeddings @ weights
    if not len(held):
        return LanguageModel(languages, table, bias, 1.0, 0.0)
    blocks = (held[low : low + 256] for low in range(0, len(held), 256))
    logits, right = np.concatenate([dense([texts[i] for i in rows]) @ table for rows in blocks]) + bias, wanted[held]
    likely = lambda t: np.log(softmax(logits / t)[np.arange(len(held)), right] + 1e-9).mean()
    temperature = max(np.geomspace(0.25, 8, 41), key=likely)
    scores = softmax(logits / temperature)
    good = scores.max(1)[scores.argmax(1) == right]
    least = min(0.5, float(np.quantile(good, 1 - KEPT_SHARE))) if len(good) else 0.0
    return LanguageModel(languages, table, bias, float(temperature), least)


def with_language(docs: DataFrame, model: LanguageModel, *, text_column: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row per input row: ``row`` (a struct of all input columns but the text), ``text``,
    ``lang_pred``, ``score`` (0 to 1) and ``rejected``. A null text or one without a letter is ``und``
    with score 0 and rejected, as is every text if the model knows no language. A score below the
    model's least is rejected too, but keeps its prediction.
    """

    def predict(batches):
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for block in share_blocks(batch.column(0)) if model.languages else ():
                scores = model.scores(block)
                best.append(scores.argmax(1))
                score.append(scores.max(1))
            readable = np.array([bool(model.languages) and bool(_LETTER.search(t.as_py() or "")) for t in batch.column(0)], bool)
            best, score = (np.concatenate(x) if model.languages else np.zeros(len(readable), int) for x in (best, score))
            score = np.where(readable, score, 0.0).astype(float)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(readable, best, -1)]
            yield pa.record_batch({"row": batch.column(1), "text": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": score, "rejected": ~readable | (score < model.least_score)})

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("row")
    rows = docs.select(F.col(text_column).alias("text"), row)
    return rows.mapInArrow(predict, beside_row(rows, "text string, lang_pred string, score double, rejected boolean"))
