"""Token ids of whole texts, by a byte-level tokenizer file, with each distinct piece encoded once.

The tokenizer splits a text into pieces before it merges bytes, and a piece's
ids don't depend on the others. So texts are cut where the tokenizer always
cuts, and only pieces that a process hasn't seen yet go through it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm.arrays import beside_row, flat_texts, word_hashes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of text encoded at once, and pieces a process remembers before it starts afresh.
SLICE_BYTES = 2 << 20
REMEMBERED = 1_000_000
#: Pieces that go through the tokenizer at once; what it returns takes far more room than the ids.
LEARNED_AT_ONCE = 8192
#: Size of the table that finds most pieces without a search.
SLOTS = 1 << 20

#: What a byte can be, as bits: white space, a letter or digit, a sign (all ASCII); the first byte of a
#: two-byte character from U+00C0 on, none of which is white space.
SPACE, ALNUM, SIGN, LEAD = 1, 2, 4, 8
KINDS = np.array(
    [SPACE if chr(c) in " \t\n\v\f\r" else ALNUM if c < 128 and chr(c).isalnum() else SIGN if 32 < c < 127 else LEAD if 0xC3 <= c <= 0xDF else 0 for c in range(256)], np.uint8
)


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start: at places where the tokenizer's split pattern cuts, whatever surrounds them."""
    kinds = np.zeros(bounds[-1] + 2, np.uint8)
    np.take(KINDS, data[: bounds[-1]], out=kinds[2:])
    now = kinds[2:]
    last = kinds[1:-1] | ((kinds[:-2] & LEAD) << 1)  # 16: the second byte of such a character
    cut = ((last & (ALNUM | SIGN | 2 * LEAD)) != 0) & (now == SPACE)
    space = np.flatnonzero(cut[:-1])
    one = space[data[space] != 32] + 1
    cut[one] |= (now[one] & (ALNUM | SIGN | LEAD)) != 0  # behind a single line break or tab
    sign = np.flatnonzero((now == SIGN) & ((last & (ALNUM | 2 * LEAD)) != 0))
    before, lead = data[sign - 1], data[np.maximum(sign - 2, 0)]
    cut[sign] |= (before < 128) | ((lead == 0xC3) & (before != 0x97) & (before != 0xB7))  # U+00D7, U+00F7 are signs
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return cut


class Encoder:
    """Encodes Arrow columns of texts. See ``encoder``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the pieces, in order, and their numbers
        self.numbers = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, self.dtype)
        self.bounds = np.zeros(1 << 16, np.int64)
        self.slot_hash = np.zeros(SLOTS, np.uint64)
        self.slot_number = np.zeros(SLOTS, np.int32)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece in the memory, and each text's bounds in pieces."""
        cut, raw = piece_starts(data, bounds), data.tobytes()
        for token in self.special:  # a text that holds one is a single piece
            at = raw.find(token)
            while at >= 0:
                text = np.searchsorted(bounds, at, "right") - 1
                cut[bounds[text] + 1 : bounds[text + 1]] = False
                at = raw.find(token, bounds[text + 1])
        starts = np.flatnonzero(cut)
        stops = np.r_[starts[1:], bounds[-1]]
        hashes = word_hashes(data, starts, stops)
        if len(self.known) > REMEMBERED:
            self.forget()
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        numbers = self.slot_number[slots]
        rest = np.flatnonzero(self.slot_hash[slots] != hashes)
        if len(rest):
            some, first, at = np.unique(hashes[rest], return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, some)
            new = np.flatnonzero(np.searchsorted(self.known, some, "right") == place)
            if len(new):
                spans = zip(starts[rest[first[new]]].tolist(), stops[rest[first[new]]].tolist())
                learnt = self.learn([raw[i:j] for i, j in spans])
                self.known = np.insert(self.known, place[new], some[new])
                self.numbers = np.insert(self.numbers, place[new], learnt)
            numbers[rest] = self.numbers[np.searchsorted(self.known, some)][at]
            self.slot_hash[slots[rest]], self.slot_number[slots[rest]] = hashes[rest], numbers[rest]
        return numbers, np.searchsorted(starts, bounds)

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces and return their numbers."""
        have = len(self.known)
        while have + len(pieces) >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        for low in range(0, len(pieces), LEARNED_AT_ONCE):
            some = [piece.decode() for piece in pieces[low : low + LEARNED_AT_ONCE]]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            used = self.bounds[have + low]
            ends = used + np.cumsum([len(e) for e in encoded])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[used : ends[-1]] = np.fromiter(chain.from_iterable(encoded), self.dtype)
            self.bounds[have + low + 1 : have + low + len(some) + 1] = ends
        return np.arange(have, have + len(pieces))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For successive runs of texts, all their ids and each text's bounds in them."""
        for data, bounds in slices(texts):
            number, at = self.pieces(data, bounds)
            length = self.bounds[number + 1] - self.bounds[number]
            total = np.r_[0, np.cumsum(length)]
            yield self.ids[np.repeat(self.bounds[number] - total[:-1], length) + np.arange(total[-1])], total[at]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        out = [np.zeros(0, np.int64)]
        for data, bounds in slices(texts):
            number, at = self.pieces(data, bounds)
            out.append(np.diff(np.r_[0, np.cumsum(self.bounds[number + 1] - self.bounds[number])][at]))
        return np.concatenate(out)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python process, so that later tasks know the pieces of earlier ones."""
    return Encoder(path)


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``SLICE_BYTES``, as flat bytes and bounds. Only one run is copied at a time."""
    bounds = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE_BYTES, "right")) - 1)
        yield flat_texts(texts.slice(low, high - low))
        low = high


def with_token_counts(docs: DataFrame, *, text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """All columns but the text as the struct ``row``, and ``n_tokens``, the ids of the whole text. Null has none."""
    path = tokenizer or default_tokenizer()

    def count(batches):
        for batch in batches:
            yield pa.record_batch({"row": batch.column(1), "n_tokens": pa.array(encoder(path).lengths(batch.column(0)))})

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("row")
    rows = docs.select(F.col(text_column).alias("text"), row)
    return rows.mapInArrow(count, beside_row(rows, "n_tokens long"))
