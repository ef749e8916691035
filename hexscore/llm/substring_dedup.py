"""Remove long word sequences that an earlier document already has, by partitioned suffix trees.

Suffixes are split by word prefixes of variable length: a prefix that would hold
more suffixes than fit in one task's memory is extended by another word, up to
the words that every match shares. Each group is the subtree below its prefix.
Its sorted suffixes and the depths at which neighbours part give the inner
nodes; those at least ``length`` words deep are the maximal repeats. Only
suffixes at anchors are held (see ``repeats``).
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm import repeats
from hexscore.llm.arrays import ODD, WHITE_SPACE, beside_row, flat_texts, mixed, word_bounds, word_hashes

#: Documents whose suffixes are sampled to choose the prefixes. They only balance the groups.
PREFIX_DOCUMENTS = 1000
SUFFIXES_PER_DOCUMENT = 64
CORE = 4


def word_tokens(data: np.ndarray, bounds: np.ndarray) -> repeats.Tokens:
    starts, stops, bounds = word_bounds(data, bounds, WHITE_SPACE)
    values = word_hashes(data, starts, stops)
    return repeats.Tokens(values, bounds, prefixes(np.r_[values, np.zeros(CORE - 1, np.uint64)], len(values))[-1])


def prefixes(values: np.ndarray, n: int) -> list[np.ndarray]:
    """For the first ``n`` positions, hashes of the prefixes of 1 to ``CORE`` words."""
    out = [values[:n]]
    for k in range(1, CORE):
        out.append(mixed(out[-1] * ODD + values[k : n + k]))
    return out


def group_of(heads: np.ndarray, crowded: list[np.ndarray]) -> np.ndarray:
    """The group of each suffix, from its first ``CORE`` words: its shortest prefix that isn't crowded."""
    levels = [heads[:, 0]]
    for k in range(1, CORE):
        levels.append(mixed(levels[-1] * ODD + heads[:, k]))
    group, open_ = levels[0].copy(), np.ones(len(heads), bool)
    for level, longer, full in zip(levels, levels[1:], crowded):
        open_ &= np.isin(level, full)
        group[open_] = longer[open_]
    return (mixed(group) >> np.uint64(1)).astype(np.int64)


def crowded_prefixes(docs: DataFrame, text_column: str, length: int, n: int) -> list[np.ndarray]:
    """For each prefix length below ``CORE``, the prefixes that hold more than a quarter of a group's share."""

    def sample(batches):
        for batch in batches:
            for text in batch.column(0):
                tokens = word_tokens(*flat_texts(pa.array([text.as_py()], pa.string())))
                at = repeats.anchors(tokens, length, CORE)[0]
                at = at[:: max(1, -(-len(at) // SUFFIXES_PER_DOCUMENT))]
                levels = prefixes(tokens.values, len(tokens.values) - CORE + 1) if len(at) else []
                yield pa.record_batch({f"p{k}": pa.array(levels[k][at].view(np.int64) if levels else [], pa.int64()) for k in range(CORE - 1)})

    some = docs.select(F.col(text_column).alias("text")).orderBy(F.xxhash64("text")).limit(PREFIX_DOCUMENTS)
    rows = np.array(some.mapInArrow(sample, ", ".join(f"p{k} long" for k in range(CORE - 1))).collect(), np.int64).reshape(-1, CORE - 1)
    out = []
    for level in rows.T:
        values, times = np.unique(level.view(np.uint64) if level.flags.c_contiguous else np.ascontiguousarray(level).view(np.uint64), return_counts=True)
        out.append(values[times > max(2, len(rows) / n / 4)])
    return out


def remove_repeated_passages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also start in a document with a smaller id.

    Words are what white space separates, unchanged. Passages are judged on the input and never
    cross documents. Returns one row per input row:

    * ``row``: a struct of all input columns but the text
    * ``n_words``, ``n_removed``: words of the text, and how many of them are removed
    * ``kept``: the remaining words, joined by one space

    A null or empty text has no words. Rows with one id count as one document. A null id counts
    as the largest. An empty table gives an empty table. Extra columns may have any name.
    ``length`` is 4 to 67.
    """
    repeats.check_length(length, CORE)
    chunks, n = repeats.chunked(docs, id_column, text_column)
    crowded = crowded_prefixes(docs, text_column, length, n)
    plan = repeats.Plan(length, CORE, word_tokens, lambda right: group_of(right[:, :CORE], crowded), "<u8")

    def result(table: pa.Table, ids: np.ndarray, tokens: repeats.Tokens, gone: np.ndarray) -> pa.Table:
        removed = np.diff(np.r_[0, np.cumsum(gone)][tokens.bounds])
        kept = []
        for text, first, last, some in zip(table["text"], tokens.bounds, tokens.bounds[1:], removed):
            words = (text.as_py() or "").encode().split()
            kept.append(b" ".join(compress(words, (~gone[first:last]).tolist()) if some else words))
        return pa.table({"row": table["row"], "n_words": pa.array(np.diff(tokens.bounds)), "n_removed": pa.array(removed), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return repeats.with_repeats(chunks, n, plan, result, beside_row(chunks, "n_words long, n_removed long, kept string"))
