"""Find licence notices in texts through a positional index of their rarest words, with SQL functions only.

The index holds, for each notice, the places of its words that the fewest documents have. Each such word
of a text, less its place in a notice, is a possible start of that notice. Where enough of them agree on
a start, the whole notice is compared with the text: words of its key phrases must stand in their places,
and of all its words a given share.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexscore.llm.decontamination import number_of_words, split_words

#: Share of a notice's words that must stand in their places.
LEAST_SHARE = 0.7
#: Rarest words of a notice that the index holds, and how many of them must agree on its start.
INDEXED_WORDS, AGREEING_WORDS = 4, 2


@dataclass(frozen=True)
class Notice:
    """A licence's ``label``, one clause of its text, and the phrases of it that no copy may change.

    Without key phrases the whole text is one.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return plain_words(self.text)

    @property
    def fixed(self) -> set[int]:
        """Places of the words in key phrases."""
        words, places = self.words, set()
        for phrase in map(plain_words, self.key_phrases or (self.text,)):
            starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            if not phrase or not starts:
                raise ValueError(f"{self.text!r} lacks its key phrase {' '.join(phrase)!r}")
            places.update(i + k for i in starts for k in range(len(phrase)))
        return places


def plain_words(text: str) -> list[str]:
    """Words as ``split_words`` gives them."""
    small = re.sub("[A-Z]", lambda c: c[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


#: Phrases that name a licence or a claim by themselves.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: Opening clauses of common licences, as their authors publish them, and short references to them.
CLAUSES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0", ("Apache License",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("source and binary forms",)),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc0", "CC0 1.0 Universal", ("CC0",)),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", ("General Public License",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Notice("lgpl", "GNU Lesser General Public License", ("Lesser General Public License",)),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("Permission is hereby granted",)),
    Notice("mpl", "subject to the terms of the Mozilla Public License", ("Mozilla Public License",)),
)


def document_frequency(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the notices stands."""
    found = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    return {r.word: r.n for r in words.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}


def rare_word_index(notices: Sequence[Notice], frequency: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Postings of the notices' rarest words: number of the notice, place in it, and how many must agree.

    Words that no document has can't be found; a notice with such a word in a key phrase has no postings.
    """
    postings = defaultdict(list)
    for number, notice in enumerate(notices):
        words = notice.words
        if any(words[i] not in frequency for i in notice.fixed):
            continue
        found = sorted((i for i, w in enumerate(words) if w in frequency), key=lambda i: (frequency[words[i]], i))
        # A phrase's most frequent word needs no postings, since the phrase is compared as a whole.
        indexed = found[: max(1, min(INDEXED_WORDS, len(words) - 1))]
        for i in indexed:
            postings[words[i]].append((number, i, min(AGREEING_WORDS, len(indexed))))
    return postings


def possible_starts(words: Column, postings: dict[str, list[tuple[int, int, int]]]) -> Column:
    """Each (notice, start) on which enough rare words of a text agree, once."""
    index = F.create_map(*(c for word, places in postings.items() for c in (
        F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(i).alias("at"), F.lit(need).alias("need")) for n, i, need in places)))))
    rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(postings)), F.struct(w.alias("word"), i.alias("at")))), lambda hit: hit.isNotNull())
    starts = F.flatten(F.transform(rare, lambda hit: F.transform(index[hit["word"]], lambda p: F.struct(p["notice"], (hit["at"] - p["at"]).alias("start"), p["need"]))))
    # Equal starts stand together once sorted: keep those that repeat often enough.
    return F.transform(F.array(F.array_sort(starts)), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + x["need"] - 1))))[0]


def find_notices(docs: DataFrame, notices: Sequence[Notice] = PHRASES + CLAUSES, *, id_column: str = "doc_id", text_column: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """Every place where a licence notice stands, in one row per input row.

    Returns ``doc_id``, ``n_words`` and ``notices``: an array, by ``start``, of ``start`` (word, from 0), ``label``,
    ``notice`` (its text as given) and ``share`` of its words in place. Null and empty texts have no words and an
    empty array; so has every text if there are no notices. Rows that repeat an id stay apart. Other columns
    aren't read. A text is gone through as a whole, whatever its length.
    """
    words = split_words(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), words.alias("words"))
    vocabulary = sorted({w for n in notices for w in n.words})
    postings = rare_word_index(notices, document_frequency(rows, vocabulary)) if vocabulary else {}
    none = F.array().cast("array<struct<start: int, label: string, notice: string, share: double>>")
    n_words = number_of_words("words").cast("long").alias("n_words")
    if not postings:
        return rows.select("doc_id", n_words, none.alias("notices"))
    texts = F.array(*(F.struct(
        F.lit(n.label).alias("label"), F.lit(n.text).alias("notice"),
        F.array(*(F.struct(F.lit(w).alias("word"), F.lit(i in n.fixed).alias("fixed")) for i, w in enumerate(n.words))).alias("words"),
    ) for n in notices))
    first = (F.get("words", F.lit(0)) == "").cast("int")  # an empty word before the first

    def compared(found: Column) -> Column:
        notice = F.get(texts, found["notice"])
        in_place = F.transform(notice["words"], lambda w, i: F.coalesce(F.get("words", found["start"] + i) == w["word"], F.lit(False)))
        whole = F.forall(F.arrays_zip(in_place.alias("same"), notice["words"].alias("own")), lambda w: w["same"] | ~w["own"]["fixed"])
        share = F.size(F.filter(in_place, lambda same: same)) / F.size(notice["words"])
        return F.when(whole & (share >= least_share), F.struct((found["start"] - first).alias("start"), notice["label"].alias("label"), notice["notice"].alias("notice"), share.alias("share")))

    places = F.array_sort(F.filter(F.transform("starts", compared), lambda place: place.isNotNull()))
    return rows.select("doc_id", n_words, "words", possible_starts(F.col("words"), postings).alias("starts")).select("doc_id", "n_words", places.alias("notices"))
