"""Find passages of test items in training documents through a positional index, with SQL functions only.

The index has a posting for each occurrence of a term that a search needs: the term's position in a
document and the words around it. A phrase is looked up by its rarest term: each posting of that
term, less the term's offset in the phrase, is a possible start, and the other terms must stand at
their offsets from it. Postings of other terms are never made, so frequent words cost nothing.

Terms go into the plan and phrases to every task in blocks of at most ``BLOCK_PHRASES``; a larger
test set takes more passes over the documents.

A search for terms near each other keeps the positions of all its terms and goes through them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexscore.session import ensure_checkpoint_dir

PHRASE_WORDS = 13
#: Phrases compared in one pass. At 13 words of up to 40 bytes a block is below 64 MB.
BLOCK_PHRASES = 100_000
#: Share of a document's words, as one in so many, from which it counts as contaminated.
CONTAMINATED_ONE_IN = 20

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text: digits, a-z after lower-casing A-Z, and all that isn't ASCII.

    There may be an empty one at either end. Null has no words.
    """
    return F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), _BETWEEN)


def number_of_words(words: str) -> Column:
    return F.size(words) - (F.element_at(words, 1) == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def phrases(items: DataFrame, item_column: str, text_column: str, length: int) -> DataFrame:
    """Every ``length`` consecutive words of each item; an item of fewer words is one phrase."""
    rows = items.select(F.col(item_column).cast("string").alias("item_id"), F.filter(split_words(F.col(text_column)), lambda w: w != "").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return rows.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), length).alias("phrase"))


def among(terms: DataFrame) -> str:
    """SQL that tests whether ``w`` is one of a block's terms. Words have no spaces, quotes or backslashes."""
    return "w IN (" + ", ".join(["' '", *(f"'{r.term}'" for r in terms.collect())]) + ")"


def document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of a block's terms occurs."""
    found = F.array_distinct(F.expr(f"filter(words, w -> {among(terms)})"))
    return docs.select(F.explode(found).alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Occurrences of a block's terms: ``at`` (from 0), ``term`` and the words up to ``reach`` positions ``around``.

    Keeps all columns but ``words``. Each document also has one row with a null term.
    """
    one = f"IF({among(terms)}, named_struct('at', i, 'term', w, 'around', slice(words, greatest(i - {reach}, 0) + 1, {2 * reach + 1})), NULL)"
    found = f"concat(array(named_struct('at', -1, 'term', CAST(NULL AS STRING), 'around', CAST(array() AS ARRAY<STRING>))), filter(transform(words, (w, i) -> {one}), p -> p IS NOT NULL))"
    return docs.select(*(c for c in docs.columns if c != "words"), F.expr(f"inline({found})"))


def in_blocks(rows: DataFrame, order: str, size: int) -> list[DataFrame]:
    """The rows in parts of about ``size``, each small enough to send to every task."""
    n = max(1, -(-rows.count() // size))
    return [rows.where(F.pmod(F.xxhash64(order), F.lit(n)) == k) for k in range(n)]


def by_rarest_term(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Distinct phrases with their ``item_ids``, rarest ``term`` and its ``offset`` in the phrase."""
    distinct = wanted.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    each = distinct.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    terms = each.select("term").distinct().checkpoint()
    counts = reduce(DataFrame.union, (document_counts(docs, block) for block in in_blocks(terms, "term", BLOCK_PHRASES)))
    ranked = each.join(counts, "term", "left").groupBy("phrase").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest"))
    return distinct.join(ranked, "phrase").where("rarest.n > 0").select("phrase", "item_ids", "rarest.term", "rarest.offset")


def phrase_hits(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """Every exact occurrence of an item's phrases.

    Returns one row per document and block of phrases: ``doc_id``, ``n_words`` and ``hits``, an array of
    ``start`` (position among the split words), ``stop`` (behind the last word) and ``item_ids``. Documents without
    hits have an empty array. Null and empty texts have no words, and items without words no phrase. A
    document id that repeats gives one row with the hits of all its texts and the words of the longest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), split_words(F.col(text_column)).alias("words"))
    wanted = by_rarest_term(rows.select("words"), phrases(items, item_column, item_text_column, length)).checkpoint()
    rows = rows.select("doc_id", number_of_words("words").cast("long").alias("n_words"), "words")
    reach, start, found = length - 1, F.col("at") - F.col("offset"), []
    for block in in_blocks(wanted, "phrase", BLOCK_PHRASES):
        possible = postings(rows, block.select("term").distinct(), reach).join(F.broadcast(block), "term", "left")
        here = F.slice("around", F.greatest(start - F.greatest(F.col("at") - reach, F.lit(0)), F.lit(0)) + 1, F.size("phrase"))
        hits = possible.where(F.col("term").isNull() | ((start >= 0) & (here == F.col("phrase"))))
        hit = F.when(F.col("term").isNotNull(), F.struct(start.alias("start"), (start + F.size("phrase")).alias("stop"), "item_ids"))
        found.append(hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list(hit).alias("hits")))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, **columns) -> DataFrame:
    """How much of each document stands in a test item, in one row per document.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a phrase), ``item_ids`` (sorted,
    those with an occurrence) and ``contaminated``: at least one word in twenty is hit. Takes the
    arguments of ``phrase_hits``.
    """
    hits = F.array_sort(F.flatten(F.collect_list("hits")))
    rows = phrase_hits(docs, items, **columns).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), hits.alias("hits"))
    reached = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, h: F.struct((a["n"] + F.greatest(h["stop"] - F.greatest(h["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], h["stop"]).alias("end")),
    )["n"]
    items_hit = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["item_ids"]))))
    n_hit = F.col("n_hit")
    return rows.select("doc_id", "n_words", reached.alias("n_hit"), items_hit.alias("item_ids")).withColumn("contaminated", (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words")))


def near_hits(docs: DataFrame, terms: list[str], within: int, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places where all the terms stand within ``within`` words of each other, in any order.

    Returns ``doc_id``, ``start`` and ``stop`` of every stretch of at most ``within`` words that holds all
    the terms and has no shorter such stretch inside. Stretches may overlap. A term that is nowhere gives no
    rows, nor does an empty list. Rows that repeat a document id are searched one by one.
    """
    small = str.maketrans(_CAPITALS, _SMALL)
    wanted = sorted({t.translate(small) for t in terms})
    rows = docs.select(F.col(id_column).alias("doc_id"), split_words(F.col(text_column)).alias("words"), F.monotonically_increasing_id().alias("row"))
    for term in wanted:
        rows = rows.where(F.array_contains("words", term))
    places = rows.select("doc_id", "row", F.posexplode("words").alias("at", "term")).where(F.col("term").isin(wanted) & (F.col("term") != ""))
    so_far = Window.partitionBy("row").orderBy("at")
    latest = F.array(*(F.last(F.when(F.col("term") == term, F.col("at")), ignorenulls=True).over(so_far) for term in wanted))
    # The shortest stretch that stops at a position starts at the term that was last seen longest ago.
    start = F.when(~F.exists(latest, F.isnull), F.array_min(latest))
    spans = places.select("doc_id", "row", "at", start.alias("start")).withColumn("before", F.lag("start").over(so_far))
    return spans.where(F.col("start").isNotNull() & ~F.col("start").eqNullSafe(F.col("before")) & (F.col("at") - F.col("start") < within)).select("doc_id", "start", (F.col("at") + 1).alias("stop"))
