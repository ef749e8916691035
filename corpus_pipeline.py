"""From raw documents to packed training sequences: five stages, each on what the one before kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.llm import decontamination, language_id, near_dedup, packing, suffix_dedup, tokenizer
from hexscore.session import scratch_dir
from hexscore.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told. The model learns from the documents' own labels."""
    found = language_id.with_language(docs, language_id.train(docs))
    return found.where("NOT rejected").select("text", "row.*").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that an earlier document has; a document that loses all its text goes."""
    found = suffix_dedup.remove_repeated_bytes(docs, whole_characters=True)
    changed = found.select("row.*", F.col("kept").cast("string").alias("text"), F.size("spans").alias("cuts")).where("cuts = 0 OR text != ''")
    n_chars = F.when(F.col("cuts") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars).select(*COLUMNS)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    store = scratch_dir(spark, "token-lengths")
    stored = F.col("n_tokens") + 1  # in token files an end id follows each document
    tokenizer.with_token_counts(docs.select("doc_id", "text")).select("row.doc_id", stored.alias("n_tokens")).write.parquet(store)
    return packing.pack(spark.read.parquet(store))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_each),
    ("repeated-string removal", without_repeats),
    ("benchmark decontamination", without_test_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared folder and read again."""

    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        path = scratch_dir(spark, "corpus-" + stage[0].replace(" ", "-"))
        stage[1](spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, STAGES, read_table(spark, sf_dir, "documents"))
