"""One job per operator over the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.llm import decontamination, html_text, language_id, license_notices, near_dedup, packing, substring_dedup, suffix_dedup, token_counts, token_files, tokenizer, top_k
from hexscore.session import scratch_dir
from hexscore.sources.tables import read_table


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, after toxic documents are taken down.

    The first batch inserts every document, the second deletes those that ``labels`` marks as toxic.
    """
    store = scratch_dir(spark, "token-counts")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    tokenizer.with_token_counts(docs).select("row.*", "n_tokens").withColumn("tokenizer", F.lit(tokenizer.TOKENIZER_FILE.split(".")[0])).write.parquet(f"{store}/documents")
    counted = spark.read.parquet(f"{store}/documents")
    toxic = read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    token_counts.commit_changes(counted.withColumn("change", F.lit("insert")), f"{store}/totals", "all")
    token_counts.commit_changes(counted.join(toxic, "doc_id", "left_semi").withColumn("change", F.lit("delete")), f"{store}/totals", "toxic")
    return token_counts.token_totals(spark, f"{store}/totals")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in each document, and how many of its words they cover."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated", "item_ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return where each stands in them."""
    folder = token_files.write_token_files(read_table(spark, data_dir, "documents"), scratch_dir(spark, "token-files"))
    return token_files.read_token_files(spark, folder)


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return suffix_dedup.remove_repeated_bytes(docs).select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 words or more of an earlier one, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure the predictions on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the labels is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.with_language(docs.select("doc_id", "text"), model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in 1/256 steps."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    whole = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k.most_similar(whole, whole.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 512 to 4,096 tokens."""
    store = scratch_dir(spark, "token-lengths")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stored = F.col("n_tokens") + 1  # in token files an end id follows each document
    tokenizer.with_token_counts(docs).select("row.doc_id", stored.alias("n_tokens")).write.parquet(store)
    return packing.pack(spark.read.parquet(store))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or quotes, and where phrases name one by themselves."""
    phrases = [n.text for n in license_notices.PHRASES]
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda n: n["label"]))), ",")
    found = license_notices.find_notices(read_table(spark, data_dir, "documents")).withColumn("named", F.filter("notices", lambda n: n["notice"].isin(phrases)))
    starts, score = F.transform("named", lambda n: n["start"].cast("long")), F.array_max(F.transform("notices", lambda n: n["share"]))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"), labels("notices").alias("labels"), F.coalesce(score, F.lit(0.0)).alias("score"))
