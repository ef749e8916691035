"""Token totals by source, language and tokenizer version, kept current by signed changes.

A store is a folder that only grows. Each batch of changes is reduced to one row of signed sums
per key and written once; the totals are the sum over batches. A batch that is committed again,
after a failure or by a second writer, adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
_SUMS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def _complete(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch: of its finished writes, the first by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{store}/*/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = sorted((f.getPath().getParent() for f in found), key=lambda p: p.getName(), reverse=True)
    return {p.getParent().getName(): p.toString() for p in folders}


def commit_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals, unless a batch of that name is in them. Returns whether it was added.

    ``changes`` has a row per changed document: ``source``, ``lang``, ``tokenizer``, ``change`` and
    ``n_tokens``. ``change`` is ``insert``, ``delete`` or ``revise``; a revision also has ``old_tokens``,
    the count that it replaces. Repeated rows are separate changes. Null keys form their own totals, a
    null count is 0, and a row with any other ``change`` adds nothing. A document that moves to
    another key is a delete and an insert. ``batch`` is letters, digits, ``_`` and ``-``.
    """
    spark = changes.sparkSession
    if batch in _complete(spark, store):
        return False
    count, old = F.coalesce("n_tokens", F.lit(0)), F.lit(0)
    if "old_tokens" in changes.columns:
        old = F.coalesce("old_tokens", F.lit(0))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("change") == "revise", count - old).otherwise(sign * count)
    sums = changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("n_documents"), F.sum(tokens).cast("long").alias("n_tokens"))
    sums.write.parquet(f"{store}/{batch}/{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per key over all committed batches, without keys that have neither."""
    folders = list(_complete(spark, store).values())
    sums = spark.read.schema(_SUMS).parquet(*folders) if folders else spark.createDataFrame([], _SUMS)
    totals = sums.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_documents != 0 OR n_tokens != 0")
