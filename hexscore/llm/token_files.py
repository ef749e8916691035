"""Token ids as flat binary files that training code memory-maps, and a reader for them.

Every shard is three files in the shared folder:

* ``<shard>.ids``: the ids of all its documents, one after another, as little-endian unsigned
  integers; two bytes each if the vocabulary fits, else four
* ``<shard>.offsets``: 64-bit offsets of its documents in ids, one more than documents
* ``<shard>.docs``: 64-bit ids of its documents

The ``shards`` table beside them names each shard's files in order, with its number of documents
and ids. Where a shard starts in the whole sequence is the sum of those before it. A task writes
to files named after its attempt and only the rows of attempts that succeeded reach the table, so
files of a lost or repeated attempt are never read.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexscore.llm.tokenizer import default_tokenizer, encoder

END_ID = 2
NO_ID = -(2**63)


def write_token_files(docs: DataFrame, folder: str, *, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = END_ID) -> str:
    """Write every document's ids and ``end_id`` in ascending order of document id. Returns ``folder``.

    ``folder`` is a new one that all executors reach, as a path or a URI. A null text has only the
    end id; a null document id sorts first; documents with one id stay side by side.
    """
    path = tokenizer or default_tokenizer()

    def write(batches):
        tokens = encoder(path)
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}"
        n_docs = n_ids = 0
        with (store.open_output_stream(f"{root}/{name}.ids") as ids_file, store.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
              store.open_output_stream(f"{root}/{name}.docs") as docs_file):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for ids, bounds in tokens.encode(batch.column(1)):
                    ids_file.write(np.insert(ids, bounds[1:], end_id).astype(tokens.dtype).tobytes())
                    bounds = bounds + np.arange(len(bounds))
                    offsets_file.write((bounds[1:] + n_ids).astype("<i8").tobytes())
                    n_docs, n_ids = n_docs + len(bounds) - 1, n_ids + int(bounds[-1])
        if n_docs:
            yield pa.record_batch({"part": [task.partitionId()], "shard": [name], "width": [tokens.dtype.itemsize], "n_docs": [n_docs], "n_ids": [n_ids]})

    spark = docs.sparkSession
    make_folder(folder)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(write, "part long, shard string, width long, n_docs long, n_ids long")
    shards.write.parquet(f"{folder}/shards")
    return folder


def make_folder(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a file system of the machine, else read."""
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the whole sequence), ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                ids = mapped(store, f"{root}/{shard['shard']}.ids", f"<u{shard['width']}")
                offsets = mapped(store, f"{root}/{shard['shard']}.offsets", "<i8")
                docs = mapped(store, f"{root}/{shard['shard']}.docs", "<i8")
                sums = [zlib.crc32(ids[i:j].astype("<u4")) for i, j in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.record_batch({"doc_id": pa.array(docs, mask=np.asarray(docs) == NO_ID), "start": pa.array(offsets[:-1] + shard["base"]), "n_tokens": pa.array(np.diff(offsets)), "ids_crc32": pa.array(sums, pa.int64())})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/shards").withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
