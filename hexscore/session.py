"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

# Largest size of a side that is shipped to every executor, by the planner's size of its column types.
BROADCAST_MAX_BYTES = 128 << 20

# The tables kept since each open ``released`` block of this thread began.
_kept = threading.local()


@contextmanager
def released():
    """Release every table that the helpers below keep within the block, once it ends."""
    outer, _kept.tables = getattr(_kept, "tables", None), []
    try:
        yield
    finally:
        for df in _kept.tables:
            df.unpersist()
        _kept.tables = outer


def _keep(df: DataFrame) -> DataFrame:
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if getattr(_kept, "tables", None) is not None:
        _kept.tables.append(kept)
    return kept


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  In
    local mode, where every task runs on this machine, an unset value is
    replaced by a fresh folder of this process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="hexscore-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialized(df: DataFrame) -> DataFrame:
    """Persist a small, reused table and compute it once.

    Used for tables bounded by the target file or the zone grid (never by the
    point sources), which many later joins and size checks read.  Lost
    partitions are recomputed from the lineage.
    """
    kept = _keep(df)
    kept.count()
    return kept


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small enough.

    The side is persisted while it is counted, so the broadcast is built from
    the rows already computed.  Beyond the bound the persisted rows are
    released and the plain DataFrame is returned, so the planner falls back
    to a shuffle join (with adaptive skew handling on the large side).
    """
    max_rows = max_bytes // df._jdf.schema().defaultSize()
    kept = _keep(df)
    n = kept.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
