"""Group documents whose sets of word shingles are nearly equal, by MinHash with tensored banding.

Two collections of ``COLLECTIONS`` short MinHash sequences are computed; every pair of one sequence
from each is a table key. So 2 x 10 x 2 minhashes give 100 tables of 4 minhashes each. Documents with
similarity 0.75 miss each other in all tables in about one case of 2,000.

In each table, the documents of one key are linked to the smallest ``HUBS`` of them, not all to each
other. A task does so for its own documents first and sends only the smallest of each key on. Links are
confirmed on the full sets and give groups. So a group of any size costs a few links per document.

Links between two groups may still be missing. Groups that share a key, directly or through others, form
a family, and all its documents are compared in blocks, so that no such link is lost. The work grows with
the square of a family, but is spread over tasks of at most two blocks each, and only links leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm.arrays import ODD, WHITE_SPACE, dealt, mixed, undealt, word_bounds, word_hashes
from hexscore.llm.tokenizer import slices
from hexscore.operators.components import smallest_connected
from hexscore.session import broadcast_if_small, ensure_checkpoint_dir, released, scratch_dir

SHINGLE_WORDS = 5
SIMILARITY = 75
COLLECTIONS = 10
HASHES = 2
HUBS = 3
#: Documents of a key that a task sends on. Up to one less, the links to hubs are all pairs.
SENT = HUBS + 2
#: Documents of a family in one block, on average.
BLOCK = 1000
#: Shingles that stand for a set between groups. Smaller sets are compared whole, larger ones again on their texts.
SAMPLE = 1000
#: Table keys that one task compares at once, on average.
BUCKET_KEYS = 250_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KEYS = np.dtype([("key", "<u8"), ("doc", "<i8")])
LINKS = np.dtype([("doc", "<i8"), ("hub", "<i8")])
SETS = np.dtype([("doc", "<i8"), ("n_shingles", "<i8"), ("print", "<i8")])


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, with repeats, and the bounds of each text in them.

    A text of fewer words than a shingle has one, of all its words.
    """
    data = LOWER[data]
    starts, stops, words = word_bounds(data, bounds, WHITE_SPACE)
    values = np.r_[word_hashes(data, starts, stops), np.zeros(SHINGLE_WORDS, np.uint64)]
    levels = [values[: len(starts)]]
    for k in range(1, SHINGLE_WORDS):
        levels.append(mixed(levels[-1] * ODD + values[k : len(starts) + k]))
    n = np.diff(words)
    count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, n > 0)
    total = np.r_[0, np.cumsum(count)]
    out = levels[-1][np.repeat(words[:-1] - total[:-1], count) + np.arange(total[-1])]
    for k in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == k)
        out[total[short]] = levels[k - 1][words[short]]
    return out, total


def distinct_shingles(texts: pa.Array) -> list[np.ndarray]:
    """The ordered set of shingle hashes of each text."""
    parts = (shingles(data, bounds) for data, bounds in slices(texts))
    return [np.unique(values[i:j]) for values, bounds in parts for i, j in zip(bounds.tolist(), bounds[1:].tolist())]


def table_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The table keys of texts that have shingles: a row per text."""
    rng = np.random.default_rng(5)
    sides = []
    for _ in range(2):
        side = np.zeros((COLLECTIONS, len(bounds) - 1), np.uint64)
        for collection in side:
            for _ in range(HASHES):
                y = values ^ rng.integers(1 << 63, dtype=np.uint64)
                y *= rng.integers(1 << 63, dtype=np.uint64) | np.uint64(1)
                y ^= y >> np.uint64(32)
                y *= ODD
                collection[:] = mixed(collection * ODD + np.minimum.reduceat(y, bounds[:-1]))
        sides.append(side)
    table = np.arange(COLLECTIONS**2, dtype=np.uint64).reshape(COLLECTIONS, COLLECTIONS, 1)
    return mixed((sides[0][:, None] + table) * ODD + sides[1][None]).reshape(COLLECTIONS**2, -1).T


def linked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, each row's place among those of its key, and the links of larger documents to the hubs."""
    keys = keys[np.lexsort((keys["doc"], keys["key"]))]
    if not len(keys):
        return keys, np.zeros(0, np.int64), np.zeros(0, LINKS)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    at = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(np.r_[True, keys["key"][1:] != keys["key"][:-1]], at, 0))
    links = []
    for k in range(HUBS):
        larger = np.flatnonzero(at - first > k)
        links.append(np.empty(len(larger), LINKS))
        links[-1]["doc"], links[-1]["hub"] = keys["doc"][larger], keys["doc"][first[larger] + k]
    return keys, at - first, np.unique(np.concatenate(links))


def equal_sets(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest document of each distinct set is, and links of the others to it."""
    order = np.lexsort((sets["doc"], sets["print"]))
    if not len(order):
        return order, np.zeros(0, LINKS)
    docs, prints = sets["doc"][order], sets["print"][order]
    first = np.maximum.accumulate(np.where(np.r_[True, prints[1:] != prints[:-1]], np.arange(len(order)), 0))
    copies = docs > docs[first]
    links = np.empty(copies.sum(), LINKS)
    links["doc"], links["hub"] = docs[copies], docs[first[copies]]
    return order[~copies], links


def candidate_links(docs: DataFrame, buckets: int) -> DataFrame:
    """Three kinds of rows, told apart by what isn't null.

    One per document, with ``n_shingles`` and ``print`` (a hash of its set); one per candidate link, with ``hub_id``;
    and one per ``key`` and document where the links to hubs aren't all pairs.
    """

    def sketch(batches):
        for batch in batches:
            low, keys = 0, [np.zeros((0, COLLECTIONS**2), np.uint64)]
            sets = np.zeros(len(batch), SETS)
            sets["doc"] = batch.column(0).to_numpy()
            for data, bounds in slices(batch.column(1)):
                values, bounds = shingles(data, bounds)
                own = sets[low : low + len(bounds) - 1]
                low += len(own)
                distinct = [np.unique(values[i:j]) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
                own["n_shingles"] = [len(x) for x in distinct]
                own["print"] = np.array([mixed(x).sum(dtype=np.uint64) for x in distinct], np.uint64).view(np.int64)
                some = own["n_shingles"] > 0
                if some.any():
                    keys.append(table_keys(values, np.r_[bounds[:-1][some], bounds[-1]]))
            some = sets[sets["n_shingles"] > 0]
            chosen, copies = equal_sets(some)
            out = np.empty((len(chosen), COLLECTIONS**2), KEYS)
            out["key"], out["doc"] = np.concatenate(keys)[chosen], some["doc"][chosen][:, None]
            out, place, links = linked(out.ravel())
            sent, rest, links = out[place < SENT], out[place >= SENT], np.concatenate([links, copies])
            yield result("key", *dealt((sent["key"] % np.uint64(buckets)).astype(np.int64), sent))
            yield result("rest", *dealt(rest["doc"] % buckets, rest))
            yield result("link", *dealt(links["doc"] % buckets, links))
            yield result("set", *dealt(sets["doc"] % buckets, sets))

    def result(kind: str, bucket: pa.Array, data: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"kind": pa.array([kind] * len(bucket), pa.string()), "bucket": bucket, "data": data})

    def meet(table: pa.Table) -> pa.Table:
        of = {k: table.filter(pa.array([x == k for x in table["kind"].to_pylist()], pa.bool_()))["data"] for k in ("key", "rest", "link", "set")}
        keys, place, links = linked(undealt(of["key"], KEYS))
        group = np.cumsum(place == 0) - 1
        crowded = np.concatenate([keys[np.bincount(group)[group] >= SENT] if len(keys) else keys, undealt(of["rest"], KEYS)])
        links, sets = np.unique(np.concatenate([links, undealt(of["link"], LINKS)])), undealt(of["set"], SETS)
        parts = [
            {"id": sets["doc"], "n_shingles": sets["n_shingles"], "print": sets["print"]},
            {"id": links["doc"], "hub_id": links["hub"]},
            {"id": crowded["doc"], "key": crowded["key"].astype(np.int64)},
        ]
        tables = [pa.table({k: pa.array(np.ascontiguousarray(v)) for k, v in part.items()}) for part in parts]
        return pa.concat_tables(tables, promote_options="default").select(["id", "n_shingles", "print", "hub_id", "key"])

    dealt_rows = docs.mapInArrow(sketch, "kind string, bucket long, data binary")
    return dealt_rows.groupBy("bucket").applyInArrow(meet, "id long, n_shingles long, print long, hub_id long, key long")


def families(crowded: DataFrame, known: DataFrame) -> DataFrame:
    """The documents to compare between groups, each with its ``family`` and the number of ``blocks`` of that.

    Keys within one group drop out, and equal sets of a group count once.
    """
    sets = crowded.join(known, "id").groupBy("key", "component", "print").agg(F.min(F.struct("id", "n_shingles")).alias("one"))
    shared = sets.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = sets.join(shared, "key").select("component", "low", "one.*").distinct().checkpoint()
    family = smallest_connected(members.select(F.col("component").alias("src"), F.col("low").alias("dst")))
    family = broadcast_if_small(family.select(F.col("node").alias("component"), F.col("component").alias("family")))
    members = members.select("id", "n_shingles", "component").distinct().join(family, "component")
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return members.join(broadcast_if_small(blocks), "family").select("id", "n_shingles", "component", "family", "blocks")


def alike(sets: list[np.ndarray], whole: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: int):
    """For each set of ``left``, the sets of ``right`` that may be similar enough: surely so if both are whole.

    A set that isn't whole has its smallest hashes only. Two sets are compared up to where both are complete,
    and dropped if the share falls 4.5 standard deviations below what a link has.
    """
    sizes = np.array([len(x) for x in sets])
    values, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    ranks = np.split(ranks, np.cumsum(sizes)[:-1])
    top = np.array([len(values) if w else r[-1] for w, r in zip(whole, ranks)])
    others, starts = np.concatenate([ranks[j] for j in right]), np.r_[0, np.cumsum(sizes[right])[:-1]]
    marked, share = np.zeros(len(values), bool), similarity / 100
    for i in left:
        marked[ranks[i]] = True
        both = np.add.reduceat(marked[others], starts, dtype=np.int64)
        marked[ranks[i]] = False
        theirs = sizes[right] if whole[i] else np.add.reduceat(others <= top[i], starts, dtype=np.int64)
        either = np.searchsorted(ranks[i], top[right], "right") + theirs - both
        slack = np.where(whole[i] & whole[right], 0, 4.5 * np.sqrt(either * share * (1 - share)))
        yield i, right[100 * (both + slack) >= similarity * either]


def between_groups(members: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Links between the groups ``component`` and ``hub_component`` of a family.

    Where they are yet to be confirmed on full sets, ``id`` and ``hub_id`` name the documents.
    """

    def sample(batches):
        for batch in batches:
            sets = distinct_shingles(batch["text"])
            same = pa.array([len(x) == n for x, n in zip(sets, batch["n_shingles"].to_pylist())], pa.bool_())
            hashes = pa.array([x[:SAMPLE].tobytes() for x in sets], pa.binary())
            yield pa.record_batch({c: hashes if c == "hashes" else batch[c] for c in ("id", "n_shingles", "component", "family", "blocks", "hashes")}).filter(same)

    def compare(table: pa.Table) -> pa.Table:
        ids, groups, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        sets = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        whole = table["n_shingles"].to_numpy() <= SAMPLE
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [np.zeros((0, 4), np.int64)]
        if len(left) and len(right):
            for i, js in alike(sets, whole, left, right, similarity):
                js = js[groups[js] < groups[i] if low == high else groups[js] != groups[i]]
                sure = whole[js] & whole[i]
                rows = np.c_[np.full(len(js), groups[i]), groups[js], np.where(sure, -1, ids[i]), np.where(sure, -1, ids[js])]
                found.append(np.unique(rows, axis=0))
        rows = np.unique(np.concatenate(found), axis=0)
        sure = rows[:, 2] == rows[:, 3]
        columns = {"component": rows[:, 0], "hub_component": rows[:, 1]}
        return pa.table({k: pa.array(v) for k, v in columns.items()} | {"id": pa.array(rows[:, 2], mask=sure), "hub_id": pa.array(rows[:, 3], mask=sure)})

    sampled = texts.join(broadcast_if_small(members), "id").mapInArrow(sample, "id long, n_shingles long, component long, family long, blocks long, hashes binary")
    own = sampled.withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = own.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other", "blocks")
    return met.groupBy("family", "low", "high").applyInArrow(compare, "component long, hub_component long, id long, hub_id long")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Both texts of pairs of ``id`` and ``hub_id``."""
    return pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub_id"), F.col("text").alias("hub_text")), "hub_id")


def confirmed(pairs: DataFrame, similarity: int) -> DataFrame:
    """Of rows with ``id``, ``text``, ``hub_id`` and ``hub_text``, the links whose full sets are similar enough."""

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(distinct_shingles(batch["text"]), distinct_shingles(batch["hub_text"])):
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= similarity * (len(both) - shared))
            yield pa.record_batch({"src": batch["id"], "dst": batch["hub_id"]}).filter(pa.array(keep, pa.bool_()))

    return pairs.select("id", "text", "hub_id", "hub_text").mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """The group of near copies that each document belongs to.

    A document's set is its distinct sequences of five words, lower-cased in ASCII and separated by
    white space; a shorter text has one sequence of all its words. Documents are linked if
    ``100 * shared >= similarity * all`` holds for their sets. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``
    (whether that is the document itself).

    A null or empty text has no shingles and is linked with nothing. Rows with one id are one
    document, with the largest of their sets' sizes; rows with a null id are left out. Other columns aren't read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    buckets = max(16, -(-texts.count() * COLLECTIONS**2 // BUCKET_KEYS))
    store = scratch_dir(spark, "near-duplicates")
    candidate_links(texts, buckets).write.parquet(store)
    found = spark.read.parquet(store)
    links = found.where("hub_id IS NOT NULL").select("id", "hub_id").distinct()
    groups = smallest_connected(confirmed(with_texts(links, texts), similarity)).withColumnRenamed("node", "id")
    sets = found.where("n_shingles IS NOT NULL").groupBy("id").agg(F.max(F.struct("n_shingles", "print")).alias("set"))
    known = sets.join(groups, "id", "left").select("id", "set.*", F.coalesce("component", "id").alias("component")).checkpoint()
    with released():
        between_groups(families(found.where("key IS NOT NULL").select("key", "id"), known), texts, similarity).write.parquet(f"{store}-between")
        between = spark.read.parquet(f"{store}-between")
        unsure = between.where("id IS NOT NULL")
        ids = broadcast_if_small(unsure.select("id").union(unsure.select("hub_id")).distinct())
        sure = between.where("id IS NULL").select(F.col("component").alias("src"), F.col("hub_component").alias("dst"))
        rest = with_texts(unsure, texts.join(ids, "id")).select(F.col("component").alias("id"), "text", F.col("hub_component").alias("hub_id"), "hub_text")
        bridges = smallest_connected(sure.union(confirmed(rest, similarity)))
    merged = bridges.select(F.col("node").alias("component"), F.col("component").alias("smallest"))
    component = F.coalesce("smallest", "component")
    return known.join(merged, "component", "left").select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
