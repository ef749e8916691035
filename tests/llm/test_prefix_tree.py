"""The prefix tree of conversations against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

from hexscore.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def brute_force(conversations: dict[int, tuple]) -> list:
    """``conversations`` has a tuple of (role, text) for each id."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    out = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(x) > len(other) and x[: len(other)] == other for x in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


def result(tree) -> list:
    return sorted(map(tuple, tree.collect()), key=lambda row: row[:2])


def test_tree_equals_brute_force(spark):
    rng = random.Random(8)
    said = [("user", "Hi"), ("user", "Hé?"), ("assistant", "Hi"), ("", "x" * 300), ("user", ""), ("use", "rHi")]  # made-up turns
    conversations = {i: tuple(rng.choices(said, weights=(20, 3, 3, 1, 1, 1), k=rng.randint(0, 6))) for i in range(-3, 500)}
    conversations |= {i: (said[0], said[1]) for i in range(9000, 9400)}  # a conversation that many repeat
    conversations[700] = tuple(said[k % 3] for k in range(3000))  # a very long one
    conversations[701] = conversations[700][:2999]
    small = {i: turns for i, turns in conversations.items() if i not in (700, 701)}
    for chosen, shard in ((small, 10**6), (small, 50), (small, 900)):
        rows = [(i, at, role or None, text or None, "p", 1) for i, turns in chosen.items() for at, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
        ids = spark.createDataFrame([(i,) for i in chosen] * 2, "conv_id long")
        assert result(prefix_tree(turns, ids, shard_turns=shard)) == brute_force(chosen)
    rows = [(i, at, role, text, "p", 1) for i in (700, 701) for at, (role, text) in enumerate(conversations[i])]
    deep = result(prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert len(deep) == 3001 and deep[-1][:4] == (700, 3000, 700, 1) and deep[0][3:6] == (2, 1, 1)
    assert deep[0][6] == sum(len(text) for _, text in conversations[701])


def test_order_of_turns(spark):
    rows = [(1, 2, "c", "c"), (1, None, "a", "a"), (1, 1, "b", "b"), (1, 1, "b", "b"), (2, None, "a", "a"), (2, 0, "b", "b"), (None, 0, "x", "x")]
    got = result(prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    a, b, c = (("a", "a"), ("b", "b"), ("c", "c"))
    assert got == brute_force({1: (a, b, b, c), 2: (a, b)})


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).count() == 0
    assert result(prefix_tree(none, spark.createDataFrame([(4,), (12,)], "conv_id long"))) == brute_force({4: (), 12: ()})
