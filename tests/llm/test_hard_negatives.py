"""Hard negatives against brute force."""

import numpy as np

from hexscore.llm import hard_negatives as hn


def test_product_is_exact():
    rng = np.random.default_rng(2)
    for n, k, m in ((1, 1, 1), (97, 101, 99), (200, 64, 131), (0, 3, 2)):
        a, b = rng.integers(-(1 << 24), 1 << 24, (n, k)), rng.integers(-(1 << 24), 1 << 24, (k, m))
        assert (hn.product(a, b) == a @ b).all()


def brute_force(rows: list, anchors: set, positives=5, negatives=5, low=80, high=100) -> list:
    """``rows`` are (id, label, vector)."""
    out, matrix = [], np.array([v for _, _, v in rows])
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(s), i, own) for s, (i, own, _) in zip(matrix @ np.array(vector), rows) if i != anchor)
        for goal, positive, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [x for x in scored if x[2] != label and low * -goal <= 100 * -x[0] <= high * -goal][:negatives]
            out += [(anchor, positive, rank + 1, i, -goal, -s) for rank, (s, i, _) in enumerate(inside)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-99, 99, (5, 70))
    group = rng.integers(0, 5, 900)
    points = centres[group] + rng.integers(-60, 60, (900, 70))
    labels = np.where(rng.random(900) < 0.3, rng.integers(0, 9, 900), group)
    rows = [(i, int(label), p) for i, (label, p) in enumerate(zip(labels, points.tolist()))]
    rows += [(1000 + i, i % 2, [7] * 70) for i in range(120)]  # ties
    rows += [(5000, 77, [1] * 70)]  # the only one of its label
    odd = [(None, 1, [1]), (6000, None, [1] * 70), (6100, 1, None), (6200, 1, [1, None])]
    data = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, rank string")
    want = brute_force(rows, {r[0] for r in rows if r[0] % 20 == 0})
    assert len(want) > 500
    for block in (hn.ROW_BLOCK, 200):  # in one block, and merged from several
        monkeypatch.setattr(hn, "ROW_BLOCK", block)
        monkeypatch.setattr(hn, "ANCHOR_BLOCK", block // 10)
        monkeypatch.setattr(hn, "TILE", 64)
        assert sorted(map(tuple, hn.hard_negatives(data, data.where("vec_id % 20 = 0")).collect())) == want


def test_few_rows(spark):
    data = spark.createDataFrame([(1, "a", [9, 1]), (2, "a", [9]), (3, "b", [8]), (4, "b", [1])], "vec_id long, label string, vector array<long>")
    assert sorted(map(tuple, hn.hard_negatives(data, data).collect())) == [(1, 2, 1, 3, 81, 72), (2, 1, 1, 3, 81, 72)]
    assert hn.hard_negatives(data.limit(0), data).count() == hn.hard_negatives(data, data.limit(0)).count() == 0


def test_vectors_in_steps(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001]), (2, [1.0, float("nan")]), (3, [None]), (4, None), (5, [float("-inf")])], "vec_id long, embedding array<float>")
    assert {r.vec_id: r.vector for r in hn.in_steps(rows, "embedding").collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
