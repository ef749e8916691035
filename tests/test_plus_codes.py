"""Plus Code parsing and decoding: codes worked out by hand, and nearest recovery by trying every cell."""

from __future__ import annotations

import random

import pytest

from hexscore.functions.pluscode import with_code_kind, with_decoded

DIGITS = "23456789CFGHJMPQRVWX"
# Degrees that one step of each digit pair stands for.
STEPS = (20.0, 1.0, 0.05, 0.0025, 0.000125)


CASES = [
    # (code text, expected kind) -- made up for the test
    ("6C6C4422+22", "full"),
    ("6c6c4422+22", "full"),
    ("6C6C4422+", "full"),
    ("6C6C0000+", "full"),
    ("6C000000+", "full"),
    ("6C6C00+", "invalid"),
    ("6C6C4422+2", "invalid"),
    ("4422+22", "short"),
    ("4422+22 Oduna", "short"),
    ("XX6C4422+22", "invalid"),
    ("F26C4422+22", "invalid"),
    ("C26C4422+22", "full"),
    ("2W6C4422+22", "invalid"),
    ("2X6C4422+22", "invalid"),
    ("+", "invalid"),
    ("22+2222", "short"),
    ("6C6C4422+22X4G", "full"),
    ("0C6C0000+", "invalid"),
    ("6C6C400+", "invalid"),
    ("A2Z2+22", "invalid"),
    (" , ", "missing"),
    ("N/A", "missing"),
    (None, "missing"),
]


def test_hand_cases(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i INT, plus_code STRING")
    got = {r.i: r.kind for r in with_code_kind(df, "plus_code").collect()}
    for i, (text, kind) in enumerate(CASES):
        assert got[i] == kind, text


def test_documented_example_decodes(spark):
    df = spark.createDataFrame([("6C6C4422+22", 0.0, 0.0)], "code STRING, ref_lat DOUBLE, ref_lng DOUBLE")
    df = with_code_kind(df, "code", token="token", kind="kind")
    row = with_decoded(df, "token", "kind", "ref_lat", "ref_lng", "lat", "lng").first()
    assert row.lat == pytest.approx(-5.8999375, abs=1e-12)
    assert row.lng == pytest.approx(-11.8999375, abs=1e-12)


def centres(text: str, missing: int, axis: int, low: float, near: float) -> list[float]:
    """Centres on one axis of all cells around ``near`` whose code ends in the given digits."""
    digits = [DIGITS.index(d) for d in text.replace("+", "")[axis::2]]
    steps = STEPS[missing : missing + len(digits)]
    within = sum(d * s for d, s in zip(digits, steps)) + steps[-1] / 2
    turn = STEPS[missing - 1]
    return [low + k * turn + within for k in range(int((near - low) / turn) - 2, int((near - low) / turn) + 3)]


def test_short_codes_recover_to_the_nearest_cell(spark):
    rng = random.Random(4)
    rows = []  # made-up codes and reference points
    for _ in range(300):
        missing = rng.choice([1, 2, 3])
        code = "".join(rng.choices(DIGITS, k=8 - 2 * missing)) + "+" + "".join(rng.choices(DIGITS, k=2))
        rows.append((code, missing, rng.uniform(-50, 50), rng.uniform(-140, 140)))
    df = with_code_kind(spark.createDataFrame(rows, "code STRING, missing INT, ref_lat DOUBLE, ref_lng DOUBLE"), "code", token="token", kind="kind")
    got = with_decoded(df, "token", "kind", "ref_lat", "ref_lng", "lat", "lng").collect()
    assert len(got) == len(rows)
    for r in got:
        for value, ref, axis, low in ((r.lat, r.ref_lat, 0, -90.0), (r.lng, r.ref_lng, 1, -180.0)):
            nearest = min(centres(r.code, r.missing, axis, low, ref), key=lambda c: abs(c - ref))
            assert value == pytest.approx(nearest, abs=1e-9), r.code
