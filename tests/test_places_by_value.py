"""Every result of the place branch, and the registry of places, against a plain-Python model of the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from hexscore.plans import jobs
from hexscore.sources.tables import Tables
from tests.conftest import as_bag
from tests.test_plus_codes import DIGITS, STEPS


def inside(ring: list, lng: float, lat: float) -> bool:
    odd = False
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if (a.lat > lat) != (b.lat > lat) and lng < a.lng + (b.lng - a.lng) * (lat - a.lat) / (b.lat - a.lat):
            odd = not odd
    return odd


class Model:
    def __init__(self, spark, data: str, run: str):
        t = Tables(spark, data)
        self.zones = {z.cell: z for z in t.zones().collect()}
        by_h3 = {z.h3: z.cell for z in self.zones.values()}
        self.targets = {r.cell for r in jobs.targets_read(spark, data, run).collect()}
        kinds = {(r.file_name, r.row_no): (r.token, r.kind) for r in jobs.plus_code_parse(spark, data).collect()}
        self.rows = []
        for p in t.places().collect():
            category, h3 = re.fullmatch(r"(.*)_([^_]*)\.csv", p.file_name, re.S).groups()
            if h3 in by_h3:
                self.rows.append((by_h3[h3], category.replace(" ", "_"), p, *kinds[p.file_name, p.row_no]))
        self.cell = cache(lambda lat, lng: next((c for c, z in self.zones.items() if inside(z.boundary, lng, lat)), None))

    def point(self, token: str, kind: str, search: int) -> tuple[float, float]:
        code, z = token.upper(), self.zones[search]
        if kind == "short":
            # The same place in the first area of the world, moved by whole areas to the one nearest to the search.
            missing = (8 - code.index("+")) // 2
            first, turn = self.point("22" * missing + code, "full", search), STEPS[missing - 1]
            return tuple(at + turn * round((near - at) / turn) for at, near in zip(first, (z.center_lat, z.center_lng)))
        digits = re.sub("[+0]", "", code)
        at, size = [-90.0, -180.0], [20.0, 20.0]
        for i, d in enumerate(digits):
            if i < 10:
                at[i % 2] += DIGITS.index(d) * STEPS[i // 2]
                size[i % 2] = STEPS[i // 2]
            else:
                size = [size[0] / 5, size[1] / 4]
                at = [at[0] + DIGITS.index(d) // 4 * size[0], at[1] + DIGITS.index(d) % 4 * size[1]]
        return at[0] + size[0] / 2, at[1] + size[1] / 2

    def located(self) -> list:
        """(search cell, category, place, point or None, cell, status) of the targets' rows."""
        out = []
        for search, category, p, token, kind in self.rows:
            if search in self.targets:
                point = self.point(token, kind, search) if kind in ("full", "short") else None
                cell = self.cell(*point) if point else None
                out.append((search, category, p, point, cell, kind if not point else "inside" if cell == search else "outside"))
        return out


@pytest.mark.parametrize("folder, run", [("sf0.01", "r00_full"), ("odd", "r00_pilot")])
def test_place_branch(spark, data_root, folder, run):
    data = f"{data_root}/{folder}"
    model = Model(spark, data, run)
    rows = model.located()
    assert {status for *_, status in rows} >= {"missing", "inside", "outside"}

    # In sixteenths of a degree, since the comparison rounds to six decimals and centres lie on the half.
    scaled = lambda lat, lng: (lat and 16 * lat, lng and 16 * lng)
    want = [(search, category, p.row_no, *scaled(*(point or (None, None))), cell, status) for search, category, p, point, cell, status in rows]
    got = [(*r[:3], *scaled(r.lat, r.lng), r.cell, r.status) for r in jobs.places_locate(spark, data, run).collect()]
    assert as_bag(got) == as_bag(want)

    statuses = defaultdict(Counter)
    landings, first = Counter(), {}
    counts, prices = defaultdict(Counter), defaultdict(list)
    for search, category, p, _, cell, status in rows:
        statuses[search, category][status] += 1
        if cell:
            landings[search, category, cell] += 1
            first[search, category, cell] = min(first.get((search, category, cell), p.row_no), p.row_no)
        if status == "inside":
            counts[search][category] += 1
            price = (p.hotel_price or "").replace(",", "").strip()
            if category == "hotels" and re.fullmatch(r"\d+(\.\d*)?", price):
                prices[search].append(float(price))
    quality = [(*key, sum(n.values()), n["missing"], n["invalid"], n["inside"], n["outside"]) for key, n in statuses.items()]
    assert as_bag(jobs.place_quality(spark, data, run).collect()) == as_bag(quality)
    assert as_bag(jobs.place_landing_cells(spark, data, run).collect()) == as_bag((*key, n, first[key]) for key, n in landings.items())
    features = jobs.place_features(spark, data, run)
    categories = features.columns[1:-1]
    assert {c for n in counts.values() for c in n} <= set(categories)
    want = [(cell, *(counts[cell][c] for c in categories), math.fsum(prices[cell]) / len(prices[cell]) if prices[cell] else None) for cell in model.targets]
    assert as_bag(features.collect()) == as_bag(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_registry(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    model = Model(spark, data, "r00_full")
    codes = {(r.search_cell, r.category, r.seq): r.plus_code for r in jobs.listing_codes(spark, data).collect()}
    found = [(search, category, p.name, p.plus_code) for search, category, p, *_ in model.rows]
    found += [(r.search_cell, r.category_key, r.name, codes[r.search_cell, r.category, r.seq]) for r in jobs.listing_names(spark, data).collect()]
    searches = defaultdict(set)
    for search, category, name, text in found:
        token = next(iter(re.findall(r"[^,\s]+", text or "")), "")
        code = token.upper()
        if not re.fullmatch(r"([2-9CFGHJMPQRVWX]{2}){1,4}\+([2-9CFGHJMPQRVWX]{2,7})?|([2-9CFGHJMPQRVWX]{2}){1,3}(00){1,3}\+", code) or len(code) < 3:
            continue
        if code.index("+") == 8:
            if code[0] not in DIGITS[:9] or code[1] not in DIGITS[:18]:
                continue
            full = code[:11]
        else:
            lat, lng = (math.floor((v + low) * 8000) for v, low in zip(model.point(token, "short", search), (90, 180)))
            digits = "".join(DIGITS[v // 20 ** (4 - i) % 20] for i in range(5) for v in (lat, lng))
            full = f"{digits[:8]}+{digits[8:]}" if code[-1] != "+" else f"{digits[:8]}+"
        searches[full, category, re.sub(r"\s+", " ", name.lower()).strip()].add(search)
    want = [(*key, model.cell(*model.point(key[0], "full", next(iter(own)))), len(own)) for key, own in searches.items()]
    assert len(want) > 100 and as_bag(jobs.place_registry(spark, data).collect()) == as_bag(want)
