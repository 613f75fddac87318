"""Outermost places and nearby competitors against plain loops, on odd maps."""

import math
import random

import pytest

from footfall.operators.enclosing import outermost_places
from footfall.operators.nearby import EARTH_RADIUS_M, count_nearby


def plain_roots(parent_of):
    out = {}
    for place in parent_of:
        way = [place]
        while (parent := parent_of.get(way[-1])) is not None and parent not in way:
            way.append(parent)
        root = way[-1] if parent is None else min(way[way.index(parent):])
        out[place] = (root, way.index(root))
    return out


def test_outermost_places_of_chains_trees_and_circles(spark):
    rng = random.Random(4)
    links = {f"c{i:04}": f"c{i + 1:04}" for i in range(1000)} | {"c1000": None, "own": "own", "x": "missing", "y": "x"}
    links |= {f"r{i}": f"r{(i * 7 + 7) % 21}" if i % 7 == 0 else f"r{i - 1}" for i in range(21)}
    links |= {f"into{i}": rng.choice(["r3", "own", "into0", "c0500"]) for i in range(1, 40)} | {"into0": "r14"}
    links |= {f"t{i:03}": f"t{rng.randrange(i):03}" if i else None for i in range(300)}
    links |= {f"ring{i:02}": f"ring{(i + 1) % 37:02}" for i in range(37)}
    for rows in (links, {"a": "b"}, {"a": "b", "b": "a"}, {"a": "a"}, {"a": None}):
        table = spark.createDataFrame(list(rows.items()), "place_id string, parent_place_id string")
        got = {r.place_id: (r.root_place_id, r.levels) for r in outermost_places(table).collect()}
        assert got == plain_roots(rows)


def apart_m(a, b):
    (p, m), (q, n) = (tuple(map(math.radians, x)) for x in (a, b))
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - n) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("radius", [1000.0, 400_000.0])
def test_nearby_places_equal_all_pairs(spark, radius):
    rng = random.Random(5)
    points = [(rng.uniform(40.6, 40.62), rng.uniform(-74.01, -73.98)) for _ in range(120)]
    points += [(rng.uniform(-0.01, 0.01), rng.choice([180, -180]) * rng.uniform(0.99995, 1)) for _ in range(40)]
    points += [(sign * rng.uniform(89.98, 90), rng.uniform(-180, 180)) for sign in (1, -1) for _ in range(40)]
    points += [(90.0, 10.0), (90.0, -70.0), (-90.0, 0.0), (12.0, 180.0), (12.0, -180.0), (-0.0, 0.0), (0.0, -0.0)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)] + [(40.61, -74.0)] * 50
    rows = [(f"p{i}", i % 3 // 2, *point) for i, point in enumerate(points)]
    rows += [("only", 7, 1.0, 1.0), ("far", 8, 0.0, 0.0), ("farther", 8, 0.0, 180.0)]
    odd = [("no", 0, None, 1.0), ("nan", 0, float("nan"), 1.0), ("out", 0, 91.0, 0.0), ("wide", 0, 0.0, 180.1)]
    got = {r.place_id: r for r in count_nearby(
        spark.createDataFrame(rows + odd, "place_id string, group_id int, latitude double, longitude double"), radius).collect()}
    assert got.keys() == {row[0] for row in rows}
    for place, group, *at in rows:
        others = [apart_m(at, row[2:]) for row in rows if row[1] == group and row[0] != place]
        assert got[place].competitors == sum(d <= radius for d in others)
        if others:
            assert got[place].nearest_m == pytest.approx(min(others), rel=1e-6, abs=1e-3)
        else:
            assert got[place].nearest_m is None
