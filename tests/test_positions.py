"""Points in areas and merged outlines, against tests of every point with every area."""

from __future__ import annotations

import random

import numpy as np
import pytest
from munistat.operators.locating import locate_records
from munistat.operators.outlines import merged_areas

AREAS = "area_id long, geom array<array<array<struct<x:double,y:double>>>>"


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in [*points, points[0]]]


def box(x, y, width, height=None):
    height = width if height is None else height
    return ring((x, y), (x + width, y), (x + width, y + height), (x, y + height))


def blob(rng, x, y, size, points):
    angles = np.sort(rng.uniform(0, 2 * np.pi, points))
    far = size * rng.uniform(0.5, 1, points)
    return ring(*zip(x + far * np.cos(angles), y + far * np.sin(angles)))


def holds(geom, x, y):
    def inside(r):
        odd = False
        for a, b in zip(r, r[1:]):
            if (a["y"] > y) != (b["y"] > y) and x < a["x"] + (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]):
                odd = not odd
        return odd

    return any(inside(part[0]) and not any(map(inside, part[1:])) for part in geom or [])


def made_up_areas(seed=1):
    rng = np.random.default_rng(seed)
    areas = [[[blob(rng, *rng.uniform(0, 10, 2), rng.choice([0.2, 1, 3]), 9)]] for _ in range(40)]
    areas += [[[box(2, 2, 6), box(3, 3, 1), box(5, 5, 1.5)], [box(20, 2, 1)]], None, [], [[box(-50, -50, 200)]]]
    return list(enumerate(areas))


@pytest.mark.parametrize("crowd", [1_000_000, 7])
def test_records_in_areas(spark, crowd):
    rng = random.Random(2)
    areas = made_up_areas()
    records = [(i, rng.uniform(-1, 22), rng.uniform(-1, 11)) for i in range(300)] + [(i, 4.0 + i / 1e6, 4.5) for i in range(300, 400)] + [(900, None, 1.0), (901, 1e9, 1e9)]
    found = locate_records(spark.createDataFrame(records, "record long, x double, y double"), spark.createDataFrame(areas, AREAS), crowd=crowd)
    want = []
    for i, x, y in records:
        own = [a for a, geom in areas if x is not None and holds(geom, x, y)]
        want += [(i, x, y, a) for a in own or [None]]
    assert found.columns == ["record", "x", "y", "area_id"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_records_without_any_area(spark):
    records = spark.createDataFrame([(1, 2.0, 3.0)], "record long, x double, y double")
    assert [tuple(r) for r in locate_records(records, spark.createDataFrame([(1, None)], AREAS)).collect()] == [(1, 2.0, 3.0, None)]


def merged(spark, areas):
    df = spark.createDataFrame([(k, g) for k, g in areas], f"key string, {AREAS.split(', ')[1]}")
    return {r.key: r for r in merged_areas(df, "key").collect()}


def rings_in(geom):
    return sorted(len(part) for part in geom)


def test_neighbours_holes_and_repeats(spark):
    third = 1 / 3
    areas = [
        ("pair", [[box(0, 0, third)]]), ("pair", [[ring((third, 0), (1, 0), (1, third), (third, third), (third, third / 7))]]),
        ("frame", [[box(0, 0, 3, 1)], [box(0, 2, 3, 1)]]), ("frame", [[box(0, 1, 1)]]), ("frame", [[box(2, 1, 1)]]),
        ("filled", [[box(0, 0, 3), box(1, 1, 1)]]), ("filled", [[box(1, 1, 1)]]),
        ("twice", [[box(0, 0, 1)]]), ("twice", [[list(reversed(box(0, 0, 1)))]]), ("twice", None),
        ("corner", [[box(0, 0, 1)]]), ("corner", [[box(1, 1, 1)]]),
        ("cross", [[box(0, 1, 3, 1)]]), ("cross", [[box(1, 0, 1, 3)]]),
        ("island", [[box(0, 0, 9), box(1, 1, 7)], [box(3, 3, 1)]]), ("island", [[box(4, 3, 1)]]),
        ("none", None), ("flat", [[ring((0, 0), (1, 1))]]), (None, [[box(0, 0, 1)]]),
    ]
    found = merged(spark, areas)
    shown = {k: (r.areas, None if r.area is None else round(r.area, 12), None if r.geom is None else rings_in(r.geom)) for k, r in found.items()}
    assert shown == {
        "pair": (2, round(third, 12), [1]), "frame": (3, 8.0, [2]), "filled": (2, 9.0, [1]), "twice": (3, 1.0, [1]), "corner": (2, 2.0, [1, 1]),
        "cross": (2, 5.0, [1]), "island": (2, 34.0, [1, 2]), "none": (1, None, None), "flat": (1, 0.0, []),
    }
    assert all(r[0] == r[-1] for row in found.values() for part in row.geom or [] for r in part)


def test_outline_covers_what_the_areas_cover(spark):
    areas = [("all", g) for _, g in made_up_areas(5)[:-1]] + [("few", g) for _, g in made_up_areas(6)[:9]]
    rng = random.Random(3)
    for key, row in merged(spark, areas).items():
        own = [g for k, g in areas if k == key]
        points = [(rng.uniform(-3, 13), rng.uniform(-3, 13)) for _ in range(3000)]
        assert all(holds(row.geom, x, y) == any(holds(g, x, y) for g in own) for x, y in points)
        # Parts do not overlap.
        assert all(sum(holds([part], x, y) for part in row.geom) <= 1 for x, y in points)
