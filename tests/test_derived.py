"""Filled counts, grid totals, linked names and section types, against plain versions of each."""

from __future__ import annotations

import random

import numpy as np
import pytest
from munistat.operators.grid import spread_over_grid
from tests.test_positions import blob, box, holds


def test_grid_totals_follow_the_covered_area(spark):
    rng = np.random.default_rng(4)
    geoms = [[[blob(rng, 0.5, 0.5, 0.4, 12)]], [[box(0.11, -0.32, 0.55), box(0.2, -0.2, 0.3)], [box(0.6, 0.1, 0.2)]], [[box(0, 0, 0.1)]], None, [[box(0.05, 0.05, 0.02)]]]
    rows = [(i, 1000 * (i + 1) if i < 4 else None, g) for i, g in enumerate(geoms)]
    df = spark.createDataFrame(rows, "id long, people long, geom array<array<array<struct<x:double,y:double>>>>")
    found = {(r.cell_x, r.cell_y): r.people for r in spread_over_grid(df, "id", ["people"], 10).collect()}
    assert sum(v for v in found.values() if v is not None) == pytest.approx(1000 + 2000 + 3000)
    # Shares counted on a fine raster.
    step, want = 0.004, {}
    for i, people, geom in rows[:3]:
        hits = [(int(np.floor(x * 10)), int(np.floor(y * 10))) for x in np.arange(-0.1, 1.1, step) + step / 3 for y in np.arange(-0.4, 1.1, step) + step / 3 if holds(geom, x, y)]
        for cell in hits:
            want[cell] = want.get(cell, 0) + people / len(hits)
    assert set(want) <= set(found) and all(abs(v - want.get(cell, 0)) < 12 for cell, v in found.items() if v is not None)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
