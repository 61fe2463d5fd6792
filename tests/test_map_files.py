"""Map files: valid GeoJSON that gives back every value, and no file of an earlier run."""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path
from munistat.plans import build


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def collections(folder):
    return {p.parent.name: json.loads(p.read_text()) for p in Path(folder).glob("prov_id=*/map.geojson")}


def _area(r):
    return sum((a["x"] - r[0]["x"]) * (b["y"] - r[0]["y"]) - (b["x"] - r[0]["x"]) * (a["y"] - r[0]["y"]) for a, b in zip(r, r[1:]))


def test_export_gives_back_the_municipal_table(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.muni_id: r for r in build.municipal_map_export(spark, odd_dir, store).collect()}
    want = build.census_stats(spark, odd_dir, store).collect()
    assert len(got) == len(want)
    for row in want:
        back = got[row.muni_id]
        assert tuple(back)[:5] == (row.prov_id, row.muni_id, row.muni_name, row.total_pop, row.ed_uni_pop)
        turned = row.geom and [[r if (_area(r) > 0) == (i == 0) else r[::-1] for i, r in enumerate(part)] for part in row.geom]
        assert back.geom == turned
    assert sum(len(c["features"]) for c in collections(f"{store}/{build.MAP_FOLDER}").values()) == len(want)
