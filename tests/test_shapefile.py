"""The Shapefile source on a small polygon layer written here, byte by byte."""

from __future__ import annotations

import os
import struct
import tempfile
import zipfile

import pytest

from munistat.sources.shapefile import read_shapefile

# Made-up features: (feature_id, code, name, area, parts as rings of (x, y), deleted).
SQUARE_CW = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]
HOLE_CCW = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
ISLAND_CW = [(20, 0), (20, 1), (21, 1), (21, 0), (20, 0)]
TRIANGLE_CW = [(0, 0), (1, 2), (2, 0), (0, 0)]
FEATURES = [
    (1, "28079", "Madrid", 60.5, [SQUARE_CW, HOLE_CCW], False),
    (2, "07040", "Palma / Ciutat", 1.25, [SQUARE_CW, ISLAND_CW], False),
    (3, "01001", "Alegría-Dulantzi", None, None, False),
    (4, "99999", "Borrado", 3.0, [TRIANGLE_CW], True),
    (5, "15030", "A Coruña", 2.0, [TRIANGLE_CW], False),
]
FIELDS = [
    ("feature_id", "N", 18, 0),
    ("id_ine", "C", 5, 0),
    ("rotulo", "C", 40, 0),
    ("st_area_sh", "N", 24, 6),
    ("st_length_sh", "N", 24, 6),
]


def _shape(rings):
    if rings is None:
        return struct.pack("<i", 0)
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(starts)}i", *starts)
    return body + b"".join(struct.pack("<2d", float(x), float(y)) for x, y in pts)


def _header(length_words: int) -> bytes:
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i8d", 1000, 5, *([0.0] * 8))


def _dbf() -> bytes:
    rec_len = 1 + sum(f[2] for f in FIELDS)
    head_len = 32 + 32 * len(FIELDS) + 1
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(FEATURES), head_len, rec_len)
    for name, kind, size, dec in FIELDS:
        # dBase field names hold at most 10 characters; longer ones are cut, as writers do.
        out += struct.pack("<11sc4xBB14x", name[:10].encode(), kind.encode(), size, dec)
    out += b"\r"
    for fid, code, name, area, _rings, deleted in FEATURES:
        out += b"*" if deleted else b" "
        length = None if area is None else 4 * area
        for (fname, kind, size, dec), value in zip(FIELDS, (fid, code, name, area, length)):
            if value is None:
                text = b" " * size
            elif kind == "C":
                text = value.encode("utf-8").ljust(size, b" ")
            else:
                text = (f"{value:.{dec}f}" if dec else str(value)).encode().rjust(size, b" ")
            out += text
    return out + b"\x1a"


def write_layer(folder: str, stem: str) -> None:
    shp, shx, offset = b"", b"", 50
    for i, f in enumerate(FEATURES):
        content = _shape(f[4])
        shp += struct.pack(">2i", i + 1, len(content) // 2) + content
        shx += struct.pack(">2i", offset, len(content) // 2)
        offset += 4 + len(content) // 2
    base = os.path.join(folder, stem)
    os.makedirs(os.path.dirname(base), exist_ok=True)
    with open(base + ".shp", "wb") as fh:
        fh.write(_header(50 + len(shp) // 2) + shp)
    with open(base + ".shx", "wb") as fh:
        fh.write(_header(50 + len(shx) // 2) + shx)
    with open(base + ".dbf", "wb") as fh:
        fh.write(_dbf())
    with open(base + ".cpg", "w") as fh:
        fh.write("UTF-8")


def zip_folder(folder: str) -> str:
    path = os.path.join(folder, "layers.zip")
    with zipfile.ZipFile(path, "w") as z:
        for root, _dirs, files in os.walk(folder):
            for name in files:
                if name != "layers.zip":
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, folder))
    return path


def _as_lists(geom):
    return None if geom is None else [[[(p["x"], p["y"]) for p in r] for r in part] for part in geom]


@pytest.fixture(scope="module")
def archive():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_layer(folder, "anual/20110101/munis")
    write_layer(folder, "anual/20120101/munis")
    return zip_folder(folder)


@pytest.mark.parametrize("per_partition", [None, 1])
def test_layer_attributes_and_shapes(spark, archive, per_partition):
    df = read_shapefile(spark, archive, layer_pattern=".*/20110101/[^/]+", records_per_partition=per_partition)
    rows = {r["feature_id"]: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[1]["rotulo"] == "Madrid" and rows[1]["st_area_sh"] == 60.5
    assert rows[3]["rotulo"] == "Alegría-Dulantzi" and rows[3]["st_area_sh"] is None
    assert rows[5]["rotulo"] == "A Coruña" and rows[5]["id_ine"] == "15030"
    assert _as_lists(rows[1]["geom"]) == [[SQUARE_CW, HOLE_CCW]]
    assert _as_lists(rows[2]["geom"]) == [[SQUARE_CW], [ISLAND_CW]]
    assert rows[3]["geom"] is None
    assert _as_lists(rows[5]["geom"]) == [[TRIANGLE_CW]]


def test_every_layer_with_its_folder(spark, archive):
    df = read_shapefile(spark, archive, folder_column="vintage")
    counts = {r["vintage"]: r["count"] for r in df.groupBy("vintage").count().collect()}
    assert counts == {"20110101": 4, "20120101": 4}
