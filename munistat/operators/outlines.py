"""Areas merged into one outline per group.

All edges of a group's areas are cut where they meet. A piece belongs to the outline
if the group covers one side of it and not the other; both sides are tested by
position. These steps are joins over small grid cells, so that no
task needs all edges of a group. Only the pieces that are left, the outline itself, come
together, to be linked to rings.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munistat.functions.geometry import planar_area
from munistat.operators.locating import cell_at, cell_level, cells_between, points_in_areas, ring_edges
from munistat.sources.scratch import settle
from munistat.sources.workers import ship_package

# Points closer than this, times the largest coordinate, are one point (some hundred steps of a double).
SNAP = 2.0**-44
# The sides of an edge are tested at this distance, in the same unit.
ASIDE = 8 * SNAP

_ENDS = ["x1", "y1", "x2", "y2"]
_GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def _from_left(df: DataFrame) -> DataFrame:
    """Edges with their left (or lower) end first; those without length are dropped, repeated ones kept once."""
    turned = F.struct("x1", "y1") > F.struct("x2", "y2")
    ends = [F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in zip(_ENDS, _ENDS[2:] + _ENDS[:2], strict=True)]
    return df.where("x1 <> x2 OR y1 <> y2").select("shape", *ends).distinct()


def _cuts(edges: DataFrame) -> DataFrame:
    """Where edges of a shape meet others: ``edge`` and the point ``x``, ``y`` on it."""
    size = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    low_y, high_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    framed = edges.select("shape", F.struct(*_ENDS).alias("edge"), F.col("x1").alias("left"), F.col("x2").alias("right"), low_y.alias("low"), high_y.alias("high"), cell_level(size, 0).alias("level"))
    levels = sorted(r.level for r in framed.select("level").distinct().collect())
    rectangle = [F.col(c) for c in ("left", "low", "right", "high")]
    room = reduce(F.greatest, [F.abs(c) for c in rectangle]) * SNAP
    rectangle = [rectangle[0] - room, rectangle[1] - room, rectangle[2] + room, rectangle[3] + room]
    own = framed.select("*", F.explode(cells_between(*rectangle, F.col("level"))).alias("cell"))
    # Every edge also looks into the cells of longer ones.
    wider = F.flatten(F.array(*[F.when(F.col("level") >= n, cells_between(*rectangle, F.lit(n))).otherwise(F.array()) for n in levels])) if levels else F.array()
    others = framed.select("*", F.explode(wider).alias("cell"))
    a, b = own.alias("a"), others.alias("b")
    once = (F.col("b.level") > F.col("a.level")) | (F.col("a.edge") < F.col("b.edge"))
    met = a.join(b, (F.col("a.shape") == F.col("b.shape")) & (F.col("a.cell") == F.col("b.cell")) & once)
    # Two edges may share several cells; the pair counts in the one that holds the corner where both rectangles begin.
    level = F.col("a.level")
    corner = [F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in ("left", "low")]
    overlap = (corner[0] - room_of("a", "b") <= F.least("a.right", "b.right")) & (corner[1] - room_of("a", "b") <= F.least("a.high", "b.high"))
    here = (F.col("a.cell.cell_x") == cell_at(corner[0], level)) & (F.col("a.cell.cell_y") == cell_at(corner[1], level))
    pairs = met.where(overlap & here).select(F.col("a.shape").alias("shape"), F.col("a.edge").alias("a"), F.col("b.edge").alias("b"), room_of("a", "b").alias("room"))
    touching = F.filter(F.array(*[_touch(p, q, i) for p, q in (("a", "b"), ("b", "a")) for i in (1, 2)]), lambda c: c.isNotNull())
    found = pairs.withColumn("cuts", touching).withColumn("cuts", F.when(F.size("cuts") > 0, F.col("cuts")).otherwise(_crossing()))
    return found.select("shape", F.explode("cuts").alias("cut")).select("shape", "cut.*")


def room_of(*edges: str) -> Column:
    return reduce(F.greatest, [F.abs(F.col(f"{e}.edge.{c}")) for e in edges for c in _ENDS]) * SNAP


def _along(edge: str, x: Column, y: Column) -> tuple[Column, Column, Column]:
    """A point's distance along an edge and from it, both times the edge's length, and that length."""
    e = F.col(edge)
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    return (x - e["x1"]) * dx + (y - e["y1"]) * dy, (y - e["y1"]) * dx - (x - e["x1"]) * dy, F.sqrt(dx * dx + dy * dy)


def _touch(edge: str, other: str, end: int) -> Column:
    """The end of another edge if it lies on this one, though not at its ends."""
    x, y = F.col(other)[f"x{end}"], F.col(other)[f"y{end}"]
    along, aside, length = _along(edge, x, y)
    room = F.col("room") * length
    return F.when((F.abs(aside) <= room) & (along > room) & (along < length * length - room), F.struct(F.col(edge).alias("edge"), x.alias("x"), y.alias("y")))


def _crossing() -> Column:
    """The point where a and b cross between their ends, for each of them."""
    _, first, _ = _along("a", F.col("b")["x1"], F.col("b")["y1"])
    _, last, _ = _along("a", F.col("b")["x2"], F.col("b")["y2"])
    _, first_a, _ = _along("b", F.col("a")["x1"], F.col("a")["y1"])
    _, last_a, _ = _along("b", F.col("a")["x2"], F.col("a")["y2"])
    share = F.try_divide(first, first - last)
    x, y = (F.col("b")[f"{c}1"] + share * (F.col("b")[f"{c}2"] - F.col("b")[f"{c}1"]) for c in "xy")
    both = F.array(*[F.struct(F.col(e).alias("edge"), x.alias("x"), y.alias("y")) for e in "ab"])
    return F.when((first * last < 0) & (first_a * last_a < 0), both)


def _pieces(edges: DataFrame) -> DataFrame:
    """The edges cut at all points where they meet others."""
    ends = edges.select("shape", F.struct(*_ENDS).alias("edge")).select("shape", "edge", F.explode(F.array(*[F.struct(F.col("edge")[f"x{i}"].alias("x"), F.col("edge")[f"y{i}"].alias("y")) for i in (1, 2)])).alias("p"))
    points = ends.select("shape", "edge", "p.x", "p.y").union(_cuts(edges))
    along, _, _ = _along("edge", F.col("x"), F.col("y"))
    order = Window.partitionBy("shape", "edge").orderBy(along, "x", "y")
    cut = points.select("shape", F.col("x").alias("x1"), F.col("y").alias("y1"), F.lead("x").over(order).alias("x2"), F.lead("y").over(order).alias("y2"))
    return _from_left(cut.where("x2 IS NOT NULL"))


def outline_edges(areas: DataFrame) -> DataFrame:
    """The pieces of edges that part what the areas of a ``shape`` cover from the rest, in the direction that has the covered side on its left."""
    rings = areas.select("shape", F.explode(F.flatten("geom")).alias("ring"))
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in _ENDS)
    edges = rings.select("shape", F.explode(ring_edges(F.col("ring"))).alias("e")).select("shape", "e.*").where(finite)
    pieces = settle(_pieces(settle(_from_left(edges))))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    aside = reduce(F.greatest, [F.abs(c) for c in _ENDS]) * ASIDE / F.sqrt(dx * dx + dy * dy)
    sides = F.array(*[F.struct(F.lit(s).alias("side"), ((F.col("x1") + F.col("x2")) / 2 - s * dy * aside).alias("x"), ((F.col("y1") + F.col("y2")) / 2 + s * dx * aside).alias("y")) for s in (1, -1)])
    tested = pieces.withColumn("at", F.explode(sides)).select("shape", *_ENDS, "at.*")
    covered = points_in_areas(tested, areas.select("shape", "geom"), by=["shape"]).groupBy("shape", *_ENDS).agg(F.min("side").alias("side"), F.max("side").alias("other"))
    left = F.col("side") == 1
    turned = [F.when(left, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(_ENDS, _ENDS[2:] + _ENDS[:2], strict=True)]
    return covered.where("side = other").select("shape", *turned)


def _one_point_each(points: np.ndarray) -> np.ndarray:
    """Numbers of points, equal for those that are one but for rounding."""
    order = np.lexsort(points.T[::-1])
    apart = np.abs(np.diff(points[order], axis=0)).max(1, initial=0) > np.abs(points).max(initial=0) * SNAP
    number = np.empty(len(points), np.int64)
    number[order] = np.concatenate([[0], np.cumsum(apart)])
    return number


def rings_of(edges: np.ndarray) -> list[np.ndarray]:
    """Closed rings, none of which meets itself, from directed edges x1, y1, x2, y2 with the covered side on their left."""
    number = _one_point_each(edges.reshape(-1, 2)).reshape(-1, 2)
    places = np.empty((number.max(initial=-1) + 1, 2))
    places[number.ravel()] = edges.reshape(-1, 2)
    leaving: dict[int, list[int]] = {}
    for i, start in enumerate(number[:, 0].tolist()):
        leaving.setdefault(start, []).append(i)
    ways = np.arctan2(*(places[number[:, 1]] - places[number[:, 0]]).T[::-1])
    ends, rings = number[:, 1].tolist(), []
    for first in range(len(edges)):
        if first not in leaving.get(number[first, 0], ()):
            continue
        path: list[int] = []
        at: dict[int, int] = {}
        edge, start = first, int(number[first, 0])
        while True:
            at[start] = len(path)
            path.append(start)
            leaving[start].remove(edge)
            start = ends[edge]
            if start in at:
                ring = path[at[start] :]
                rings.append(places[[*ring, ring[0]]])
                for point in ring[1:]:
                    del at[point]
                del path[at[start] :]
                del at[start]
            if not leaving.get(start):
                break
            # Where outlines meet in a point, the next edge bounds the same covered corner: the first one clockwise from the way back.
            back = ways[edge] + np.pi
            edge = min(leaving[start], key=lambda e: (back - ways[e]) % (2 * np.pi) or 2 * np.pi)
    return rings


def _area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2)


def _holds(shell: np.ndarray, x: float, y: float) -> bool:
    (x1, y1), (x2, y2) = shell[:-1].T, shell[1:].T
    rise = y2 - y1
    return bool(np.sum(((y1 > y) != (y2 > y)) & (((x - x1) * rise < (x2 - x1) * (y - y1)) == (rise > 0))) % 2)


def parts_of(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Shells, which run counterclockwise, each followed by its holes."""
    sized = sorted(((_area(r), r) for r in rings), key=lambda x: abs(x[0]))
    parts = [[ring] for area, ring in sized if area > 0]
    for area, hole in sized:
        if area < 0:
            # A point that is covered, just outside the hole.
            (x1, y1), (x2, y2) = max(zip(hole, hole[1:], strict=False), key=lambda e: np.hypot(*(e[1] - e[0])))
            aside = np.abs(hole).max() * ASIDE / np.hypot(x2 - x1, y2 - y1)
            x, y = (x1 + x2) / 2 - (y2 - y1) * aside, (y1 + y2) / 2 + (x2 - x1) * aside
            own = next((p for p in parts if _holds(p[0], x, y)), None)
            if own is not None:
                own.append(hole)
    return parts


def merged_areas(areas: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """One outline for all areas with the same ``key``: ``key``, ``areas`` (their number), ``area`` and ``geom``.

    The outline covers what at least one of them covers. Repeated and overlapping areas
    count once, and holes that none fills remain. NULL shapes cover
    nothing; if a key has no other, its ``geom`` and ``area`` are NULL. Rows with a NULL key drop out.
    """
    ship_package(areas.sparkSession)
    rows = areas.select(F.col(key).alias("shape"), F.col(geom).alias("geom")).where("shape IS NOT NULL")

    def linked(group: pa.Table) -> pa.Table:
        parts = parts_of(rings_of(np.column_stack([np.asarray(group[c]) for c in _ENDS])))
        shape = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in parts]
        point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
        return pa.table({"shape": group["shape"][:1], "geom": pa.array([shape], pa.list_(pa.list_(pa.list_(point))))})

    kind = dict(rows.dtypes)["shape"]
    outlines = outline_edges(rows.where("geom IS NOT NULL")).groupBy("shape").applyInArrow(linked, f"shape {kind}, geom {_GEOMETRY}")
    counted = rows.groupBy("shape").agg(F.count("*").alias("areas"), F.count("geom").alias("shapes"))
    merged = counted.join(outlines, "shape", "left").withColumn("geom", F.when(F.col("shapes") > 0, F.coalesce("geom", F.array().cast(_GEOMETRY))))
    return merged.select(F.col("shape").alias(key), "areas", planar_area(F.col("geom")).alias("area"), "geom")
