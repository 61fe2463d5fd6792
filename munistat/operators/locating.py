"""Points and the areas that they lie in: a join by position.

Areas are dealt to square cells of a grid. The cells of an area are about half as wide as
the area itself, so that it lies in a few of them whatever its size, and every
point looks into one cell of each width in use. Inside a cell, a point is
tested against the edges that a ray from it can cross. Cells that hold very many
points are split, with a copy of their areas for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points of one cell that one task should test at most.
CROWD = 1_000_000

_CELL = ["cell_level", "cell_x", "cell_y"]


def ring_edges(ring: Column) -> Column:
    """The edges between successive points of a ring, as x1, y1, x2 and y2."""
    edges = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, edges),
        F.slice(ring, 2, edges),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
    )


def in_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point crosses an odd number of the edges."""

    def crossed(e: Column) -> Column:
        rise = e["y2"] - e["y1"]
        to_the_right = ((x - e["x1"]) * rise < (e["x2"] - e["x1"]) * (y - e["y1"])) == (rise > 0)
        return ((e["y1"] > y) != (e["y2"] > y)) & to_the_right

    return F.aggregate(edges, F.lit(False), lambda odd, e: odd != crossed(e))


def in_area(parts: Column, x: Column, y: Column) -> Column:
    """Whether the point is, for some part, inside its first ring and inside no other; rings are given by their edges."""
    return F.exists(
        parts,
        lambda part: F.coalesce(in_ring(F.get(part, 0), x, y), F.lit(False)) & ~F.exists(F.slice(part, 2, F.size(part)), lambda hole: in_ring(hole, x, y)),
    )


def cell_level(size: Column, finer: int = 1) -> Column:
    """The level whose cells, 2 to the power of minus the level wide, are a little larger than ``size``, or ``finer`` by some halvings."""
    return (F.floor(-F.log2(size)) + finer).cast("int")


def cell_at(value: Column, level: Column) -> Column:
    return F.floor(value * F.pow(F.lit(2.0), level)).cast("long")


def cells_between(low_x: Column, low_y: Column, high_x: Column, high_y: Column, level: Column) -> Column:
    """The cells of a level that a rectangle touches."""
    columns = F.sequence(cell_at(low_x, level), cell_at(high_x, level))
    rows = F.sequence(cell_at(low_y, level), cell_at(high_y, level))
    return F.flatten(F.transform(columns, lambda cx: F.transform(rows, lambda cy: F.struct(level.alias("cell_level"), cx.alias("cell_x"), cy.alias("cell_y")))))


def _dealt_areas(areas: DataFrame, geom: str) -> DataFrame:
    """A row for each area and cell, with the edges at the height of the cell; areas without extent have none."""
    points = F.flatten(F.flatten(F.col(geom)))
    framed = areas.withColumns({f"{side}_{axis}": pick(points[axis]) for axis in "xy" for side, pick in (("low", F.array_min), ("high", F.array_max))})
    size = F.greatest(F.col("high_x") - F.col("low_x"), F.col("high_y") - F.col("low_y"))
    sized = framed.withColumn("size", size).where((F.col("size") > 0) & (F.col("size") < float("inf"))).withColumn("level", cell_level(F.col("size")))
    dealt = sized.withColumn("cell", F.explode(cells_between(*[F.col(c) for c in ("low_x", "low_y", "high_x", "high_y", "level")]))).select("*", "cell.*")
    width = F.pow(F.lit(2.0), -F.col("cell_level"))
    bottom, top = F.col("cell_y") * width, (F.col("cell_y") + 1) * width

    def at_height(ring: Column) -> Column:
        return F.filter(ring_edges(ring), lambda e: (F.least(e["y1"], e["y2"]) <= top) & (F.greatest(e["y1"], e["y2"]) >= bottom))

    parts = F.transform(F.col(geom), lambda part: F.transform(part, at_height))
    return dealt.withColumn("parts", parts).drop(geom, "size", "level", "cell")


def points_in_areas(points: DataFrame, areas: DataFrame, x: str = "x", y: str = "y", geom: str = "geom", by: Sequence[str] = (), crowd: int = CROWD) -> DataFrame:
    """Every pair of a point and an area that holds it, with the columns of both but ``geom``.

    Only pairs with equal ``by`` columns count. The other column names of both sides must differ.
    A point on an edge may be counted as inside or outside. NULL shapes hold no point.
    """
    dealt = _dealt_areas(areas, geom)
    levels = [r.cell_level for r in dealt.select("cell_level").distinct().collect()]
    if not levels:
        return points.join(areas.drop(geom, *by), F.lit(False))
    px, py = F.col(x), F.col(y)
    at = F.array(*[F.struct(F.lit(n).alias("cell_level"), cell_at(px, F.lit(n)).alias("cell_x"), cell_at(py, F.lit(n)).alias("cell_y")) for n in levels])
    seeking = points.where(px.isNotNull() & py.isNotNull()).withColumn("cell", F.explode(at)).select("*", "cell.*").drop("cell")
    keys = [*by, *_CELL]
    crowded = seeking.groupBy(*keys).count().where(F.col("count") > crowd).select(*keys, F.ceil(F.col("count") / crowd).cast("int").alias("cell_parts"))
    several = F.coalesce("cell_parts", F.lit(1))
    seeking = seeking.join(crowded, keys, "left").withColumn("cell_part", F.pmod(F.xxhash64(*points.columns), several).cast("int")).drop("cell_parts")
    dealt = dealt.join(crowded, keys, "left").withColumn("cell_part", F.explode(F.sequence(F.lit(0), several - 1))).drop("cell_parts")
    near = seeking.join(dealt, [*keys, "cell_part"]).where(px.between(F.col("low_x"), F.col("high_x")) & py.between(F.col("low_y"), F.col("high_y")))
    kept = [*points.columns, *[c for c in areas.columns if c != geom and c not in by]]
    return near.where(in_area(F.col("parts"), px, py)).select(*kept)


def locate_records(records: DataFrame, areas: DataFrame, x: str = "x", y: str = "y", geom: str = "geom", crowd: int = CROWD) -> DataFrame:
    """Each record with every area that it lies in; one without an area gives one row with NULLs.

    Rows that repeat a record in all columns count as one. A record without a position lies in no area.
    """
    found = points_in_areas(records, areas, x, y, geom, crowd=crowd)
    columns = [c for c in areas.columns if c != geom]
    hits = found.select(*records.columns, F.struct(*columns).alias("area"))
    every = records.select("*", F.lit(None).cast(hits.schema["area"].dataType).alias("area")).union(hits)
    grouped = every.groupBy(*records.columns).agg(F.collect_set("area").alias("areas"))
    return grouped.select(*records.columns, F.explode_outer("areas").alias("area")).select(*records.columns, "area.*")
