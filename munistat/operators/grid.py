"""Totals of areas spread over a regular grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munistat.operators.locating import ring_edges
from munistat.operators.outlines import merged_areas

# Pieces of a cell smaller than this share of it are rounding errors.
LEAST_PIECE = 1e-8


def _below(left: Column, right: Column, width: Column, height: Column) -> Column:
    """The area under a line that rises from ``left`` to ``right``, as far as it lies between 0 and ``height``."""

    def bounded(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0.0)), height)

    def summed(c: Column) -> Column:
        return bounded(c) * bounded(c) / 2 + height * F.greatest(c - height, F.lit(0.0))

    a, b = bounded(left), bounded(right)
    mean = F.when((a == left) & (b == right) | (a == b), (a + b) / 2).otherwise(F.try_divide(summed(right) - summed(left), right - left))
    return width * F.greatest(F.least(a, b), F.least(F.greatest(a, b), mean))


def cell_pieces(areas: DataFrame, key: str, cells_a_unit: int = 100) -> DataFrame:
    """The part of each grid cell that an area covers: ``key``, ``cell_x``, ``cell_y`` and ``piece``.

    Overlapping parts of an area count once. The area between its edges and its lowest cell is
    added up with the sign of the edge's direction, column by column, which leaves what the edges enclose.
    """
    unit = F.lit(float(cells_a_unit))
    merged = merged_areas(areas, key).select(key, "geom")
    edges = merged.select(key, F.array_min(F.flatten(F.flatten("geom"))["y"]).alias("lowest"), F.explode(F.flatten("geom")).alias("ring"))
    edges = edges.select(key, "lowest", F.explode(ring_edges(F.col("ring"))).alias("e")).select(key, "lowest", "e.*").where("x1 <> x2")
    turned = F.col("x1") > F.col("x2")
    ends = {a: F.when(turned, F.col(b)).otherwise(F.col(a)) for a, b in (("x1", "x2"), ("y1", "y2"), ("x2", "x1"), ("y2", "y1"))}
    # Shells run counterclockwise: an edge towards the left has the area below it.
    edges = edges.select(key, "lowest", F.when(turned, 1).otherwise(-1).alias("sign"), *[c.alias(name) for name, c in ends.items()])

    def cell(c: Column | str) -> Column:
        return F.floor(F.col(c) * unit if isinstance(c, str) else c * unit).cast("int")

    columns = edges.withColumn("cell_x", F.explode(F.sequence(cell("x1"), cell("x2"))))
    slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    left, right = F.greatest("x1", F.col("cell_x") / unit), F.least("x2", (F.col("cell_x") + 1) / unit)
    columns = columns.withColumns({"width": right - left, "from_y": F.col("y1") + slope * (left - F.col("x1")), "to_y": F.col("y1") + slope * (right - F.col("x1"))}).where("width > 0")
    rows = columns.withColumn("cell_y", F.explode(F.sequence(cell("lowest"), F.greatest(cell("lowest"), cell(F.greatest("from_y", "to_y"))))))
    bottom, height = F.col("cell_y") / unit, 1 / unit
    piece = F.col("sign") * _below(F.col("from_y") - bottom, F.col("to_y") - bottom, F.col("width"), height)
    pieces = rows.groupBy(key, "cell_x", "cell_y").agg(F.sum(piece).alias("piece"))
    return pieces.where(F.col("piece") > LEAST_PIECE / cells_a_unit**2)


def spread_over_grid(areas: DataFrame, key: str, totals: Sequence[str], cells_a_unit: int = 100) -> DataFrame:
    """The ``totals`` of all areas, dealt to grid cells in proportion to the part of the area in each.

    A cell is one in ``cells_a_unit`` of a coordinate unit wide and high. NULL totals are skipped; where all are, the
    cell's is NULL. Areas that cover nothing add nothing. ``key`` must be unique.
    """
    pieces = cell_pieces(areas, key, cells_a_unit)
    whole = pieces.groupBy(key).agg(F.sum("piece").alias("whole"))
    shares = pieces.join(whole, key).join(areas.select(key, *totals), key).withColumn("share", F.col("piece") / F.col("whole"))
    return shares.groupBy("cell_x", "cell_y").agg(*[F.sum(F.col(c) * F.col("share")).alias(c) for c in totals])
