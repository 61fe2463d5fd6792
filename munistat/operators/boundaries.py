"""Operators on the municipal boundary layers: area, shape counts, key checks and changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munistat.functions.geometry import AREA_SCALE, planar_area, shape_counts, to_multipolygon


def planar_areas(boundaries: DataFrame) -> DataFrame:
    """Planar area and part, ring and point counts of every boundary feature."""
    counts = shape_counts(F.col("geom"))
    return boundaries.select(
        "feature_id",
        planar_area(F.col("geom")).alias("area"),
        counts["n_parts"].alias("n_parts"),
        counts["n_rings"].alias("n_rings"),
        counts["n_points"].alias("n_points"),
    )


def area_unit_check(boundaries: DataFrame, scale: float = AREA_SCALE) -> DataFrame:
    """Stored area next to the scaled planar area, and their ratio, for every feature.

    The stored attribute's unit is undocumented; the ratio shows how it
    relates to the planar area in squared coordinate units times ``scale``.
    """
    sq_m = planar_area(F.col("geom"), scale)
    framed = boundaries.select("feature_id", "vintage", "id_ine", "st_area_sh", sq_m.alias("sq_m"))
    ratio = F.when(F.col("sq_m") != 0, F.col("st_area_sh") / F.col("sq_m"))
    return framed.withColumn("ratio", ratio)


def unique_key_check(boundaries: DataFrame, keys: tuple[str, ...] = ("vintage", "id_ine")) -> DataFrame:
    """Every key held by more than one feature, with its count; empty when the check passes.

    NULL codes are exempt. Only the key columns are read and the counts are
    combined map-side, so the shuffle carries one row per key per task.
    """
    rows = boundaries.select(*keys).where(F.col(keys[-1]).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def promote_polygons(layer: DataFrame, polygon: str = "polygon", multipolygon: str = "multipolygon") -> DataFrame:
    """A layer of mixed single Polygons and MultiPolygons as one MultiPolygon ``geom`` column.

    Each row carries its shape in ``polygon`` or ``multipolygon``; a
    MultiPolygon passes through unchanged, a Polygon becomes a one-part
    MultiPolygon and NULL stays NULL. Points and ring order are never touched.
    """
    geom = to_multipolygon(F.col(polygon), F.col(multipolygon)).alias("geom")
    return layer.select(*[c for c in layer.columns if c not in (polygon, multipolygon)], geom)


def _shape_hash(geom: Column) -> Column:
    """Hashes of a geometry's points and of how they form rings and parts; NULL for NULL."""
    rings = F.transform(geom, lambda part: F.concat(F.array(F.size(part)), F.transform(part, F.size)))
    return F.when(geom.isNotNull(), F.struct(F.xxhash64(geom, rings), F.hash(geom)))


def boundary_changes(boundaries: DataFrame) -> DataFrame:
    """Municipal boundary changes between consecutive rows of the same code across vintages.

    Each code's rows are ordered by ``vintage`` then ``feature_id`` and every
    row is compared with the code's previous row (a window partitioned by the
    code, so a partition holds one code's handful of layers). One output row
    per boundary row with at least one change:

    - ``renamed``, ``reshaped``, ``area_changed``: name, geometry or stored
      area differ from the previous row (NULL-safe; geometry compared as
      stored, by hashes of 96 bits);
    - ``appears``: the code's first row is in a later layer than the first
      layer of the table; ``ends``: its last row is in an earlier layer than
      the last one;
    - ``repeated``: the previous row of the code is in the same layer.

    Rows without a code are not tracked. The first and last layer come from
    scalar subqueries, so nothing is cross-joined.
    """
    rows = boundaries.where(F.col("id_ine").isNotNull()).select(
        "feature_id", "vintage", "id_ine", "rotulo", "st_area_sh", _shape_hash(F.col("geom")).alias("shape")
    )
    by_code = Window.partitionBy("id_ine").orderBy("vintage", "feature_id")
    first_layer = boundaries.select(F.min("vintage")).scalar()
    last_layer = boundaries.select(F.max("vintage")).scalar()
    prev_vintage = F.lag("vintage").over(by_code)
    next_vintage = F.lead("vintage").over(by_code)
    flagged = rows.select(
        "id_ine",
        "vintage",
        "feature_id",
        prev_vintage.alias("prev_vintage"),
        F.lag("rotulo").over(by_code).alias("prev_name"),
        F.col("rotulo").alias("name"),
        (prev_vintage.isNotNull() & ~F.col("rotulo").eqNullSafe(F.lag("rotulo").over(by_code))).alias("renamed"),
        (prev_vintage.isNotNull() & ~F.col("shape").eqNullSafe(F.lag("shape").over(by_code))).alias("reshaped"),
        (prev_vintage.isNotNull() & ~F.col("st_area_sh").eqNullSafe(F.lag("st_area_sh").over(by_code))).alias("area_changed"),
        (prev_vintage.isNull() & (F.col("vintage") > first_layer)).alias("appears"),
        (next_vintage.isNull() & (F.col("vintage") < last_layer)).alias("ends"),
        (prev_vintage == F.col("vintage")).alias("repeated"),
    )
    flags = ["renamed", "reshaped", "area_changed", "appears", "ends", "repeated"]
    return flagged.where(reduce(lambda a, b: a | b, [F.coalesce(F.col(c), F.lit(False)) for c in flags]))
