"""Map files in GeoJSON, one for each value of a key.

A file lies in a folder named after its key (``prov_id=28/map.geojson``) and holds a FeatureCollection with each
Feature on a line of its own, so that tasks write and read features one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from munistat.functions.geometry import signed_ring_area

FILE_NAME = "map.geojson"

_START, _END = '{"type":"FeatureCollection","features":[', "]}"


def _positions(geom: Column) -> Column:
    """The coordinates of a MultiPolygon with shells turned counterclockwise and holes clockwise."""

    def turned(ring: Column, i: Column) -> Column:
        area = signed_ring_area(ring)
        wrong = F.when(i == 0, area < 0).otherwise(area > 0)
        return F.transform(F.when(wrong, F.reverse(ring)).otherwise(ring), lambda p: F.array(p["x"], p["y"]))

    return F.transform(geom, lambda part: F.transform(part, turned))


def write_map_files(rows: DataFrame, folder: str, key: str, order: str, properties: Sequence[str], geom: str = "geom") -> None:
    """Writes one file per value of ``key`` into ``folder``, in place of all that is there.

    Each row becomes a Feature with the ``properties``, NULL ones included, and
    the MultiPolygon ``geom`` or null. Features are sorted by ``order``.
    """
    spark = rows.sparkSession
    shape = F.when(F.col(geom).isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), _positions(F.col(geom)).alias("coordinates")))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), F.struct(*properties).alias("properties"), shape.alias("geometry")), {"ignoreNullFields": "false"})
    by_key = Window.partitionBy(key).orderBy(order)
    first, last = F.row_number().over(by_key) == 1, F.lead(F.lit(True)).over(by_key).isNull()
    line = F.concat(F.when(first, F.lit(f"{_START}\n")).otherwise(""), feature, F.when(last, F.lit(f"\n{_END}")).otherwise(","))
    rows.select(key, line.alias("value")).write.mode("overwrite").partitionBy(key).text(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for written in files.globStatus(path(f"{folder}/{key}=*/part-*")):
        files.rename(written.getPath(), path(written.getPath().getParent(), FILE_NAME))


def read_map_files(spark: SparkSession, folder: str, key: str, key_type: DataType, properties: StructType) -> DataFrame:
    """The features of all files of a folder: the key of their file, their properties and ``geom``."""
    lines = spark.read.text(folder).where(F.col("value").startswith('{"type":"Feature",'))
    shape = "struct<type:string,coordinates:array<array<array<array<double>>>>>"
    feature = F.from_json(F.regexp_replace("value", ",$", ""), f"type string, properties {properties.simpleString()}, geometry {shape}", {"mode": "FAILFAST"})
    points = F.transform("feature.geometry.coordinates", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return lines.select(F.col(key).cast(key_type).alias(key), feature.alias("feature")).select(key, "feature.properties.*", points.alias("geom"))
