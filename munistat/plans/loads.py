"""Load jobs: census archive and boundary layer from their files into stored tables.

Both read their archives in parallel through this package's Spark data
sources and write Parquet tables, by default in overwrite mode, so that running
a load again, or after a stop part way, leaves the same table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munistat.functions.codes import CENSUS_MEMBERS, HEADER_COLUMNS, SAMPLE_MEMBER
from munistat.operators.municipal import CENSUS_VINTAGE
from munistat.sources.shapefile import read_shapefile, restore_long_names
from munistat.sources.tables import TableStore
from munistat.sources.zip_csv import read_zip_csv

CENSUS_TABLE = "census_data_2011"
BOUNDARY_TABLE = "muni"

# Attribute columns of a municipal boundary layer, in table order.
BOUNDARY_ATTRIBUTES = ["feature_id", "id_ine", "rotulo", "st_area_sh", "st_length_sh"]

# Columns without which a census file cannot be matched or counted.
NEEDED_COLUMNS = ["cpro", "cmun", "t1_1"]


def read_census_archive(spark: SparkSession, archive: str, members: list[str] | None = None, sample: str = SAMPLE_MEMBER, columns: list[str] | None = None) -> DataFrame:
    """The census rows of an archive, or of plain CSV files, aligned by name to a sample member's header.

    All 19 community members must be there, or exactly ``members`` if given;
    other members, such as copies, are ignored. The header of ``sample`` gives the
    columns, unless ``columns`` names them: a column a member lacks is NULL and an extra one is dropped. Values
    stay text exactly as written, empty fields NULL. A missing, truncated or
    unreadable member fails the job, as does one without a code or population column.
    """
    members = CENSUS_MEMBERS if members is None else members
    sampled = columns is None and sample in members
    rows = read_zip_csv(spark, archive, members=members, header_from=sample if sampled else None, member_column=None, required=NEEDED_COLUMNS)
    if sampled:
        columns = HEADER_COLUMNS + [c.lower() for c in rows.columns if c.lower() not in HEADER_COLUMNS]
    return census_columns(rows, columns or HEADER_COLUMNS)


def load_census_archive(
    spark: SparkSession,
    archive: str,
    store: TableStore,
    members: list[str] | None = None,
    name: str = CENSUS_TABLE,
    overwrite: bool = True,
    sample: str = SAMPLE_MEMBER,
) -> tuple[DataFrame, int]:
    """Loads the census archive into table ``name`` and returns the table and its row count.

    With ``overwrite=False`` the rows are added to those already there, under the columns of the stored table.
    """
    if overwrite:
        store.overwrite(read_census_archive(spark, archive, members, sample), name)
    else:
        store.append(read_census_archive(spark, archive, members, columns=store.read(spark, name).columns), name)
    table = store.read(spark, name)
    return table, table.count()


def load_census_deliveries(
    spark: SparkSession, deliveries: list[tuple[str, list[str]]], store: TableStore, name: str = CENSUS_TABLE, sample: str = SAMPLE_MEMBER
) -> tuple[DataFrame, list[int]]:
    """Loads a census that comes in parts, each a path (a ZIP archive, or plain CSV files) and the members to take from it.

    The first part replaces the table, and its ``sample`` member gives the columns; the others
    are added. Returns the table and its row count after each part. A missing member fails the load.
    """
    counts = []
    for i, (path, members) in enumerate(deliveries):
        table, rows = load_census_archive(spark, path, store, members, name, overwrite=i == 0, sample=sample)
        counts.append(rows)
    return table, counts


def read_boundary_layer(spark: SparkSession, archive: str, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """The boundary layer of one vintage (the layer in folder ``vintage``) as MultiPolygons."""
    layers = read_shapefile(spark, archive, layer_pattern=f"(?:.*/)?{re.escape(vintage)}/[^/]+")
    layers = restore_long_names(layers, BOUNDARY_ATTRIBUTES)
    return layers.select(*BOUNDARY_ATTRIBUTES, "geom")


def read_boundary_layers(spark: SparkSession, archive: str) -> DataFrame:
    """Every boundary layer of an archive, with the layer's folder name as ``vintage``."""
    layers = restore_long_names(read_shapefile(spark, archive, folder_column="vintage"), BOUNDARY_ATTRIBUTES)
    return layers.select("feature_id", "vintage", *BOUNDARY_ATTRIBUTES[1:], "geom")


def load_boundary_layer(
    spark: SparkSession, archive: str, store: TableStore, vintage: str = CENSUS_VINTAGE, name: str = BOUNDARY_TABLE
) -> DataFrame:
    """Loads one boundary layer into table ``name`` (overwrite) and returns the stored table."""
    store.overwrite(read_boundary_layer(spark, archive, vintage), name)
    return store.read(spark, name)


def census_columns(df: DataFrame, columns: list[str] = HEADER_COLUMNS) -> DataFrame:
    """The given columns in their order; those missing from ``df`` are NULL."""
    present = {c.lower() for c in df.columns}
    return df.select(*[F.col(c).alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
