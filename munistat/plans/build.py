"""Jobs that store tables: the municipal statistics table and the whole build.

Tables go to a :class:`~munistat.sources.tables.TableStore`, a folder of
Parquet tables that every executor can reach (the session's warehouse folder
unless another is given). The municipal table is written once into a staging
folder, validated there (unique ``muni_id``, integer counts), and only then
replaces the stored table, so a failed build leaves the previous table intact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from munistat.functions.geometry import AREA_SCALE
from munistat.operators import census as census_ops
from munistat.operators import municipal, provinces
from munistat.plans import loads
from munistat.sources import tables
from munistat.sources.geojson import read_map_files, write_map_files
from munistat.sources.tables import TableStore, as_store

CENSUS_TABLE = "census_data_2011"
BOUNDARY_TABLE = "muni"
STATS_TABLE = "census_stats"
DENSITY_TABLE = "population_density"
TOP_TABLE = "university_top_provinces"


def store_census_stats(
    census: DataFrame,
    boundaries: DataFrame,
    store: TableStore | str | None = None,
    name: str = STATS_TABLE,
    overwrite: bool = True,
    scale: float = AREA_SCALE,
) -> DataFrame:
    """Builds, validates and stores the municipal statistics table; returns the stored table.

    ``census`` is the raw census table (with ``member``) or the loaded one;
    ``boundaries`` holds a ``vintage`` column. A repeated ``muni_id`` or a
    malformed count in a matched row fails the job and keeps the old table.
    With ``overwrite=False`` an existing table is an error.
    """
    spark = census.sparkSession
    target = as_store(spark, store)
    stats = municipal.municipal_stats(census, boundaries, scale=scale)
    target.replace_validated(stats, name, key="muni_id", overwrite=overwrite)
    return target.read(spark, name)


def census_stats(spark: SparkSession, tables_dir: str, store: TableStore | str | None = None) -> DataFrame:
    """Builds and stores ``census_stats`` from the input tables of ``tables_dir``."""
    return store_census_stats(tables.census_sections(spark, tables_dir), tables.boundaries(spark, tables_dir), store)


MAP_FOLDER = "municipal_maps"
MAP_PROPERTIES = ["muni_id", "muni_name", "total_pop", "ed_uni_pop"]


def municipal_map_export(spark: SparkSession, tables_dir: str, store: TableStore | str | None = None) -> DataFrame:
    """Publishes the municipal table as one GeoJSON file per province, and returns what the files hold.

    Files of an earlier run are replaced, those of provinces that are gone included.
    """
    target = as_store(spark, store)
    stats, folder = census_stats(spark, tables_dir, target), target.path(MAP_FOLDER)
    write_map_files(stats, folder, "prov_id", "muni_id", MAP_PROPERTIES)
    return read_map_files(spark, folder, "prov_id", stats.schema["prov_id"].dataType, stats.select(*MAP_PROPERTIES).schema)


@dataclass(frozen=True)
class BuildResult:
    """Tables and answers of a whole build."""

    census_rows: int
    census: DataFrame
    boundaries: DataFrame
    stats: DataFrame
    density: DataFrame
    top_provinces: DataFrame


def build_from_tables(
    census: DataFrame,
    boundaries: DataFrame,
    store: TableStore,
    province: int = 28,
    n: int = provinces.TOP_N,
    vintage: str = municipal.CENSUS_VINTAGE,
) -> BuildResult:
    """Stores the census and boundary tables, rebuilds ``census_stats`` and answers both questions.

    ``census`` is the loaded census table (sample-header columns, no
    ``member``); ``boundaries`` one boundary layer. Every table is written in
    overwrite mode and ``census_stats`` is always rebuilt from the freshly
    written tables, so a rerun (also after a stop part way) leaves the same
    tables and answers.
    """
    spark = census.sparkSession
    store.overwrite(census, CENSUS_TABLE)
    store.overwrite(boundaries, BOUNDARY_TABLE)
    census_t = store.read(spark, CENSUS_TABLE)
    rows = census_ops.row_count(census_t).first()["cnt"]
    return _answer(census_t, store.read(spark, BOUNDARY_TABLE), rows, store, province, n, vintage)


def full_build(
    spark: SparkSession,
    census_archive: str,
    boundary_archive: str,
    store: TableStore | str | None = None,
    province: int = 28,
    n: int = provinces.TOP_N,
    vintage: str = municipal.CENSUS_VINTAGE,
    members: list[str] | None = None,
) -> BuildResult:
    """The whole run from the two archives.

    Loads the 19 census members (or exactly ``members``) and the boundary layer of ``vintage`` into
    their tables, reports the census row count, rebuilds and validates
    ``census_stats`` from the stored tables, and answers the density question
    for ``province`` and the top-``n`` university question, storing both
    answers as tables. Each step overwrites its table, so a rerun after a stop
    part way ends in the same state.
    """
    target = as_store(spark, store)
    census_t, rows = loads.load_census_archive(spark, census_archive, target, members, CENSUS_TABLE)
    bounds_t = loads.load_boundary_layer(spark, boundary_archive, target, vintage, name=BOUNDARY_TABLE)
    return _answer(census_t, bounds_t, rows, target, province, n, vintage)


def _answer(
    census_t: DataFrame, bounds_t: DataFrame, rows: int, store: TableStore, province: int, n: int, vintage: str
) -> BuildResult:
    from pyspark.sql import functions as F

    layer = bounds_t if "vintage" in bounds_t.columns else bounds_t.withColumn("vintage", F.lit(vintage))
    stats = store_census_stats(census_t, layer, store)
    spark = stats.sparkSession
    store.overwrite(municipal.population_density(stats, province), DENSITY_TABLE)
    store.overwrite(provinces.top_provinces(provinces.province_rollup(stats), n), TOP_TABLE)
    return BuildResult(rows, census_t, bounds_t, stats, store.read(spark, DENSITY_TABLE), store.read(spark, TOP_TABLE))
