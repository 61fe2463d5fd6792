"""Census and boundary jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``census_sections``, ``boundaries``, ``provinces``,
``indicator_codes``, one Parquet table each) and returns a lazy DataFrame.
Nothing is collected: the caller decides whether to show, write or count.

The functions only wire inputs to the operators in :mod:`munistat.operators`;
filters on ``member`` and ``vintage`` and the column selections reach the
Parquet scans, so each job reads only the columns and row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munistat.functions.geometry import AREA_SCALE
from munistat.operators import boundaries as boundary_ops
from munistat.operators import census as census_ops
from munistat.operators import municipal, provinces
from munistat.operators.outlines import merged_areas
from munistat.sources import tables

# Province of the density question: Madrid.
DENSITY_PROVINCE = 28

# Rows shown by the density preview.
PREVIEW_ROWS = 10


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.census_sections(spark, tables_dir), tables.boundaries(spark, tables_dir)


def municipality_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cpro, cmun and the five-character join key of every census row of the 19 members."""
    return census_ops.municipality_codes(tables.census_sections(spark, tables_dir))


def shard_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 community members under the sample header's columns, values untouched."""
    return census_ops.shard_union(tables.census_sections(spark, tables_dir))


def empty_as_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw census table with every empty text field turned into NULL."""
    from munistat.functions.codes import empty_as_null as to_null

    return to_null(tables.census_sections(spark, tables_dir))


def header_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 members with codes as text and indicators as strict 32-bit integers."""
    return census_ops.typed_census(tables.census_sections(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the loaded census table."""
    return census_ops.row_count(tables.census_sections(spark, tables_dir))


def member_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per archive member, flagging the 19 members the load takes."""
    return census_ops.member_row_counts(tables.census_sections(spark, tables_dir))


def indicator_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty and non-integer cells per member and indicator."""
    return census_ops.indicator_value_profile(tables.census_sections(spark, tables_dir))


def member_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each member lacks or adds relative to the sample member."""
    return census_ops.member_schema_drift(tables.census_sections(spark, tables_dir))


def repeated_section_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census lines of the 19 members that occur more than once."""
    return census_ops.repeated_section_rows(tables.census_sections(spark, tables_dir))


def section_boundary_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each census section paired with its 2011 boundary."""
    return municipal.section_boundary_join(*_inputs(spark, tables_dir))


def municipality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population and university totals per matched municipality."""
    return municipal.municipality_rollup(*_inputs(spark, tables_dir))


def municipal_statistics(spark: SparkSession, tables_dir: str, scale: float = AREA_SCALE) -> DataFrame:
    """The municipal statistics table (totals, stored and planar area, geometry), not stored."""
    return municipal.municipal_stats(*_inputs(spark, tables_dir), scale=scale)


def municipality_indicator_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 36 indicators summed per matched municipality."""
    return municipal.indicator_totals(*_inputs(spark, tables_dir))


def indicators_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal indicator totals, one row per municipality and indicator, with descriptions."""
    census, bounds = _inputs(spark, tables_dir)
    wide = municipal.indicator_totals(census, bounds)
    return municipal.indicators_long(wide, tables.indicator_codes(spark, tables_dir))


def density_all_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per unit of stored area for every matched municipality."""
    return municipal.density_all_provinces(*_inputs(spark, tables_dir))


def density_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census population of every matched municipality over the stored area of each vintage."""
    return municipal.density_by_vintage(*_inputs(spark, tables_dir))


def population_density(spark: SparkSession, tables_dir: str, province: int = DENSITY_PROVINCE) -> DataFrame:
    """People per unit of stored area for every municipality of one province."""
    stats = municipal.municipality_rollup(*_inputs(spark, tables_dir))
    return municipal.population_density(stats, province)


def preview(spark: SparkSession, tables_dir: str, province: int = DENSITY_PROVINCE, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` density rows of the province by ``muni_id``, limited before collecting."""
    return population_density(spark, tables_dir, province).orderBy("muni_id").limit(n)


def province_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched population and university totals per province."""
    return provinces.province_rollup(municipal.municipality_rollup(*_inputs(spark, tables_dir)))


def share_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province ranked by university share, unknown shares first."""
    return provinces.share_rank(province_rollup(spark, tables_dir))


def university_top_provinces(spark: SparkSession, tables_dir: str, n: int = provinces.TOP_N) -> DataFrame:
    """The ``n`` provinces with the highest university share."""
    return provinces.top_provinces(province_rollup(spark, tables_dir), n)


def top_provinces_named(spark: SparkSession, tables_dir: str, n: int = provinces.TOP_N) -> DataFrame:
    """The top ``n`` university-share provinces with their names."""
    top = university_top_provinces(spark, tables_dir, n)
    return provinces.with_province_names(top, tables.provinces(spark, tables_dir))


def community_share_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every autonomous community ranked by its share of university graduates."""
    totals = provinces.community_rollup(province_rollup(spark, tables_dir), tables.provinces(spark, tables_dir))
    return provinces.community_share_rank(totals)


# Indicators of the default province share report: persons aged 65 or more over all persons.
SHARE_PART = "t3_3"
SHARE_WHOLE = "t1_1"


def province_indicator_share(
    spark: SparkSession, tables_dir: str, part: str = SHARE_PART, whole: str = SHARE_WHOLE
) -> DataFrame:
    """Every province ranked by the share of one census indicator in another (matched sections only)."""
    census, bounds = _inputs(spark, tables_dir)
    totals = municipal.matched_totals(census, bounds, list(dict.fromkeys([part, whole])), boundary_columns=())
    return provinces.indicator_share_rank(totals, part, whole)


def unmatched_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows without a 2011 boundary, per member and code."""
    return municipal.unmatched_sections(*_inputs(spark, tables_dir))


def unmatched_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2011 boundaries that no census row refers to."""
    return municipal.unmatched_boundaries(*_inputs(spark, tables_dir))


def planar_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area and shape counts of every boundary feature, all vintages."""
    return boundary_ops.planar_areas(tables.boundaries(spark, tables_dir))


def area_unit_check(spark: SparkSession, tables_dir: str, scale: float = AREA_SCALE) -> DataFrame:
    """Stored area against scaled planar area for every boundary feature."""
    return boundary_ops.area_unit_check(tables.boundaries(spark, tables_dir), scale)


def boundary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renames, reshapes, stored-area changes, appearances and ends of municipal codes across vintages."""
    return boundary_ops.boundary_changes(tables.boundaries(spark, tables_dir))


def province_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipalities of the census year merged into one outline per province."""
    layer = municipal.boundaries_of(tables.boundaries(spark, tables_dir))
    merged = merged_areas(layer.withColumn("cpro", F.left("id_ine", F.lit(2))), "cpro")
    return merged.withColumnRenamed("areas", "munis")


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes held by more than one feature of a vintage."""
    return boundary_ops.unique_key_check(tables.boundaries(spark, tables_dir))


def census_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census table as the archive load leaves it: 19 members, sample columns, '' as NULL."""
    return census_ops.loaded_census(tables.census_sections(spark, tables_dir))


# Default statement of the SQL job: rows and population per province code as stored.
CPRO_TOTALS_SQL = """
SELECT cpro, count(*) AS cnt, CAST(sum(CAST(t1_1 AS INT)) AS BIGINT) AS total_pop
FROM census_data_2011
GROUP BY cpro
"""


def register_tables(spark: SparkSession, tables_dir: str) -> None:
    """Registers the loaded census as ``census_data_2011`` and the 2011 boundaries as ``muni``."""
    census_table(spark, tables_dir).createOrReplaceTempView("census_data_2011")
    municipal.boundaries_of(tables.boundaries(spark, tables_dir)).createOrReplaceTempView("muni")


def sql_query(spark: SparkSession, tables_dir: str, statement: str = CPRO_TOTALS_SQL, args: dict | None = None) -> DataFrame:
    """Runs one Spark SQL statement over the registered census and boundary tables."""
    register_tables(spark, tables_dir)
    return spark.sql(statement, args)
