"""Census sections summed per municipality and matched to municipal boundaries.

The census has one row per census section and is by far the largest input;
one municipality can hold a tenth of all its rows. So the sums are taken
*before* the join: the aggregate runs partially on every map task, one row per
municipality code leaves each task, and the join then sees one row per code on
the census side. The boundary geometry is never part of a grouping key, and
polygon area is computed once per matched municipality.

Counts are read as integers only here, where they are summed. A malformed
count does not fail the job unless its row matches a boundary: every sum
carries a flag that turns into an error after the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munistat.functions.codes import INDICATORS, census_members, municipality_code, null_if_empty, try_count
from munistat.functions.geometry import AREA_SCALE, planar_area

# Layer date of the boundary vintage that matches the 2011 census.
CENSUS_VINTAGE = "20110101"

# Indicators summed for the municipal statistics table, with their output names.
POPULATION = "t1_1"
UNIVERSITY = "t12_5"
STATS_INDICATORS = {POPULATION: "total_pop", UNIVERSITY: "ed_uni_pop"}

KEY = "muni_key"


def boundaries_of(boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Boundary features of one layer vintage (a pushed-down equality filter)."""
    return boundaries.where(F.col("vintage") == vintage)


def _bad_flag(name: str) -> str:
    return f"{name}__bad"


def _malformed(indicators: Sequence[str]) -> Column:
    """A long with one bit for each column whose text isn't empty but gave no number in its ``_parsed`` twin."""
    bits = [
        F.when((F.col(c) != "") & F.col(f"{c}_parsed").isNull(), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
        for i, c in enumerate(indicators)
    ]
    return reduce(Column.bitwiseOR, bits)


def section_totals(census: DataFrame, indicators: Sequence[str], *further: str) -> DataFrame:
    """Sums of the given indicators per municipality code, and ``further`` columns, over the 19 members.

    Returns ``muni_key``, ``rows``, one bigint sum per indicator (NULL cells
    skipped, NULL when all are NULL; repeated lines count each time) and one
    boolean per indicator telling whether any cell of the group was malformed.
    """
    rows = census_members(census)
    present = set(rows.columns)
    keyed = rows.select(
        *further,
        municipality_code(F.col("cpro"), F.col("cmun")).alias(KEY),
        *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in indicators],
    ).withColumns({f"{c}_parsed": try_count(F.col(c)) for c in indicators})
    sums = [F.sum(f"{c}_parsed").alias(c) for c in indicators]
    # One mask for all indicators is faster than a flag for each.
    totals = keyed.groupBy(*further, KEY).agg(F.count(F.lit(1)).alias("rows"), *sums, F.bit_or(_malformed(indicators)).alias("malformed"))
    flags = [(F.getbit("malformed", F.lit(i)) == 1).alias(_bad_flag(c)) for i, c in enumerate(indicators)]
    return totals.select(*further, KEY, "rows", *indicators, *flags)


def checked_sum(name: str, alias: str | None = None) -> Column:
    """The summed indicator, failing the job when its group held a malformed count."""
    message = F.lit(f"census indicator {name} holds text that is not an integer count")
    return F.when(F.col(_bad_flag(name)), F.raise_error(message)).otherwise(F.col(name)).cast("long").alias(alias or name)


def _province_code(code: str) -> Column:
    """Province part of a municipality code: all but its last three characters."""
    return F.expr(f"substring({code}, 1, length({code}) - 3)")


def matched_totals(
    census: DataFrame,
    boundaries: DataFrame,
    indicators: Sequence[str],
    vintage: str | None = CENSUS_VINTAGE,
    boundary_columns: Sequence[str] = ("rotulo", "st_area_sh"),
) -> DataFrame:
    """Per-code sums joined to the boundaries of ``vintage`` (all vintages if None) whose ``id_ine`` equals the code.

    Inner join on text codes: codes without a boundary and boundaries without
    census rows drop out; NULL codes never match. Adds ``prov_id`` and
    ``muni_id`` as integers and the requested boundary columns unchanged.
    A matched code that ``vintage`` repeats fails the job, since its people
    would count twice.
    """
    return match_totals(section_totals(census, indicators), boundaries, indicators, vintage, boundary_columns)


def added_totals(parts: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Sums per municipality code from those of several parts of the census."""
    sums = [F.sum(c).alias(c) for c in ("rows", *indicators)]
    return parts.groupBy(KEY).agg(*sums, *[F.bool_or(_bad_flag(c)).alias(_bad_flag(c)) for c in indicators])


def match_totals(
    totals: DataFrame, boundaries: DataFrame, indicators: Sequence[str], vintage: str | None, boundary_columns: Sequence[str]
) -> DataFrame:
    """:func:`matched_totals` from sums per code instead of census rows."""
    layer = boundaries if vintage is None else boundaries_of(boundaries, vintage)
    if vintage is not None:
        repeated = layer.groupBy("id_ine").count().where("count > 1").select(F.col("id_ine").alias(KEY), F.lit(True).alias("repeated"))
        once = F.when(F.col("repeated"), F.raise_error(F.concat(F.lit("more than one boundary of code "), KEY)).cast("boolean"))
        totals = totals.join(repeated, KEY, "left").where(F.coalesce(once, F.lit(True))).drop("repeated")
    bounds = layer.select("id_ine", *boundary_columns)
    joined = totals.join(bounds, totals[KEY] == bounds["id_ine"], "inner")
    return joined.select(
        # A filter on the province also reaches codes that match nothing, which may be no numbers.
        _province_code("id_ine").try_cast("int").alias("prov_id"),
        F.col("id_ine").cast("int").alias("muni_id"),
        "id_ine",
        "rows",
        *[checked_sum(c) for c in indicators],
        *boundary_columns,
    )


def municipality_rollup(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Population and university totals per matched municipality, without geometry."""
    m = matched_totals(census, boundaries, list(STATS_INDICATORS), vintage)
    return m.select(
        "prov_id",
        "muni_id",
        F.col("rotulo").alias("muni_name"),
        F.col(POPULATION).alias("total_pop"),
        F.col(UNIVERSITY).alias("ed_uni_pop"),
        "st_area_sh",
    )


def municipal_stats(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE, scale: float = AREA_SCALE) -> DataFrame:
    """The municipal statistics table: totals, stored area, scaled planar area and geometry."""
    m = matched_totals(census, boundaries, list(STATS_INDICATORS), vintage, ("rotulo", "st_area_sh", "geom"))
    return m.select(
        "prov_id",
        "muni_id",
        F.col("rotulo").alias("muni_name"),
        F.col(POPULATION).alias("total_pop"),
        F.col(UNIVERSITY).alias("ed_uni_pop"),
        "st_area_sh",
        planar_area(F.col("geom"), scale).alias("sq_m"),
        "geom",
    )


def divide_or_fail(numerator: Column, denominator: Column, what: str) -> Column:
    """numerator / denominator in doubles; NULL if either is NULL; a zero denominator fails the job."""
    d = denominator.cast("double")
    return F.when(d == 0, F.raise_error(F.lit(f"division by zero: {what}"))).otherwise(numerator.cast("double") / d)


def with_density(stats: DataFrame) -> DataFrame:
    """Adds people per unit of *stored* area (``st_area_sh``), not of the planar area."""
    return stats.withColumn("pop_density", divide_or_fail(F.col("total_pop"), F.col("st_area_sh"), "st_area_sh is 0"))


def density_all_provinces(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Population density of every matched municipality of every province."""
    m = matched_totals(census, boundaries, [POPULATION], vintage)
    return with_density(
        m.select("prov_id", "muni_id", F.col("rotulo").alias("muni_name"), F.col(POPULATION).alias("total_pop"), "st_area_sh")
    )


def density_by_vintage(census: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Census population per municipality against the stored area of every boundary vintage.

    Shows how each municipality's density reads with the area of each layer,
    so that area revisions and boundary changes after the census show up as
    density changes. A code is matched per vintage: where a layer lacks the
    code, that vintage has no row for it. The census is summed per code
    first, and the sums join once to the (vintage, code, name, area) rows.
    """
    m = matched_totals(census, boundaries, [POPULATION], None, ("vintage", "rotulo", "st_area_sh"))
    return with_density(
        m.select(
            "prov_id",
            "muni_id",
            "vintage",
            F.col("rotulo").alias("muni_name"),
            F.col(POPULATION).alias("total_pop"),
            "st_area_sh",
        )
    )


def unmatched_sections(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Census rows whose code has no boundary of ``vintage``, counted per member and code.

    The anti-join runs on per-(member, code) partial sums, so the census is
    reduced map-side before anything shuffles; NULL codes form their own group.
    A malformed count in an unmatched row fails the job.
    """
    rows = census_members(census)
    grouped = (
        rows.select("member", municipality_code(F.col("cpro"), F.col("cmun")).alias("muni_key"), POPULATION)
        .withColumn(f"{POPULATION}_parsed", try_count(F.col(POPULATION)))
        .groupBy("member", "muni_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(f"{POPULATION}_parsed").alias(POPULATION), (F.bit_or(_malformed([POPULATION])) == 1).alias(_bad_flag(POPULATION)))
    )
    codes = boundaries_of(boundaries, vintage).select(F.col("id_ine").alias("muni_key")).where(F.col("muni_key").isNotNull())
    return grouped.join(codes.distinct(), "muni_key", "left_anti").select(
        "member", "muni_key", "rows", checked_sum(POPULATION, "total_pop")
    )


def unmatched_boundaries(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Boundaries of ``vintage`` that no census row's code refers to."""
    codes = (
        census_members(census)
        .select(municipality_code(F.col("cpro"), F.col("cmun")).alias("id_ine"))
        .where(F.col("id_ine").isNotNull())
        .distinct()
    )
    return boundaries_of(boundaries, vintage).select("feature_id", "id_ine", "rotulo").join(codes, "id_ine", "left_anti").select(
        "feature_id", "id_ine", "rotulo"
    )


def section_boundary_join(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Each census section paired with every boundary of ``vintage`` that has its code.

    A row-level inner join: repeated census lines give repeated pairs. One code can
    hold a third of all census rows. Spark sends the boundaries (code, name and stored
    area, no geometry) to the census rows while they are few, as a municipal layer is,
    and otherwise splits the partitions of such codes.
    """
    rows = census_members(census).select(*[null_if_empty(F.col(c)).alias(c) for c in ("cpro", "cmun", "dist", "secc", POPULATION, UNIVERSITY)])
    keyed = rows.withColumn(KEY, municipality_code(F.col("cpro"), F.col("cmun")))
    bounds = boundaries_of(boundaries, vintage).select("id_ine", "rotulo", "st_area_sh")
    return keyed.join(bounds, keyed[KEY] == bounds["id_ine"]).drop(KEY)


def population_density(stats: DataFrame, province: int) -> DataFrame:
    """Density rows of one province from the municipal totals (a filter pushed to the scan)."""
    rows = stats.where(F.col("prov_id") == F.lit(province))
    return with_density(rows.select("muni_id", "muni_name", "total_pop", "st_area_sh"))


def indicator_totals(census: DataFrame, boundaries: DataFrame, vintage: str = CENSUS_VINTAGE) -> DataFrame:
    """Every indicator summed per matched municipality: the full municipal indicator table.

    A malformed count in a matched row fails the job.
    """
    m = matched_totals(census, boundaries, INDICATORS, vintage, ())
    return m.select("prov_id", "muni_id", *INDICATORS)


def _strip(c: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def indicators_long(wide: DataFrame, codes: DataFrame) -> DataFrame:
    """Indicator totals unpivoted to one row per municipality and indicator, with descriptions.

    Description codes are matched ignoring case and surrounding spaces. Only
    codes naming one of the 36 indicator columns are kept and each keeps one
    description, so the broadcast side holds at most 36 rows whatever the
    sheet contains; codes without a census column add no rows.
    """
    code = F.lower(_strip(F.col("code")))
    sheet = (
        codes.select(code.alias("indicator"), _strip(F.col("description")).alias("description"))
        .where(F.col("indicator").isin(INDICATORS))
        .groupBy("indicator")
        .agg(F.min("description").alias("description"))
    )
    long = wide.unpivot(["muni_id"], INDICATORS, "indicator", "value")
    return long.join(F.broadcast(sheet), "indicator", "left").select(
        "muni_id", "indicator", F.col("value").cast("long").alias("value"), "description"
    )
