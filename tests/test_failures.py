"""Malformed input fails the jobs instead of being dropped; a failed build keeps the old table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from munistat.operators import municipal
from munistat.plans import build
from munistat.sources.tables import TableStore

CENSUS_COLS = ["member", "ccaa", "cpro", "cmun", "dist", "secc", "t1_1", "t12_5"]
BOUNDARY_COLS = "feature_id bigint, vintage string, id_ine string, rotulo string, st_area_sh double, geom array<array<array<struct<x:double,y:double>>>>"
SQUARE = [[[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]]]
M1 = "C2011_ccaa01_Indicadores.csv"


def _census(spark, rows):
    return spark.createDataFrame(rows, CENSUS_COLS)


def _bounds(spark, rows):
    return spark.createDataFrame(rows, BOUNDARY_COLS)


def _store():
    return TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_good_build_then_repeated_code_fails_and_keeps_the_table(spark):
    store = _store()
    census = _census(spark, [(M1, "01", "01", "1", "01", "001", " 10", "2"), (M1, "01", "01", "002", "01", "001", "5", "")])
    good = _bounds(spark, [(1, "20110101", "01001", "A", 2.0, SQUARE), (2, "20110101", "01002", "B", 1.0, None)])
    stats = build.store_census_stats(census, good, store)
    assert sorted((r["muni_id"], r["total_pop"], r["ed_uni_pop"], r["sq_m"]) for r in stats.collect()) == [
        (1001, 10, 2, 10000.0),
        (1002, 5, None, None),
    ]
    repeated = _bounds(spark, [(1, "20110101", "01001", "A", 2.0, SQUARE), (3, "20110101", "01001", "A bis", 2.0, SQUARE)])
    with pytest.raises(Exception):
        build.store_census_stats(census, repeated, store)
    assert store.read(spark, build.STATS_TABLE).count() == 2


def test_non_integer_count_in_a_matched_row_fails(spark):
    census = _census(spark, [(M1, "01", "01", "001", "01", "001", "1o", "2")])
    bounds = _bounds(spark, [(1, "20110101", "01001", "A", 2.0, SQUARE)])
    with pytest.raises(Exception):
        municipal.municipality_rollup(census, bounds).collect()


def test_non_integer_count_in_an_unmatched_row_is_not_read(spark):
    census = _census(spark, [(M1, "01", "01", "001", "01", "001", "7", "1"), (M1, "01", "01", "009", "01", "001", "x", "y")])
    bounds = _bounds(spark, [(1, "20110101", "01001", "A", 2.0, SQUARE)])
    rows = municipal.municipality_rollup(census, bounds).collect()
    assert [(r["muni_id"], r["total_pop"]) for r in rows] == [(1001, 7)]


def test_zero_stored_area_fails_the_density(spark):
    census = _census(spark, [(M1, "01", "28", "001", "01", "001", "7", "1")])
    bounds = _bounds(spark, [(1, "20110101", "28001", "A", 0.0, SQUARE)])
    stats = municipal.municipality_rollup(census, bounds)
    with pytest.raises(Exception):
        municipal.population_density(stats, 28).collect()


def test_other_vintages_and_members_are_ignored(spark):
    census = _census(
        spark,
        [(M1, "01", "01", "001", "01", "001", "3", "1"), ("C2011_ccaa01_Indicadores - copia.csv", "01", "01", "001", "01", "001", "3", "1")],
    )
    bounds = _bounds(spark, [(1, "20110101", "01001", "A", 1.0, SQUARE), (2, "20120101", "01001", "A", 1.0, SQUARE)])
    rows = municipal.municipality_rollup(census, bounds).where(F.col("muni_id") == 1001).collect()
    assert [(r["total_pop"], r["ed_uni_pop"]) for r in rows] == [(3, 1)]


def test_unmatched_codes_never_fail_the_density(spark):
    census = _census(spark, [(M1, "01", "28", "001", "01", "001", "7", "1"), (M1, "01", "AB", "001", "01", "001", "99999999999", "1")])
    stats = municipal.municipality_rollup(census, _bounds(spark, [(1, "20110101", "28001", "A", 2.0, SQUARE)]))
    assert [tuple(r) for r in municipal.population_density(stats, 28).collect()] == [(28001, "A", 7, 2.0, 3.5)]


def test_malformed_count_in_an_unmatched_row_fails_its_report(spark):
    bounds = _bounds(spark, [(1, "20110101", "28001", "A", 2.0, SQUARE)])
    for text in ("x7", "12\n"):
        census = _census(spark, [(M1, "01", "28", "002", "01", "001", text, "1")])
        with pytest.raises(Exception, match="not an integer count"):
            municipal.unmatched_sections(census, bounds).collect()
