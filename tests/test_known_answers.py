"""Eight census sections and six boundaries whose answers were worked out by hand."""

from __future__ import annotations

import pytest

from munistat.operators import municipal
from munistat.operators.boundaries import boundary_changes, unique_key_check

SECTIONS = [
    ("13", "28", "001", "1000", "300"),
    ("13", "28", "001", "3000", "500"),
    ("13", "28", "2", "1000", None),  # the code needs padding
    ("13", "28", "999", "700", "70"),  # no boundary
    ("09", "08", "019", "2000", "500"),
    ("09", "8", "019", "900", "90"),  # province without its zero: no boundary
    ("16", "01", "001", "400", "100"),  # ties with province 08
    ("16", "48", "020", "600", None),
]


def box(x0, y0, x1, y1):
    return [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]


BOUNDARIES = [
    ("28001", "Álamo", 8.0, [[box(0.0, 0.0, 0.25, 0.25)]]),
    ("28002", "Peñón", 4.0, [[box(1.0, 0.0, 1.5, 0.5), box(1.125, 0.125, 1.375, 0.375)]]),
    ("08019", "Illes", 5.0, [[box(2.0, 0.0, 2.25, 0.25)], [box(3.0, 0.0, 3.125, 0.125)]]),
    ("01001", "Norte", 2.0, [[[(4.0, 0.0), (4.0, 0.5), (4.5, 0.0), (4.0, 0.0)]]]),
    ("48020", "Vacío", 3.0, None),
    ("05001", "Solo", 1.0, [[box(5.0, 0.0, 6.0, 1.0)]]),
]
BOUNDARY_SCHEMA = "feature_id long, vintage string, id_ine string, rotulo string, st_area_sh double, geom array<array<array<struct<x:double,y:double>>>>"


@pytest.fixture(scope="module")
def census(spark):
    rows = [(f"C2011_ccaa{m}_Indicadores.csv", *rest) for m, *rest in SECTIONS]
    return spark.createDataFrame(rows, "member string, cpro string, cmun string, t1_1 string, t12_5 string")


@pytest.fixture(scope="module")
def boundaries(spark):
    return spark.createDataFrame([(i, "20110101", *b) for i, b in enumerate(BOUNDARIES)], BOUNDARY_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_municipal_table_and_density(census, boundaries):
    stats = municipal.municipal_stats(census, boundaries)
    assert rows(stats.drop("geom")) == [
        (1, 1001, "Norte", 400, 100, 2.0, 1250.0),
        (8, 8019, "Illes", 2000, 500, 5.0, 781.25),
        (28, 28001, "Álamo", 4000, 800, 8.0, 625.0),
        (28, 28002, "Peñón", 1000, None, 4.0, 1875.0),
        (48, 48020, "Vacío", 600, None, 3.0, None),
    ]
    density = municipal.population_density(stats, 28)
    assert rows(density) == [(28001, "Álamo", 4000, 8.0, 500.0), (28002, "Peñón", 1000, 4.0, 250.0)]


def test_what_does_not_match(census, boundaries):
    assert rows(municipal.unmatched_sections(census, boundaries).drop("member")) == [("28999", 1, 700), ("8019", 1, 900)]
    assert rows(municipal.unmatched_boundaries(census, boundaries)) == [(5, "05001", "Solo")]


def test_changes_between_layers(spark, boundaries):
    shape = [[box(0.0, 0.0, 1.0, 1.0), box(0.25, 0.25, 0.5, 0.5)]]
    later = [
        (10, "20120101", "28001", "Álamo", 8.0, [[box(0.0, 0.0, 0.25, 0.5)]]),
        (11, "20120101", "28002", "El Peñón", 4.0, BOUNDARIES[1][3]),
        (12, "20120101", "08019", "Illes", 5.0, [BOUNDARIES[2][3][0] + BOUNDARIES[2][3][1]]),
        (13, "20120101", "01001", "Norte", 2.5, BOUNDARIES[3][3]),
        (14, "20120101", "48020", "Vacío", 3.0, None),
        (15, "20120101", "50001", "Nuevo", 1.0, shape),
        (16, "20120101", "50001", "Nuevo", 1.0, shape),
    ]
    both = boundaries.union(spark.createDataFrame(later, BOUNDARY_SCHEMA))
    flags = ["renamed", "reshaped", "area_changed", "appears", "ends", "repeated"]
    found = {r["feature_id"]: [f for f in flags if r[f]] for r in boundary_changes(both).collect()}
    assert found == {10: ["reshaped"], 11: ["renamed"], 12: ["reshaped"], 13: ["area_changed"], 5: ["ends"], 15: ["appears"], 16: ["repeated"]}
    assert [r["id_ine"] for r in unique_key_check(both).collect()] == ["50001"]
