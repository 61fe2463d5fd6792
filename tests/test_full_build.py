"""The whole run from two small archives built here: tables, answers and a rerun."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from munistat.plans import build
from munistat.sources.tables import TableStore
from tests.test_shapefile import write_layer, zip_folder

# Made-up census lines for the test (codes match the test layer; 99 matches nothing).
# Member 01 is the sample whose header gives the loaded columns.
HEADER = "ccaa,cpro,cmun,dist,secc,t1_1,t12_5\n"
MEMBERS = {
    "C2011_ccaa01_Indicadores.csv": HEADER + "01,01,001,01,001,3,1\n",
    "C2011_ccaa13_Indicadores.csv": HEADER + "13,28,079,01,001, 100,30\n13,28,79,01,002,50,\n13,28,079,01,002,50,\n",
    "C2011_ccaa04_Indicadores.csv": "ccaa,cpro,cmun,dist,secc,t1_1\n04,07,040,01,001,40\n",
    "C2011_ccaa12_Indicadores.csv": HEADER + "12,15,030,01,001,10,5\n12,99,001,01,001,7,7\n",
    "C2011_ccaa13_Indicadores - copia.csv": HEADER + "13,28,079,01,001,100000,1\n",
}


@pytest.fixture(scope="module")
def archives():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    census = os.path.join(folder, "census.zip")
    with zipfile.ZipFile(census, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, text in MEMBERS.items():
            z.writestr(name, text)
    layers = os.path.join(folder, "layers")
    write_layer(layers, "anual/20110101/munis")
    write_layer(layers, "anual/20120101/munis")
    return census, zip_folder(layers)


def _snapshot(result):
    stats = sorted((r["muni_id"], r["total_pop"], r["ed_uni_pop"], r["st_area_sh"]) for r in result.stats.collect())
    density = sorted((r["muni_id"], r["total_pop"], r["pop_density"]) for r in result.density.collect())
    top = sorted((r["prov_id"], r["university_pop"], r["total_pop"], r["university_pop_rank"]) for r in result.top_provinces.collect())
    return result.census_rows, stats, density, top


def test_full_build_stores_tables_and_answers_and_reruns_the_same(spark, archives):
    census, layers = archives
    store = TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    members = [m for m in MEMBERS if "copia" not in m]
    first = _snapshot(build.full_build(spark, census, layers, store, members=members))
    rows, stats, density, top = first
    assert rows == 7
    assert stats == [(1001, 3, 1, None), (7040, 40, None, 1.25), (15030, 10, 5, 2.0), (28079, 200, 30, 60.5)]
    assert density == [(28079, 200, 200 / 60.5)]
    assert top == [(1, 1, 3, 3), (7, None, 40, 1), (15, 5, 10, 2), (28, 30, 200, 4)]
    for table in (build.CENSUS_TABLE, build.BOUNDARY_TABLE, build.STATS_TABLE, build.DENSITY_TABLE, build.TOP_TABLE):
        assert store.read(spark, table).count() > 0
    assert _snapshot(build.full_build(spark, census, layers, store, members=members)) == first
    with pytest.raises(Exception, match="ccaa02"):
        build.full_build(spark, census, layers, store)
    assert store.read(spark, build.CENSUS_TABLE).count() == rows
