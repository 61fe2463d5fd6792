"""Census sections paired with their boundaries, by broadcast and by shuffle."""

from __future__ import annotations

import pytest

from munistat.operators import municipal
from munistat.plans.statements import statement
from munistat.sources import tables
from tests.conftest import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_pairs_match_statement(spark, sf_small, odd_dir, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        for tables_dir in (sf_small, odd_dir):
            joined = municipal.section_boundary_join(tables.census_sections(spark, tables_dir), tables.boundaries(spark, tables_dir))
            assert_same_rows(joined, duckdb_rows(tables_dir, statement("section_boundary_join")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
