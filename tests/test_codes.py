"""Census code and count expressions on hand-picked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from munistat.functions.codes import is_bad_count, municipality_code, parse_count, try_count


def test_municipality_code_pads_cuts_and_keeps_text(spark):
    rows = [("28", "79"), ("28", "2"), ("28", "991 "), ("8", "019"), ("28", ""), (None, "001"), ("", "001"), (" 28", "1234")]
    df = spark.createDataFrame(rows, "cpro string, cmun string")
    got = [r[0] for r in df.select(municipality_code(F.col("cpro"), F.col("cmun"))).collect()]
    assert got == ["28079", "28002", "28991", "8019", None, None, None, " 28123"]


def test_counts_allow_surrounding_spaces_only(spark):
    values = ["12", "  1652", "7 ", "007", "", None, "1o", "-3", "1.0", "٣", " "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(try_count(F.col("v")).alias("n"), is_bad_count(F.col("v")).alias("bad")).collect()
    assert [r["n"] for r in got] == [12, 1652, 7, 7, None, None, None, None, None, None, None]
    assert [r["bad"] for r in got] == [False, False, False, False, False, False, True, True, True, True, True]


def test_strict_parse_fails_on_text(spark):
    ok = spark.createDataFrame([("  5",), ("",), (None,)], "v string")
    assert [r[0] for r in ok.select(parse_count(F.col("v"))).collect()] == [5, None, None]
    bad = spark.createDataFrame([("5a",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_count(F.col("v"))).collect()
