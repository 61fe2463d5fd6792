"""The zipped-CSV source on small archives built here, with awkward members."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile
import zipfile

import pytest

from munistat.functions.codes import CENSUS_MEMBERS
from munistat.plans.loads import load_census_archive, load_census_deliveries, read_census_archive
from munistat.sources.csv_parts import records_in
from munistat.sources.tables import TableStore
from munistat.sources.zip_csv import read_zip_csv

# Made-up census lines for the test; quoting, blanks and Unicode on purpose.
MEMBER_A = 'ccaa,cpro,cmun,t1_1\n01,01,001,  12\n01,01,"2",\n01,1,003,"5"\n01,01,001,  12\n'
MEMBER_B = 'cpro,ccaa,notas,t1_1\n02,02,"línea, con ""comillas""\ny salto",7\n02,02,,\n'
HEADER_ONLY = "ccaa,cpro,cmun,t1_1\n"


def _archive(members: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "archive.zip")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return path


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_members_bind_by_header_name_and_keep_text(spark):
    path = _archive({"a.csv": MEMBER_A, "b.csv": MEMBER_B, "empty.csv": HEADER_ONLY, "readme.txt": "not csv"})
    df = read_zip_csv(spark, path)
    cols = ["member", "ccaa", "cpro", "cmun", "t1_1", "notas"]
    assert set(df.columns) == set(cols)
    assert _rows(df, cols) == sorted(
        [
            ("a.csv", "01", "01", "001", "  12", None),
            ("a.csv", "01", "01", "2", None, None),
            ("a.csv", "01", "1", "003", "5", None),
            ("a.csv", "01", "01", "001", "  12", None),
            ("b.csv", "02", "02", None, "7", 'línea, con "comillas"\ny salto'),
            ("b.csv", "02", "02", None, None, None),
        ],
        key=repr,
    )


def test_header_from_fixes_the_columns(spark):
    path = _archive({"a.csv": MEMBER_A, "b.csv": MEMBER_B})
    df = read_zip_csv(spark, path, header_from="a.csv", member_column=None)
    assert df.columns == ["ccaa", "cpro", "cmun", "t1_1"]
    assert df.count() == 6


def test_census_load_reads_only_community_members(spark):
    header = "ccaa,cpro,cmun,dist,secc,t1_1\n"
    path = _archive(
        {
            "C2011_ccaa01_Indicadores.csv": header + "01,01,001,01,001,10\n",
            "C2011_ccaa02_Indicadores.csv": header + "02,02,002,01,001,20\n",
            "C2011_ccaa02_Indicadores - copia.csv": header + "02,02,002,01,001,20\n",
            "C2011_ccaa20_Indicadores.csv": header + "20,99,999,01,001,1\n",
        }
    )
    df = read_census_archive(spark, path, CENSUS_MEMBERS[:2])
    assert sorted(r["t1_1"] for r in df.collect()) == ["10", "20"]
    assert df.where("t12_5 IS NOT NULL").count() == 0


def test_truncated_archive_fails_the_scan(spark):
    path = _archive({"a.csv": MEMBER_A * 200, "b.csv": MEMBER_B * 200})
    with open(path, "rb") as f:
        data = f.read()
    bad = path.replace("archive.zip", "truncated.zip")
    with open(bad, "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        read_zip_csv(spark, bad).count()


def test_corrupt_member_fails_the_scan(spark):
    path = _archive({"a.csv": MEMBER_A * 500})
    with open(path, "rb") as f:
        data = bytearray(f.read())
    start = data.index(b"a.csv") + len(b"a.csv") + 20
    for i in range(start, start + 40):
        data[i] ^= 0xFF
    bad = path.replace("archive.zip", "corrupt.zip")
    with open(bad, "wb") as f:
        f.write(bytes(data))
    with pytest.raises(Exception):
        read_zip_csv(spark, bad).count()


def test_missing_listed_member_fails(spark):
    path = _archive({"a.csv": MEMBER_A})
    with pytest.raises(Exception):
        read_zip_csv(spark, path, members=["a.csv", "missing.csv"]).count()


def test_stray_quotes_line_breaks_and_short_lines(spark):
    # Made-up lines for the test: a quote inside plain text, a quoted line break, missing last fields.
    text = 'h1,h2,h3\n1,tubo 5" roto,a\n2,"two\nlines, ""here""",b\n3,short\n4\n5,"",c'
    rows = _rows(read_zip_csv(spark, _archive({"a.csv": text})), ["h1", "h2", "h3"])
    assert rows == [
        ("1", 'tubo 5" roto', "a"),
        ("2", 'two\nlines, "here"', "b"),
        ("3", "short", None),
        ("4", None, None),
        ("5", None, "c"),
    ]


def test_line_with_too_many_fields_fails(spark):
    with pytest.raises(Exception, match="Expected 2 columns"):
        read_zip_csv(spark, _archive({"a.csv": "h1,h2\n1,2,3\n"})).collect()


def _census_files(header="cpro,cmun,t1_1"):
    return {m: f"{header}\n{i:02d},001,{i}\n" for i, m in enumerate(CENSUS_MEMBERS, 1)}


def test_all_members_are_needed(spark):
    files = _census_files()
    assert read_census_archive(spark, _archive(files)).count() == 19
    del files[CENSUS_MEMBERS[6]]
    with pytest.raises(Exception, match="ccaa07"):
        read_census_archive(spark, _archive(files)).count()


def test_headers_match_in_any_case(spark):
    rows = read_census_archive(spark, _archive(_census_files("CPRO,Cmun,T1_1")))
    assert sorted(int(r["t1_1"]) for r in rows.collect()) == list(range(1, 20))


def test_member_without_a_needed_column_fails(spark):
    files = _census_files() | {CENSUS_MEMBERS[3]: "cpro,cmun,other\n04,001,4\n"}
    with pytest.raises(Exception, match="no column t1_1"):
        read_census_archive(spark, _archive(files)).count()


def test_plain_files_load_like_archives_and_append(spark):
    files = _census_files()
    archive = _archive(files)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    store = TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    zipped, rows = load_census_archive(spark, archive, store)
    want = _rows(zipped, zipped.columns)
    assert rows == 19
    plain, rows = load_census_archive(spark, f"{folder}/*.csv", store)
    assert rows == 19 and _rows(plain, plain.columns) == want
    assert load_census_archive(spark, archive, store, overwrite=False)[1] == 38


def test_large_plain_file_is_read_by_several_tasks(spark):
    # Made-up records for the test: quoted line breaks, stray and doubled quotes, short lines.
    fields = ["x", '"two\nlines"', '"""so"", he said\n\n"', 'a 5" pipe', '""', "", '","', "é" * 30, '"' + "long\n" * 40 + '"']
    rng = random.Random(1)
    text = "id,first,second\n" + "".join(f"{i},{rng.choice(fields)},{rng.choice(fields)}\n" for i in range(800))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "plain.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    want = [tuple(v or None for v in row) for row in csv.reader(io.StringIO(text, newline=""))][1:]
    for part_bytes in (300, 1777, 10_000, 1 << 30):
        df = read_zip_csv(spark, path, member_column=None, part_bytes=part_bytes)
        assert (df.rdd.getNumPartitions() > 4) == (part_bytes < 1 << 20)
        assert sorted(map(tuple, df.collect()), key=lambda r: int(r[0])) == want


def test_large_member_is_read_by_several_tasks(spark):
    # Made-up records for the test: a quoted line break, a short line.
    lines = [f'{i},"two\nlines",x\n' if i % 3 else f"{i},y\n" for i in range(600)]
    archive = _archive({"large.csv": "id,first,second\n" + "".join(lines), "small.csv": "id,second\n600,z\n"})
    df = read_zip_csv(spark, archive, part_bytes=1000)
    assert df.rdd.getNumPartitions() > 5
    want = [("large.csv", i, *(("two\nlines", "x") if i % 3 else ("y", None))) for i in range(600)]
    assert sorted((m, int(i), a, b) for m, i, a, b in df.collect()) == [*want, ("small.csv", 600, None, "z")]


def test_deliveries_share_the_columns_of_the_sample(spark):
    archive = _archive({CENSUS_MEMBERS[0]: "cpro,cmun,t1_1\n01,001,1\n", CENSUS_MEMBERS[8]: "cpro,cmun,t1_1,notas\n09,009,9,see below\n"})
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (10, 11):
        with open(os.path.join(folder, CENSUS_MEMBERS[i]), "w") as f:
            f.write(f"NOTAS,CMUN,CPRO,T1_1,OTHER\n,001,{i},{i},x\nlate,002,{i},{i},x\n")
    store = TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = [(archive, [CENSUS_MEMBERS[0], CENSUS_MEMBERS[8]]), (f"{folder}/*.csv", CENSUS_MEMBERS[10:12])]
    for _ in range(2):
        table, counts = load_census_deliveries(spark, parts, store, sample=CENSUS_MEMBERS[8])
        assert counts == [2, 6] and "other" not in table.columns
        assert _rows(table, ["cpro", "t1_1", "notas"]) == sorted([("01", "1", None), ("09", "9", "see below"), ("10", "10", None), ("10", "10", "late"), ("11", "11", None), ("11", "11", "late")], key=repr)
    with pytest.raises(Exception, match="ccaa13"):
        load_census_deliveries(spark, [parts[0], (f"{folder}/*.csv", CENSUS_MEMBERS[10:13])], store, sample=CENSUS_MEMBERS[8])


def test_part_that_lies_inside_quotes():
    assert records_in(b'of ""one"" field\n', True, b",") == (None, True)
    assert records_in(b'of ""one"" field"\n1,2\n', True, b",") == (18, False)
    assert records_in(b'1,"2"\n"3\n', False, b",") == (0, True)
