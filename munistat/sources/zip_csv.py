"""CSV files, plain or as members of ZIP archives, as a Spark data source.

A census archive is a ZIP holding one CSV file per autonomous community. Spark's
CSV reader cannot look inside a ZIP, and ``binaryFile`` would hold a whole
archive in one row. This source reads the archive's directory on the driver
(only the central directory and each member's header line are read there) and
makes one input partition per (archive, member); each task streams its member
through ``pyarrow.csv`` and yields Arrow record batches, so the rows never pass
through the driver and memory per task is bounded by the batch size. A path that
ends in ``.csv`` is a plain file, read as a member of its own name.

Columns bind by header name without regard to case, never by position: each
member's own header names its columns, a column the member lacks is NULL, and
with a fixed schema (``header_from`` or a user schema) extra member columns are
dropped. Every value is text exactly as written; empty fields (quoted or not)
are NULL, and so are the fields that a short line lacks at its end. A line with
too many fields fails the scan.

Several tasks read a large plain file when :func:`read_zip_csv` opens it. A deflated
member can only be decompressed from its start, so one task unpacks a large one into a scratch folder, and several then
read it there. Convert large archives to Parquet once (the census load does) and query that.
Archive paths must be readable from every executor: local or shared-mount
paths, or any URI that ``pyarrow.fs`` opens (``s3://``, ``gs://``, ``hdfs://``).

Options:

``path``
    One archive or CSV file, or several separated by commas; ``*`` globs are expanded for local paths.
``members``
    Comma-separated member names to read. Each must exist in every archive, or among the plain files.
``memberPattern``
    Regular expression a member name must match in full (default: names ending in ``.csv``).
``headerFrom``
    Member whose header gives the columns; default is the union of all read headers in order.
``requiredColumns``
    Comma-separated columns that every member must have, or the scan fails.
``memberColumn``
    Name of an added column holding the member's file name (default ``member``; empty for none).
``encoding``
    Text encoding of the members (default ``utf-8``).
``delimiter``
    Field delimiter (default ``,``).
``starts``
    JSON object that gives, for plain files that several tasks should read, the places where their parts begin.
``unpacked``
    JSON object that gives, by archive and member, the plain files to read in place of members.
"""

from __future__ import annotations

import csv
import glob
import io
import json
import os
import re
import shutil
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from munistat.sources.csv_parts import PART_BYTES, Span, record_starts
from munistat.sources.scratch import scratch_folder

FORMAT = "zipcsv"
ANY_CSV = r"(?i).*\.csv"

# Bytes parsed at once; a record must fit.
BLOCK_BYTES = 16 << 20


def open_binary(path: str):
    """A seekable binary file for a local path or a ``pyarrow.fs`` URI."""
    if "://" in path and not path.startswith("file://"):
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)
    return open(path[len("file://") :] if path.startswith("file://") else path, "rb")


def expand_paths(path: str) -> list[str]:
    """Comma-separated archive paths, with local ``*`` patterns expanded in sorted order."""
    out: list[str] = []
    for p in (s.strip() for s in path.split(",")):
        if not p:
            continue
        if "*" in p and "://" not in p:
            found = sorted(glob.glob(p))
            if not found:
                raise FileNotFoundError(f"no archive matches {p}")
            out.extend(found)
        else:
            out.append(p)
    return out


def read_header(stream, encoding: str, delimiter: str) -> list[str]:
    """Column names from the first record of a CSV stream (quoted names allowed)."""
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    try:
        row = next(csv.reader(text, delimiter=delimiter), None)
    finally:
        text.detach()
    if row is None:
        return []
    if row and row[0].startswith("\ufeff"):
        row[0] = row[0][1:]
    return row


@dataclass(frozen=True)
class MemberPartition(InputPartition):
    """One member of an archive, or a plain file or the part of it between two places."""

    archive: str
    member: str
    start: int = 0
    end: int | None = None


def is_plain(path: str) -> bool:
    return path.lower().endswith(".csv")


@contextmanager
def open_member(archive: str, member: str, start: int = 0, end: int | None = None) -> Iterator:
    """The bytes of a member, or of a part of a plain file, as a stream."""
    with open_binary(archive) as f:
        if is_plain(archive):
            yield f if end is None else Span(f, start, end)
        else:
            with zipfile.ZipFile(f) as z, z.open(member) as m:
                yield m


@dataclass(frozen=True)
class _Options:
    paths: list[str]
    members: list[str] | None
    pattern: str
    header_from: str | None
    member_column: str | None
    encoding: str
    delimiter: str
    required: list[str]
    starts: dict[str, list[int]]
    unpacked: dict[str, dict[str, str]]

    @staticmethod
    def parse(options: dict) -> "_Options":
        path = options.get("path")
        if not path:
            raise ValueError("the zipcsv source needs a path option")
        members = options.get("members")
        member_column = options.get("memberColumn", "member")
        return _Options(
            paths=expand_paths(path),
            members=[m for m in (s.strip() for s in members.split(",")) if m] if members else None,
            pattern=options.get("memberPattern", ANY_CSV),
            header_from=options.get("headerFrom") or None,
            member_column=member_column or None,
            encoding=options.get("encoding", "utf-8"),
            delimiter=options.get("delimiter", ","),
            required=[c for c in (s.strip().lower() for s in options.get("requiredColumns", "").split(",")) if c],
            starts=json.loads(options.get("starts", "{}")),
            unpacked=json.loads(options.get("unpacked", "{}")),
        )


def _list_members(opts: _Options) -> list[MemberPartition]:
    """The (archive, member) pairs to read, checked against the requested members."""
    found: dict[str, list[MemberPartition]] = {}
    for path in opts.paths:
        if is_plain(path):
            found.setdefault("plain files", []).append(MemberPartition(path, os.path.basename(path)))
        else:
            with open_binary(path) as f, zipfile.ZipFile(f) as z:
                found[path] = [MemberPartition(path, i.filename) for i in z.infolist() if not i.is_dir()]
    if opts.members is None:
        return [m for members in found.values() for m in members if re.fullmatch(opts.pattern, m.member)]
    for path, members in found.items():
        missing = set(opts.members) - {m.member for m in members}
        if missing:
            raise FileNotFoundError(f"{path}: no member {', '.join(sorted(missing))}")
    return [m for members in found.values() for m in members if m.member in opts.members]


def _member_header(archive: str, member: str, encoding: str, delimiter: str) -> list[str]:
    with open_member(archive, member) as m:
        return read_header(m, encoding, delimiter)


class ZipCsvDataSource(DataSource):
    """``spark.read.format("zipcsv")``: CSV members of ZIP archives as text columns."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        opts = _Options.parse(self.options)
        parts = _list_members(opts)
        if opts.header_from is not None:
            source = [p for p in parts if p.member == opts.header_from][:1]
            if not source:
                raise FileNotFoundError(f"header member {opts.header_from} is not among the members read")
        else:
            source = parts
        found: dict[str, str] = {}
        for p in source:
            for c in _member_header(p.archive, p.member, opts.encoding, opts.delimiter):
                found.setdefault(c.lower(), c)
        found.pop((opts.member_column or "").lower(), None)
        fields = [StructField(opts.member_column, StringType(), False)] if opts.member_column else []
        return StructType(fields + [StructField(c, StringType(), True) for c in found.values()])

    def reader(self, schema: StructType) -> "ZipCsvReader":
        return ZipCsvReader(_Options.parse(self.options), schema)


class ZipCsvReader(DataSourceReader):
    def __init__(self, opts: _Options, schema: StructType):
        self.opts = opts
        self.schema = schema

    def partitions(self) -> list[MemberPartition]:
        found = []
        for member in _list_members(self.opts):
            plain = self.opts.unpacked.get(member.archive, {}).get(member.member)
            member = MemberPartition(plain, member.member) if plain else member
            starts = self.opts.starts.get(member.archive)
            if starts:
                found += [MemberPartition(member.archive, member.member, a, b) for a, b in zip(starts, starts[1:], strict=False)]
            else:
                found.append(member)
        return found

    def read(self, partition: MemberPartition):
        opts = self.opts
        names = [f.name for f in self.schema.fields]
        header = _member_header(partition.archive, partition.member, opts.encoding, opts.delimiter)
        if not header:
            return
        position: dict[str, int] = {}
        for i, h in enumerate(header):
            position.setdefault(h.lower(), i)
        lacking = [c for c in opts.required if c not in position]
        if lacking:
            raise ValueError(f"{partition.member} of {partition.archive} has no column {', '.join(lacking)}")
        # Columns are renamed positionally to c0..cn so repeated or odd header names stay readable.
        slots = [f"c{i}" for i in range(len(header))]
        short: list[str] = []

        def set_aside(row: pacsv.InvalidRow) -> str:
            if row.actual_columns > row.expected_columns:
                return "error"
            short.append(row.text.rstrip("\r\n") + opts.delimiter * (row.expected_columns - row.actual_columns) + "\n")
            return "skip"

        def batch_of(columns: list[pa.Array], rows: int) -> pa.RecordBatch:
            found = []
            for name in names:
                if name == opts.member_column:
                    found.append(pa.array([partition.member] * rows, pa.string()))
                elif name.lower() in position:
                    found.append(columns[position[name.lower()]])
                else:
                    found.append(pa.nulls(rows, pa.string()))
            return pa.RecordBatch.from_arrays(found, names=names)

        def parsed(stream, skip_rows: int, encoding: str) -> pacsv.CSVStreamingReader:
            return pacsv.open_csv(
                stream,
                read_options=pacsv.ReadOptions(column_names=slots, skip_rows=skip_rows, encoding=encoding, block_size=BLOCK_BYTES, use_threads=False),
                parse_options=pacsv.ParseOptions(delimiter=opts.delimiter, newlines_in_values=True, invalid_row_handler=set_aside),
                convert_options=pacsv.ConvertOptions(
                    column_types={s: pa.string() for s in slots}, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=True
                ),
            )

        def padded() -> Iterator[pa.RecordBatch]:
            """The short lines so far, filled up with empty fields."""
            lines = "".join(short).encode("utf-8")
            short.clear()
            for batch in parsed(io.BytesIO(lines), 0, "utf-8"):
                yield batch_of(batch.columns, batch.num_rows)

        with open_member(partition.archive, partition.member, partition.start, partition.end) as m:
            for batch in parsed(m, int(partition.start == 0), opts.encoding):
                if batch.num_rows:
                    yield batch_of(batch.columns, batch.num_rows)
                if short:
                    yield from padded()
        if short:
            yield from padded()


def register(spark: SparkSession) -> None:
    """Registers the ``zipcsv`` format with the session (idempotent)."""
    from munistat.sources.workers import ship_package

    ship_package(spark)
    spark.dataSource.register(ZipCsvDataSource)


def _keeps_ascii(encoding: str) -> bool:
    """Whether delimiters, quotes and line breaks are single bytes, so that a file can be cut into parts."""
    return "a,\n\"".encode(encoding) == b'a,\n"'


def _unpacked(spark: SparkSession, path: str, members: list[str] | None, pattern: str | None, part_bytes: int) -> dict[str, dict[str, str]]:
    """The members of more than ``part_bytes``, each written by one task as a plain file, by archive and member."""
    large = []
    for archive in expand_paths(path):
        if not is_plain(archive):
            with open_binary(archive) as f, zipfile.ZipFile(f) as z:
                large += [(archive, i.filename) for i in z.infolist() if i.file_size > part_bytes]
    large = [m for m in large if (re.fullmatch(pattern or ANY_CSV, m[1]) if members is None else m[1] in members)]
    if not large:
        return {}
    folder = scratch_folder(spark).removeprefix("file:")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                files, inner = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
                files.create_dir(inner)
                name = f"{uuid.uuid4().hex}.csv"
                with open_member(*large[at]) as member, files.open_output_stream(f"{inner}/{name}") as out:
                    shutil.copyfileobj(member, out, 1 << 20)
                yield pa.RecordBatch.from_pydict({"at": [at], "file": [f"{folder}/{name}"]})

    found: dict[str, dict[str, str]] = {}
    for row in spark.range(0, len(large), 1, len(large)).mapInArrow(unpack, "at long, file string").collect():
        archive, member = large[row["at"]]
        found.setdefault(archive, {})[member] = row["file"]
    return found


def _starts(spark: SparkSession, files: list[str], delimiter: str, part_bytes: int) -> dict[str, list[int]]:
    """Where the parts of the large plain files begin, and their ends."""
    found = {}
    for file in files:
        if is_plain(file):
            with open_binary(file) as f:
                size = f.seek(0, io.SEEK_END) or f.tell()
            if size > part_bytes:
                found[file] = [*record_starts(spark, file, size, open_binary, delimiter, part_bytes), size]
    return found


def read_zip_csv(
    spark: SparkSession,
    path: str,
    members: list[str] | None = None,
    header_from: str | None = None,
    member_column: str | None = "member",
    member_pattern: str | None = None,
    encoding: str = "utf-8",
    required: list[str] | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Reads CSV files, plain or in ZIP archives, as text columns bound by header name.

    Fails if a member lacks one of the ``required`` columns. A file or member of more than
    ``part_bytes`` is read by several tasks.
    """
    register(spark)
    unpacked, starts = {}, {}
    if _keeps_ascii(encoding):
        unpacked = _unpacked(spark, path, members, member_pattern, part_bytes)
        starts = _starts(spark, expand_paths(path) + [file for files in unpacked.values() for file in files.values()], ",", part_bytes)
    reader = spark.read.format(FORMAT).option("path", path).option("encoding", encoding)
    if required is not None:
        reader = reader.option("requiredColumns", ",".join(required))
    reader = reader.option("memberColumn", member_column or "").option("starts", json.dumps(starts)).option("unpacked", json.dumps(unpacked))
    if members is not None:
        reader = reader.option("members", ",".join(members))
    if header_from is not None:
        reader = reader.option("headerFrom", header_from)
    if member_pattern is not None:
        reader = reader.option("memberPattern", member_pattern)
    return reader.load()
