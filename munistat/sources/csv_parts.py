"""Where a large plain CSV file can be cut so that several tasks read it.

A line break inside quotes ends no record, and whether a place lies inside quotes
depends on all text before it. So every part of the file is looked at twice at the same time, as if
it began outside and inside quotes; going through these answers in order
then tells which one holds.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

PART_BYTES = 128 << 20

_LOOK_AHEAD = 1 << 16


class Span(io.RawIOBase):
    """The bytes of a seekable file from one place up to another."""

    def __init__(self, file, start: int, end: int) -> None:
        super().__init__()
        self.file, self.left = file, end - start
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def after_line_break(file, at: int, end: int) -> int:
    """The place behind the first line break from ``at`` on, or ``end``."""
    file.seek(at)
    while at < end:
        data = file.read(min(_LOOK_AHEAD, end - at))
        found = data.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(data)
    return end


def records_in(data: bytes, inside: bool, delimiter: bytes) -> tuple[int | None, bool]:
    """Where the first record of a part begins, and whether its end lies inside quotes.

    ``inside`` says so of its start, which follows a line break.
    """
    at = 0
    if inside:
        closed = re.match(rb'[^"]*+(?:""[^"]*+)*+"', data)
        if not closed:
            return None, True
        at = closed.end()
    first = None if inside else 0
    # The pattern begins with the quote itself, so that text without quotes is passed over quickly.
    quoted = re.compile(rb'"(?:(?<=[\r\n' + re.escape(delimiter) + rb']")|(?<![\s\S]"))[^"]*(?:""[^"]*)*("|\Z)')
    for field in quoted.finditer(data, at):
        if first is None and (end := data.find(b"\n", at, field.start())) >= 0:
            first = end + 1
        at = field.end()
        if not field[1]:
            return first, True
    if first is None and (end := data.find(b"\n", at)) >= 0:
        first = end + 1
    return first, False


def record_starts(spark: SparkSession, path: str, size: int, open_file: Callable, delimiter: str, part_bytes: int = PART_BYTES) -> list[int]:
    """Places at which a record begins, about ``part_bytes`` apart, the first of them 0."""
    separator = delimiter.encode()

    def looked_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                with open_file(path) as file:
                    start, end = (after_line_break(file, at, size) if at else 0 for at in (part * part_bytes, min(size, (part + 1) * part_bytes)))
                    file.seek(start)
                    data = file.read(max(0, end - start))
                row = {"part": part}
                for name, inside in (("plain", False), ("quoted", True)):
                    first, still = records_in(data, inside, separator) if data else (None, inside)
                    row |= {name: None if first is None else start + first, f"{name}_end": still}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([("part", pa.int64()), ("plain", pa.int64()), ("plain_end", pa.bool_()), ("quoted", pa.int64()), ("quoted_end", pa.bool_())])
    parts = -(-size // part_bytes)
    rows = spark.range(0, parts, 1, parts).mapInArrow(looked_at, "part long, plain long, plain_end boolean, quoted long, quoted_end boolean").collect()
    starts, inside = [0], False
    for row in sorted(rows):
        first = row.quoted if inside else row.plain
        inside = row.quoted_end if inside else row.plain_end
        if first is not None and starts[-1] < first < size:
            starts.append(first)
    return starts
