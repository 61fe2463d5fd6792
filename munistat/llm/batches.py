"""Running Arrow functions inside tasks, and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from munistat.sources.scratch import scratch_folder, settle
from munistat.sources.workers import ship_package

__all__ = ["Batches", "map_batches", "scratch_folder", "settle", "slices", "unused_names", "whole_groups"]

Batches = Iterator[pa.RecordBatch]


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the executors' Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it in any case."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def slices(array: pa.Array, most_bytes: int = 1 << 20, most_rows: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a string array with at most ``most_rows`` rows and ``most_bytes`` of text each, or one row."""
    if len(array) == 0:
        return
    array = array.cast(pa.large_string())
    ends = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    at = 0
    while at < len(array):
        to = min(at + most_rows, max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1))
        yield array.slice(at, to - at)
        at = to


def whole_groups(batches: Batches, key: str) -> Batches:
    """Batches of rows sorted by ``key``, cut anew so that no group lies in two of them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        if rest and rest[0].column(key)[0].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            rest = []
        changes = np.flatnonzero(np.asarray(keys)[1:] != np.asarray(keys)[:-1])
        last = int(changes[-1]) + 1 if len(changes) else 0
        if last:
            rest.append(batch.slice(0, last))
            yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
