"""Exact deduplication of whole texts by Grace hashing.

Texts travel to the task of their hash, where they are dealt out to spill
files, again and again, until the distinct texts of one file fit a table in
memory that compares complete texts. Copies are merged before they travel, so
a text that a third of all rows repeat arrives once from each input task.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches

TABLE_BYTES = 64 << 20
FAN_OUT = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COUNTED = "hash long, sha string, text string, keep_id long, rows long"
_ROW_BYTES = 200


def _merge(table: dict, hash_: int, sha: str, text: str, keep_id: int | None, rows: int) -> int:
    """Adds a row to a table of complete texts; the bytes that the table grew by.

    A dict probes an open-addressing table and compares the whole text before it accepts a slot.
    """
    if text in table:
        _, _, other, count = table[text]
        ids = [x for x in (keep_id, other) if x is not None]
        table[text] = (hash_, sha, max(ids, default=None), count + rows)
        return 0
    table[text] = (hash_, sha, keep_id, rows)
    return 4 * len(text) + _ROW_BYTES


def _batch(table: dict) -> pa.RecordBatch:
    hashes, shas, ids, rows = zip(*table.values(), strict=True)
    return pa.record_batch(
        [pa.array(hashes, pa.int64()), pa.array(shas), pa.array(table.keys(), pa.string()), pa.array(ids, pa.int64()), pa.array(rows, pa.int64())],
        names=["hash", "sha", "text", "keep_id", "rows"],
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 512).columns), strict=True)


def _merged_copies(batches: Batches) -> Batches:
    """The rows of one input task with copies merged, as far as a table of bounded size sees them."""
    table: dict = {}
    used = 0
    for row in _rows(batches):
        used += _merge(table, *row)
        if used > TABLE_BYTES // 4:
            yield _batch(table)
            table, used = {}, 0
    if table:
        yield _batch(table)


def _grace(rows: Iterator[tuple], level: int, folder: str) -> Batches:
    """Merges all copies among ``rows``: in a table if it fits, else file by file after a partition."""
    table: dict = {}
    used = 0
    for row in rows:
        used += _merge(table, *row)
        if used > TABLE_BYTES and len(table) > 1 and level * 4 < 60:
            break
    else:
        if table:
            yield _batch(table)
        return
    schema = _batch(table).schema
    paths = [os.path.join(folder, f"{level}-{part}.arrow") for part in range(FAN_OUT)]
    files = [pa.OSFile(path, "wb") for path in paths]
    writers = [pa.ipc.new_stream(file, schema) for file in files]
    parts: list[dict] = [{} for _ in paths]

    def spill(part: int) -> None:
        if parts[part]:
            writers[part].write_batch(_batch(parts[part]))
            parts[part] = {}

    sizes = [0] * FAN_OUT

    def deal(hash_: int, sha: str, text: str, keep_id: int | None, count: int) -> None:
        part = (hash_ >> (4 * level)) % FAN_OUT
        sizes[part] += _merge(parts[part], hash_, sha, text, keep_id, count)
        if sizes[part] > TABLE_BYTES // (2 * FAN_OUT):
            spill(part)
            sizes[part] = 0

    for text, (hash_, sha, keep_id, count) in table.items():
        deal(hash_, sha, text, keep_id, count)
    table.clear()
    for row in rows:
        deal(*row)
    for part, (writer, file) in enumerate(zip(writers, files, strict=True)):
        spill(part)
        writer.close()
        file.close()
    for path in paths:
        with pa.OSFile(path) as file, pa.ipc.open_stream(file) as spilled:
            yield from _grace(_rows(iter(spilled)), level + 1, folder)
        os.remove(path)


def _distinct_texts(batches: Batches) -> Batches:
    with tempfile.TemporaryDirectory() as folder:
        for batch in _grace(_rows(batches), 0, folder):
            yield batch.select(["sha", "keep_id", "rows"])


def exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents hold the same text, letters A to Z compared without case.

    One row per input row: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased
    text in UTF-8). A null text equals an empty one. A repeated row or id counts
    as often as it occurs, and each of its rows is marked alike. Rows with a null
    id lose to any other; where all ids of a text are null, all of them stay.
    Other columns are ignored, and an empty table gives an empty result.
    """
    normal = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER).alias("text"),
    )
    keyed = normal.select("doc_id", "text", F.sha2("text", 256).alias("sha"))
    counted = keyed.select(
        F.conv(F.substring("sha", 1, 15), 16, 10).cast("long").alias("hash"), "sha", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("rows")
    )
    merged = map_batches(counted, _merged_copies, _COUNTED)
    groups = map_batches(merged.repartition("hash"), _distinct_texts, "sha string, keep_id long, rows long").where("rows > 1")
    groups = groups.select(F.col("sha").alias("group_sha"), "keep_id", "rows")
    return keyed.drop("text").join(groups, F.col("sha") == F.col("group_sha"), "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
