"""Sharding by balanced label propagation.

Documents of a group are linked to one another. Starting from random shards,
linked documents move to the shard where most bytes of their group already
are, as far as that shard has room; documents without links then fill all
shards to the same size.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munistat.llm.batches import settle

CELLS = 1024
ROUNDS = 8
SLOT_ROWS = 100_000


def _cell(column: str, salt: int, cells: int = CELLS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(column), F.lit(salt)), F.lit(cells)).cast("int")


def _room(linked: DataFrame, quota: float, shards: int) -> list[float]:
    loads = {r.shard: r.bytes for r in linked.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [quota - loads.get(s, 0) for s in range(shards)]


def _moved(linked: DataFrame, quota: float, shards: int, step: int) -> tuple[DataFrame, bool]:
    """One round: the documents with new labels, and whether any group still wants to move.

    Only sums for each target and cell of groups reach the driver: ``shards`` times ``CELLS`` rows at most.
    """
    room = _room(linked, quota, shards)
    votes = linked.groupBy("group", "shard").agg(F.sum("size").alias("bytes"))
    fits = F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1)
    outside = F.sum("bytes").over(Window.partitionBy("group")) - F.col("bytes")
    best = (
        votes.withColumn("outside", outside)
        .where((F.col("outside") > 0) & (F.col("outside") <= fits))
        .groupBy("group")
        .agg(F.max_by(F.struct("shard", "outside"), F.struct("bytes", F.xxhash64("group", "shard"))).alias("best"))
        .select("group", F.col("best.shard").alias("target"), F.col("best.outside").alias("outside"), _cell("group", step).alias("cell"))
    )
    best = settle(best)
    accepted = []
    for row in sorted(best.groupBy("target", "cell").agg(F.sum("outside").alias("bytes")).collect()):
        if row.bytes <= room[row.target]:
            room[row.target] -= row.bytes
            accepted.append((row.target, row.cell))
    if not accepted:
        return linked, False
    allowed = linked.sparkSession.createDataFrame(accepted, "target int, cell int")
    moves = best.join(F.broadcast(allowed), ["target", "cell"]).select("group", "target")
    moved = linked.join(moves, "group", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target")
    return settle(moved.select(linked.columns)), True


def _filled(alone: DataFrame, room: list[float]) -> DataFrame:
    """Deals documents without links to the shards with most room, the largest first.

    They are dealt by cells of documents of like size, so the driver sees at most ``CELLS`` sums for each power of two.
    """
    alone = alone.withColumn("class", F.floor(F.log2("size")).cast("int")).withColumn("cell", _cell("doc_id", -1))
    cells = alone.groupBy("class", "cell").agg(F.sum("size").alias("bytes")).collect()
    heap = [(-free, shard) for shard, free in enumerate(room)]
    heapq.heapify(heap)
    dealt = []
    for row in sorted(cells, key=lambda r: (-r.bytes, r["class"], r.cell)):
        free, shard = heap[0]
        heapq.heapreplace(heap, (free + row.bytes, shard))
        dealt.append((row["class"], row.cell, shard))
    shards = alone.sparkSession.createDataFrame(dealt, "class int, cell int, shard int")
    return alone.drop("shard").join(F.broadcast(shards), ["class", "cell"])


def with_slots(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Adds ``slot``: rows of a ``shard`` numbered from 0 without gaps, in parts of bounded size."""
    rows = rows.withColumn("part", _cell("doc_id", -2, max(1, math.ceil(count / shards / SLOT_ROWS))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("own", own).join(starts, ["shard", "part"]).withColumn("slot", F.col("first") + F.col("own") - 1).drop("part", "first", "own")


def shard_evenly(documents: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Puts documents into ``shards`` of nearly equal bytes, equal texts together.

    One row per input row: ``doc_id``, ``size`` (bytes of the text in UTF-8,
    plus 8), ``text_crc32``, ``shard`` from 0, and ``slot``, numbered from 0 in
    each shard. A group of equal texts that would take more than a quarter of a
    shard is cut into parts that each stay together. Null and empty texts are
    linked to nothing. Other columns are ignored; an empty table gives an empty
    result.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = settle(
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            (F.octet_length(value) + 8).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.when(value != "", F.md5(value.cast("binary"))).alias("text_key"),
        )
    )
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    quota = total.bytes / shards
    groups = rows.groupBy("text_key").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1 AND text_key IS NOT NULL")
    groups = groups.select("text_key", F.ceil(F.col("bytes") * 4 / F.lit(max(quota, 1.0))).alias("parts"))
    marked = rows.join(groups, "text_key", "left").withColumn("shard", _cell("doc_id", 0, shards))
    marked = settle(marked.withColumn("group", F.when(F.col("parts").isNotNull(), F.xxhash64("text_key", F.pmod(F.xxhash64("doc_id"), "parts")))).drop("parts", "text_key"))
    linked, open_ = marked.where("group IS NOT NULL"), True
    for step in range(1, ROUNDS + 1):
        if open_:
            linked, open_ = _moved(linked, quota, shards, step)
    filled = _filled(marked.where("group IS NULL"), _room(linked, quota, shards))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    return with_slots(settle(linked.select(columns).union(filled.select(columns))), total.n, shards).select(*columns, "slot")
