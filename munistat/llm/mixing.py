"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of
times. Pairs of documents pass words of that fraction to one another, at random
and with no bias, until one of the two is taken a whole number of times; the
other meets the next document. What is left of each part of a source meets
again in a tree of groups, so that a source's words come out near its target
whatever its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munistat.llm.batches import settle
from munistat.llm.words import mixed
from munistat.sources.workers import ship_package

WORD = r"[^\x20\x09-\x0D]+"
PART_ROWS = 50_000
FAN_IN = 64

_ROW = "doc_id long, source string, size long, whole long, part long, share double, copies long"


def source_targets(sources: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in order of code points, null last, take the weights in turn and
    share ``total`` times all sizes by them. None gets more than ``most`` times
    its size; what that leaves over goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    filled = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    upward = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(total) - before) / weights_left
    return (
        filled.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("weight") * F.col("level"), "cap").alias("target"))
    )


def _chances(ids: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for each id, the same in every run."""
    return mixed(mixed(ids.astype(np.uint64) + np.uint64(step)) + np.uint64(0x632BE59BD9B4E019)) / 2.0**64


def _rounded(rows: DataFrame, level: int, last: bool) -> DataFrame:
    """Settles all documents of each part of a source but one; with ``last``, that one too."""

    def settle_group(table: pa.Table) -> pa.Table:
        return _round_shares(table, level, last)

    return settle(rows.groupBy("source", "part").applyInArrow(settle_group, _ROW))


def _round_shares(table: pa.Table, level: int, last: bool) -> pa.Table:
    table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes, shares = np.asarray(table["size"]), np.asarray(table["share"]).copy()
    chances = _chances(np.asarray(table["doc_id"].fill_null(-1)), level)
    extra = np.full(len(table), -1)
    alone = sizes == 0
    extra[alone] = chances[alone] < shares[alone]
    open_ = None
    for i in np.flatnonzero(~alone):
        if open_ is None:
            open_ = i
        else:
            a, b = sizes[open_], sizes[i]
            up = min((1 - shares[open_]) * a, shares[i] * b)
            down = min(shares[open_] * a, (1 - shares[i]) * b)
            moved = up if chances[i] * (up + down) < down else -down
            shares[open_] += moved / a
            shares[i] -= moved / b
        settled = [j for j in {open_, i} if min(shares[j], 1 - shares[j]) < 1e-9]
        for j in settled:
            extra[j] = round(shares[j])
        open_ = next((j for j in (open_, i) if extra[j] < 0), None)
    if last and open_ is not None:
        extra[open_] = chances[open_] < shares[open_]
    copies = pa.array(np.asarray(table["whole"]) + extra, mask=extra < 0)
    table = table.set_column(table.column_names.index("share"), "share", pa.array(shares))
    return table.set_column(table.column_names.index("copies"), "copies", copies)


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often a mix of ``total`` times all words takes each document.

    One row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words that the mix should take from the source)
    and ``copies``. No document is taken more than ``most`` times, rounded up.
    A null text has no words; a null source is a source of its own. Documents
    without words are drawn one by one. Repeated rows count as often as they
    occur. The same table gives the same mix, however it is stored. Other columns
    are ignored, and an empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    sized = settle(
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = settle(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most))
    parts = max(1, math.ceil(sized.count() / PART_ROWS))
    named = targets.select(F.col("source").alias("name"), "source_size", "target")
    taken = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rows = (
        sized.join(named, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("taken", taken)
        .select(
            "doc_id", "source", "size", F.floor("taken").alias("whole"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"),
            (F.col("taken") - F.floor("taken")).alias("share"), F.lit(None).cast("long").alias("copies"),
        )
    )
    settled, level = None, 0
    while True:
        last = parts == 1
        done = _rounded(rows, level, last)
        settled = done.where("copies IS NOT NULL") if settled is None else settled.union(done.where("copies IS NOT NULL"))
        if last:
            break
        parts, level = math.ceil(parts / FAN_IN), level + 1
        rows = done.where("copies IS NULL").withColumn("part", F.floor(F.col("part") / FAN_IN))
    return settled.join(named, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "source", "size", "source_size", "target", "copies")
