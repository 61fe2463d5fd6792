"""Near-duplicate vectors by exact comparison in tiles, leading dimensions first.

In the basis of the principal components a few dimensions hold most of a
vector's length. A product over those, and the product of the lengths of the
rests, bound the cosine of a pair; most pairs fall below the threshold by that
bound and are never multiplied out. Blocks of vectors that lie too far apart
along the first component are not compared at all.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, settle
from munistat.llm.components import components, lowest_linked
from munistat.sources.workers import ship_package

BLOCK_ROWS = 8192
STRIP_ROWS = 1024
PAIRS_AT_ONCE = 1 << 16
STEP = 24


def _unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of a list column, shorter ones padded with zeros, and which of them are usable."""
    values = np.zeros((len(column), width))
    usable = np.zeros(len(column), bool)
    for i, vector in enumerate(column):
        if vector.is_valid and vector.values.null_count == 0:
            row = np.asarray(vector.values, np.float64)
            values[i, : len(row)] = row
            usable[i] = np.isfinite(row).all() and row.any()
    values[~usable] = 0
    values /= np.where(usable, np.abs(values).max(1, initial=0), 1)[:, None]
    return values / np.where(usable, np.linalg.norm(values, axis=1), 1)[:, None], usable


def _stacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """Columns are the principal components of the column ``unit``, the longest first."""

    def products(batches: Batches) -> Batches:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _stacked(batch.column("unit"))
            total += rows.T @ rows
        yield pa.record_batch({"line": np.arange(width), "sums": [line.tobytes() for line in total]})

    def added(group: pa.Table) -> pa.Table:
        return pa.table({"line": group["line"][:1], "sums": [_stacked(group["sums"].combine_chunks()).sum(0).tobytes()]})

    lines = map_batches(units.select("unit"), products, "line long, sums binary").groupBy("line").applyInArrow(added, "line long, sums binary").collect()
    if not lines:
        return np.eye(width)
    return np.linalg.eigh(np.array([np.frombuffer(line.sums) for line in sorted(lines)]))[1][:, ::-1].copy()


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of unit rows of ``a`` and ``b`` whose cosine is ``least`` or more."""
    width = axes.shape[1]
    stops = [*range(STEP, width, STEP), width]

    def turned(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = rows @ axes
        rest = np.sqrt(np.maximum(0, 1 - np.cumsum(rows**2, 1)))[:, [s - 1 for s in stops]]
        return rows.astype(np.float32), rest.astype(np.float32)

    (ta, ra), (tb, rb) = turned(a), turned(b)
    first = stops[0]
    left = np.concatenate([ta[:, :first], ra[:, :1]], 1)
    right = np.concatenate([tb[:, :first], rb[:, :1]], 1).T.copy()
    slack = np.float32(least - 1e-4)
    found = []
    for strip in range(0, len(a), STRIP_ROWS):
        flat = np.flatnonzero((left[strip : strip + STRIP_ROWS] @ right).ravel() >= slack)
        for at in range(0, len(flat), PAIRS_AT_ONCE):
            i, j = np.divmod(flat[at : at + PAIRS_AT_ONCE], len(b))
            i = i + strip
            so_far = np.einsum("ij,ij->i", ta[i, :first], tb[j, :first])
            for k in range(1, len(stops)):
                part = slice(stops[k - 1], stops[k])
                so_far = so_far + np.einsum("ij,ij->i", ta[i, part], tb[j, part])
                near = so_far + ra[i, k] * rb[j, k] >= slack
                i, j, so_far = i[near], j[near], so_far[near]
            exact = np.einsum("ij,ij->i", a[i], b[j]) >= least
            found.append((i[exact], j[exact]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def link_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links all vectors with a cosine of ``least`` or more.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (the lowest id reachable by links) and ``kept``
    (whether that is its own). Equal vectors are compared once and counted each.
    A vector that is null, zero, or holds a null or a value that is not finite
    has no links. Shorter vectors count as padded with zeros. Other columns are
    ignored; an empty table gives an empty result. A repeated id counts for each
    of its rows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width < 1:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def units(batches: Batches) -> Batches:
        for batch in batches:
            unit, usable = _unit_rows(batch.column("vector"), width)
            data = [u.tobytes() if ok else None for u, ok in zip(unit, usable, strict=True)]
            same = [d and hashlib.md5(d, usedforsecurity=False).digest() for d in data]
            yield pa.record_batch([batch.column("vec_id"), pa.array(same, pa.binary()), pa.array(data, pa.binary())], names=["vec_id", "same", "unit"])

    every = settle(map_batches(rows, units, "vec_id long, same binary, unit binary"))
    distinct = settle(every.where("unit IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")))
    axes = principal_axes(distinct, width)

    def leading(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch([*batch.select(["item", "copies", "unit"]).columns, pa.array(_stacked(batch.column("unit")) @ axes[:, 0])], names=["item", "copies", "unit", "first"])

    placed = settle(map_batches(distinct, leading, "item long, copies long, unit binary, first double"))
    blocks = max(1, math.ceil(placed.count() / BLOCK_ROWS))
    cuts = np.unique(placed.approxQuantile("first", [i / blocks for i in range(1, blocks)], 0.1 / blocks)) if blocks > 1 else np.empty(0)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    lows, highs = np.concatenate([[-np.inf], cuts]), np.concatenate([cuts, [np.inf]])
    near = [[j for j in range(len(lows)) if max(lows[i], lows[j]) - min(highs[i], highs[j]) <= reach] for i in range(len(lows))]

    def tiles(batches: Batches) -> Batches:
        for batch in batches:
            block = np.searchsorted(cuts, np.asarray(batch.column("first")), "right")
            rows = [(n, b, min(b, o) * len(lows) + max(b, o)) for n, b in enumerate(block.tolist()) for o in near[b]]
            index, own, tile = (np.array(x) for x in zip(*rows, strict=True))
            taken = batch.select(["item", "copies", "unit"]).take(pa.array(index))
            yield pa.record_batch([pa.array(tile), pa.array(own), *taken.columns], names=["tile", "block", "item", "copies", "unit"])

    def compare(group: pa.Table) -> pa.Table:
        block, item, copies = (np.asarray(group[c]) for c in ("block", "item", "copies"))
        unit = _stacked(group["unit"].combine_chunks())
        low, high = (np.flatnonzero(block == b) for b in divmod(int(group["tile"][0].as_py()), len(lows)))
        i, j = linked_pairs(unit[low], unit[high], axes, least)
        i, j = low[i], high[j]
        once = i < j if np.array_equal(low, high) else np.ones(len(i), bool)
        i, j = i[once], j[once]
        links = np.bincount(i, copies[j], len(item)) + np.bincount(j, copies[i], len(item))
        linked = np.flatnonzero(links)
        order = np.argsort(item, kind="stable")
        rank = np.argsort(order, kind="stable")
        lowest = order[lowest_linked(rank[i], rank[j], len(item))[rank]]
        return pa.table({"item": item[linked], "lowest": item[lowest[linked]], "links": links[linked].astype(np.int64)})

    split = map_batches(placed, tiles, "tile long, block long, item long, copies long, unit binary")
    found = settle(split.groupBy("tile").applyInArrow(compare, "item long, lowest long, links long"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("item").alias("a"), F.col("lowest").alias("b")))
    known = distinct.select("same", "item", "copies").join(links, "item", "left").join(grouped, "item", "left")
    component = F.coalesce("component", "item", "vec_id")
    return every.drop("unit").join(known, "same", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
