"""Nearest neighbours by small-world graphs, one for each shard of the vectors.

A graph is two kinds of flat arrays: the vectors, ordered so that every upper
layer holds the first of them, and for each layer the neighbours of its nodes.
Shards are dealt out by hash and stay of one size however large the table is, so
that more vectors mean more graphs, not larger ones. Equal vectors are one node.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, settle
from munistat.sources.workers import ship_package

SHARD_ROWS = 8192
QUERIES_AT_ONCE = 256
QUERIES_A_TASK = 4096
#: Neighbours of a node in an upper layer; the lowest layer keeps twice as many.
LINKS = 16
#: Nodes that a search keeps in view while the graph is built, and when it is asked.
BUILD_WIDTH, SEARCH_WIDTH = 64, 256
#: Nodes of the view whose neighbours are looked at in one step.
AT_A_STEP = 4


def _squares(vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own list of nodes."""
    apart = vectors[nodes]
    apart -= points[:, None]
    return np.einsum("ijk,ijk->ij", apart, apart)


def _sorted_by(distance: np.ndarray, *others: np.ndarray, width: int) -> list[np.ndarray]:
    order = np.argsort(distance, 1, kind="stable")[:, :width]
    return [np.take_along_axis(x, order, 1) for x in (distance, *others)]


def view(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walks a layer from given nodes; the nearest nodes found of each point and their squared distances, -1 and infinity where fewer."""
    count = len(points)
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, -1] = True
    np.put_along_axis(seen, entries, True, 1)
    distance = np.where(entries < 0, np.inf, _squares(vectors, points, entries))
    distance, nodes = _sorted_by(distance, entries, width=width)
    room = ((0, 0), (0, width - nodes.shape[1]))
    distance, nodes = np.pad(distance, room, constant_values=np.inf), np.pad(nodes, room, constant_values=-1)
    waiting = nodes >= 0
    live = np.arange(count)
    while len(live):
        near, far, open_ = nodes[live], distance[live], waiting[live]
        next_ = np.argsort(~open_, 1, kind="stable")[:, :AT_A_STEP]
        taken = np.where(np.take_along_axis(open_, next_, 1), np.take_along_axis(near, next_, 1), -1)
        np.put_along_axis(open_, next_, False, 1)
        found = np.where(taken[:, :, None] >= 0, links[taken], -1).reshape(len(live), -1)
        found.sort(1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[live[:, None], found]] = -1
        seen[live[:, None], found] = True
        apart = np.full(found.shape, np.inf, distance.dtype)
        row, column = np.nonzero(found >= 0)
        steps = vectors[found[row, column]] - points[live[row]]
        apart[row, column] = np.einsum("ij,ij->i", steps, steps)
        far, near, open_ = _sorted_by(np.concatenate([far, apart], 1), np.concatenate([near, found], 1), np.concatenate([open_, found >= 0], 1), width=width)
        nodes[live], distance[live], waiting[live] = near, far, open_
        live = live[open_.any(1)]
    return nodes, distance


def spread(vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
    """Of each sorted list of nodes, those nearer to its own point than to any taken before, as the layer's links."""
    rows = vectors[nodes]
    rows -= points[:, None]  # Else rounding hides the distances within a dense cluster.
    lengths = np.einsum("ijk,ijk->ij", rows, rows)
    between = lengths[:, :, None] + lengths[:, None] - 2 * (rows @ rows.transpose(0, 2, 1))
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        hidden = (taken & (between[:, i] < distance[:, i, None])).any(1)
        taken[:, i] = (nodes[:, i] >= 0) & ~hidden & (taken.sum(1) < most)
    return _first(np.where(taken, nodes, -1), most)


def _first(nodes: np.ndarray, width: int) -> np.ndarray:
    order = np.argsort(nodes < 0, 1, kind="stable")[:, :width]
    kept = np.take_along_axis(nodes, order, 1)
    return np.pad(kept, ((0, 0), (0, width - kept.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Adds the nodes ``new`` to the lists of their neighbours, which keep a spread of what they then have."""
    width = links.shape[1]
    source, target = np.repeat(new, width), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for start in range(0, int(place.max(initial=-1)) + 1, width):
        part = (place >= start) & (place < start + width)
        nodes, row = np.unique(target[part], return_inverse=True)
        more = np.full((len(nodes), width), -1, links.dtype)
        more[row, place[part] - start] = source[part]
        more[(links[nodes][:, None] == more[:, :, None]).any(2)] = -1
        every = np.concatenate([links[nodes], more], 1)
        crowded = (every >= 0).sum(1) > width
        links[nodes[~crowded]] = _first(every[~crowded], width)
        for at in range(0, len(nodes), 1024):
            some = np.flatnonzero(crowded[at : at + 1024]) + at
            distance = np.where(every[some] < 0, np.inf, _squares(vectors, vectors[nodes[some]], every[some]))
            distance, near = _sorted_by(distance, every[some], width=2 * width)
            links[nodes[some]] = spread(vectors, vectors[nodes[some]], near, distance, width)


def layer_sizes(count: int) -> list[int]:
    """Nodes of each layer, the lowest first."""
    sizes = [count]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbours of every node in every layer, the lowest first. The order of the vectors must be random."""
    layers = [np.full((size, LINKS if level else 2 * LINKS), -1, np.int32) for level, size in enumerate(layer_sizes(len(vectors)))]
    start, stops = 1, sorted({len(layer) for layer in layers})
    while start < len(vectors):
        stop = min(2 * start, start + QUERIES_AT_ONCE, next(s for s in stops if s > start))
        new, points = np.arange(start, stop), vectors[start:stop]
        entries = np.zeros((len(new), 1), np.int64)
        apart = np.stack([_squares(vectors, points[i : i + 1], new[None])[0] for i in range(len(new))])
        np.fill_diagonal(apart, np.inf)
        peers = np.broadcast_to(new, apart.shape)
        for links in reversed(layers):
            own = len(links) >= stop
            nodes, distance = view(vectors, links, points, entries, BUILD_WIDTH if own else LINKS)
            entries = nodes[:, :LINKS]
            if own:
                every = np.concatenate([distance, apart], 1), np.concatenate([nodes, peers], 1)
                distance, nodes = _sorted_by(*every, width=BUILD_WIDTH)
                links[new] = spread(vectors, points, np.where(np.isfinite(distance), nodes, -1), distance, links.shape[1])
                _link_back(vectors, links, new)
        start = stop
    return layers


def nearest(vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """The nodes that a search from the highest layer down finds near each point, -1 where fewer."""
    entries = np.zeros((len(points), 1), np.int64)
    for links in layers[:0:-1]:
        entries = view(vectors, links, points, entries, LINKS)[0]
    return view(vectors, layers[0], points, entries, width)[0]


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column, shorter ones padded with zeros, and which of them are neither null, zero nor hold a null or non-finite value."""
    column = column.cast(pa.large_list(pa.float64()))
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten()
    flat = np.array(values.fill_null(np.nan)) if len(values) else np.empty(0)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows, np.isfinite(rows).all(1) & rows.any(1)


def _walkable(vectors: np.ndarray, scale: float) -> np.ndarray:
    """The vectors at a scale at which squares neither overflow nor vanish."""
    return (vectors / scale).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows, without overflow."""
    with np.errstate(over="ignore"):
        apart = np.abs(a - b)
    largest = apart.max(1, initial=0)
    scale = np.where((largest > 1e-140) & (largest < 1e140) | (largest == 0), 1, largest)
    return np.sqrt(((apart / scale[:, None]) ** 2).sum(1)) * scale


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids, fingerprints and doubles of the vectors that take part."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def data(batches: Batches) -> Batches:
        for batch in batches:
            matrix, usable = _matrix(batch.column("vector"), width)
            matrix = matrix[usable] + 0.0
            lines = [row.tobytes() for row in matrix]
            same = [hashlib.md5(line, usedforsecurity=False).digest() for line in lines]
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(usable)), pa.array(same, pa.binary()), pa.array(lines, pa.binary())], names=["vec_id", "same", "data"])

    return settle(map_batches(rows, data, "vec_id long, same binary, data binary").where("vec_id IS NOT NULL"))


def _stacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def graph_index(distinct: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the items of its nodes, their vectors, the scale to walk at, and the flat neighbours of every layer."""

    def build(group: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(np.argsort(np.asarray(group["item"])))
        vectors = _stacked(group["data"])[order]
        scale = float(np.abs(vectors).max())
        layers = build_graph(_walkable(vectors, scale))
        flat = b"".join(layer.tobytes() for layer in layers)
        items = np.asarray(group["item"])[order].astype(np.int64).tobytes()
        return pa.table({"shard": group["shard"][:1], "items": [items], "vectors": [vectors.tobytes()], "scale": [scale], "links": [flat]})

    dealt = distinct.select(F.pmod(F.xxhash64("same"), F.lit(shards)).cast("int").alias("shard"), "item", "data")
    return dealt.groupBy("shard").applyInArrow(build, "shard int, items binary, vectors binary, scale double, links binary")


def _graph(row: dict) -> tuple[np.ndarray, np.ndarray, float, list[np.ndarray]]:
    items = np.frombuffer(row["items"], np.int64)
    flat, layers = np.frombuffer(row["links"], np.int32), []
    for level, size in enumerate(layer_sizes(len(items))):
        width = LINKS if level else 2 * LINKS
        layers.append(flat[: size * width].reshape(size, width))
        flat = flat[size * width :]
    return items, np.frombuffer(row["vectors"]).reshape(len(items), -1), row["scale"], layers


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that the condition ``queries`` on ``vec_id`` selects.

    Returns ``query_id``, ``rank`` (from 1; equal distances by id), ``vec_id`` and
    ``score``, the Euclidean distance in double precision. The graphs may miss a
    neighbour; distances are exact. A vector that is null, zero, or holds a null
    or a value that is not finite takes no part, nor does a null id. Shorter vectors count as padded
    with zeros. Rows that repeat an id are never neighbours of each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, key, vector)
    distinct = settle(rows.groupBy("same").agg(F.min("vec_id").alias("item"), F.any_value("data").alias("data")))
    shards = max(1, math.ceil(distinct.count() / SHARD_ROWS))
    index = settle(graph_index(distinct, shards))
    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), "data").distinct()
    parts = max(1, math.ceil(asked.count() / QUERIES_A_TASK))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "item": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not len(graph) or not len(asked):
            return pa.table(empty)
        items, own, scale, layers = _graph(graph.to_pylist()[0])
        walked, found = _walkable(own, scale), []
        points, ids = _stacked(asked["data"]), np.asarray(asked["query_id"])
        for at in range(0, len(points), QUERIES_AT_ONCE):
            some = points[at : at + QUERIES_AT_ONCE]
            nodes = nearest(walked, layers, _walkable(np.clip(some, -1e18 * scale, 1e18 * scale), scale), max(SEARCH_WIDTH, 2 * k))
            row, column = np.nonzero(nodes >= 0)
            node = nodes[row, column]
            score = _distances(some[row], own[node])
            order = np.lexsort((items[node], score, row))
            place = np.arange(len(order)) - np.searchsorted(row, row)
            best = order[place <= k]
            found.append(pa.table({"query_id": ids[at + row[best]], "item": items[node[best]], "score": score[best]}))
        return pa.concat_tables(found)

    dealt = asked.select("query_id", "data", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    copied = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = copied.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInArrow(search, "query_id long, item long, score double")
    # One more than asked for, since a query finds itself.
    first = found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "item"))).where(F.col("place") <= k + 1)
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    copies = copies.join(distinct.select("same", "item"), "same").select("item", "vec_id")
    others = first.join(copies, "item").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
