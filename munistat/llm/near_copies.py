"""Near-duplicate documents by a chosen-path join over word shingles.

Each document keeps the lowest hash of its shingles in each of 128 bins, which
are tokens that two documents share about as often as their shingle sets
overlap. A run splits all documents by one or two sampled tokens, splits what is
still large by further ones, and compares what is small pair by pair. Several
runs with other samples reach the target recall. The tokens of short documents
say too little for that, since they come from a few shingles; these documents meet
by the shingles themselves, which misses none. Documents that may belong together
are then compared by all of their shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, settle, slices, whole_groups
from munistat.llm.components import components, lowest_linked
from munistat.llm.words import hashed_words, mixed, shingles

TOKENS = 128
BUCKET_ROWS = 256
TILE_ROWS = 512
TILE_BYTES = 8 << 20
DEPTH = 6
RECALL = 0.995
# Texts of up to so many shingles are compared by them. For others, the share of equal tokens has
# a standard deviation of up to 0.05 around a similarity of 0.8, and DOUBTFUL is three times that.
FEW_SHINGLES = 128
DOUBTFUL = 0.15
# Tokens are compared by so few bits that one in 16 unlike ones counts as equal.
BRIEF_BITS = 4


def shingle_tokens(hashes: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """``TOKENS`` 16-bit tokens for each of ``count`` texts, from the hashes of their shingles.

    The lowest hash of a bin is its token; an empty bin takes that of the next one that has any.
    """
    none = np.uint64(2**64 - 1)
    lowest = np.full(count * TOKENS, none)
    np.minimum.at(lowest, text * TOKENS + (hashes >> np.uint64(57)).astype(np.int64), hashes << np.uint64(7))
    lowest = lowest.reshape(count, TOKENS)
    empty = (lowest == none) & (lowest != none).any(1, keepdims=True)
    for i in np.flatnonzero(empty.any(1)):
        full = np.flatnonzero(~empty[i])
        after = full[np.searchsorted(full, np.flatnonzero(empty[i])) % len(full)]
        lowest[i, empty[i]] = lowest[i, after] + (np.flatnonzero(empty[i]) - after).astype(np.uint64)
    return (mixed(lowest) >> np.uint64(48)).astype("<u2")


def brief_tokens(tokens: np.ndarray) -> np.ndarray:
    """The lowest bits of each token, two tokens a byte."""
    low = (tokens & (2**BRIEF_BITS - 1)).astype(np.uint8)
    return low[:, ::2] | low[:, 1::2] << BRIEF_BITS


def _sketches(batches: Batches, most: int) -> Batches:
    """For each document with words: its tokens, and two sums that equal shingle sets share.

    ``brief`` has some bits of every token, which is enough to compare two documents.
    ``few`` has all shingles, in order, of a document that has ``most`` of them or fewer.
    """
    for batch in batches:
        at = 0
        for part in slices(batch.column("text")):
            hashes, text = shingles(hashed_words(part))
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes, text = hashes[new], text[new]
            tokens = shingle_tokens(hashes, text, len(part))
            sums = np.zeros((2, len(part)), np.uint64)
            np.add.at(sums[0], text, mixed(hashes))
            np.add.at(sums[1], text, mixed(hashes ^ np.uint64(0x5DEECE66D)))
            sizes = np.bincount(text, minlength=len(part))
            some, ends = sizes > 0, np.cumsum(sizes)
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(at, len(part)),
                    pa.array(sums[0].view(np.int64), mask=~some),
                    pa.array(sums[1].view(np.int64), mask=~some),
                    pa.array([t.tobytes() if s else None for t, s in zip(tokens, some, strict=True)], pa.binary()),
                    pa.array([t.tobytes() if s else None for t, s in zip(brief_tokens(tokens), some, strict=True)], pa.binary()),
                    pa.array([hashes[end - size : end].tobytes() if 0 < size <= most else None for size, end in zip(sizes, ends, strict=True)], pa.binary()),
                ],
                names=["doc_id", "set_a", "set_b", "tokens", "brief", "few"],
            )
            at += len(part)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), TOKENS)


def _children(paths: np.ndarray, tokens: np.ndarray, extra: float) -> tuple[np.ndarray, np.ndarray]:
    """The paths that continue ``paths`` for documents with these tokens, and the row of each.

    Documents at the same path sample the same positions: one, and a second for a share ``extra`` of all paths.
    """
    chosen = mixed(paths ^ np.uint64(0xA0761D6478BD642F))
    rows = np.arange(len(paths))
    found = []
    for turn, some in ((0, np.ones(len(paths), bool)), (1, (chosen >> np.uint64(32)) < np.uint64(extra * 2**32))):
        place = (mixed(chosen + np.uint64(turn)) % np.uint64(TOKENS)).astype(np.int64)
        step = (place.astype(np.uint64) << np.uint64(16)) + tokens[rows, place]
        found.append((mixed(paths + mixed(step + np.uint64(1)))[some], rows[some]))
    return np.concatenate([p for p, _ in found]), np.concatenate([r for _, r in found])


def runs_for(recall: float, least: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of similarity ``least`` has met with probability ``recall``."""
    extra, meet = 1 / least - 1, 1.0
    for _ in range(depth):
        meet = 1 - (1 - least * meet) * (1 - extra * least * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _pairs(sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of groups that start at ``starts`` and have these sizes."""
    lefts, rights = [], []
    for size in np.unique(sizes[sizes > 1]):
        i, j = np.triu_indices(size, 1)
        first = starts[sizes == size][:, None]
        lefts.append((first + i).ravel())
        rights.append((first + j).ravel())
    if not lefts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(lefts), np.concatenate(rights)


def _alike(brief: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> np.ndarray:
    """Whether rows i and j of brief tokens agree as often as documents of similarity ``least`` do."""
    least += (1 - least) / 2**BRIEF_BITS
    tokens = np.concatenate([brief & (2**BRIEF_BITS - 1), brief >> BRIEF_BITS], 1)
    near = np.empty(len(i), bool)
    for at in range(0, len(i), 1 << 14):
        part = slice(at, at + (1 << 14))
        near[part] = (tokens[i[part]] == tokens[j[part]]).mean(1) >= least
    return near


def _links(items: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same items as the pairs ``i``-``j``, at most one for each row."""
    lowest = lowest_linked(i, j, len(items))
    tied = np.flatnonzero(lowest != np.arange(len(items)))
    return items[tied], items[lowest[tied]]


def tiled(rows: DataFrame, group: str, blocks: F.Column, item: str) -> DataFrame:
    """Deals the rows of large groups to pairs of blocks, so that any two rows meet in one ``tile``.

    ``blocks`` is the number of blocks of the row's group. Adds ``tile``, ``block``, ``low`` and
    ``high``: the blocks that the tile compares.
    """
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return rows.withColumn("tile", F.xxhash64(group, "low", "high")).drop("blocks", "other")


def candidate_links(sketches: DataFrame, least: float) -> DataFrame:
    """Links ``a``-``b`` that connect all items whose tokens look about ``least`` alike."""
    extra, loose = 1 / least - 1, least - DOUBTFUL
    runs = runs_for(RECALL, least)

    def roots(batches: Batches) -> Batches:
        for batch in batches:
            tokens, items = _tokens(batch.column("tokens")), np.asarray(batch.column("item"))
            for run in range(runs):
                start = mixed(np.full(len(items), run + 1, np.uint64))
                paths, row = _children(start, tokens, extra)
                yield pa.record_batch({"path": paths.view(np.int64), "item": items[row]})

    def further(batches: Batches) -> Batches:
        for batch in batches:
            paths, row = _children(np.asarray(batch.column("path")).view(np.uint64), _tokens(batch.column("tokens")), extra)
            yield pa.record_batch({"path": paths.view(np.int64), "item": np.asarray(batch.column("item"))[row]})

    def compare(batches: Batches) -> Batches:
        for batch in whole_groups(batches, "tile"):
            tile, items = np.asarray(batch.column("tile")), np.asarray(batch.column("item"))
            block, low, high = (np.asarray(batch.column(c)) for c in ("block", "low", "high"))
            starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
            i, j = _pairs(np.diff(np.append(starts, len(tile))), starts)
            once = (low[i] == high[i]) | (block[i] != block[j])
            i, j = i[once], j[once]
            brief = np.frombuffer(b"".join(batch.column("brief").to_pylist()), np.uint8).reshape(len(items), -1)
            near = _alike(brief, i, j, loose)
            a, b = _links(items, i[near], j[near])
            yield pa.record_batch({"a": a, "b": b})

    tokens = sketches.select("item", "tokens")
    paths, ready = settle(map_batches(tokens, roots, "path long, item long")), []
    for depth in range(DEPTH):
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = settle(paths.join(sizes, "path"))
        large = sized.where(F.col("size") > BUCKET_ROWS)
        if depth == DEPTH - 1 or large.isEmpty():
            ready.append(sized)
            break
        ready.append(sized.where(F.col("size") <= BUCKET_ROWS))
        paths = settle(map_batches(large.join(tokens, "item").select("path", "item", "tokens"), further, "path long, item long"))
    buckets = ready[0]
    for more in ready[1:]:
        buckets = buckets.union(more)
    tiles = tiled(buckets, "path", F.ceil(F.col("size") / TILE_ROWS), "item")
    together = tiles.join(sketches.select("item", "brief"), "item").select("tile", "block", "low", "high", "item", "brief")
    return map_batches(together.repartition("tile").sortWithinPartitions("tile"), compare, "a long, b long")


def short_links(sketches: DataFrame, grouped: DataFrame, least: float) -> DataFrame:
    """Links ``a``-``b`` that, with the groups known so far, connect all items alike by ``least`` of which one has few shingles.

    Each of two such sets lacks at most a share of 1 - ``least`` of the other's, so the lowest
    shingle that both have is among the first ones of each, up to that share and one more.
    Shingles that only one of the groups ``grouped`` (``item``, ``component``) has are left out, so
    that many copies of one text cost no more than few.
    """

    def starts(batches: Batches) -> Batches:
        for batch in batches:
            sets = [np.frombuffer(few, np.int64) for few in batch.column("few").to_pylist()]
            sets = [few[: int((1 - least) * len(few) + 1e-9) + 1] for few in sets]
            items = np.repeat(np.asarray(batch.column("item")), [len(few) for few in sets])
            yield pa.record_batch({"shingle": np.concatenate([np.empty(0, np.int64), *sets]), "item": items})

    def compare(batches: Batches) -> Batches:
        for batch in whole_groups(batches, "tile"):
            tile = np.asarray(batch.column("tile"))
            bounds = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                group = batch.slice(start, end - start)
                items, block = np.asarray(group.column("item")), np.asarray(group.column("block"))
                sets = [np.frombuffer(few, np.uint64) for few in group.column("few").to_pylist()]
                i, j = _alike_sets(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(few) for few in sets]), len(sets), least)
                once = (block[i] != block[j]) | (group.column("low")[0] == group.column("high")[0])
                a, b = _links(items, i[once], j[once])
                yield pa.record_batch({"a": a, "b": b})

    short = sketches.where("few IS NOT NULL").select("item", "few")
    rows = map_batches(short, starts, "shingle long, item long").join(grouped, "item", "left")
    rows = settle(rows.withColumn("component", F.coalesce("component", "item")))
    sizes = rows.groupBy("shingle").agg(F.count("*").alias("size"), F.min("component").alias("lowest"), F.max("component").alias("highest"))
    rows = settle(rows.join(sizes.where("lowest <> highest").select("shingle", "size"), "shingle"))
    tile = ["tile", "block", "low", "high", "item"]
    tiles = tiled(rows.where(F.col("size") <= TILE_ROWS), "shingle", F.lit(1), "item").select(tile)
    tiles = tiles.union(_rest_tiles(rows.where(F.col("size") > TILE_ROWS).drop("size"))).join(short, "item").select(*tile, "few")
    return map_batches(tiles.repartition("tile").sortWithinPartitions("tile"), compare, "a long, b long")


def _rest_tiles(rows: DataFrame) -> DataFrame:
    """Tiles as of ``tiled`` for the items of each shingle, but for pairs within its largest group.

    Items outside of that group meet each other and, in pairs of parts, the group.
    """
    groups = rows.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    sizes = groups.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all"))
    rows = rows.join(sizes, "shingle").withColumn("is_main", F.col("component") == F.col("main"))
    main, rest = (F.ceil(size / TILE_ROWS) for size in (F.col("most"), F.col("all") - F.col("most")))
    own, others = F.when(F.col("is_main"), main).otherwise(rest), F.when(F.col("is_main"), rest).otherwise(main)
    across = rows.withColumn("part", F.pmod(F.xxhash64("item"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    of_main, of_rest = F.when(F.col("is_main"), F.col("part")).otherwise(F.col("other")), F.when(F.col("is_main"), F.col("other")).otherwise(F.col("part"))
    across = across.withColumn("tile", F.xxhash64("shingle", of_main, of_rest, F.lit("across")))
    across = across.withColumns({"block": F.col("is_main").cast("long"), "low": F.lit(0).cast("long"), "high": F.lit(1).cast("long")})
    columns = ["tile", "block", "low", "high", "item"]
    return across.select(columns).union(tiled(rows.where("NOT is_main"), "shingle", rest, "item").select(columns))


def _exact_links(texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of texts whose shingle sets have a Jaccard similarity of ``least`` or more."""
    hashes, text, done = [], [], 0
    for part in slices(texts):
        h, t = shingles(hashed_words(part))
        hashes.append(h)
        text.append(t + done)
        done += len(part)
    return _alike_sets(np.concatenate(hashes), np.concatenate(text), len(texts), least)


def _alike_sets(every: np.ndarray, text: np.ndarray, texts: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The same for hashes ``every``, each of the text with the number in ``text``."""
    order = np.lexsort((text, every))
    every, text = every[order], text[order]
    new = np.ones(len(every), bool)
    new[1:] = (every[1:] != every[:-1]) | (text[1:] != text[:-1])
    every, text = every[new], text[new]
    sizes = np.bincount(text, minlength=texts).astype(np.float32)
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    count = np.diff(np.append(first, len(every)))
    shared = np.repeat(count, count) > 1
    column = np.repeat(np.cumsum(count > 1) - 1, count)[shared]
    text = text[shared]
    common = np.zeros((texts, texts), np.float32)
    width = max(64, (4 << 20) // max(1, texts))
    bounds = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if start < end:
            present = np.zeros((texts, min(width, int(column[end - 1]) - k * width + 1)), np.float32)
            present[text[start:end], column[start:end] - k * width] = 1
            common += present @ present.T
    union = sizes[:, None] + sizes - common
    i, j = np.nonzero(np.triu(common >= np.float32(least) * union - np.float32(1e-3), 1))
    alike = common[i, j].astype(np.float64) >= least * union[i, j].astype(np.float64) - 1e-9
    return i[alike], j[alike]


def near_copies(documents: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Links all documents whose five-word shingles have a Jaccard similarity of ``least`` or more.

    One row per input row: ``doc_id``, ``n_links`` (other documents linked to it
    directly), ``component_id`` (the lowest id reachable by links) and ``kept``
    (whether that is its own). Documents with the same shingles are compared once
    and counted each. A text of one to four words has one shingle; a text without
    words, or null, has no links. Other columns are ignored; an empty table gives
    an empty result. A repeated id counts for each of its rows.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    most = int(FEW_SHINGLES / least)  # so that a text of few shingles meets the larger ones that are like it
    every = settle(map_batches(rows, lambda batches: _sketches(batches, most), "doc_id long, set_a long, set_b long, tokens binary, brief binary, few binary"))
    distinct = every.where("tokens IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
    sketch = [F.any_value(name).alias(name) for name in ("tokens", "brief", "few")]
    distinct = settle(distinct.agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"), *sketch))
    links = settle(candidate_links(distinct, least))
    grouped = components(links.union(short_links(distinct, settle(components(links)), least)))
    grouped = settle(grouped.union(grouped.select("component", "component").distinct()).join(distinct.select("item", "copies"), "item"))

    texts = rows.join(grouped, F.col("doc_id") == F.col("item")).select("item", "component", "copies", "text").dropDuplicates(["item"])
    texts = settle(texts)
    sizes = texts.groupBy("component").agg(F.count("*").alias("size"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("size") / TILE_ROWS, F.col("bytes") / TILE_BYTES))
    tiles = tiled(texts.join(sizes, "component"), "component", F.greatest(blocks, F.lit(1)), "item")

    def compare(batches: Batches) -> Batches:
        for batch in whole_groups(batches, "tile"):
            tile = np.asarray(batch.column("tile"))
            starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
            for start, end in zip(starts, np.append(starts[1:], len(tile)), strict=True):
                group = batch.slice(start, end - start)
                items, copies, block = (np.asarray(group.column(c)) for c in ("item", "copies", "block"))
                i, j = _exact_links(group.column("text"), least)
                once = (block[i] != block[j]) | (group.column("low")[0] == group.column("high")[0])
                i, j = i[once], j[once]
                links = np.bincount(i, copies[j], len(items)) + np.bincount(j, copies[i], len(items))
                linked = np.flatnonzero(links)
                lowest = lowest_linked(i, j, len(items))
                yield pa.record_batch({"item": items[linked], "other": items[lowest[linked]], "links": links[linked].astype(np.int64)})

    tiles = tiles.select("tile", "block", "low", "high", "item", "copies", "text")
    found = settle(map_batches(tiles.repartition("tile").sortWithinPartitions("tile", "item"), compare, "item long, other long, links long"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("item").alias("a"), F.col("other").alias("b")))
    known = distinct.select("set_a", "set_b", "item", "copies").join(links, "item", "left").join(grouped, "item", "left")
    component = F.coalesce("component", "item", "doc_id")
    return every.drop("tokens", "brief", "few").join(known, ["set_a", "set_b"], "left").select(
        "doc_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
