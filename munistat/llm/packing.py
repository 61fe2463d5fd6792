"""Packing whole corpora into training sequences of related documents.

Each document becomes a hashed word-count vector, projected to four dimensions
and placed on a Hilbert curve. Documents in order of their places fill one
sequence after another, so that neighbours in a sequence resemble each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, slices
from munistat.llm.tokens import text_encoder
from munistat.llm.words import hashed_words

VECTOR_SIZE = 4096
DIMENSIONS, BITS = 4, 15
_DIRECTIONS = np.random.default_rng(0).uniform(-1, 1, (DIMENSIONS, VECTOR_SIZE))


def hilbert_places(points: np.ndarray) -> np.ndarray:
    """Places on the Hilbert curve of integer points, a column each, with ``BITS`` bits in each dimension."""
    x = points.astype(np.int64).copy()
    for bit in range(BITS - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            inverted = (axis >> bit & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(inverted, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(BITS - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    places = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for axis in x:
            places = places << 1 | axis >> bit & 1
    return places


def curve_places(texts: pa.Array) -> np.ndarray:
    """The place on the curve of each text. Texts without words share one."""
    found = []
    for part in slices(texts):
        words = hashed_words(part)
        counts = np.diff(words.first)
        text = np.repeat(np.arange(len(part)), counts)
        bucket = (words.hashes % np.uint64(VECTOR_SIZE)).astype(np.int64)
        sums = np.stack([np.bincount(text, direction[bucket], len(part)) for direction in _DIRECTIONS])
        found.append(sums / np.maximum(counts, 1))
    if not found:
        return np.empty(0, np.int64)
    return hilbert_places(np.clip((np.concatenate(found, 1) + 1) * 2 ** (BITS - 1), 0, 2**BITS - 1))


def pack(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cuts all documents into pieces that fill sequences of ``sequence_tokens`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens`` (ids of its document, ``end_id`` included),
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (binary, four
    little-endian bytes each). Only the last sequence of each task can be short.
    A null text is empty and still has its end id. Repeated rows are packed as
    often as they occur. Other columns are ignored; an empty table gives no piece.
    """

    def place(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(curve_places(batch.column("text")))], names=["doc_id", "text", "place"])

    def fill(batches: Batches) -> Batches:
        encoder = text_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype)
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(first, 256)
                for doc, value in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = np.concatenate([encoder.encode(value.as_py()), end]).astype("<u4")
                    start = 0
                    while start < len(ids):
                        length = min(sequence_tokens - offset, len(ids) - start)
                        rows.append((doc, start, length, len(ids), sequence, offset, ids[start : start + length].tobytes()))
                        start += length
                        offset += length
                        if offset == sequence_tokens:
                            sequence, offset = sequence + 1, 0
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    placed = map_batches(rows, place, "doc_id long, text string, place long")
    along = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "text")
    return map_batches(along, fill, ", ".join(f"{n} long" for n in names[:-1]) + ", ids binary")
