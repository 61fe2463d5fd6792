"""Documents as token ids in binary files, with document boundaries in Elias-Fano code.

A shard is two files. ``NAME.ids`` holds the ids of its documents one after
the other, little-endian, two bytes each where the vocabulary allows it.
``NAME.index`` holds a JSON header line, then the document ids and the position
behind each document as two Elias-Fano sequences: about two bits for each
document more than the number of low bits, instead of eight bytes each.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches
from munistat.llm.tokens import text_encoder

BLOCK_BYTES = 64
READ_IDS = 4 << 20
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1, dtype=np.int64)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``count`` integers from 0, each found without decoding the rest.

    ``low`` packs the lowest ``width`` bits of every value. ``high`` has bit
    ``(value >> width) + i`` set for value i, and ``ranks`` counts the bits set
    before each block of 64 bytes, which is what ``select`` searches.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros((int(places[-1]) // 8 + 1 if count else 0), np.uint8)
        np.bitwise_or.at(high, places >> 3, (1 << (places & 7)).astype(np.uint8))
        return cls.of(count, width, np.packbits(bits.astype(np.uint8), bitorder="little"), high)

    @classmethod
    def of(cls, count: int, width: int, low: np.ndarray, high: np.ndarray) -> EliasFano:
        blocks = np.add.reduceat(_ONES[high], np.arange(0, len(high), BLOCK_BYTES)) if len(high) else np.empty(0, np.int64)
        return cls(count, width, low, high, np.concatenate([[0], np.cumsum(blocks)]))

    def select(self, i: int) -> int:
        """Value ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.ranks, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES], bitorder="little")
        place = block * BLOCK_BYTES * 8 + int(np.flatnonzero(bits)[i - self.ranks[block]])
        first = i * self.width
        low = int.from_bytes(self.low[first >> 3 : (first + self.width + 7) >> 3].tobytes(), "little") >> (first & 7)
        return (place - i) << self.width | low & (1 << self.width) - 1

    def decode(self) -> np.ndarray:
        """All values in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return (places << self.width) + bits @ (1 << np.arange(self.width, dtype=np.int64))

    def header(self) -> list[int]:
        return [self.count, self.width, len(self.low), len(self.high)]

    def tobytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()


def _read_index(data: bytes) -> tuple[dict, list[EliasFano]]:
    end = data.index(b"\n") + 1
    header, at, sequences = json.loads(data[:end]), end, []
    for count, width, low, high in header["sequences"]:
        parts = np.frombuffer(data, np.uint8, low + high, at)
        sequences.append(EliasFano.of(count, width, parts[:low], parts[low:]))
        at += low + high
    return header, sequences


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes whole texts, appends ``end_id`` to each, and writes them in ascending order of id.

    ``folder`` is a path or URI that every executor reaches. Returns one row per
    shard in order: ``shard``, ``path``, ``documents``, ``ids``. A null text is
    empty; rows with a null id come first, rows with equal ids in order of text.
    Other columns are ignored. An empty table writes no shard.
    """

    def write(batches: Batches) -> Batches:
        encoder = text_encoder(tokenizer_path)
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{task.partitionId():08d}"
        attempt = f"{name}.{task.taskAttemptId()}"
        end = np.array([end_id], encoder.dtype).tobytes()
        sizes, ids, nulls = [], [], 0
        store.create_dir(root)
        with store.open_output_stream(f"{attempt}.ids") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    nulls += part.column(0).null_count
                    ids.append(np.asarray(part.column(0).drop_null(), np.int64))
                    for value in part.column(1):
                        encoded = encoder.encode(value.as_py())
                        sizes.append(len(encoded) + 1)
                        out.write(encoded.tobytes() + end)
        if not sizes:
            store.delete_file(f"{attempt}.ids")
            return
        known = np.concatenate(ids)
        base = int(known[0]) if len(known) else 0
        sequences = [EliasFano.encode((known - base).astype(np.uint64)), EliasFano.encode(np.cumsum(sizes))]
        header = {"dtype": encoder.dtype.str, "first_id": base, "null_ids": nulls, "sequences": [s.header() for s in sequences]}
        with store.open_output_stream(f"{attempt}.index") as out:
            out.write(json.dumps(header).encode() + b"\n" + b"".join(s.tobytes() for s in sequences))
        for kind in ("ids", "index"):
            store.move(f"{attempt}.{kind}", f"{name}.{kind}")
        yield pa.record_batch({"shard": [task.partitionId()], "path": [f"{folder}/{task.partitionId():08d}"], "documents": [len(sizes)], "ids": [sum(sizes)]})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = map_batches(ordered, write, "shard long, path string, documents long, ids long").collect()
    return documents.sparkSession.createDataFrame(sorted(shards), "shard long, path string, documents long, ids long")


def read_token_files(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary, four little-endian bytes for each id. ``shards`` is what
    :func:`write_token_files` returned, a row for each file.
    """

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist(), strict=True):
                store, root = fs.FileSystem.from_uri(path)
                with store.open_input_stream(f"{root}.index") as file:
                    header, (known, ends) = _read_index(file.read())
                doc_ids = [None] * header["null_ids"] + (known.decode() + header["first_id"]).tolist()
                bounds = np.concatenate([[0], ends.decode()])
                dtype = np.dtype(header["dtype"])
                at = 0
                with store.open_input_stream(f"{root}.ids") as file:
                    while at < len(doc_ids):
                        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + READ_IDS, "right")) - 1)
                        data = np.frombuffer(file.read(int(bounds[to] - bounds[at]) * dtype.itemsize), dtype).astype("<u4").tobytes()
                        offsets = ((bounds[at : to + 1] - bounds[at]) * 4).astype(np.int32)
                        ids = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                        yield pa.record_batch(
                            [pa.array(doc_ids[at:to], pa.int64()), pa.array(bounds[at:to] + base), pa.array(np.diff(bounds[at : to + 1])), ids],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )
                        at = to

    rows, base = [], 0
    for shard in shards.orderBy("shard").collect():
        rows.append((shard.path, base))
        base += shard.ids
    files = spark.createDataFrame(rows, "path string, base long").repartition(max(1, len(rows)))
    return map_batches(files, read, "doc_id long, start long, n_tokens long, ids binary")
