"""Polygon Shapefile layers, plain or inside ZIP archives, as a Spark data source.

A layer is a ``.shp`` (shapes), ``.shx`` (record offsets) and ``.dbf``
(attributes) file with the same stem, optionally with a ``.cpg`` naming the
text encoding. The driver lists the layers and reads only file headers; each
input partition is a range of records of one layer, located through the
``.shx`` offsets, so a large layer is read by several tasks in parallel.
Every task yields Arrow record batches of attributes plus a MultiPolygon
geometry column ``geom`` of type ``array<array<array<struct<x,y>>>>``.

Shapefile polygons store a flat list of rings; clockwise rings are shells and
counter-clockwise rings are holes. Each hole is given to the smallest shell
that contains it (a hole with no container becomes a shell of its own), and
every part is written shell first, then its holes, in record order. Single
polygons are therefore always promoted to one-part MultiPolygons. A null shape
gives a NULL geometry; records whose ``.dbf`` row is marked deleted are skipped
together with their shape, so later rows stay aligned.

Options:

``path``
    ZIP archives, ``.shp`` files or folders, separated by commas.
``layerPattern``
    Regular expression a layer's path (inside the archive or folder, without
    extension) must match in full; default: every layer.
``folderColumn``
    Name of an added column holding the name of the layer's parent folder
    (for example the vintage date of a yearly layer).
``encoding``
    Attribute text encoding; default the layer's ``.cpg``, else ISO-8859-1.
``recordsPerPartition``
    Records per input partition (default 50000).
"""

from __future__ import annotations

import os
import re
import struct
import zipfile
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from munistat.functions.geometry import MULTIPOLYGON
from munistat.sources.zip_csv import open_binary

FORMAT = "shapefile"

# Shape type codes of the Shapefile format: null shape, and the polygon types read as XY.
SHAPE_NULL = 0
POLYGON_TYPES = (5, 15, 25)

# Encoding of attribute text when neither an option nor a .cpg file names one.
DEFAULT_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class LayerPartition(InputPartition):
    """Records ``[start, stop)`` of the layer ``stem`` (path without extension) in ``container``."""

    container: str
    stem: str
    start: int
    stop: int


class _Layer:
    """Opens the files of one layer, inside a ZIP or in a folder."""

    def __init__(self, container: str, stem: str):
        self.container = container
        self.stem = stem
        self._zip = None
        self._file = None
        if container.lower().endswith(".zip"):
            self._file = open_binary(container)
            self._zip = zipfile.ZipFile(self._file)
            self._names = {n.lower(): n for n in self._zip.namelist()}

    def open(self, ext: str):
        if self._zip is not None:
            name = self._names.get((self.stem + ext).lower())
            if name is None:
                raise FileNotFoundError(f"{self.container} lacks {self.stem}{ext}")
            return self._zip.open(name)
        return open_binary(os.path.join(self.container, self.stem + ext))

    def exists(self, ext: str) -> bool:
        if self._zip is not None:
            return (self.stem + ext).lower() in self._names
        try:
            with open_binary(os.path.join(self.container, self.stem + ext)):
                return True
        except FileNotFoundError:
            return False

    def close(self):
        if self._zip is not None:
            self._zip.close()
            self._file.close()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()


def _read_exact(f, n: int) -> bytes:
    data = f.read(n)
    if len(data) != n:
        raise EOFError(f"truncated layer file: wanted {n} bytes, got {len(data)}")
    return data


def list_layers(path: str, pattern: str | None) -> list[tuple[str, str]]:
    """(container, stem) pairs of every matching layer under the given paths."""
    matcher = re.compile(pattern) if pattern else None
    out: list[tuple[str, str]] = []
    for p in (s.strip() for s in path.split(",")):
        if not p:
            continue
        if p.lower().endswith(".zip"):
            with open_binary(p) as f, zipfile.ZipFile(f) as z:
                stems = sorted(n[:-4] for n in z.namelist() if n.lower().endswith(".shp"))
            out.extend((p, s) for s in stems if matcher is None or matcher.fullmatch(s))
        elif p.lower().endswith(".shp"):
            out.append((os.path.dirname(p), os.path.basename(p)[:-4]))
        else:
            for folder, _dirs, files in sorted(os.walk(p)):
                for name in sorted(files):
                    if name.lower().endswith(".shp"):
                        stem = os.path.relpath(os.path.join(folder, name[:-4]), p)
                        if matcher is None or matcher.fullmatch(stem):
                            out.append((p, stem))
    if not out:
        raise FileNotFoundError(f"no Shapefile layer found in {path}")
    return out


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int

    def spark_type(self):
        if self.kind == "N" and self.decimals == 0 and self.length <= 18:
            return LongType()
        if self.kind in ("N", "F"):
            return DoubleType()
        if self.kind == "L":
            return BooleanType()
        return StringType()


def read_dbf_header(f) -> tuple[int, int, int, list[DbfField]]:
    """(record count, header length, record length, fields) of a dBase table."""
    head = _read_exact(f, 32)
    count, header_len, record_len = struct.unpack_from("<IHH", head, 4)
    fields = []
    raw = _read_exact(f, header_len - 32)
    for i in range(0, len(raw) - 1, 32):
        if raw[i] == 0x0D:
            break
        name = raw[i : i + 11].split(b"\x00", 1)[0].decode("ascii").strip()
        kind = chr(raw[i + 11])
        length, decimals = raw[i + 16], raw[i + 17]
        fields.append(DbfField(name.lower(), kind, length, decimals))
    return count, header_len, record_len, fields


def layer_encoding(layer: _Layer, override: str | None) -> str:
    if override:
        return override
    if layer.exists(".cpg"):
        with layer.open(".cpg") as f:
            name = f.read().decode("ascii", "replace").strip()
        if name:
            return name
    return DEFAULT_ENCODING


def _text(raw: bytes, encoding: str) -> str | None:
    """A character field: cut at the first NUL byte when padded with NULs, else right-trimmed of spaces."""
    if b"\x00" in raw:
        return raw.split(b"\x00", 1)[0].decode(encoding)
    stripped = raw.rstrip(b" ")
    return stripped.decode(encoding) if stripped else None


def _value(field: DbfField, raw: bytes, encoding: str):
    if field.kind == "C":
        return _text(raw, encoding)
    text = raw.decode("ascii", "replace").strip().strip("\x00")
    if not text or set(text) <= {"*", "?"}:
        return None
    if field.kind == "L":
        return text.upper() in ("Y", "T")
    if field.kind in ("N", "F"):
        if field.spark_type() == LongType():
            return int(float(text)) if ("." in text or "e" in text.lower()) else int(text)
        return float(text)
    return text


def _signed_area(xy: np.ndarray) -> float:
    if len(xy) < 3:
        return 0.0
    x = xy[:, 0] - xy[0, 0]
    y = xy[:, 1] - xy[0, 1]
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2.0)


def _contains(ring: np.ndarray, x: float, y: float) -> bool:
    """Even-odd ray test of a point against a closed ring."""
    x0, y0 = ring[:-1, 0], ring[:-1, 1]
    x1, y1 = ring[1:, 0], ring[1:, 1]
    crosses = (y0 > y) != (y1 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        at = x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(crosses & (x < at)) % 2)


def assemble_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Groups a record's flat ring list into parts: clockwise shells with the holes they contain."""
    areas = [_signed_area(r) for r in rings]
    shells = [i for i, a in enumerate(areas) if a < 0]
    holes = [i for i, a in enumerate(areas) if a >= 0]
    owner: dict[int, list[int]] = {i: [] for i in shells}
    orphans = []
    for h in holes:
        ring = rings[h]
        probe = ring[0] if len(ring) < 2 else (ring[0] + ring[1]) / 2.0
        best, best_area = None, None
        for s in shells:
            if _contains(rings[s], float(probe[0]), float(probe[1])) or _contains(rings[s], float(ring[0][0]), float(ring[0][1])):
                a = -areas[s]
                if best is None or a < best_area:
                    best, best_area = s, a
        if best is None:
            orphans.append(h)
        else:
            owner[best].append(h)
    order = sorted(shells + orphans)
    parts = []
    for i in order:
        parts.append([rings[i]] + [rings[h] for h in owner.get(i, [])])
    return parts


def parse_shape(content: bytes) -> list[list[np.ndarray]] | None:
    """Parts of one shape record's content, or None for a null shape."""
    kind = struct.unpack_from("<i", content, 0)[0]
    if kind == SHAPE_NULL:
        return None
    if kind not in POLYGON_TYPES:
        raise ValueError(f"shape type {kind} is not a polygon")
    n_parts, n_points = struct.unpack_from("<2i", content, 36)
    starts = np.frombuffer(content, "<i4", n_parts, 44)
    pts = np.frombuffer(content, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
    bounds = list(starts) + [n_points]
    rings = [pts[bounds[i] : bounds[i + 1]] for i in range(n_parts)]
    return assemble_parts([r for r in rings if len(r)])


def geometry_array(geoms: list):
    """An Arrow MultiPolygon column from parsed parts (None for null shapes)."""
    import pyarrow as pa

    xs, ys = [], []
    ring_off, part_off, geom_off = [0], [0], [0]
    valid = []
    for parts in geoms:
        if parts is None:
            valid.append(False)
            geom_off.append(geom_off[-1])
            continue
        valid.append(True)
        for part in parts:
            for ring in part:
                xs.append(ring[:, 0])
                ys.append(ring[:, 1])
                ring_off.append(ring_off[-1] + len(ring))
            part_off.append(part_off[-1] + len(part))
        geom_off.append(geom_off[-1] + len(parts))
    x = np.concatenate(xs) if xs else np.zeros(0)
    y = np.concatenate(ys) if ys else np.zeros(0)
    points = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), points)
    parts = pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), rings)
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(geom_off, pa.int32()), parts, mask=mask)


# Geometry bytes of a layer file after which a batch of records is handed on.
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class _Options:
    path: str
    pattern: str | None
    folder_column: str | None
    encoding: str | None
    per_partition: int

    @staticmethod
    def parse(options: dict) -> "_Options":
        if not options.get("path"):
            raise ValueError("the shapefile source needs a path option")
        return _Options(
            path=options["path"],
            pattern=options.get("layerPattern") or None,
            folder_column=options.get("folderColumn") or None,
            encoding=options.get("encoding") or None,
            per_partition=int(options.get("recordsPerPartition", "50000")),
        )


def _record_count(layer: _Layer) -> int:
    with layer.open(".shx") as f:
        head = _read_exact(f, 100)
    words = struct.unpack_from(">i", head, 24)[0]
    return (words * 2 - 100) // 8


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile")``: polygon layers with attributes and MultiPolygon geometry."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        opts = _Options.parse(self.options)
        found: dict[str, StructField] = {}
        for container, stem in list_layers(opts.path, opts.pattern):
            with _Layer(container, stem) as layer, layer.open(".dbf") as f:
                _n, _h, _r, fields = read_dbf_header(f)
            for fd in fields:
                found.setdefault(fd.name, StructField(fd.name, fd.spark_type(), True))
        out = list(found.values())
        if opts.folder_column:
            out.insert(1 if out else 0, StructField(opts.folder_column, StringType(), True))
        return StructType(out + [StructField("geom", MULTIPOLYGON, True)])

    def reader(self, schema: StructType) -> "ShapefileReader":
        return ShapefileReader(_Options.parse(self.options), schema)


class ShapefileReader(DataSourceReader):
    def __init__(self, opts: _Options, schema: StructType):
        self.opts = opts
        self.schema = schema

    def partitions(self) -> list[LayerPartition]:
        parts = []
        for container, stem in list_layers(self.opts.path, self.opts.pattern):
            with _Layer(container, stem) as layer:
                n = _record_count(layer)
            step = max(1, self.opts.per_partition)
            for start in range(0, max(n, 1), step):
                parts.append(LayerPartition(container, stem, start, min(n, start + step)))
        return parts

    def read(self, partition: LayerPartition):
        import pyarrow as pa

        opts = self.opts
        if partition.stop <= partition.start:
            return
        with _Layer(partition.container, partition.stem) as layer:
            encoding = layer_encoding(layer, opts.encoding)
            with layer.open(".shx") as shx:
                shx.seek(100 + 8 * partition.start)
                index = np.frombuffer(_read_exact(shx, 8 * (partition.stop - partition.start)), ">i4").reshape(-1, 2)
            with layer.open(".dbf") as dbf:
                count, header_len, record_len, fields = read_dbf_header(dbf)
                if count < partition.stop:
                    raise ValueError(f"{partition.stem}.dbf has {count} rows but the shapes need {partition.stop}")
                dbf.seek(header_len + record_len * partition.start)
                rows = _read_exact(dbf, record_len * (partition.stop - partition.start))
            folder = os.path.basename(os.path.dirname(partition.stem))
            names = [f.name for f in self.schema.fields]
            by_name = {fd.name: fd for fd in fields}
            columns: dict[str, list] = {fd.name: [] for fd in fields}
            geoms: list = []

            def batch() -> pa.RecordBatch:
                arrays, n = [], len(geoms)
                for f in self.schema.fields:
                    kind = {LongType(): pa.int64(), DoubleType(): pa.float64(), BooleanType(): pa.bool_()}.get(f.dataType, pa.string())
                    if f.name == "geom":
                        arrays.append(geometry_array(geoms))
                    elif f.name == opts.folder_column:
                        arrays.append(pa.array([folder] * n, pa.string()))
                    elif f.name in by_name:
                        arrays.append(pa.array(columns[f.name], kind))
                    else:
                        arrays.append(pa.nulls(n, kind))
                for values in (geoms, *columns.values()):
                    values.clear()
                return pa.RecordBatch.from_arrays(arrays, names=names)

            with layer.open(".shp") as shp:
                held = 0
                for i, (offset, words) in enumerate(index):
                    row = rows[i * record_len : (i + 1) * record_len]
                    if row[:1] == b"*":
                        continue
                    shp.seek(int(offset) * 2)
                    header = _read_exact(shp, 8)
                    length = struct.unpack(">2i", header)[1] * 2
                    geoms.append(parse_shape(_read_exact(shp, length)))
                    pos = 1
                    for fd in fields:
                        columns[fd.name].append(_value(fd, row[pos : pos + fd.length], encoding))
                        pos += fd.length
                    held += length
                    if held > BATCH_BYTES:
                        yield batch()
                        held = 0
            if geoms:
                yield batch()


# Longest field name a dBase table can hold.
DBF_NAME_LENGTH = 10


def restore_long_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Renames fields whose name was cut to the dBase limit back to the given long names.

    A column named like the first ten characters of one of ``names`` (and not
    already a full name) takes that name; other columns are kept as they are.
    """
    renames = {}
    for long_name in names:
        short = long_name[:DBF_NAME_LENGTH]
        if long_name not in df.columns and short in df.columns and short != long_name:
            renames[short] = long_name
    return df.withColumnsRenamed(renames) if renames else df


def register(spark: SparkSession) -> None:
    """Registers the ``shapefile`` format with the session (idempotent)."""
    from munistat.sources.workers import ship_package

    ship_package(spark)
    spark.dataSource.register(ShapefileDataSource)


def read_shapefile(
    spark: SparkSession,
    path: str,
    layer_pattern: str | None = None,
    folder_column: str | None = None,
    encoding: str | None = None,
    records_per_partition: int | None = None,
) -> DataFrame:
    """Reads polygon Shapefile layers (plain or zipped) with attributes and a MultiPolygon ``geom``."""
    register(spark)
    reader = spark.read.format(FORMAT).option("path", path)
    if layer_pattern:
        reader = reader.option("layerPattern", layer_pattern)
    if folder_column:
        reader = reader.option("folderColumn", folder_column)
    if encoding:
        reader = reader.option("encoding", encoding)
    if records_per_partition:
        reader = reader.option("recordsPerPartition", str(records_per_partition))
    return reader.load()
