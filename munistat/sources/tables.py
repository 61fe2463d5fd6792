"""Input tables of a folder, and a folder of Parquet tables for outputs.

Inputs are Parquet files named after their table (``census_sections``,
``boundaries``, ``provinces``, ``indicator_codes``) in one folder. Outputs are
written as Parquet tables under a *table store*: a folder that must be
readable and writable from every executor (the session's warehouse folder by
default). A table is the folder ``<store>/<name>``, and each content it has had is
a version in a folder of its own there. A version counts from the moment it is
marked as valid, which is one step; a job that breaks off at any point leaves the table as it was.
Versions replaced stay, so that those who still read them can go on; delete old ones at leisure.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CENSUS = "census_sections"
BOUNDARIES = "boundaries"
PROVINCES = "provinces"
INDICATOR_CODES = "indicator_codes"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of ``tables_dir``: ``<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def census_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CENSUS)


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BOUNDARIES)


def provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROVINCES)


def indicator_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INDICATOR_CODES)


class DuplicateKeyError(ValueError):
    """A table that must have a unique key holds a repeated key."""


# Folders of a partitioned table that one task writes at the same time; rows for further ones are sorted first.
OPEN_FOLDERS = 32

# A file of this name in a version's folder makes the version valid.
VALID = "_VALID"


@dataclass(frozen=True)
class TableStore:
    """A folder of Parquet tables, one sub-folder per table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _versions(self, spark: SparkSession, name: str) -> list[str]:
        """Folders of the valid versions, the oldest first."""
        found = _hadoop_path(spark, f"{self.path(name)}/v*/{VALID}")
        marks = _file_system(spark, found).globStatus(found) or []
        return sorted(f"{self.path(name)}/{m.getPath().getParent().getName()}" for m in marks)

    def folder(self, spark: SparkSession, name: str) -> str:
        """The folder of the table's present version."""
        versions = self._versions(spark, name)
        if not versions:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return versions[-1]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.folder(spark, name))

    def name_in_sql(self, spark: SparkSession, name: str) -> None:
        """Makes the stored table's present version known to SQL statements by its name; a temporary view of that name goes."""
        folder = self.folder(spark, name)
        spark.catalog.dropTempView(name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` USING parquet LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)

    def _write_version(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> str:
        """The folder of a new version, not yet valid, that sorts behind all others."""
        last = max((int(v.rsplit("/v", 1)[1].split("-")[0]) for v in self._versions(df.sparkSession, name)), default=0)
        folder = f"{self.path(name)}/v{last + 1:09d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        return folder

    def append(self, df: DataFrame, name: str) -> None:
        """Adds the rows, creating the table when absent. Nothing is deduplicated."""
        if self._versions(df.sparkSession, name):
            df.write.mode("append").parquet(self.folder(df.sparkSession, name))
        else:
            self.overwrite(df, name)

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replaces the table's content with the rows of ``df``."""
        _mark_valid(df.sparkSession, self._write_version(df, name, partition_by))

    def create(self, df: DataFrame, name: str) -> None:
        """Writes a new table; an existing one is an error."""
        if self._versions(df.sparkSession, name):
            raise FileExistsError(f"table {name} exists")
        self.overwrite(df, name)

    def replace_validated(self, df: DataFrame, name: str, key: str, overwrite: bool = True) -> None:
        """Writes ``df`` as table ``name`` only if ``key`` is unique among non-NULL values.

        The rows are written once, as a new version. The key is checked on them
        (reading only the key column), and only then does the version become valid;
        otherwise the table stays as it was and :class:`DuplicateKeyError` is raised. With
        ``overwrite=False`` an existing table is an error.
        """
        spark = df.sparkSession
        if not overwrite and self._versions(spark, name):
            raise FileExistsError(f"table {name} exists")
        folder = self._write_version(df, name, ())
        counted = spark.read.parquet(folder).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = counted.where("n > 1").limit(5).collect()
        if repeated:
            _remove_own_folder(spark, folder)
            shown = ", ".join(f"{r[key]} ({r['n']} rows)" for r in repeated)
            raise DuplicateKeyError(f"table {name} would repeat {key}: {shown}")
        _mark_valid(spark, folder)


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, hadoop_path):
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark_valid(spark: SparkSession, folder: str) -> None:
    mark = _hadoop_path(spark, f"{folder}/{VALID}")
    _file_system(spark, mark).create(mark, False).close()


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes the folder of a version that this process has just written, through the path's own file system."""
    hadoop_path = _hadoop_path(spark, path)
    _file_system(spark, hadoop_path).delete(hadoop_path, True)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write up to ``OPEN_FOLDERS`` partition folders at once.

    Otherwise a task first sorts all its rows by folder, and spills those that do not fit its memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def default_store(spark: SparkSession, database: str = "munistat") -> TableStore:
    """Tables under the session's warehouse folder, in ``<warehouse>/<database>.db``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:") :]
    return TableStore(f"{warehouse.rstrip('/')}/{database}.db")


def as_store(spark: SparkSession, store: TableStore | str | None) -> TableStore:
    if store is None:
        return default_store(spark)
    if isinstance(store, str):
        return TableStore(store)
    return store
