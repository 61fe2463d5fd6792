"""Intermediate tables on storage that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """A new folder path that every executor can reach.

    It lies in the folder that ``spark.checkpoint.dir`` names, or in the
    warehouse where that setting is absent. Spark's file system layer deletes
    it when the application ends.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def settle(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in a scratch folder, and read from there.

    Later steps then neither compute it again nor depend on shuffle files of
    executors that may be lost.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
