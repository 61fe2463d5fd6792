"""Connected groups among links, for tasks and for whole tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import settle


def lowest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` items, the lowest item that links ``a[i]``-``b[i]`` connect it with."""
    lowest = np.arange(count)
    while True:
        before = lowest.copy()
        least = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, lowest[a], least)
        np.minimum.at(lowest, lowest[b], least)
        lowest = lowest[lowest]
        if np.array_equal(before, lowest):
            return lowest


def _is_settled(links: DataFrame) -> bool:
    """Whether every item has one link, to an item that has none of its own."""
    repeated = links.groupBy("item").count().where("count > 1")
    further = links.join(links.select(F.col("item").alias("lowest")), "lowest", "left_semi")
    return repeated.isEmpty() and further.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The connected groups of a table of links ``a``-``b``.

    Returns ``item`` and ``component``, the lowest item of its group, for every
    item but the lowest ones. Each round links all higher neighbours of an item,
    then all lower ones, to the lowest, which halves distances without
    gathering the neighbours of one item in one place. Links with a null or to
    the item itself count for nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("lowest"))
    links = settle(links.distinct())
    while not _is_settled(links):
        both = links.union(links.select("lowest", "item")).toDF("item", "other")
        nearest = both.groupBy("item").agg(F.min("other").alias("least")).withColumn("least", F.least("item", "least"))
        higher = both.where("other > item").join(nearest, "item").select(F.col("other").alias("item"), F.col("least").alias("other"))
        higher = settle(higher.distinct())
        nearest = higher.groupBy("item").agg(F.min("other").alias("least"))
        lower = higher.join(nearest, "item").where("other <> least").select(F.col("other").alias("item"), F.col("least").alias("lowest"))
        links = settle(lower.union(nearest).distinct())
    return links.withColumnRenamed("lowest", "component")
