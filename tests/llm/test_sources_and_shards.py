"""Mixing and sharding on small tables, against their arithmetic done by hand."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from munistat.llm import mixing
from munistat.llm.mixing import mix, source_targets
from munistat.llm.sharding import shard_evenly

from .made_up import empty_table, odd_table, prose, table


def targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    return {r.source: r.target for r in source_targets(rows, (5, 2, 1), 1.5, 2.0).collect()}


def test_targets_by_weight(spark):
    assert targets(spark, {"b": 400, "a": 900, None: 700}) == pytest.approx({"a": 1800, "b": 800, None: 400})
    assert targets(spark, {"B": 1000, "a": 1000, "É": 1000, None: 1000}) == pytest.approx({"B": 2000, "a": 2000 * 2 / 3, "É": 2000 * 1 / 3, None: 2000})


def test_targets_that_are_never_capped(spark):
    assert targets(spark, {"a": 5000, "b": 2000, "c": 1000}) == pytest.approx({"a": 7500, "b": 3000, "c": 1500})


def check_mix(df, near):
    rows = mix(df).collect()
    want = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0d]+", r.text or ""))) for r in df.select("doc_id", "source", "text").collect()]
    assert Counter(want) == Counter((r.doc_id, r.source, r.size) for r in rows)
    sizes, taken, aims, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        aims[r.source] = r.target
        assert 0 <= r.copies <= 2
    for source, aim in aims.items():
        assert abs(taken[source] - aim) <= max(near * aim, largest[source])
    assert sorted(map(repr, rows)) == sorted(map(repr, mix(df.repartition(5)).collect()))


def test_each_source_comes_near_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 20)
    rng = random.Random(5)
    df = table(spark, [prose(rng, int(rng.paretovariate(1)) * 5) for _ in range(1500)])
    check_mix(df.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("s0")).otherwise(F.col("source"))), 0.001)


def test_mix_of_odd_rows(spark):
    check_mix(odd_table(spark), 0.0)
    assert mix(empty_table(spark)).count() == 0


def shares(rows, shards):
    size, slots = Counter({s: 0 for s in range(shards)}), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    return size


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(20, 200)) for _ in range(2000)]
    copies = [t for t in texts[:100] for _ in range(3)]
    rows = shard_evenly(table(spark, texts + copies + [texts[-1]] * 900), 6).collect()
    size = shares(rows, 6)
    assert len(rows) == 3200 and max(size.values()) < 1.02 * min(size.values())
    places = defaultdict(set)
    for r in rows:
        places[r.doc_id if r.doc_id < 100 else (r.doc_id - 2000) // 3 if 2000 <= r.doc_id < 2300 else None].add(r.shard)
    places.pop(None)
    assert sum(len(p) == 1 for p in places.values()) >= 95


def test_shards_of_odd_rows(spark):
    df = odd_table(spark)
    rows = shard_evenly(df, 3).collect()
    shares(rows, 3)
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in df.collect())
    assert shard_evenly(empty_table(spark), 3).count() == 0
