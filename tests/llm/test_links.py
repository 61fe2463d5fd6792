"""Links between documents and between vectors, against a comparison of all pairs."""

import math
import random

import numpy as np

from munistat.llm import near_copies as near_module
from munistat.llm import vector_links as vector_module
from munistat.llm.components import components
from munistat.llm.near_copies import near_copies
from munistat.llm.vector_links import link_vectors

from .made_up import changed, empty_table, odd_table, prose, table
from .test_words import plain_words


def expected(ids, linked):
    """Rows that all links ``linked(i, j)`` between positions give."""
    n = len(ids)
    near = [[j for j in range(n) if i != j and linked(i, j)] for i in range(n)]
    rows = []
    for i in range(n):
        seen, open_ = {i}, [i]
        while open_:
            more = [j for j in near[open_.pop()] if j not in seen]
            seen.update(more)
            open_ += more
        lowest = min((ids[j] for j in seen if ids[j] is not None), default=None)
        rows.append((ids[i], len(near[i]), lowest, ids[i] == lowest))
    return rows


def word_sets(texts):
    found = []
    for text in texts:
        words = plain_words(text)
        found.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return found


def check_documents(df):
    rows = df.select("doc_id", "text").collect()
    sets = word_sets(r.text for r in rows)

    def linked(i, j):
        return bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])

    want = expected([r.doc_id for r in rows], linked)
    assert sorted(want) == sorted(tuple(r) for r in near_copies(df).collect())


def test_documents_with_changed_words(spark, monkeypatch):
    monkeypatch.setattr(near_module, "BUCKET_ROWS", 16)
    monkeypatch.setattr(near_module, "TILE_ROWS", 64)
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(5, 200)) for _ in range(150)]
    texts += [changed(rng, t, len(t.split()) // 60) for t in texts[:80]] + [changed(rng, t, 1) for t in texts[:80]]
    base = prose(rng, 150)
    texts += [changed(rng, base, rng.randrange(4)) for _ in range(200)] + [texts[3]] * 30
    check_documents(table(spark, texts))


def test_short_documents_at_the_limit(spark):
    rng = random.Random(12)
    base = [prose(rng, rng.randrange(12, 40)) for _ in range(400)]
    cut = [" ".join(t.split()[: -((len(t.split()) - 4) // 5)]) for t in base]
    check_documents(table(spark, base + cut))


def test_crowded_short_documents(spark, monkeypatch):
    monkeypatch.setattr(near_module, "TILE_ROWS", 16)
    rng = random.Random(13)
    base, opening = prose(rng, 60), prose(rng, 9)
    texts = [changed(rng, base, rng.randrange(3)) for _ in range(120)]
    texts += [f"{opening} {prose(rng, rng.randrange(1, 12))}" for _ in range(120)]
    texts += [f"{text} end" for text in texts[100:140]]
    check_documents(table(spark, texts))


def test_runs_reach_the_recall_at_full_depth():
    least, meet = 0.8, 1.0
    for _ in range(near_module.DEPTH):
        meet = 1 - (1 - least * meet) * (1 - (1 / least - 1) * least * meet)
    assert 1 - (1 - meet) ** near_module.runs_for(near_module.RECALL, least) >= near_module.RECALL


def test_odd_documents(spark):
    check_documents(odd_table(spark).where("doc_id IS NOT NULL"))
    unnamed = near_copies(odd_table(spark)).where("doc_id IS NULL").collect()
    assert sorted(map(repr, map(tuple, unnamed))) == ["(None, 0, None, True)", "(None, 4, 8, True)"]
    assert near_copies(empty_table(spark)).count() == 0


def check_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.selectExpr("*", "'other' AS item", "1 AS first", "'x' AS unit")
    width = max(len(v or ()) for _, v in rows)
    unit = []
    for _, v in rows:
        usable = v and None not in v and all(map(math.isfinite, v)) and any(v)
        v = np.array([*v, *[0] * (width - len(v))]) if usable else np.zeros(width)
        v = v / (np.abs(v).max(initial=0) or 1)
        unit.append(v / (np.linalg.norm(v) or 1))
    near = np.array(unit) @ np.array(unit).T >= 0.9
    want = expected([i for i, _ in rows], lambda i, j: near[i, j])
    assert sorted(want) == sorted(tuple(r) for r in link_vectors(df).collect())


def test_vectors_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_module, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 48)) * np.linspace(3, 0.3, 48)
    near = centres[rng.integers(0, 60, 500)] + rng.normal(size=(500, 48)) * 0.4
    rows = np.concatenate([centres, near, near[:40], rng.normal(size=(200, 48))])
    check_vectors(spark, [(int(i), r.tolist()) for i, r in zip(rng.permutation(len(rows)), rows)])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [2.0, 0.0], [1e-300, 0.0], [1e300, 1e299], [-1.0, 0.0]]
    check_vectors(spark, list(enumerate(odd + odd)))
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert link_vectors(nothing).count() == 0


def test_groups_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, i) for i in range(1001, 1300)] + [(5000, 1299), (7, 7), (None, 8)]
    random.Random(9).shuffle(chain)
    found = {r.item: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(2, 201), 1), **dict.fromkeys([*range(1001, 1300), 5000], 1000)}
