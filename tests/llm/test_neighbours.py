"""Nearest vectors against a comparison with all of them."""

import numpy as np

from munistat.llm import neighbours
from munistat.llm.neighbours import nearest_vectors


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'other' AS item", "1 AS rank", "'x' AS shard", "2 AS score")


def expected(rows, asked, k):
    """The nearest rows by exact distance, ties by id."""
    width = max((len(v or ()) for _, v in rows), default=0)
    usable = [(i, np.array([*v, *[0] * (width - len(v))], float)) for i, v in rows if i is not None and v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    found = {}
    for query, point in usable:
        if query % asked == 0:
            found[query] = sorted((float(np.linalg.norm(v / 1e200 - point / 1e200) * 1e200 if np.abs(v - point).max() > 1e100 else np.linalg.norm(v - point)), i) for i, v in usable if i != query)[:k]
    return found


def search(df, asked, k):
    found = {}
    for r in nearest_vectors(df, f"vec_id % {asked} = 0", k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_over_shards_with_copies_and_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERIES_A_TASK", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    vectors = np.concatenate([centres[rng.integers(0, 30, 1200)] + rng.normal(size=(1200, 32)) * 0.3, rng.normal(size=(500, 32)), centres[0] + rng.normal(size=(600, 32)) * 1e-3])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 400, 0)])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    want, got = expected(rows, 20, 10), search(table(spark, rows), 20, 10)
    assert got.keys() == want.keys() and all(len(got[q]) == 10 for q in want)
    scores = {i: np.array(v) for i, v in rows}
    assert all(np.isclose(s, np.linalg.norm(scores[q] - scores[i]), rtol=1e-12) for q in got for s, i in got[q])
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in want]) >= 0.97


def test_small_tables_are_exact(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.5], [0.0, 3.0], [1.0, -0.0], [-1.0, 0.0]]
    rows = list(enumerate(odd)) + [(None, [1.0])]
    assert search(table(spark, rows), 1, 4) == expected(rows, 1, 4)
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 1e300]), (3, [1e300, 2e299])]
    got, want = search(table(spark, rows), 1, 10), expected(rows, 1, 10)
    assert {q: [i for _, i in r] for q, r in got.items()} == {q: [i for _, i in r] for q, r in want.items()}
    assert np.allclose([s / 1e300 for r in got.values() for s, _ in r], [s / 1e300 for r in want.values() for s, _ in r])


def test_nothing_to_find(spark):
    assert search(table(spark, []), 1, 3) == {}
    assert search(table(spark, [(5, [1.0, 2.0])]), 1, 3) == {}
    assert search(table(spark, [(5, None)]), 1, 3) == {}
