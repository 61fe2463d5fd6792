"""Exact deduplication against a dictionary of whole texts."""

import hashlib
import random
from collections import defaultdict

from munistat.llm import exact_copies as module
from munistat.llm.exact_copies import exact_copies

from .made_up import empty_table, odd_table, prose, table


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def check(df):
    rows = df.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[ascii_lower(r.text)].append(r.doc_id)
    want = []
    for r in rows:
        ids = groups[ascii_lower(r.text)]
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(ascii_lower(r.text).encode()).hexdigest()
        want.append((r.doc_id, keep, len(ids), r.doc_id == keep, sha))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in exact_copies(df).collect())


def test_copies_of_whole_texts(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(150)]
    check(table(spark, texts + [t.upper() for t in texts[:50]] + texts[:20] + [texts[0]] * 200 + ["É", "é"]))


def test_odd_and_missing_rows(spark):
    check(odd_table(spark))
    assert exact_copies(empty_table(spark)).count() == 0


def test_tables_that_do_not_fit_are_partitioned_again(monkeypatch, tmp_path):
    monkeypatch.setattr(module, "TABLE_BYTES", 20_000)
    rng = random.Random(2)
    texts = [prose(rng, 20) for _ in range(2000)] * 2
    rows = [(int(hashlib.sha256(t.encode()).hexdigest()[:15], 16), t, t, i, 1) for i, t in enumerate(texts)]
    found = [r for b in module._grace(iter(rows), 0, str(tmp_path)) for r in b.to_pylist()]
    assert len(found) == 2000 and {r["rows"] for r in found} == {2}
    assert {r["text"]: r["keep_id"] for r in found} == {t: i for i, t in enumerate(texts)}
    assert not list(tmp_path.iterdir())
