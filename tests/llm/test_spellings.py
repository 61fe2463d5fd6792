"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from munistat.llm import spellings
from munistat.llm.spellings import spelling_variants, words_of

from .made_up import empty_table, odd_table, table


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, []
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows.append((word, n, len(others)))

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(word, forms[word], root(word), n, m, counts.get(forms[word])) for word, n, m in rows}


def check(spark, words):
    found = [tuple(r) for r in spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(w for w in words if w is not None)


def made_up_words():
    rng = random.Random(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randrange(4, 9)))
        words += [word] * rng.randrange(2, 400)
        for _ in range(6):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcdÿ") + word[at:], word[:at] + "é" + word[at + 1 :]])
            words += [word] * rng.randrange(1, 60)
    return words


def test_forms_and_roots(spark):
    chain = [("aaaaa" + "b" * i, 3 * 2**i) for i in range(9)]
    check(spark, made_up_words() + [w for w, n in chain for _ in range(n)])


def test_many_filters_in_many_passes(spark, monkeypatch):
    monkeypatch.setattr(spellings, "FILTER_WORDS", 20)
    monkeypatch.setattr(spellings, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(spellings, "EDITS_AT_ONCE", 100)
    check(spark, made_up_words())


def test_odd_words(spark):
    long = "x" * 20_000
    check(spark, [None, "", "abc", *["aaaaa", "aaaaaa", long, long + "y", "z" + long, "日本語日本", "日本語日木", "a" * 47, "a" * 48, "a" * 49] * 3])
    assert spelling_variants(words_of(empty_table(spark))).count() == 0


def test_words_of_texts(spark):
    texts = ["Él canta, CANTÓ; x-y 12ab", None, ""]
    found = [(r.doc_id, r.word) for r in words_of(table(spark, texts)).collect()]
    assert sorted(found) == sorted((0, w) for w in ["Él", "canta", "cantÓ", "x", "y", "ab"])
    odd = odd_table(spark)
    want = sum(len(re.findall("[A-Za-zÀ-ÿ]+", r.text or "")) for r in odd.collect())
    assert words_of(odd).count() == want
