"""Hashed words and shingles against words found by a regular expression."""

import random
import re

import numpy as np
import pyarrow as pa

from munistat.llm.batches import slices
from munistat.llm.languages import trigram_counts
from munistat.llm.words import hashed_words, shingles


def plain_words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lowered)


def made_up_texts(count):
    rng = random.Random(4)
    parts = ["Ab", "ab", "é", "ÉÉ", " ", "  ", ".", "\n", "12", "word", "-"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) if i % 7 else None for i in range(count)]


def test_words_hash_alike_wherever_they_stand():
    texts = made_up_texts(600)
    hash_of, word_of = {}, {}
    array = pa.array([*texts, *texts]).slice(5, 900)
    expected = [*texts, *texts][5:905]
    at = 0
    for part in slices(array, 500):
        words = hashed_words(part)
        for i in range(len(part)):
            found = words.hashes[words.first[i] : words.first[i + 1]].tolist()
            plain = plain_words(expected[at])
            assert len(found) == len(plain)
            for h, w in zip(found, plain, strict=True):
                assert hash_of.setdefault(w, h) == h and word_of.setdefault(h, w) == w
            at += 1
    assert at == 900


def test_positions_are_bytes_of_the_text_itself():
    texts = ["Hé, a", "", None, "x yy"]
    words = hashed_words(pa.array(texts))
    found = [texts[i].encode()[s:e].decode() for i in (0, 3) for s, e in zip(words.start[words.first[i] : words.first[i + 1]], words.end[words.first[i] : words.first[i + 1]], strict=True)]
    assert found == ["Hé", "a", "x", "yy"]


def test_shingles_of_short_and_empty_texts():
    hashes, text = shingles(hashed_words(pa.array(["a b c d e f", "a", "", None, "b c d e f", "a b c"])))
    assert np.bincount(text, minlength=6).tolist() == [2, 1, 0, 0, 1, 1]
    assert hashes[1] == hashes[3]


def test_trigrams_do_not_depend_on_neighbouring_texts():
    texts = pa.array(["the cat", None, "Él", "", "a", "the cat"])
    together = trigram_counts(texts)
    alone = np.concatenate([trigram_counts(texts.slice(i, 1)) for i in range(len(texts))])
    assert (together == alone).all() and together[0].sum() == 6
