"""Repeated lines, against lists written by hand and on odd rows."""

import random

from pyspark.sql import functions as F

from munistat.llm import lines as module
from munistat.llm.lines import drop_repeated_lines

from .made_up import ODD_TEXTS, changed, empty_table, odd_table, prose, table


LETTERS = str.maketrans("0123456789", "abcdefghij")


def left(df):
    return {r.doc_id: r.text for r in drop_repeated_lines(df).where("doc_id IS NOT NULL").collect()}


def test_first_occurrence_stays(spark):
    texts = ["Share this page!\nnew words here", "other text\n  SHARE this page 2\nlast", "new words here", "one\none"]
    assert left(table(spark, texts)) == {0: texts[0], 1: "other text\nlast", 2: "", 3: "one"}


def test_lines_with_changed_words(spark, monkeypatch):
    monkeypatch.setattr(module, "PIECE_LINES", 8)
    rng = random.Random(5)
    base = [prose(rng, n) for n in (12, 26, 28, 60, 150)]
    like = [changed(rng, line, len(line.split()) // 60 + 1) for line in base]
    hub = [changed(rng, base[3], 1) for _ in range(40)]
    fresh = [changed(rng, line, len(line.split()) // 2) for line in base]
    texts = [line.translate(LETTERS) for line in base + like + hub + fresh]  # digits don't count in lines
    found = left(table(spark, texts))
    assert [found[i] for i in range(len(found))] == texts[:5] + [""] * (len(like) + len(hub)) + texts[-5:]


def test_punctuation_does_not_count(spark):
    marks = "0123456789.,;:!?\"'()[]{}<>|/\\*#-_=+~^&%$@`\t\r"
    texts = ["plain words", *[f"plain{mark} words" for mark in marks], f"{marks}plain words", "plain\u00a7 words"]
    found = left(table(spark, texts))
    assert [found[i] for i in range(len(found))] == ["plain words", *[""] * (len(marks) + 1), texts[-1]]


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


def without_like_lines(texts):
    """One-line texts without those that a comparison of all pairs connects with an earlier one."""
    words = [text.split() for text in texts]
    group = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if group[i] != group[j] and word_edits(words[i], words[j]) <= max(len(words[i]), len(words[j])) // 5:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return ["" if group[i] != i else text for i, text in enumerate(texts)]


def test_all_pairs_at_the_limit(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWD_LINES", 8)
    monkeypatch.setattr(module, "PIECE_LINES", 16)
    rng = random.Random(11)
    base = [prose(rng, n, 300) for n in (4, 5, 9, 10, 20, 35, 100) for _ in range(6)]
    texts = base + [changed(rng, line, len(line.split()) // part) for line in base for part in (10, 5, 5)]
    texts += [line + " more" for line in base] + [f"{prose(rng, 4, 300)} advertisement" for _ in range(60)]
    texts = [line.translate(LETTERS) for line in texts]
    want = without_like_lines(texts)
    assert want.count("") > 120
    found = left(table(spark, texts))
    assert [found[i] for i in range(len(found))] == want


def test_unlike_words_never_count_as_equal(spark):
    # Words chosen so that hashes of 15 or 16 bits of them agree.
    rows = spark.range(400_000).selectExpr("translate(id, '0123456789', 'abcdefghij') AS word").selectExpr("word", "pmod(xxhash64(word), 36864) AS code")
    same = [r.words for r in rows.groupBy("code").agg(F.collect_list("word").alias("words")).where("size(words) > 3").limit(40).collect()]
    rng = random.Random(6)
    texts = []
    for a, b, c, d in (words[:4] for words in same):
        shared = [prose(rng, 1).translate(LETTERS) for _ in range(3)]
        texts += [" ".join([*shared, a, b]), " ".join([*shared, c, d])]
    assert left(table(spark, texts).withColumn("line_places", F.lit(1))) == dict(enumerate(texts))


def test_a_word_in_common_brings_no_lines_together(spark):
    words = [[f"{letter}{i}".translate(LETTERS) for letter in "vwxyz"] for i in range(50)]
    texts = [" ".join([*own[:2], "incomprehensibilities", *own[2:]]) for own in words]
    blocks = module._lines(table(spark, texts), "doc_id", "text").select(F.explode("blocks").alias("block"))
    assert blocks.count() == blocks.distinct().count() >= len(texts)


def test_lines_without_spaces(spark):
    texts = ["Advertisement\nhouse", "ADVERTISEMENT!\nmouse", "今天天气很好我们去公园", "今天天气很好我们去学园", "明天会下雨", "明天会下雨"]
    assert left(table(spark, texts)) == {0: texts[0], 1: "mouse", 2: texts[2], 3: "", 4: texts[4], 5: ""}


def test_odd_rows(spark):
    df = odd_table(spark)
    found = drop_repeated_lines(df)
    assert found.count() == df.count() and set(df.columns) <= set(found.columns)
    texts = left(df)
    assert [texts[i] for i in range(len(ODD_TEXTS))] == [*ODD_TEXTS[:9], ""]
    assert texts[10] is None and texts[14] == "" and texts[16] == ""
    assert drop_repeated_lines(empty_table(spark)).count() == 0
