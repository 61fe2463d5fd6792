"""Small invented tables for the tests: prose of random words, and odd rows."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "...", "one", "x" * 70_000, "word " * 30_000, "É\x00ñ 日本", "a b c d e f", "A B c d e f"]


def prose(rng, words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def changed(rng, text, words):
    """``text`` with some of its words replaced."""
    parts = text.split(" ")
    for at in rng.sample(range(len(parts)), words):
        parts[at] = f"new{rng.randrange(10**9)}"
    return " ".join(parts)


def table(spark, texts, first=0):
    """A table of documents; columns that operators use inside are there to clash with them."""
    rows = [(first + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({name: F.lit("other") for name in ("item", "copies", "size", "part", "group", "line", "place", "tile", "keep_id", "target")})


def odd_table(spark):
    """Odd texts, each of them twice, then rows with a null id and a repeated id."""
    df = table(spark, ODD_TEXTS * 2)
    return df.union(df.where("doc_id = 8")).union(df.where("doc_id IN (1, 9)").withColumn("doc_id", F.lit(None).cast("long")))


def empty_table(spark):
    return table(spark, ["x"]).where("doc_id < 0")
