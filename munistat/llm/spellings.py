"""Groups spelling variants: words one character apart, the rarer led to the more frequent.

Every single-character edit of a word is looked up in Bloom filters of the
vocabulary, one or more for each word length. Only edits that a filter lets
through travel to a join with the vocabulary, which compares whole words. Edits
exist as hashes alone, each derived from its word's hash, so that a very long
word costs no more than a few numbers for each of its characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, settle

#: A word is an unbroken run of these letters.
WORD = r"[A-Za-zÀ-ÿ]+"

#: Words of this length and more share their filters.
LONG = 48
#: Words that one filter takes, its bits for each, and the bytes of filters that are broadcast at a time.
FILTER_WORDS, WORD_BITS, BROADCAST_BYTES = 1 << 20, 32, 64 << 20
#: Hashes of edits in memory at a time.
EDITS_AT_ONCE = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def lower_ascii(word: Column) -> Column:
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every word of the texts, the letters A to Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    return documents.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, _BASE)]))


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _values(letters: np.ndarray) -> np.ndarray:
    return _mixed(letters.astype(np.uint64) + _BASE)


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of words of one length."""
    values = _values(_letters(words))
    return (values * _powers(values.shape[1])[:-1]).sum(1, dtype=np.uint64)


def edited_hashes(words: list[str], alphabet: np.ndarray):
    """Hashes of what the words of one length become by one edit: parts of (rows, length, hashes).

    Each pair of words has one edit that leads from one to the other: a shorter
    word comes from the longer one, and of two equally long ones the
    one with the later letter in the changed place comes from the other.
    """
    letters = _letters(words)
    count, length = letters.shape
    powers, values, new = _powers(length), _values(letters), _values(alphabet)
    terms = values * powers[:-1]
    whole = terms.sum(1, dtype=np.uint64)
    after = whole[:, None] - np.cumsum(terms, 1, dtype=np.uint64)
    shorter = whole[:, None] - terms - after + after * _BACK
    distinct = np.ones(letters.shape, bool)
    distinct[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield np.nonzero(distinct)[0], length - 1, shorter[distinct]
    places = max(1, EDITS_AT_ONCE // (count * max(1, len(alphabet))))
    for at in range(0, length, places):
        part = slice(at, at + places)
        replaced = whole[:, None, None] + (new - values[:, part, None]) * powers[part][: length - at][None, :, None]
        later = alphabet > letters[:, part, None]
        yield np.nonzero(later)[0], length, replaced[later]


def _blocks(mixed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter that a hash belongs to, and its five bits there."""
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64), bits


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (_mixed(hashes ^ _BASE) % np.uint64(parts)).astype(np.int64)


def _by_length(words: list[str]):
    """The rows of words of equal length, in groups of bounded size."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        most = max(1, EDITS_AT_ONCE // (64 * max(1, int(lengths[group[0]]))))
        for at in range(0, len(group), most):
            yield group[at : at + most]


def _hashed(batches: Batches) -> Batches:
    for batch in batches:
        words = batch.column("word").to_pylist()
        hashes = np.empty(len(words), np.uint64)
        for rows in _by_length(words) if words else ():
            hashes[rows] = word_hashes([words[i] for i in rows])
        yield pa.record_batch([*batch.columns, pa.array(hashes.view(np.int64))], names=["word", "n", "hash"])


def _filters(vocabulary: DataFrame, parts: dict[int, int], chosen: list[tuple[int, int, int]]) -> dict[tuple[int, int], np.ndarray]:
    """The filters ``chosen`` by length, part and number of blocks, each made by one task."""
    sizes = {(length, part): size for length, part, size in chosen}

    def dealt(batches: Batches) -> Batches:
        for batch in batches:
            lengths, hashes = np.asarray(batch.column("length")), np.array(batch.column("hash")).view(np.uint64)
            part = np.zeros(len(hashes), np.int64)
            for length in np.unique(lengths):
                part[lengths == length] = _part(hashes[lengths == length], parts[int(length)])
            keep = pa.array([(int(a), int(b)) in sizes for a, b in zip(lengths, part, strict=True)], pa.bool_())
            yield pa.record_batch([batch.column("length"), pa.array(part), batch.column("hash")], names=["length", "part", "hash"]).filter(keep)

    def made(group: pa.Table) -> pa.Table:
        size = sizes[group["length"][0].as_py(), group["part"][0].as_py()]
        found = np.zeros(size, np.uint64)
        np.bitwise_or.at(found, *_blocks(_mixed(np.array(group["hash"]).view(np.uint64)), size))
        return pa.table({"length": group["length"][:1], "part": group["part"][:1], "bits": [found.tobytes()]})

    rows = map_batches(vocabulary.select(F.least(F.length("word"), F.lit(LONG)).alias("length"), "hash"), dealt, "length int, part long, hash long")
    made_rows = rows.groupBy("length", "part").applyInArrow(made, "length int, part long, bits binary").collect()
    return {(r.length, r.part): np.frombuffer(r.bits, np.uint64) for r in made_rows}


def _near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, once: ``word``, ``n``, ``other``, ``other_n``."""
    spark = vocabulary.sparkSession
    counts = {r.length: r["count"] for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("length")).count().collect()}
    parts = {length: -(-count // FILTER_WORDS) for length, count in counts.items()}
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().where("letter <> ''").collect()
    alphabet = np.sort(np.array([ord(r.letter) for r in alphabet], np.uint32))
    waiting = [(length, part, -(-count * WORD_BITS // (64 * parts[length]))) for length, count in sorted(counts.items()) for part in range(parts[length])]
    found = None
    while waiting:
        room, chosen = BROADCAST_BYTES, []
        while waiting and (not chosen or waiting[0][2] * 8 <= room):
            chosen.append(waiting.pop(0))
            room -= chosen[-1][2] * 8
        filters = spark.sparkContext.broadcast(_filters(vocabulary, parts, chosen))

        def probed(batches: Batches, filters=filters) -> Batches:
            for batch in batches:
                words = batch.column("word").to_pylist()
                for group in _by_length(words) if words else ():
                    for rows, length, hashes in edited_hashes([words[i] for i in group], alphabet):
                        length = min(length, LONG)
                        part = _part(hashes, parts[length]) if parts.get(length, 1) > 1 else np.zeros(len(hashes), np.int64)
                        for key, blocks in filters.value.items():
                            if key[0] != length:
                                continue
                            own = np.flatnonzero(part == key[1])
                            block, bits = _blocks(_mixed(hashes[own]), len(blocks))
                            own = own[blocks[block] & bits == bits]
                            source = batch.select(["word", "n"]).take(pa.array(group[rows[own]]))
                            yield pa.record_batch([*source.columns, pa.array(hashes[own].view(np.int64))], names=["word", "n", "hash"])

        part = settle(map_batches(vocabulary.select("word", "n"), probed, "word string, n long, hash long"))
        filters.unpersist()
        found = part if found is None else found.union(part)
    if found is None:
        found = vocabulary
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "hash")
    return found.join(others, "hash").where("word <> other AND levenshtein(word, other, 1) = 1").drop("hash")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to; each round doubles the steps taken."""
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = settle(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The more frequent spelling that each word is likely to be a variant of.

    ``words`` has one row per occurrence. Words with ``least_length`` characters and
    ``least_count`` occurrences count; two are near if one inserted, deleted or
    replaced character makes them equal. Returns one row per word: ``form``, its near word with the
    most occurrences (ties: the first in code-point order) if that has ``ratio`` times
    its own, else null; ``root``, where following the forms ends, or the word itself;
    ``n``, its occurrences; ``n_near``, its near words; ``form_n``, those of the form.
    Nulls are no words, other columns are ignored, and an empty table gives an empty result.
    """
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = settle(map_batches(counted.where(F.col("n") >= least_count), _hashed, "word string, n long, hash long"))
    pairs = settle(_near_pairs(vocabulary))
    both = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    leads = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    formed = vocabulary.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    )
    formed = settle(formed)
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
