"""Removing lines that repeat across a corpus, also where they differ slightly.

Lines are compared without case, digits and punctuation, and by words; those in scripts without
spaces by characters. All pairs of neighbouring words of a line are put in one order that holds for
the whole corpus, the longest first, since long ones are rare. An edit breaks up at most two of them,
so if edits to k words make two lines equal, the first pair that both have is among the first 2 k + 1
of each: all such lines meet in the block of that pair, and all lines of a block are compared. What
differs too much by length or by a bit map of the words is left out; the edit distance decides on the
rest. Of each group of connected lines, the first occurrence stays. All of it is built from Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munistat.llm.batches import settle, unused_names
from munistat.llm.components import components
from munistat.llm.near_copies import tiled

MOST_CHANGED_WORDS = 0.2
# Lines of fewer words are like no other: a fifth of four words, or of three and one more, is none.
LEAST_WORDS = 4
CROWD_LINES = 64
PIECE_LINES = 10_000
BITS = [f"bits_{part}" for part in range(4)]

_IGNORED = r"""[0-9.,;:!?"'()\[\]{}<>|/\\*#\-_=+~\^\&%$@`\t\r]+"""
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _letters(text: F.Column) -> F.Column:
    """The text in lower case without digits and punctuation."""
    return F.regexp_replace(F.lower(text), _IGNORED, "")


def normal_line(line: F.Column) -> F.Column:
    """The line in lower case without digits, punctuation and outer white space."""
    return F.trim(_letters(line))


def _words(line: str) -> F.Column:
    """The words of a normal line, or its characters where its script has no spaces."""
    characters = ~F.contains(line, F.lit(" ")) & F.col(line).rlike(_UNSPACED)
    return F.array_remove(F.when(characters, F.split(line, "")).otherwise(F.split(line, " ")), "")


def _lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line that has any letters, without its text.

    ``words`` is their number. ``bits_0`` to ``bits_3`` have 256 bits, each of which the
    words that fall on it turn over. ``blocks`` are the pairs of words by which the line meets others.
    """
    rows = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.posexplode(F.split(_letters(F.col(text)), "\n")).alias("at", "line"))
    rows = rows.select("doc_id", "at", F.trim("line").alias("line")).where("line <> ''")
    rows = rows.select("doc_id", "at", F.xxhash64("line").alias("line"), _words("line").alias("every"))
    # The length of a word stands above 48 bits of its hash.
    coded = "transform(every, word -> shiftleft(bigint(least(octet_length(word), 127)), 48) | (xxhash64(word) & 281474976710655L))"
    rows = rows.select("doc_id", "at", "line", F.size("every").alias("words"), F.expr(coded).alias("every"))
    bits = [F.expr(f"aggregate(every, 0L, (bits, word) -> if((word & 192) = {part << 6}, bits ^ shiftleft(1L, int(word & 63)), bits))") for part in range(len(BITS))]
    longest_first = "(one, next) -> shiftleft(255L - shiftright(one, 48) - shiftright(next, 48), 48) | (xxhash64(one, next) & 281474976710655L)"
    pairs = F.sort_array(F.array_distinct(F.expr(f"zip_with(slice(every, 1, words - 1), slice(every, 2, words - 1), {longest_first})")))
    # A line one word short of a further allowed change may meet a longer one that has it.
    first = F.slice(pairs, 1, _allowed(F.col("words")) + _allowed(F.col("words") + 1) + 1)
    blocks = F.when(F.col("words") >= LEAST_WORDS, F.transform(first, lambda pair: (pair.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")))
    return rows.select("doc_id", "at", "line", "words", *[part.alias(name) for part, name in zip(bits, BITS, strict=True)], blocks.alias("blocks"))


def _allowed(words: F.Column) -> F.Column:
    """How many words may differ where the longer line has so many."""
    return F.floor(words * MOST_CHANGED_WORDS).cast("int")


def _may_be_alike(one: str, other: str) -> F.Column:
    """False only for lines that differ too much: an edit turns over two bits at most."""
    longer, shorter = (pick(f"{one}words", f"{other}words") for pick in (F.greatest, F.least))
    bits = sum(F.bit_count(F.col(one + name).bitwiseXOR(F.col(other + name))) for name in BITS)
    return (longer - shorter <= _allowed(longer)) & (bits <= 2 * _allowed(longer))


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _groups(documents: DataFrame, lines: DataFrame, distinct: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The connected groups of all alike lines, as ``item`` and ``component``.

    In crowded blocks, each line first meets only one other. Lines that this connects need
    no further comparison, so a large group of like lines does not cost all of its pairs.
    """
    own = ["line", "words", *BITS]
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("at") == F.col("first.at"))
    firsts = lines.where("blocks IS NOT NULL").join(distinct.select("line", "first"), "line").where(is_first)
    rows = firsts.select("line", F.explode("blocks").alias("shared")).withColumn("size", F.count("*").over(Window.partitionBy("shared")))
    # Most blocks have one line only, so the other columns follow later.
    rows = settle(rows.where("size > 1").select("line", "shared"))
    rows = settle(rows.join(lines.select(*own).dropDuplicates(["line"]), "line").select(*own, "shared"))
    sizes = rows.groupBy("shared").agg(F.count("*").alias("size"), F.min(F.struct(*own)).alias("hub")).where("size > 1")
    crowds = settle(sizes.where(F.col("size") > CROWD_LINES))
    crowded = rows.join(crowds, "shared")
    met = crowded.where((F.col("line") != F.col("hub.line")) & _may_be_alike("", "hub."))
    links = settle(_similar(documents, settle(_ordered(met, "line", "hub.line")), distinct, doc_id, text))
    grouped = settle(components(links))

    rows = rows.join(grouped.withColumnRenamed("item", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    mixed = rows.groupBy("shared").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rows = rows.join(mixed.select("shared", "size"), "shared")
    tiles = settle(tiled(rows, "shared", F.ceil(F.col("size") / PIECE_LINES), "line").select("tile", "block", "low", "high", "component", *own))
    once = "one.line < other.line AND one.component <> other.component AND (one.low = one.high OR one.block <> other.block)"
    both = tiles.alias("one").join(tiles.alias("other"), (F.col("one.tile") == F.col("other.tile")) & F.expr(once) & _may_be_alike("one.", "other."))
    more = _similar(documents, settle(_ordered(both, "one.line", "other.line")), distinct, doc_id, text)
    return components(links.union(more))


def _numbered(words: str, known: str) -> F.Column:
    """A string with one character for each word: its first place among the ``known`` ones, the same for all others."""
    codes = F.transform(words, lambda word: F.lpad(F.hex(F.array_position(known, word) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def _similar(documents: DataFrame, pairs: DataFrame, distinct: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The pairs whose normal lines differ in few enough words, by edit distance."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(distinct, "line")
    places = wanted.groupBy(F.col("first.doc_id").alias("in_doc")).agg(F.collect_list(F.struct("line", "first.at")).alias("places"))
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.split(text, "\n").alias("lines")).join(places, F.col("doc_id") == F.col("in_doc"))
    found = texts.select("lines", F.explode("places").alias("place")).select(F.col("place.line").alias("line"), normal_line(F.get("lines", F.col("place.at"))).alias("words"))
    found = settle(found.where(F.xxhash64("words") == F.col("line")).select("line", F.transform(_words("words"), lambda word: F.xxhash64(word))).dropDuplicates(["line"]))
    both = pairs.join(found.toDF("a", "words_a"), "a").join(found.toDF("b", "words_b"), "b")
    longer, shorter = F.greatest(F.size("words_a"), F.size("words_b")), F.least(F.size("words_a"), F.size("words_b"))
    both = both.withColumn("allowed", _allowed(longer)).where(longer - shorter <= F.col("allowed"))
    both = both.where(F.size(F.array_except("words_a", "words_b")) <= F.col("allowed"))
    # Each pair numbers its own words, so that unlike words never count as equal and edits count words.
    both = both.select("a", "b", "allowed", *[_numbered(words, "words_b").alias(words) for words in ("words_a", "words_b")])
    return both.where("levenshtein(words_a, words_b, allowed) >= 0").select("a", "b")


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with only those lines of which no earlier document, or line, has a like one.

    All rows and columns stay; ``text`` loses lines, and ``removed_lines`` is added
    or replaced. Earlier means a lower id, then a lower place in the text. Lines are
    alike when they are equal without case, digits and punctuation, or when edits to up
    to a fifth of their words make them so; all such lines are found. Lines without anything
    else than digits and punctuation always stay. A null text stays null, and rows with a
    null id stay as they are. Rows with the same id count as one document.
    """
    lines = settle(_lines(documents, doc_id, text))
    first = F.min(F.struct("doc_id", "at")).alias("first")
    distinct = settle(lines.groupBy("line").agg(first, F.count("*").alias("rows")))
    grouped = _groups(documents, lines, distinct, doc_id, text)
    grouped = settle(grouped.union(grouped.select("component", "component").distinct()).toDF("line", "component"))
    firsts = distinct.join(grouped, "line").select("component", "first").groupBy("component").agg(F.min("first").alias("stays"))
    grouped = grouped.join(firsts, "component").select("line", "stays")
    repeated = distinct.join(grouped, "line", "left").where("rows > 1 OR stays IS NOT NULL").select("line", F.coalesce("stays", "first").alias("stays"))
    dropped = lines.select("line", "doc_id", "at").join(repeated, "line").where(F.struct("doc_id", "at") != F.col("stays"))
    owner, places = unused_names(documents, "line_doc_id", "line_places")
    dropped = dropped.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("at").alias(places))
    joined = documents.join(dropped, F.col(doc_id) == F.col(owner), "left")
    kept = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(places, at))
    columns = {text: F.when(F.col(places).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))}
    columns["removed_lines"] = F.coalesce(F.size(places), F.lit(0))
    return joined.withColumns(columns).drop(owner, places)
