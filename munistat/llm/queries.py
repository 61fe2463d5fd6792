"""The operators with their production parameters, each over a whole table of a folder.

Results carry digests of texts and ids instead of the texts and ids themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munistat.llm.batches import scratch_folder
from munistat.llm.exact_copies import exact_copies
from munistat.llm.languages import fit_languages, identify_languages
from munistat.llm.lines import drop_repeated_lines
from munistat.llm.mixing import mix
from munistat.llm.near_copies import near_copies
from munistat.llm.neighbours import nearest_vectors
from munistat.llm.packing import pack
from munistat.llm.sharding import shard_evenly
from munistat.llm.token_files import read_token_files, write_token_files
from munistat.llm.tokens import default_tokenizer
from munistat.llm.vector_links import link_vectors
from munistat.sources.tables import read_table

SEQUENCE_TOKENS, PACKED_END = 2048, 1
FILE_END = 2
SHARDS = 24


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def exact_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays among those of equal text."""
    return exact_copies(documents(spark, tables_dir))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from token files written for the whole table."""
    shards = write_token_files(documents(spark, tables_dir), scratch_folder(spark), default_tokenizer(), FILE_END)
    return read_token_files(spark, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = pack(documents(spark, tables_dir), default_tokenizer(), SEQUENCE_TOKENS, PACKED_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    mixed = mix(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def even_shards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document when shards hold nearly equal bytes."""
    placed = shard_evenly(documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    rows = documents(spark, tables_dir).select("doc_id", "text", "lang", F.coalesce(remainder == 0, F.lit(True)).alias("held_out"))
    model = fit_languages(rows.where("NOT held_out"))
    return identify_languages(rows.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def vector_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every vector has, and the group that they form."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def near_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every document has, and the group that they form."""
    return near_copies(documents(spark, tables_dir))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have, or nearly have."""
    return drop_repeated_lines(documents(spark, tables_dir)).select("doc_id", "removed_lines", "text")
