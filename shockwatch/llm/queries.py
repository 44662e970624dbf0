"""Named queries of the corpus operators: each applies one to a whole table.

Every function takes a Spark session and the folder that holds the tables.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.llm import (
    collocations, exact_dedup, mixing, packing, prefix_trie, quality_model, quality_rules, simhash,
    token_files, url_filter, warc,
)
from shockwatch.llm.chat import format_chats, summarize_chats, text_part
from shockwatch.llm.common import written

TOKENIZER_FILE = "byte_bpe_50k.json"
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back what each record holds."""
    return warc.archive_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the quality model."""
    return quality_model.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(table(spark, folder, "pages"), rules)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text statistics."""
    return quality_rules.check_quality(table(spark, folder, "documents"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (conv_id, turn, role, text) and read them back as digests."""
    return summarize_chats(format_chats(conversations.withColumn("parts", text_part(conversations["text"]))))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversations that begin alike, each node with a digest of those that end there."""
    paths = written(prefix_trie.conversation_paths(turns, conversations), "trie-paths")
    nodes = prefix_trie.prefix_trie(paths).join(prefix_trie.ending_digests(paths), "node", "left")
    return nodes.drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read each one's ids back."""
    return token_files.round_trip(table(spark, folder, "documents"), tokenizer_path())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences; each piece with a checksum of its ids."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's best collocations over all documents."""
    return collocations.collocations(table(spark, folder, "documents"))
