"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame.  ``run`` writes every
stage's result to shared storage and reads it again for the next one.

A doc_id may be null, or stand on several rows.  Stages therefore tell rows
apart by ``row_id``, which the first stage adds and its written result fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.llm import exact_dedup, mixing, packing, quality_model, simhash
from shockwatch.llm.common import written
from shockwatch.llm.queries import table, tokenizer_path


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with their ``row_id``; those that come without one are numbered and written first."""
    if "row_id" in docs.columns:
        return docs
    return written(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    score = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(score("text") >= quality_model.THRESHOLD).withColumn("row_id", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each distinct text, the one with the largest doc_id."""
    docs = numbered(docs)
    rows = docs.select(F.struct("doc_id", "row_id").alias("doc_id"), "text")
    copies = exact_dedup.exact_duplicates(rows).where("not kept").select("doc_id.row_id")
    return docs.join(copies, "row_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id."""
    docs = numbered(docs)
    # Null ids come last.
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id").alias("doc_id"), "text")
    copies = simhash.simhash_groups(rows).where("doc_id != component_id").select("doc_id.row_id")
    return docs.join(copies, "row_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their source's weight; one that is taken twice becomes two rows."""
    docs = numbered(docs)
    rows = docs.select(F.col("row_id").alias("doc_id"), "text", "source")
    times = mixing.mix_sources(rows, shuffle_by="text").where("taken > 0").select(
        F.col("doc_id").alias("row_id"),
        F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("_time"))
    return docs.join(times, "row_id").drop("row_id", "_time")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
