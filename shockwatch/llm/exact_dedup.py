"""Exact duplicates, found through an extendible-hash index on shared files.

Every distinct text hash is a key of the index.  Keys lie in buckets named by
their leading bits.  A bucket that holds more than ``capacity`` keys is split
by one more bit, which doubles the directory where no spare bit is left.  The
entry of a key that occurs once names its document, which needs nothing more.

A hash proves nothing yet: the texts of all other keys are sent through the
directory to the task that owns their bucket, chained there under their key and
compared byte by byte.  A hot key, which holds a large share of all rows, would
be too much for one task.  Its texts are compared where they are read, and only
those that differ are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import written
from shockwatch.operators.joins import join_groups

# Keys that a bucket holds before it is split.
CAPACITY = 1024
MAX_DEPTH = 16
MAP_BITS = 18
# A key is hot if it holds more than one in so many rows, so there are fewer hot keys than this.
HOT_SHARE = 1024


def text_key(text: Column) -> Column:
    """64-bit hash of a text."""
    return F.xxhash64(text)


def slot_of(key: Column, depth: int = MAX_DEPTH) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth)


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Map every slot in use to its bucket: ``slot, depth, bucket``.

    Slots are the finest directory entries, 2**16 at most, so this table has a
    fixed bound.  A bucket's depth is the smallest at which it holds no more
    than ``capacity`` keys; at the last depth it holds what is left.
    """
    slots = keys.groupBy(slot_of(F.col("key")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")) \
        .withColumn("bucket", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)"))
    fits = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held")) \
        .where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
    return (levels.join(F.broadcast(fits), ["depth", "bucket"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "bucket")).alias("b")).select("slot", "b.depth", "b.bucket"))


def build_index(rows: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``rows.key`` and its directory.

    The index has one entry per key: ``key, n, row, depth, bucket``, where ``row``
    holds the id and digest of one of the key's ``n`` rows.
    """
    row = F.struct("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keys = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first(row).alias("row")), "text-keys")
    buckets = written(directory(keys, capacity), "text-directory")
    placed = in_buckets(keys, buckets)
    return written(placed.repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "key"), "text-index"), buckets


def in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add the ``depth`` and ``bucket`` to which the directory sends each row's key."""
    # The directory has 65,536 rows at most.
    return rows.withColumn("slot", slot_of(F.col("key"))).join(F.broadcast(buckets), "slot").drop("slot")


def may_repeat(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Leave out rows whose ``key`` is surely not among the ``repeated`` ones.

    A bit map of the keys' leading bits goes to every task, 2**18 words at
    most, and keeps the long texts that occur once out of the shuffle.
    """
    def word(key):
        return F.shiftrightunsigned(key, 64 - MAP_BITS).alias("word")

    def bit(key):
        return F.shiftrightunsigned(key, 58 - MAP_BITS).bitwiseAND(F.lit(63)).cast("int")

    one = F.lit(1).cast("long")
    bits = repeated.groupBy(word(F.col("key"))).agg(F.bit_or(F.call_function("shiftleft", one, bit(F.col("key")))).alias("bits"))
    return (rows.withColumn("word", word(F.col("key"))).join(F.broadcast(bits), "word")
            .where(F.call_function("shiftright", "bits", bit(F.col("key"))).bitwiseAND(one) == 1).select(*rows.columns))


def compare_in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Group equal texts in the tasks that own their buckets; leave out rows that are alone under their key."""
    bucket = ["depth", "bucket", "key"]
    same, chain = Window.partitionBy(*bucket, "text"), Window.partitionBy(*bucket)
    owned = in_buckets(rows, buckets).repartition("depth", "bucket")
    return (owned.withColumn("keep_id", F.max("doc_id").over(same)).withColumn("group_size", F.count(F.lit(1)).over(same))
            .withColumn("chained", F.count(F.lit(1)).over(chain)).where("chained > 1")
            .select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))


def compare_where_read(rows: DataFrame) -> DataFrame:
    """Group equal texts of hot keys: every task compares its own first, then those left are compared."""
    digest = F.sha2("text", 256).alias("text_sha256")
    texts = rows.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # The bytes are compared by now, so that a digest is enough to tell a row's group.
    return join_groups(rows.select("doc_id", "key", digest), texts.select("key", digest, "keep_id", "group_size"), ["key", "text_sha256"]) \
        .select("doc_id", "keep_id", "group_size", "text_sha256")


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY, key=text_key, hot_share: int = HOT_SHARE) -> DataFrame:
    """Group equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts the largest doc_id stays (a null id stays only where all are
    null).  Rows that repeat an id and its text are one more copy each, and
    share the id's decision.  Other columns of ``docs`` are ignored.  An empty
    table gives an empty result.  ``key`` may be replaced by a weaker hash;
    that costs comparisons and changes no result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", key(F.col("text")))
    index, buckets = build_index(rows, capacity)
    single = index.where("n = 1").select("row.doc_id", F.col("row.doc_id").alias("keep_id"), F.col("n").alias("group_size"), "row.text_sha256")

    repeated = index.where("n > 1")
    hot = F.broadcast(repeated.where(F.col("n") * hot_share > index.agg(F.sum("n")).scalar()).select("key"))
    rows = may_repeat(rows, repeated)
    chained = compare_in_buckets(rows.join(hot, "key", "left_anti"), buckets)
    return single.unionByName(chained).unionByName(compare_where_read(rows.join(hot, "key", "left_semi"))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
