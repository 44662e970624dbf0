"""Following status documents as a stream and publishing the dashboard feed.

Each micro-batch of status documents is compared with the status every user
had before the batch (the previous version of the status table), producing
the change records of the batch; the watched users' records are written to
the feed with the dashboard text.

Documents may arrive in any order.  One that comes after later ones of its user
takes its place among them: it may add a change, and alter or remove the one
after it.  Such a correction is a further record of the same change, marked
``removed`` if the change is no more; the newest record counts.

``documents``, ``changes`` and ``feed`` are per-batch folders, written once.
``status`` is a layered table, to which a batch adds its own users' rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shockwatch.operators.status import BATCHES_PER_BUCKET, status_documents, value_changes, watchlist_feed
from shockwatch.sources import storage
from shockwatch.sources.layers import LayeredTable

DOC_STATE = T.StructType([
    T.StructField("userid", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("_rank", T.IntegerType()),
])
VALUE = T.StructType([T.StructField("status", T.StringType()), T.StructField("time", T.TimestampType())])
FEED = T.StructType([
    T.StructField("userid", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("new_val", VALUE),
    T.StructField("message", T.StringType()), T.StructField("removed", T.BooleanType()),
])
CHANGES = T.StructType([
    T.StructField("userid", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("old_val", VALUE),
    T.StructField("new_val", VALUE), T.StructField("removed", T.BooleanType()),
])
# What names a record of the change feed, and the order of a user's documents.
CHANGE_KEY = ["userid", "batch_id", "written_at", "new_val"]
ORDER = ["batch_id", "written_at", "_rank", "time", "status"]


def last_documents(docs: DataFrame) -> DataFrame:
    """Each user's last document."""
    return docs.groupBy("userid").agg(F.max(F.struct(*ORDER)).alias("_d")).select(
        "userid", "_d.status", "_d.time", "_d.batch_id", "_d.written_at", "_d._rank")


class StatusFollower:
    """Stream over status documents keeping the status table, change feed and watchlist feed."""

    def __init__(self, spark: SparkSession, root: str, watch: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.watch = watch
        self.statuses = LayeredTable(spark, self.table("status"), DOC_STATE, last_documents)

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def start(self, documents: DataFrame, trigger: dict | None = None):
        trigger = trigger or {"processingTime": "10 seconds"}
        return (
            documents.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger).start()
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        storage.write_batch(status_documents(batch).select(*DOC_STATE.fieldNames()), self.table("documents"), batch_id)
        docs = storage.read_batch(self.spark, self.table("documents"), DOC_STATE, batch_id)
        # Spark numbers micro-batches without gaps.
        version = batch_id - 1 if batch_id else None
        previous = self.statuses.read(version, docs.select("userid").distinct())
        place = F.struct(*ORDER)
        seen = previous.select("userid", place.alias("_seen"))
        docs = docs.join(seen, "userid", "left").where(F.col("_seen").isNull() | (place != F.col("_seen")))
        behind = docs.where(place < F.col("_seen")).select("userid").distinct().persist()
        docs = docs.drop("_seen")
        try:
            on_time = docs.join(behind, "userid", "left_anti")
            seeds = previous.join(on_time.select("userid").distinct(), "userid", "left_semi").withColumn("_seed", F.lit(True))
            changes = self._links(seeds.unionByName(on_time.withColumn("_seed", F.lit(False)))).where(~F.col("_seed")) \
                .select(*CHANGES.fieldNames()[:-1]).withColumn("removed", F.lit(False))
            if not behind.isEmpty():
                changes = changes.unionByName(self._corrections(docs, behind, batch_id))
            storage.write_batch(changes, self.table("changes"), batch_id)
        finally:
            behind.unpersist()
        changes = storage.read_batch(self.spark, self.table("changes"), CHANGES, batch_id)
        added, removed = (watchlist_feed(changes.where(F.col("removed") == flag), self.watch).withColumn("removed", F.lit(flag))
                          for flag in (False, True))
        storage.write_batch(added.unionByName(removed), self.table("feed"), batch_id)
        self.statuses.add(docs, batch_id, version)

    @staticmethod
    def _links(sequence: DataFrame) -> DataFrame:
        """The documents that change their user's value, each with the value before it."""
        bucketed = sequence.withColumn("_bucket", F.expr(f"batch_id div {BATCHES_PER_BUCKET}"))
        return value_changes(bucketed, ["userid"], "_bucket", [F.col(c) for c in ORDER[:-1]])

    def _corrections(self, docs: DataFrame, behind: DataFrame, batch_id: int) -> DataFrame:
        """What late documents change in the feeds of the users ``behind``: new and altered records, and removed ones.

        Only these users' earlier documents are read.  A repeated document finds itself there and changes nothing.
        """
        stored = storage.read_batches(self.spark, self.table("documents"), DOC_STATE, below=batch_id).drop(storage.PART) \
            .join(behind, "userid", "left_semi").distinct()
        whole = stored.unionByName(docs.join(behind, "userid", "left_semi")).distinct()
        before, after = (self._links(rows).select(*CHANGES.fieldNames()[:-1]) for rows in (stored, whole))
        ids = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in CHANGE_KEY]
        gone = before.alias("b").join(after.alias("a"), ids, "left_anti").withColumn("removed", F.lit(True))
        return after.exceptAll(before).withColumn("removed", F.lit(False)).unionByName(gone)

    def _newest(self, name: str, schema: T.StructType) -> DataFrame:
        """The records of a feed as they stand after all corrections."""
        rows = storage.read_batches(self.spark, self.table(name), schema)
        rest = [c for c in schema.fieldNames() if c not in CHANGE_KEY]
        return rows.groupBy(*CHANGE_KEY).agg(F.max_by(F.struct(*rest), storage.PART).alias("_r")) \
            .where("NOT _r.removed").select(*[c if c in CHANGE_KEY else f"_r.{c}" for c in schema.fieldNames() if c != "removed"])

    def feed(self) -> DataFrame:
        return self._newest("feed", FEED)

    def changes(self) -> DataFrame:
        return self._newest("changes", CHANGES)

    def status(self) -> DataFrame:
        """The status table: every batch replaced the rows of the users in it."""
        return self.statuses.read(self.statuses.newest()).drop("_rank")
