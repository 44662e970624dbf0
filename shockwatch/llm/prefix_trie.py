"""Conversations that begin alike, as a trie of shared turns.

A node stands for a sequence of first turns and for all conversations that
begin with it; the root for none and so for all of them.  Whoever trains or
serves on whole conversations can work through a node once for all of them,
and the trie tells what that saves.

Totals over subtrees are rolled up in bands of ``HEIGHT`` levels.  Each node
adds its values to its ancestors within the band, which completes the deepest
bands.  The tops of all bands form a smaller trie, whose totals are found in the
same way and then added to the ancestors in the band above.  A node is thus
copied ``HEIGHT`` times at most per round, and conversations of n turns take
log n rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import written
from shockwatch.operators.joins import join_groups

HEIGHT = 16


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's way through the trie: ``conv_id, depth, node, size, ends``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add the
    conv_id of conversations without turns.  ``node`` is a 128-bit hash of all
    turns so far, ``size`` the UTF-8 length of the last text, and ``ends`` marks
    a conversation's last node.  Turns are ordered by number, a null first;
    those that share a number follow each other in a fixed order, each as a turn
    of its own.  A null role or text is empty.  Rows without a conv_id belong to
    no conversation and are left out; other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(1).alias("place"), "turn", F.xxhash64(F.lit("a"), role, text).alias("a"),
                        F.xxhash64(F.lit("b"), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(0).alias("place"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  zero.alias("a"), zero.alias("b"), zero.alias("size"))
    # Only hashes are sorted, never the texts.
    order = Window.partitionBy("conv_id").orderBy("place", "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.unionByName(roots).where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order).cast("long") - 1)
    return placed.select(
        "conv_id", "depth", F.struct(*[F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(h) for h in "ab"]).alias("node"),
        "size", F.lead("depth").over(order).isNull().alias("ends"))


def _with_ancestors(paths: DataFrame) -> DataFrame:
    """Add ``above``: the nodes of the ``HEIGHT`` levels above, the nearest last."""
    near = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-HEIGHT, -1)
    return paths.withColumn("above", F.collect_list("node").over(near))


def _add_up(nodes: DataFrame, sums: list[str]) -> DataFrame:
    return nodes.groupBy("node").agg(*[F.sum(s).alias(s) for s in sums])


def subtree_totals(paths: DataFrame, values: DataFrame, sums: list[str]) -> DataFrame:
    """Sum the columns ``sums`` of ``values``, one row per node, over each node's subtree."""
    nodes = written(_with_ancestors(paths).groupBy("node").agg(F.first(F.struct("depth", "above")).alias("at"))
                    .select("node", "at.*").join(values, "node"), "trie-band")
    level = F.pmod("depth", F.lit(HEIGHT)).cast("int")
    inside = F.concat(F.slice("above", F.size("above") - level + 1, level), F.array("node"))
    totals = written(_add_up(nodes.select(F.explode(inside).alias("node"), *sums), sums), "trie-totals")
    if (nodes.agg(F.max("depth")).first()[0] or 0) < HEIGHT:
        return totals
    tops = paths.where(level == 0).withColumn("depth", F.expr(f"depth div {HEIGHT}"))
    complete = subtree_totals(tops, totals, sums)
    lifted = nodes.where((level == 0) & (F.col("depth") > 0)).select("node", "above").join(complete, "node") \
        .select(F.explode("above").alias("node"), *sums)
    return _add_up(totals.unionByName(lifted), sums)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``paths``, one row each.

    Returns ``node, conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens``.  ``conv_id`` is the smallest conversation of the
    node and names it together with ``depth``.  ``n_leaves`` counts the nodes
    without children in the subtree, ``saved_tokens`` the bytes in the subtree
    that need not be worked through again.  No conversations give no nodes.
    """
    parent = F.element_at("above", -1)
    nodes = written(
        _with_ancestors(paths).groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"),
            F.min("size").alias("size"), F.first(F.when(F.col("depth") > 0, parent)).alias("parent")), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")
    values = known.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_totals(paths.select("conv_id", "depth", "node"), values, ["n_leaves", "saved_tokens"])
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return join_groups(known.join(totals, "node"), names, ["parent"], "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the conversations that end at a node.

    It is over their ids in ascending order, joined by commas.  Ids are sorted
    and joined by all tasks; only the digest itself, which can't be split, takes
    a node's ids one after the other, in bounded memory.
    """
    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch.groupby(["a", "b"], sort=False)["conv_id"]
            yield runs.agg(first="min", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    ends = paths.where("ends").select("node.a", "node.b", F.col("conv_id").cast("long").alias("conv_id"))
    joined = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id") \
        .mapInPandas(join_ids, "a bigint, b bigint, first bigint, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first") \
        .mapInPandas(digest, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
