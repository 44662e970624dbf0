"""Near-duplicates by SimHash, compared exactly in tiles.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it.  All pairs of fingerprints within ``radius`` bits are linked.

Two such fingerprints agree in at least one of ``radius + 1`` blocks of bits,
so only fingerprints that share a block are compared.  Within a block's group,
tiles are cut by population count: a bit flips the count by one, so tiles
whose counts lie further apart than the radius are never paired.  A tile pair
is one exclusive-or of two arrays with a bit count, and returns each linked
fingerprint once with its group's smallest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shockwatch.llm.common import written
from shockwatch.llm.components import connected_components
from shockwatch.operators.joins import join_groups

BITS = 64
SEED = 42
TILE = 4096
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
# Rows of a tile that are compared with the other tile at once.
ROWS_AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; 0 where it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle_words)
    firsts, lasts = starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    set_bits, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(firsts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(firsts[part], lasts[part])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(firsts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` per row; ``fp`` holds the 64 bits as a signed number."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(each, StructType([rows.schema["doc_id"], StructField("fp", LongType())]))


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Which of ``a`` lie near which of ``b``, a few rows at a time; both sorted by population count."""
    counts_a, counts_b = np.bitwise_count(a), np.bitwise_count(b).astype(int)
    for at in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(at, min(at + ROWS_AT_ONCE, len(a)))
        cols = slice(*np.searchsorted(counts_b, [int(counts_a[rows][0]) - radius, int(counts_a[rows][-1]) + radius + 1]))
        yield rows, cols, np.bitwise_count(a[rows, None] ^ b[None, cols]) <= radius


def linked_in_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles with a near one in the other tile, and the smallest each is connected with."""
    a, b = (x[np.argsort(np.bitwise_count(x), kind="stable")] for x in (a, b))
    hit_a, hit_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for rows, cols, near in _near(a, b, radius):
        near &= a[rows, None] != b[None, cols]
        hit_a[rows] |= near.any(axis=1)
        hit_b[cols] |= near.any(axis=0)
    a, b = a[hit_a], b[hit_b]
    root_a, root_b, changed = a.copy(), b.copy(), bool(len(a))
    none = np.uint64(2**64 - 1)
    while changed:
        changed = False
        for rows, cols, near in _near(a, b, radius):
            low_a = np.minimum(root_a[rows], np.where(near, root_b[None, cols], none).min(axis=1, initial=none))
            low_b = np.minimum(root_b[cols], np.where(near, low_a[:, None], none).min(axis=0, initial=none))
            changed |= bool((low_a != root_a[rows]).any() or (low_b != root_b[cols]).any())
            root_a[rows], root_b[cols] = low_a, low_b
    return np.concatenate([a, b]), np.concatenate([root_a, root_b])


def near_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints.fp`` (distinct) within ``radius`` bits of each other."""
    blocks = radius + 1
    width = BITS // blocks
    # As many bits of a block as make an average group fill one tile.
    bits = min(width, max(1, int(np.ceil(np.log2(max(2, prints.count() / tile))))))
    keys = F.array(*[F.lit(i << bits) + F.shiftrightunsigned("fp", i * width).bitwiseAND(F.lit((1 << bits) - 1))
                     for i in range(blocks)])
    # Counts that differ by the radius at most lie in the same band or in neighbouring ones.
    keyed = prints.select("fp", F.explode(keys).alias("group"),
                          F.floor(F.bit_count("fp") / F.lit(blocks)).cast("int").alias("band"))
    bands = keyed.groupBy("group", "band").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    sizes = bands.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("band", "tiles"))).alias("tiles"))
    # One row for each value of each block: (radius + 1) * 2**12 rows at most.
    placed = keyed.join(F.broadcast(sizes), "group")

    def tiles(band):
        return F.coalesce(F.try_element_at("tiles", band), F.lit(0))

    own = F.pmod(F.xxhash64("fp"), tiles(F.col("band"))).cast("int")

    def span(start, stop, entry):
        return F.transform(F.filter(F.sequence(start, F.greatest(start, stop)), lambda i: i < stop), entry)

    def pair(band, left, next_band, right, side):
        return F.struct(band.alias("band"), left.alias("left"), F.lit(next_band).alias("step"),
                        right.alias("right"), F.lit(side).alias("side"))

    band = F.col("band")
    pairs = F.concat(
        span(F.col("own"), tiles(band), lambda j: pair(band, F.col("own"), 0, j, 0)),
        span(F.lit(0), F.col("own"), lambda i: pair(band, i, 0, F.col("own"), 1)),
        span(F.lit(0), tiles(band + 1), lambda j: pair(band, F.col("own"), 1, j, 0)),
        span(F.lit(0), tiles(band - 1), lambda i: pair(band - 1, i, 1, F.col("own"), 1)),
    )
    units = placed.withColumn("own", own).select("fp", "group", F.explode(pairs).alias("p")).select("fp", "group", "p.*")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        values, side = pdf["fp"].to_numpy(np.int64).view(np.uint64), pdf["side"].to_numpy()
        a, b = values[side == 0], values[side == 1]
        within = pdf["step"].iat[0] == 0 and pdf["left"].iat[0] == pdf["right"].iat[0]
        nodes, roots = linked_in_tiles(a, a if within else b, radius)
        out = pd.DataFrame({"a": nodes.view(np.int64), "b": roots.view(np.int64)})
        return out[out["a"] != out["b"]].drop_duplicates()

    return units.groupBy("group", "band", "left", "step", "right").applyInPandas(compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile: int = TILE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id, text).

    A-Z is lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; a null, empty or blank text has fingerprint zero,
    which links like any other.  ``component_id`` is the smallest doc_id that
    can be reached over links of ``radius`` bits or fewer, the row's own
    included.  Repeated rows share a component; other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, radius, tile))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = join_groups(rooted.select("fp", "root"), groups, ["root"]).select("fp", "component_id")
    return join_groups(prints, named, ["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
