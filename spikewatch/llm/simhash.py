"""Near-duplicate groups by SimHash: 64-bit fingerprints at a small bit distance.

Equal fingerprints are merged first, so a group of copies costs one row.
The bits are cut into ``radius + 2`` blocks; two fingerprints within the
radius agree in at least two of them, so only those that share a pair of
blocks are compared.  The comparison itself is exact: tiles of
fingerprints, sorted by population count, meet by exclusive-or and bit
counts, and pairs of tiles whose population counts differ by more than the
radius are skipped.  A share of blocks that very many fingerprints have is
cut into parts that meet pairwise, in tasks of their own.

Tasks return no pairs but the links of a spanning forest; Spark joins these
into components on shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.common import map_batches
from spikewatch.sources.store import stored

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 256
PART_ROWS = 20_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text in UTF-8; a text without words has fingerprint zero."""
    # bytes.split() cuts at blank, tab, line feed, vertical tab, form feed and carriage return.
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :] if len(words) > shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(first[: len(last)].tolist(), last.tolist(), strict=True)], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit integer, for every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["key", "bits"])

    source = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return map_batches(source, run, "key long, bits long").withColumnRenamed("key", key)


def components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 linked by pairs (a, b): the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]


def linked_in_tiles(group: np.ndarray, bits: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> np.ndarray:
    """Components among fingerprints that share a group and differ in at most ``radius`` bits.

    The input is sorted by group and population count.  Returns, for each
    place, the smallest place that it reaches.
    """
    ones = np.bitwise_count(bits).astype(np.int16)
    heads, tails = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in range(0, len(bits), tile):
        x = slice(i, i + tile)
        for j in range(i, len(bits), tile):
            y = slice(j, j + tile)
            last = group[x][-1]
            if j > i and (group[j] != last or ones[j] - ones[x][group[x] == last].max() > radius):
                break  # other groups, or all further ones have too many bits
            close = (np.bitwise_count(bits[x, None] ^ bits[None, y]) <= radius) & (group[x, None] == group[None, y])
            a, b = np.nonzero(close)
            keep = a + i < b + j
            if keep.any():
                place = np.concatenate([np.arange(i, i + tile), np.arange(j, j + tile)])
                label = components(a[keep], b[keep] + (tile if j > i else 0), 2 * tile)
                node = np.flatnonzero(label != np.arange(2 * tile))
                heads.append(place[node])
                tails.append(place[label[node]])
    return components(np.concatenate(heads), np.concatenate(tails), len(bits))


def _agreeing_blocks(radius: int):
    """One key for every pair of blocks: its number and the bits of both."""
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]

    def block(k: int):
        return F.shiftrightunsigned("bits", edges[k]).bitwiseAND((1 << (edges[k + 1] - edges[k])) - 1)

    keys = [
        F.xxhash64(F.lit(number), block(a), block(b)) for number, (a, b) in enumerate(combinations(range(n), 2))
    ]
    return F.array(*keys)


def _near_links(distinct: DataFrame, radius: int, part_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within the radius of each other."""
    keyed = distinct.select("bits", F.explode(_agreeing_blocks(radius)).alias("block"))
    shared = keyed.groupBy("block").count().where("count > 1")
    keyed = keyed.join(shared, "block").withColumn("parts", F.ceil(F.col("count") / part_rows).cast("int"))
    # With one part all meet at once; else every pair of parts meets in a group of its own.
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    keyed = keyed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    dealt = keyed.select(group.alias("group"), "bits").repartition("group")
    dealt = dealt.sortWithinPartitions("group", F.bit_count("bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches_and_end(batches):
            if batch is not None:
                group = np.concatenate([group, batch.column(0).to_numpy()])
                bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            if not len(group):
                continue
            # The last group may go on in the next batch.
            cut = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            reached = linked_in_tiles(group[:cut], bits[:cut], radius)
            node = np.flatnonzero(reached != np.arange(cut))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[node].view(np.int64)), pa.array(bits[reached[node]].view(np.int64))], names=["a", "b"]
            )
            group, bits = group[cut:], bits[cut:]

    return dealt.mapInArrow(link, "a long, b long").where("a != b").distinct()


def batches_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph given by links (``a``, ``b``): every linked ``node`` and the smallest one it reaches, ``root``.

    Each round points all neighbours of a node at the smallest of them,
    first the larger and then the smaller ones, until nothing changes.  The
    links of each round are a table on shared storage; only their count and
    checksum reach the driver.
    """

    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def to_smallest(edges: DataFrame, keep: str) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = edges.join(smallest, "a")
        own = smallest.where("a != low").select("a", F.col("low").alias("b"))
        return moved.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").union(own)

    edges, before = stored(links.select("a", "b"), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        larger = to_smallest(both_ways(edges), "b > a").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(to_smallest(down, "true").distinct(), "links")


def near_duplicate_groups(
    df: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text", part_rows: int = PART_ROWS
) -> DataFrame:
    """For every row ``key``, ``bits`` and ``component_id``, the smallest key reachable over fingerprints within ``radius`` bits.

    Null texts and texts without words have fingerprint zero and are linked
    like any other.  Repeated rows keep their number.  A row without a key
    takes part and gets the component of its fingerprint.  An empty table
    gives an empty result; further columns are not read.
    """
    rows = stored(fingerprints(df, shingle, key, text), "fingerprints")
    distinct = rows.groupBy("bits").agg(F.min(key).alias("least"))
    roots = connected(_near_links(distinct.select("bits"), radius, part_rows))
    found = distinct.join(roots, distinct["bits"] == roots["node"], "left")
    found = stored(found.select("bits", "least", F.coalesce("root", "bits").alias("root")), "fingerprint-roots")
    least = found.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(found.join(least, "root").select("bits", "component_id"), "bits").select(key, "bits", "component_id")
