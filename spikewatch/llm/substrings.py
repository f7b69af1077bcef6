"""Exact removal of long strings that occur earlier in the corpus, by suffix sorting.

A string of ``length`` bytes is repeated if it also starts earlier: in a
document with a smaller id, or further up in the same one.  Every byte
that a repeated string covers is removed.

1. Landmarks.  The landmark of a window of ``length`` bytes is the smallest
   hash of the short strings in it.  Equal windows have equal landmarks.
   Neighbouring windows with one landmark form a block of text.
2. Blocks.  Hashes of landmarks and blocks are shuffled, not the text.  A
   block whose landmark occurs nowhere else has no repeats.  Equal blocks
   merge: the earliest stands for all, and the others are repeats from end
   to end.  Only where a landmark is left with several different blocks is
   their text sent to the task of that landmark.  If that is too much text
   for one task, hashes of its windows are shuffled instead.
3. Suffix sorting.  Each task sorts the suffixes of its blocks one bucket at
   a time.  Suffixes that agree in their first bytes are told apart by the
   precomputed ranks of a difference-cover sample, so the memory for a
   bucket is bounded however long the repeats are.  Neighbours that agree
   in ``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from spikewatch.llm.common import map_batches

LENGTH = 100
LANDMARK = 24
# A difference cover: every residue modulo 31 is a difference of two of these numbers.
MODULUS, COVER = 31, (0, 4, 10, 23, 24, 26)
BUCKET = 1 << 18
BLOCK_BYTES = 4 << 20
# Groups of blocks are sorted together until they have this much text.  Sorting takes about 40 times the text in memory.
SORT_BYTES = 1 << 20
# Windows that a task remembers while it looks for repeats among its own documents.
WINDOWS = 200_000


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer that sorts like them."""
    wide = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        longer = wide[:-step] << np.uint64(8 * step)
        longer |= wide[step:]
        wide = longer
    return wide


def _cover_steps() -> np.ndarray:
    """For residues a and b: the smallest step after which both are in the cover."""
    member = np.zeros(MODULUS, bool)
    member[list(COVER)] = True
    steps = np.arange(MODULUS)
    both = member[(steps[:, None, None] + steps) % MODULUS] & member[(steps[None, :, None] + steps) % MODULUS]
    return both.argmax(axis=2)


STEPS = _cover_steps()


def _changes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """True where a row differs from the one before it; one column is held at a time."""
    new = None
    for c in columns:
        if new is None:
            new = np.zeros(len(c), bool)
            new[:1] = True
        new[1:] |= c[1:] != c[:-1]
    return new


def _sample_ranks(words: np.ndarray, n: int, length: int) -> np.ndarray:
    """At each cover position the rank of the ``length`` bytes from there on; equal strings share a rank."""
    places = np.arange(n)
    places = places[np.isin(places % MODULUS, COVER)]
    columns = [words[places + k] for k in range(0, length, 8)]
    order = np.lexsort(columns[::-1])
    ranks = np.zeros(n + MODULUS, np.int32)
    ranks[places[order]] = np.cumsum(_changes(c[order] for c in columns))
    return ranks


def _sort_ties(suffix: np.ndarray, tie: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes within runs of equal ``tie`` by three-way partition around one suffix of each run.

    Two suffixes of a run agree in their first ``MODULUS`` bytes, so the
    sample ranks a common step further on decide between them.
    """
    done = np.zeros(len(suffix), bool)
    while True:
        new = _changes([tie])
        first = np.maximum.accumulate(np.where(new, np.arange(len(tie)), 0))
        size = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1]
        open_ = np.flatnonzero((size > 1) & ~done)
        if not len(open_):
            return suffix
        mine, pivot = suffix[open_], suffix[first[open_] + size[open_] // 2]
        step = STEPS[mine % MODULUS, pivot % MODULUS]
        side = np.sign(ranks[mine + step] - ranks[pivot + step])
        order = np.lexsort([side, tie[open_]])
        suffix[open_], side = mine[order], side[order]
        done[open_] = side == 0
        # Each part of a run becomes a run, named by its first place.
        part = np.zeros(len(tie), np.int8)
        part[open_] = side
        tie = np.maximum.accumulate(np.where(_changes([tie, part]), np.arange(len(tie)), 0))


def repeated_starts(
    blocks: list[bytes], places: list[int] | None = None, length: int = LENGTH, bucket: int = BUCKET
) -> list[np.ndarray]:
    """For every byte of every block: whether the ``length`` bytes from there on also start earlier.

    ``places`` are the blocks' places in the corpus; blocks may overlap.  By
    default they follow each other.  Strings never cross the end of a block.
    """
    sizes = np.array([len(b) for b in blocks], np.int64)
    text = np.frombuffer(b"".join(blocks), np.uint8)
    words = _words(np.concatenate([text, np.zeros(length + MODULUS + 8, np.uint8)]))
    ranks = _sample_ranks(words, len(text) + MODULUS, length)
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.repeat(ends, sizes) - np.arange(len(text)) >= length)
    moved = np.zeros(len(sizes), np.int64) if places is None else np.array(places) - ends + sizes
    repeated = np.zeros(len(text), bool)
    # Buckets are ranges of the first eight bytes with about ``bucket`` suffixes each.
    head = words[starts]
    edges = np.unique(np.sort(head)[::bucket][1:])
    which = np.searchsorted(edges, head, side="right").astype(np.int32)
    del head
    tail = np.uint64(8 * (8 - length % 8) % 64)
    for number in range(len(edges) + 1):
        suffix = starts[which == number]
        if len(suffix) < 2:
            continue
        columns = [words[suffix + k] for k in range(0, MODULUS + 1, 8)]
        columns[-1] = columns[-1] >> np.uint64(8 * (8 - MODULUS % 8))
        order = np.lexsort(columns[::-1])
        tie = np.flatnonzero(new := _changes([c[order] for c in columns]))[np.cumsum(new) - 1]
        suffix = _sort_ties(suffix[order], tie, ranks)
        equal = (words[suffix + k] >> (tail if k + 8 >= length else np.uint64(0)) for k in range(0, length, 8))
        run = np.cumsum(_changes(equal)) - 1
        place = suffix + moved[np.searchsorted(ends, suffix, side="right")]
        earliest = np.minimum.reduceat(place, np.flatnonzero(np.diff(run, prepend=-1)))
        repeated[suffix] = place > earliest[run]
    return np.split(repeated, ends[:-1])


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    step = 1
    while 2 * step <= size:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[: len(values) - (size - step)], values[size - step :])


BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, 8, np.uint64) | np.uint64(1)


def landmarks(data: np.ndarray, length: int = LENGTH, size: int = LANDMARK) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes the smallest hash of the strings of ``size`` bytes in it.

    Also the places where such a hash occurs again within reach of one
    window.  ``size`` is three times a power of two.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    half = BYTE_HASH[data]
    step, k = 1, 0
    while 3 * step < size:
        half, step, k = half[:-step] * FACTORS[k] + half[step:], 2 * step, k + 1
    whole = half[: -2 * step] * FACTORS[6] + half[step:-step] * FACTORS[7] + half[2 * step :]
    whole ^= whole >> np.uint64(31)
    whole *= FACTORS[5]
    whole ^= whole >> np.uint64(29)
    span = length - size + 1
    least = _slide(whole, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    found = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), span, np.maximum) == whole)
    again = (whole[found[1:]] == whole[found[:-1]]) & (np.diff(found) <= span)
    return least, found[1:][again]


def _block_rows(batch: pa.RecordBatch, length: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, span, landmark, hash) of the blocks of all texts of a batch."""
    keys, texts = batch.column(0).to_numpy(), [x.as_py() or b"" for x in batch.column(1)]
    digest, at = xxhash.xxh3_64_intdigest, 0
    while at < len(texts):
        group, total, first = [], 0, at
        while at < len(texts) and total < 1 << 17:
            group.append(texts[at])
            total += len(texts[at])
            at += 1
        sizes = np.array([len(x) for x in group])
        ends, data = np.cumsum(sizes), b"".join(group)
        marks, again = landmarks(np.frombuffer(data, np.uint8), length, size)
        doc = np.repeat(np.arange(len(group)), sizes)[: len(marks)]
        inside = np.arange(len(marks)) + length <= ends[doc]
        start = np.flatnonzero(inside & _changes([marks, doc])) if len(marks) else np.empty(0, np.int64)
        if not len(start):
            continue
        # A block goes on to the next one, or to the last window of its text.
        doc = doc[start]
        stop = np.minimum(np.append(start[1:], len(data)) + length - 1, ends[doc])
        blocks = [digest(data[a:b]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
        # A landmark that occurs twice in a block may belong to windows that are equal.
        periodic = np.searchsorted(again, stop) > np.searchsorted(again, start)
        head = (ends - sizes)[doc]
        span = ((start - head) << 31 | (stop - head)) << 1 | periodic
        yield keys[first + doc], span, marks[start].view(np.int64), np.array(blocks, np.uint64).view(np.int64)


def _repeated_blocks(docs: DataFrame, length: int, size: int, group_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key``, ``same`` and ``other`` of documents with landmarks that occur more than once.

    ``same`` are the spans of blocks that occur earlier as a whole, ``other``
    the landmarks and spans of those to be compared with different ones or
    with themselves; ``wide`` marks landmarks with more than ``group_bytes``
    of such text.  A span is one integer: 31 bits each for start and stop,
    and the last bit for blocks with a repeated landmark.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        parts = list(_block_rows(batch, length, size))
        if not parts:
            return None
        key, span, value, block = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort([span, key, block, value])
        key, span, value, block = key[order], span[order], value[order], block[order]
        # All but the earliest of equal blocks in the batch are known already.  They are dealt out at random, so
        # that a block of very many documents makes one row for each batch.
        known = ~_changes([value, block])
        value = np.where(known, value ^ (key * 0x9E3779B97F4A7C1 + span * 0xC2B2AE3D27D4EB5), value)
        columns = [pa.array(value), pa.array(block), pa.array(key), pa.array(np.where(known, -1 - span, span))]
        return pa.RecordBatch.from_arrays(columns, names=["value", "block", "key", "span"])

    # All steps below group by the landmark, so one shuffle serves them.
    rows = map_batches(docs, find, "value long, block long, key long, span long").repartition("value")
    earlier = F.row_number().over(Window.partitionBy("value", "block").orderBy("key", "span")) > 1
    # The same order as above, so that one sort serves both.
    group = Window.partitionBy("value").orderBy("block", "key", "span")
    group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("same", earlier | (F.col("span") < 0))
    differ = F.first("block").over(group) != F.last("block").over(group)
    n_bytes = F.shiftright("span", 1).bitwiseAND(0x7FFFFFFF) - F.shiftright("span", 32)
    wide = F.coalesce(F.sum(F.when(~F.col("same"), n_bytes)).over(group) > group_bytes, F.lit(False))
    rows = rows.withColumns({"differ": differ, "wide": wide})  # together, so that a group is held once
    rows = rows.withColumn("other", ~F.col("same") & (F.col("differ") | (F.col("span") % 2 == 1)))
    span = F.when(F.col("span") < 0, -1 - F.col("span")).otherwise(F.col("span"))
    same, other = F.when(F.col("same"), span), F.when(F.col("other"), F.struct("value", "span", "wide"))
    return rows.where("same OR other").groupBy("key").agg(F.collect_list(same).alias("same"), F.collect_list(other).alias("other"))


def _bounds(span: int) -> tuple[int, int]:
    return span >> 32, span >> 1 & 0x7FFFFFFF


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """The blocks to compare, and spans that are known to be repeats already.

    A row has ``value`` (the landmark), ``key`` and ``start`` (the block's
    place in the corpus), ``stop`` and ``block``; where ``block`` is null,
    the bytes from start to stop are a repeat.  Blocks of wide landmarks are
    cut into their windows, each with a digest in place of its text and of
    its landmark.  Of equal windows in a task only the first is passed on.
    """
    names = ["value", "key", "start", "stop", "block"]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            seen: set[bytes] = set()
            # In the order of the corpus, so that a window seen before is a repeat.
            for at in np.argsort(batch.column(0).to_numpy(), kind="stable").tolist():
                key, text, same, other = (c[at].as_py() for c in batch.columns)
                known = [_bounds(x) for x in same]
                for mark in sorted(other, key=lambda m: m["span"]):
                    start, stop = _bounds(mark["span"])
                    if not mark["wide"]:
                        rows.append((mark["value"], key, start, stop, text[start:stop]))
                        continue
                    for i in range(start, stop - length + 1):
                        digest = xxhash.xxh3_128_digest(text[i : i + length])
                        if digest in seen:
                            known.append((i, i + length))
                            continue
                        if len(seen) >= WINDOWS:
                            seen.clear()
                        seen.add(digest)
                        rows.append((int.from_bytes(digest[:8], "little", signed=True), key, i, i + length, digest))
                        if len(rows) >= WINDOWS:
                            yield made(rows)
                            rows = []
                rows += [(xxhash.xxh64_intdigest(b"%d" % key) - (1 << 63), key, start, stop, None) for start, stop in merged(known)]
            yield made(rows)

    return docs.mapInArrow(cut, "value long, key long, start int, stop int, block binary")


def _block_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the blocks of a task, which arrive sorted by landmark."""
    waiting: list[tuple[int, int, int, int, bytes]] = []
    size = 0

    def spans(rows: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        rows = sorted(rows, key=lambda r: r[1:3])
        first: set[bytes] = set()
        distinct, doc, last = [], -1, None
        for _, key, start, stop, block in rows:
            doc, last = doc + (key != last), key
            if block in first:
                yield key, start, stop
            else:
                first.add(block)
                if len(block) == stop - start:  # text, not the digest of a window
                    distinct.append((key, start, block, doc << 32 | start))
        if not distinct:
            return
        found = repeated_starts([r[2] for r in distinct], [r[3] for r in distinct], length)
        for (key, start, _, _), hit in zip(distinct, found, strict=True):
            at = np.flatnonzero(hit)
            if len(at):
                cut = np.flatnonzero(np.diff(at) > length) + 1
                for part in np.split(at, cut):
                    yield key, start + int(part[0]), start + int(part[-1]) + length

    def made(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["key", "start", "stop"])

    for batch in batches:
        known = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[4] is None:
                known.append(row[1:4])
                continue
            if size > SORT_BYTES and row[0] != waiting[-1][0]:
                yield made(list(spans(waiting)))
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[4])
        yield made(known)
    yield made(list(spans(waiting)))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in ascending order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def repeated_spans(
    df: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", group_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``key`` and ``spans`` of the documents that hold strings of ``length`` UTF-8 bytes which start earlier.

    ``spans`` are the byte ranges ``start`` to ``stop`` that such strings
    cover, merged and in order.  Strings are judged on the input, not on
    what is left after the removal.  Null texts are empty; documents without
    repeats, and texts shorter than ``length``, have no row.  Keys order the
    documents and must be unique; rows without a key have no place in that
    order and neither have nor make repeats.  Further columns are not read.
    ``group_bytes`` bounds the text around one landmark that a task compares.
    """
    size = LANDMARK
    while size > 3 and 3 * size > length:
        size //= 2
    # Both columns are passed on as they are, so that Spark can shuffle the texts once for this and a later join.
    docs = df.select(key, text).where(F.col(key).isNotNull())
    columns = [F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")]
    repeated = _repeated_blocks(docs.select(columns), length, size, group_bytes).withColumnRenamed("key", key)
    blocks = _blocks(docs.join(repeated, key).select(*columns, "same", "other"), length)
    blocks = blocks.repartition("value").sortWithinPartitions("value")
    found = blocks.mapInArrow(lambda b: _block_spans(b, length), "key long, start int, stop int")
    found = found.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [merged([(s["start"], s["stop"]) for s in row]) for row in batch.column(1).to_pylist()]
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        rows = pa.array([[{"start": a, "stop": b} for a, b in row] for row in spans], span)
        return pa.RecordBatch.from_arrays([batch.column(0), rows], names=["key", "spans"])

    return map_batches(found, merge, "key long, spans array<struct<start: int, stop: int>>").withColumnRenamed("key", key)


@F.arrow_udf(BinaryType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(texts, spans, strict=True):
        data = text.as_py() or b""
        edges = [0, *(e for s in found.as_py() or () for e in (s["start"], s["stop"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
    return pa.array(kept, pa.binary())


def without_spans(text: str, spans: str) -> Column:
    """The bytes of a text outside its spans; null spans remove nothing, and a null text is empty.

    A cut may fall within a character.
    """
    return _without(F.col(text).cast("binary"), F.col(spans))


@F.arrow_udf(StringType())
def whole_characters(data: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without the remains of characters that were cut."""
    return pa.array([(x.as_py() or b"").decode(errors="ignore") for x in data], pa.string())
