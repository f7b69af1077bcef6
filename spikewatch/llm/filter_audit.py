"""How document filters overlap, and what each removes in every order.

Each document gets the letters of the filters that it fails.  The filter for
repeated texts needs the whole corpus: texts are partitioned by ranges of
their prefixes, longer ones where many texts begin alike, and inserted into a
compressed trie whose terminals hold the smallest id.  All counts then
follow from the number of documents with each set of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.llm.common import map_batches
from spikewatch.sources.store import stored

# A: short, B: few distinct words, C: many capitals, D: markup characters, E: text of an earlier document.
FILTERS = "ABCDE"

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
# All bytes of a UTF-8 character but its first.
CONTINUATION = bytes(range(0x80, 0xC0))

# Bytes of a text by which it is partitioned; a longer prefix is used where a
# shorter one covers more than this share of all text.
PREFIX_BYTES = (16, 256, 4096)
PREFIX_SHARE = 1 / 2000


def own_failures(data: bytes) -> str:
    """The filters that a text fails by itself."""
    words = data.split()
    failed = "A" if len(words) < 200 else ""
    if 100 * len(set(words)) < 50 * len(words):
        failed += "B"
    if 100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(data.translate(None, CONTINUATION)):
        failed += "C"
    if len(data.translate(None, MARKUP)) < len(data):
        failed += "D"
    return failed


class OrderedTrie:
    """A compressed trie of texts that are inserted in byte order.

    Only the path to the last text is held: a node that the next text does
    not pass is final, so it is visited and dropped.  A node is the end of a text and
    has the documents with that text; branches without one need no node.
    """

    def __init__(self) -> None:
        self.last = b""
        self.path: list[tuple[int, list[tuple]]] = []

    def insert(self, text: bytes, document: tuple) -> Iterator[tuple]:
        """Add a document (its id first); yields the documents of finished nodes."""
        while self.path and not text.startswith(self.last[: self.path[-1][0]]):
            yield from self.visit()
        if not self.path or self.path[-1][0] < len(text):
            self.path.append((len(text), []))
        self.path[-1][1].append(document)
        self.last = text

    def visit(self) -> Iterator[tuple]:
        """Drop the deepest node; its documents follow, each with whether a smaller id has the same text."""
        _, documents = self.path.pop()
        smallest = min(document[0] for document in documents)
        for document in documents:
            yield *document, document[0] > smallest


def with_own_failures(df: DataFrame, text: str, keep: str, part: str) -> DataFrame:
    """Key, part, failed letters and text of every document.

    Of the copies in one Arrow batch only those with the smallest id keep
    their text; the others are known to be repeated, so a text that fills the corpus
    is compared a few times for each task, not once for each copy.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, texts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        failed = [own_failures(text) for text in texts]
        smallest: dict[bytes, int] = {}
        for key, data in zip(keys, texts, strict=True):
            if key is not None:
                smallest[data] = min(key, smallest.get(data, key))
        for i, key in enumerate(keys):
            if key is None:
                texts[i] = None
            elif key > smallest[texts[i]]:
                texts[i] = None
                failed[i] += "E"
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(failed, pa.string()), pa.array(texts, pa.binary())], names=["key", "part", "failed", "data"])

    source = df.select(
        F.col(keep).cast("long").alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"),
    )
    return map_batches(source, run, "key long, part string, failed string, data binary")


def with_prefix(texts: DataFrame) -> DataFrame:
    """Add the prefix by which each text is partitioned.

    The prefixes that cover more than ``PREFIX_SHARE`` of all bytes are few
    by definition, so their hashes fit in the plan; equal hashes of different prefixes only
    make a prefix longer than needed.  Texts that share even the longest one are told apart by a
    hash of the whole text.
    """
    hashes = F.array(*[F.struct(F.lit(n).alias("n"), F.xxhash64(F.substring("data", 1, n)).alias("prefix")) for n in PREFIX_BYTES])
    weights = texts.select(F.octet_length("data").alias("size"), F.inline(hashes)).groupBy("n", "prefix").agg(F.sum("size").alias("size"))
    total = texts.select(F.sum(F.octet_length("data"))).scalar()
    heavy = [(r.n, r.prefix) for r in weights.where(F.col("size") > total * F.lit(PREFIX_SHARE)).select("n", "prefix").collect()]
    prefix = F.concat(F.substring("data", 1, PREFIX_BYTES[-1]), F.hex(F.xxhash64("data")).cast("binary"))
    for n in reversed(PREFIX_BYTES):
        start = F.substring("data", 1, n)
        prefix = F.when(~F.xxhash64(start).isin([h for m, h in heavy if m == n]), start).otherwise(prefix)
    return texts.withColumn("prefix", prefix)


def failures(df: DataFrame, text: str = "text", keep: str = "doc_id", part: str = "lang") -> DataFrame:
    """Which filters each document fails: ``keep``, ``part`` and ``failed``, the letters in order.

    A null text is empty, a null part an empty string.  A document fails E if
    a smaller id has exactly its text; rows that repeat an id and its text
    do not make each other fail, and a row without an id never fails E.  An
    empty table gives an empty table; further columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, done = OrderedTrie(), []
        for batch in batches:
            for *document, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                done.extend(trie.insert(data, tuple(document)))
            yield from flush(done)
        while trie.path:
            done.extend(trie.visit())
        yield from flush(done)

    def flush(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            keys, parts, failed, repeated = zip(*done, strict=True)
            letters = [f + "E" * r for f, r in zip(failed, repeated, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(parts, pa.string()), pa.array(letters, pa.string())], names=["key", "part", "failed"])
            done.clear()

    marked = stored(with_own_failures(df, text, keep, part), "filter-failures")
    texts = with_prefix(marked.where("data IS NOT NULL"))
    ordered = texts.repartitionByRange("prefix").sortWithinPartitions("data").select("key", "part", "failed", "data")
    compared = ordered.mapInArrow(run, "key long, part string, failed string")
    rest = marked.where("data IS NULL").select("key", "part", "failed")
    return compared.unionByName(rest).withColumnsRenamed({"key": keep, "part": part})


def interactions(failed: DataFrame, part: str = "lang", filters: str = FILTERS) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``failed`` has the letters that each document fails and the booleans
    ``good`` and ``toxic``.  Documents are first counted by their letters, so
    the orders are applied to a few rows for each part.
    """
    sets = failed.groupBy(F.col(part).alias("part"), "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = sets.withColumn("filter_order", F.explode(orders)).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn(
        # Letters that are left of the earlier filters once the failed ones are taken out.
        "passed", F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) = step - 1")
    )
    fails = F.expr("contains(failed, filter)")
    here = F.col("passed") & fails

    def total(count: str, condition) -> F.Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(F.lit(0))).cast("long")

    counts = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", F.col("passed") & ~fails).alias("kept"),
        total("n", here).alias("removed"),
        total("n", ~F.col("passed") & fails).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit(df: DataFrame, labels: DataFrame, text: str = "text", keep: str = "doc_id", part: str = "lang") -> DataFrame:
    """What five filters remove from each part of a corpus, in all their orders.

    ``labels`` (``keep``, ``quality``, ``toxic``) may lack documents or
    repeat them; a document is good or toxic if any of its labels is 1.
    """
    marks = labels.groupBy(keep).agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return interactions(failures(df, text, keep, part).join(marks, keep, "left"), part)
