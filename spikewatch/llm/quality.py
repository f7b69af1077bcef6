"""Quality rules and a hashed n-gram comparison of trusted and raw text.

Words and marks, alone and in pairs, are hashed into a fixed number of
buckets.  Two multinomials over the buckets are counted over whole tables:
one of trusted documents, one of all.  A document's score is the mean log
ratio of the two over its features, so long and short texts compare.  The
threshold is the score that all but a small share of the trusted documents
reach; the same input always gives the same verdicts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.common import WORD, Memo, chunks, split_by_keys
from spikewatch.sources.store import stored

BUCKETS = 1 << 14
WINDOW = 8
TRUSTED_LOSS = 0.005
# Steps into which a range of scores is divided when one of them is looked for.
STEPS = 1000
SYMBOLS = "#*$%&|<>"
TOKEN = re.compile(r"\w+|[^\w\s]+")
WORDS = re.compile(WORD)


def _token_hashes(chunk: str) -> bytes:
    return np.array([zlib.crc32(t.encode()) for t in TOKEN.findall(chunk)], np.uint32).tobytes()


class Features:
    """Buckets of the hashed words, marks and pairs of neighbours of a text."""

    def __init__(self, buckets: int = BUCKETS) -> None:
        self.buckets, self.known = buckets, Memo(_token_hashes)

    def __call__(self, text: str) -> np.ndarray:
        one = np.frombuffer(b"".join(map(self.known.__getitem__, chunks(text))), np.uint32).astype(np.uint64)
        pair = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
        return (np.concatenate([one, pair]) % np.uint64(self.buckets)).astype(np.int64)


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside any ``window`` neighbours that occur twice or more, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    rank = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    size = 1
    while size < window:
        step = min(size, window - size)
        pair = rank[: len(rank) - step] * (len(words) + 1) + rank[step:]
        rank, size = np.unique(pair, return_inverse=True)[1], size + step
    hit = np.flatnonzero(np.bincount(rank)[rank] > 1)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + window, -1)
    return int((np.cumsum(cover) > 0).sum())


def measures(text: str, window: int = WINDOW) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, repeated words) of a text."""
    words = WORDS.findall(text)
    lines: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in lines:
            repeated += 1
        elif WORDS.search(line):
            lines.add(line)
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, repeated, repeated_words(words, window)


def count_features(df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Feature counts by bucket of trusted (row 0) and of all documents (row 1); ``df`` has ``text`` and ``trusted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, found = Features(buckets), np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                one = np.bincount(features(text.as_py() or ""), minlength=buckets)
                found[1] += one
                if trusted:
                    found[0] += one
        used = np.flatnonzero(found[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[0, used]), pa.array(found[1, used])], names=["bucket", "trusted", "raw"])

    rows = df.select("text", "trusted").mapInArrow(count, "bucket long, trusted long, raw long")
    totals = np.zeros((2, buckets), np.int64)
    for bucket, trusted, raw in rows.groupBy("bucket").agg(F.sum("trusted"), F.sum("raw")).collect():  # one row for each bucket
        totals[:, bucket] = trusted, raw
    return totals


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratio of trusted to raw probability for each bucket, with one added to every count."""
    share = (counts + 1) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    return np.log(share[0] / share[1])


def score_of_rank(scores: DataFrame, rank: int) -> float:
    """The ``score`` that has ``rank`` others before it in ascending order.

    Counts in ever finer steps find it, so scores are never sorted in one task.
    """
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        step = F.floor((F.col("score") - low) / (high - low) * STEPS)
        within = scores.where(F.col("score").between(low, high)).groupBy(step.alias("step"))
        for _, n, low, high in sorted(within.agg(F.count("*"), F.min("score"), F.max("score")).collect()):  # at most STEPS + 1 rows
            if rank < n:
                break
            rank -= n
    return low


def percentile(scores: DataFrame, share: float) -> float | None:
    """Exact percentile of ``score``, between two scores in proportion; None without rows."""
    n = scores.count()
    if not n:
        return None
    place = share * (n - 1)
    low, high = (score_of_rank(scores, rank) for rank in (math.floor(place), math.ceil(place)))
    return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high


def assess(df: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, loss: float = TRUSTED_LOSS, window: int = WINDOW) -> DataFrame:
    """Measures, score and verdict for every document of ``df`` (``doc_id``, ``text``).

    ``trusted`` lists the ``doc_id`` of trusted documents.  These and the
    raw corpus are counted whole.  A document fails
    the base rules with fewer than 20 words or if over 30 % of its words are
    in repeated windows.  It is kept if it passes them and its score reaches
    the one that all but ``loss`` of the trusted documents that pass reach.
    Null texts have no words.  Without trusted documents the base rules
    decide alone.  Further columns are not read; an empty table gives an
    empty result.
    """
    spark = df.sparkSession
    docs = df.select("doc_id", "text")
    marks = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("trusted", F.lit(True))
    listed, others = split_by_keys(docs, marks)
    labelled = listed.join(marks, "doc_id", "left").select("text", "trusted").union(others.select("text", F.lit(None).cast("boolean")))
    counts = count_features(labelled, buckets)
    ratios = spark.sparkContext.broadcast(log_ratios(counts))  # one number for each bucket
    features: list[Features] = []

    @F.arrow_udf("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, score: double>")
    def judge(texts: pa.Array) -> pa.Array:
        if not features:
            features.append(Features(buckets))
        rows = []
        for text in texts:
            text = text.as_py() or ""
            found = features[0](text)
            rows.append((*measures(text, window), float(ratios.value[found].mean()) if len(found) else 0.0))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.StructArray.from_arrays([pa.array(c, pa.float64() if n == "score" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)

    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = stored(docs.select("doc_id", judge("text").alias("m")).select("doc_id", "m.*").withColumn("base_failed", failed), "quality")
    good = judged.where("NOT base_failed").join(marks, "doc_id", "left_semi")
    threshold = percentile(stored(good.select("score"), "trusted-scores"), loss)
    reached = F.lit(True) if threshold is None else F.col("score") >= threshold
    return judged.withColumn("kept", ~F.col("base_failed") & reached)
