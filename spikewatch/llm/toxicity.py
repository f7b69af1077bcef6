"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary documents.

Both models predict each letter of a word from the letters before it.  They
share their lower orders, which count in how many different contexts a
letter follows, over both classes.  An expression that one class has rarely
or never is thereby judged by what the classes have in common, and says
little.  A word's evidence is the difference of its log-likelihoods divided
by its length; a document is as toxic as its most toxic word, so that an
insult counts the same in a short text and in a long one.

Letter sequences are counted over all labelled texts and kept as a table
with one row for each of them.  Every task holds the most common sequences,
which settle most words of a text at once.  The distinct words with any other
sequence are joined with the table, so all sequences count, but neither a task
nor the driver holds more than a bounded part of the model.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spikewatch.llm.common import Memo, chunks, map_batches, map_tasks
from spikewatch.sources.store import stored

ORDER = 5
DISCOUNT = 0.75
PRIOR = 20
# Sequences that every task holds.  This only saves shuffling; the others are joined.
COMMON = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
# Evidence at which a document counts as toxic when no rows are left to learn it from, and the slope around it.
CUT, SLOPE = 1.2, 4.0


def sequences(word: str, order: int = ORDER) -> list[str]:
    """Each letter of a word with up to ``order`` - 1 symbols before it; blanks mark both ends."""
    text = f" {word} "
    short = [text[:n] for n in range(2, min(order, len(text) + 1))]
    return short + [text[i : i + order] for i in range(len(text) - order + 1)]


def count_sequences(df: DataFrame, order: int = ORDER) -> DataFrame:
    """``sequence``, ``toxic`` and ``ordinary``: how often each class has it.  ``df`` has ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words[toxic].update(chunks((text.as_py() or "").lower()))
            found = (Counter(), Counter())
            for mine, of_class in zip(found, words, strict=True):
                for chunk, n in of_class.items():
                    for word in LETTERS.findall(chunk):
                        for sequence in sequences(word, order):
                            mine[sequence] += n
            keys = list(found[0].keys() | found[1].keys())
            counts = [pa.array([c[k] for k in keys], pa.int64()) for c in (found[1], found[0])]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *counts], names=["sequence", "toxic", "ordinary"])

    rows = df.select("text", F.col("toxic").cast("int").alias("toxic"))
    made = map_tasks(rows, count, "sequence string, toxic long, ordinary long")
    return made.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood differences of letters, toxic less ordinary, as a stored table.

    ``letters`` has ``sequence``, ``n`` (its occurrences), ``seen`` (the
    difference of its last letter) and ``unseen`` (that of any letter not seen
    after the same context).
    """

    letters: DataFrame
    order: int = ORDER
    cut: float = CUT


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The table ``letters`` of a model, from the counts of all sequences."""
    tails = counts.select(F.explode(F.expr("transform(sequence(1, length(sequence) - 1), i -> substring(sequence, i))")).alias("tail"))
    follows = tails.distinct().groupBy(F.expr("substring(tail, 2)").alias("tail")).agg(F.count("*").alias("n"))
    context = Window.partitionBy(F.expr("left(tail, length(tail) - 1)"))
    follows = follows.withColumns({"total": F.sum("n").over(context), "kinds": F.count("*").over(context)})

    # Probability of the last symbol after the others by the number of contexts, from the shortest tail to the longest.
    parts = counts.select("sequence", F.explode(F.expr("transform(sequence(2, length(sequence)), i -> substring(sequence, i))")).alias("tail"))
    part = F.struct(F.length("tail").alias("length"), "n", "total", "kinds")
    parts = parts.join(follows, "tail").groupBy("sequence").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    shared = F.aggregate(
        "parts",
        1 / F.col("parts")[0]["kinds"],
        lambda lower, p: (F.greatest(p["n"] - DISCOUNT, F.lit(0.0)) + DISCOUNT * p["kinds"] * lower) / p["total"],
    )

    context = Window.partitionBy(F.expr("left(sequence, length(sequence) - 1)"))
    backoff, chance = [], []
    for label in ("toxic", "ordinary"):
        size, types = F.sum(label).over(context) + PRIOR, F.sum((F.col(label) > 0).cast("int")).over(context)
        counts = counts.withColumns({f"{label}_size": size, f"{label}_backoff": (DISCOUNT * types + PRIOR) / size})
        backoff.append(F.col(f"{label}_backoff"))
        chance.append(F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / F.col(f"{label}_size") + backoff[-1] * F.col("shared"))
    rows = counts.join(parts.select("sequence", shared.alias("shared")), "sequence")
    n = F.col("toxic") + F.col("ordinary")
    return rows.select("sequence", n.alias("n"), F.log(chance[0] / chance[1]).alias("seen"), F.log(backoff[0] / backoff[1]).alias("unseen"))


def best_cut(bins: list[tuple[float, int, int]]) -> float:
    """The evidence that divides the classes with the fewest errors.

    ``bins`` holds (evidence, toxic rows, ordinary rows).  The middle of the
    widest gap is taken; without rows of both classes the default holds.
    """
    bins = sorted(bins)
    missed, wrong = 0, sum(b[2] for b in bins)
    if not sum(b[1] for b in bins) or not wrong:
        return CUT
    found = []
    for (low, toxic, ordinary), (high, *_) in zip(bins, bins[1:], strict=False):
        missed, wrong = missed + toxic, wrong - ordinary
        found.append((missed + wrong, low - high, (low + high) / 2))
    return min(found)[2] if found else CUT


def learn(df: DataFrame, order: int = ORDER) -> ToxicityModel:
    """Count the letters of all rows of ``df`` (``text``, and ``toxic``: 0, 1 or null) that have a label."""
    counts = stored(count_sequences(df.where("toxic IS NOT NULL"), order), "letter-counts")
    return ToxicityModel(stored(kneser_ney(counts), "letter-model"), order)


def with_cut(model: ToxicityModel, found: DataFrame) -> ToxicityModel:
    """The model with the cut that suits ``found`` (``evidence`` and ``toxic``) best."""
    tune = found.where("toxic IS NOT NULL").select(F.round("evidence", 2).alias("evidence"), "toxic")
    toxic = F.sum(F.col("toxic").cast("int"))
    bins = tune.groupBy("evidence").agg(toxic, F.count("*") - toxic).collect()  # hundredths of a small range
    return replace(model, cut=best_cut([tuple(b) for b in bins]))


def fit(df: DataFrame, order: int = ORDER) -> ToxicityModel:
    """Learn from rows with ``text``, ``toxic`` (0 or 1) and ``tune``.

    Rows with ``tune`` set the cut, all others the counts.  Rows with a null
    label are left out; null texts are empty.  Without rows every document
    scores the same.
    """
    model = learn(df.where("NOT tune"), order)
    return with_cut(model, evidence(df.where("tune AND toxic IS NOT NULL"), model, "toxic"))


def contexts(letters: DataFrame) -> DataFrame:
    """``context`` and ``unseen`` of all symbols before a counted letter."""
    return letters.groupBy(F.expr("left(sequence, length(sequence) - 1)").alias("context")).agg(F.max("unseen").alias("unseen"))


def common_sequences(letters: DataFrame, limit: int) -> tuple[dict[str, float], dict[str, float] | None]:
    """``seen`` of the most frequent sequences, at most ``limit``; ``unseen`` by context if these are all there are."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = sorted(letters.groupBy(power).count().collect(), reverse=True)  # at most 64 rows
    least, held = 64, 0
    for size, n in sizes:
        held += n
        if held > limit:
            break
        least = size
    seen = dict(map(tuple, letters.where(power >= least).select("sequence", "seen").collect()))
    return seen, dict(map(tuple, contexts(letters).collect())) if held <= limit else None


def word_evidence(words: DataFrame, model: ToxicityModel, settled: Callable[[str], tuple[float, list[str]]]) -> DataFrame:
    """``word`` and ``evidence`` of distinct words, of which ``settled`` gives the known part and the open sequences."""

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for word in batch.column(0).to_pylist():
            known, rest = settled(word)
            rows += [(word, known, sequence, times / (len(word) + 1)) for sequence, times in Counter(rest).items()]
        types = (pa.string(), pa.float64(), pa.string(), pa.float64())
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "known", "sequence", "share"])

    parts = map_batches(words, spell, "word string, known double, sequence string, share double")
    parts = parts.join(model.letters.select("sequence", "seen"), "sequence", "left")
    # Sequences that were seen need no context.  They get a key of their own, so that they don't meet in one task.
    before = F.expr("left(sequence, length(sequence) - 1)")
    parts = parts.withColumn("context", F.when(F.col("seen").isNull(), before).otherwise(F.concat(F.lit("0"), "word")))
    parts = parts.join(contexts(model.letters), "context", "left")
    value = F.col("share") * F.coalesce("seen", "unseen", F.lit(0.0))
    return parts.groupBy("word").agg((F.max("known") + F.sum(value)).alias("evidence"))


def evidence(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """``key`` and ``evidence`` for every row; 0 for a text without words.

    A word's evidence is its toxic less its ordinary log-likelihood for each
    letter, and a text has that of its most toxic word.
    """
    shared = df.sparkSession.sparkContext.broadcast(common_sequences(model.letters, common))  # at most ``common`` rows
    order = model.order

    def settled(word: str) -> tuple[float, list[str]]:
        seen, unseen = shared.value
        parts = sequences(word, order)
        values = [*map(seen.get, parts)]
        if None not in values:
            return sum(values) / len(parts), []
        total, rest = 0.0, []
        for part, known in zip(parts, values, strict=True):
            if known is not None:
                total += known
            elif unseen is not None:
                total += unseen.get(part[:-1], 0.0)
            else:
                rest.append(part)
        return total / len(parts), rest

    def look_up(part: str) -> tuple[float, list[str]]:
        most, rest = -math.inf, []
        for word in LETTERS.findall(part):
            known, others = settled(word)
            if others:
                rest.append(word)
            else:
                most = max(most, known)
        return most, rest

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(look_up, size=32_000_000)
        for batch in batches:
            at, best, words = [], [], []
            for number, value in enumerate(batch.column(2)):
                most, rest = -math.inf, set()
                for known, others in map(memo.__getitem__, set(chunks((value.as_py() or "").lower()))):
                    if known > most:
                        most = known
                    if others:
                        rest.update(others)
                if not rest and most == -math.inf:
                    most = 0.0
                found = rest or [None]
                at += [number] * len(found)
                best += [most] * len(found)
                words += found
            taken = pa.array(at, pa.int64())
            columns = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(best, pa.float64()), pa.array(words, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "key", "best", "word"])

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text)
    schema = StructType([*rows.schema.fields[:2], StructField("best", DoubleType()), StructField("word", StringType())])
    found = stored(map_tasks(rows, judge, schema), "word-evidence")
    words = word_evidence(found.where("word IS NOT NULL").select("word").distinct(), model, settled)
    # Rows without open words get a key that is no word, each its own.
    found = found.withColumn("word", F.coalesce("word", F.concat(F.lit("row "), "row"))).join(words, "word", "left")
    most = F.max(F.greatest("best", "evidence")).alias("evidence")
    return found.groupBy("row", "key").agg(most).select(F.col("key").alias(key), "evidence")


def score(model: ToxicityModel) -> Column:
    """The score that ``evidence`` gives: from 0 to 1, toxic from 0.5 on."""
    return (1 / (1 + F.exp(-SLOPE * (F.col("evidence") - model.cut)))).alias("score")


def toxicity(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` for every row."""
    return evidence(df, model, key, text).select(key, score(model))
