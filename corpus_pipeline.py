"""Turn raw documents into training data.

Each stage takes the documents that the stage before it kept and returns
those that it keeps, with the columns of ``documents``; the last one returns
token ids.  Every result is written to shared storage and read again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import bpe, decontamination, jobs, simhash, substrings
from spikewatch.llm.common import split_by_keys, table, tokenizer_file
from spikewatch.sources.store import stored


def packed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Whole documents in one column ``row`` and the named ones beside it, so that no further column can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def unpacked(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The documents of :func:`packed` rows; with a new ``text`` their characters are counted again."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.schema["row"].dataType.names])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects.

    Texts decide, so repeated rows share their fate and ids may be missing;
    null and empty texts stay, and an empty table stays empty.
    """
    digest = F.md5(F.coalesce("text", F.lit(""))).alias("digest")
    scored = jobs.toxicity_scores(docs.select("doc_id", "text", digest), table(spark, folder, "labels"), "digest")
    toxic = scored.where("score >= 0.5").select("digest").distinct()
    listed, others = split_by_keys(packed(docs, digest), toxic, "digest")
    return unpacked(listed.join(toxic, "digest", "left_anti").select("row").union(others.select("row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Of rows with one id and one text, one stays.  Documents without words form a group; rows
    without an id stay.
    """
    groups = stored(simhash.near_duplicate_groups(docs).select("doc_id", "component_id"), "near-duplicates")
    later = groups.where("doc_id != component_id").select("doc_id")
    # Ids should not repeat, so only the few rows whose ids do are compared by text.
    twice = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    listed, others = split_by_keys(docs, later.union(twice))
    first = listed.join(later, "doc_id", "left_anti").select(docs.columns)
    again = first.join(twice, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return others.union(first.join(twice, "doc_id", "left_anti").select(docs.columns)).union(again)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings that an earlier document has.

    Texts without any stay as they are, as do rows without an id and those
    whose id other rows have too: what is found for an id must be of one text.
    """
    once = docs.groupBy("doc_id").count().where("count = 1").select("doc_id")
    spans = stored(substrings.repeated_spans(docs).join(once, "doc_id", "left_semi"), "repeated-spans")
    listed, others = split_by_keys(packed(docs, "doc_id", "text"), spans)
    found = listed.join(spans, "doc_id", "left")
    rest = substrings.whole_characters(substrings.without_spans("text", "spans"))
    cut = unpacked(found, F.when(F.col("spans").isNull(), F.col("text")).otherwise(rest))
    return cut.union(unpacked(others, F.col("text")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; texts without any stay as they are."""
    found = decontamination.with_test_passages(packed(docs, "text"), table(spark, folder, "benchmark"), cut=True)
    return unpacked(found, F.coalesce("passages.rest", "text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    ids = bpe.encode(docs, tokenizer_file(jobs.TOKENIZER))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
