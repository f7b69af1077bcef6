"""Helpers of the corpus operators on made-up rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spikewatch.llm import common, jobs, quality, toxicity

UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


def shuffled_bytes(df) -> float:
    """Size of all rows that ``df`` shuffles, as Spark gives it after a run."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    final = out.getvalue().split("Initial Plan")[0]
    return sum(float(n) * UNITS[unit] for n, unit in re.findall(r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", final))


@pytest.fixture
def large_joins(spark):
    """Joins as between tables that are too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def docs(spark):
    # Made-up texts of random words.
    text = F.expr("concat_ws(' ', transform(sequence(1, 200), i -> hex(hash(id, i))))")
    return spark.range(3_000).select(F.col("id").alias("doc_id"), text.alias("text"))


@pytest.mark.parametrize("places", [common.KEY_PLACES, 1 << 15])
def test_rows_without_a_listed_key_are_told_apart(spark, monkeypatch, places):
    monkeypatch.setattr(common, "KEY_PLACES", places)
    df = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    keys = spark.range(5, 20_000, 50).select(F.col("id").cast("int").alias("doc_id")).union(spark.sql("SELECT CAST(NULL AS INT)"))
    listed, others = common.split_by_keys(df, keys)
    assert listed.count() + others.count() == 20_000 and listed.count() < 1_000
    assert others.join(keys, "doc_id").isEmpty() and listed.join(keys, "doc_id").count() == 400
    assert common.split_by_keys(df, keys.where("false"))[0].isEmpty()


def test_texts_that_stay_are_not_shuffled(spark, docs, large_joins, tmp_path):
    size = docs.agg(F.sum(F.length("text"))).first()[0]
    copies = docs.where("doc_id % 50 = 1").withColumn("doc_id", F.col("doc_id") + 10_000)
    left = corpus_pipeline.drop_near_duplicates(spark, docs.union(copies), str(tmp_path))
    assert 0 < shuffled_bytes(left) < size / 5 and left.count() == 3_000
    # The insult is made up.
    toxic = docs.withColumn("text", F.when(F.col("doc_id") % 20 == 1, F.concat("text", F.lit(" grumblux"))).otherwise(F.col("text")))
    toxic = toxic.withColumn("n_chars", F.length("text"))
    toxic.select("doc_id", (F.col("doc_id") % 20 == 1).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, toxic, str(tmp_path))
    assert 0 < shuffled_bytes(left) < size / 2 and left.count() == 2_850


def test_texts_without_trust_are_not_shuffled(docs, large_joins, monkeypatch):
    size, read, count = docs.agg(F.sum(F.length("text"))).first()[0], [], quality.count_features
    monkeypatch.setattr(quality, "count_features", lambda df, n: read.append(df) or count(df, n))
    quality.assess(docs, docs.where("doc_id % 50 = 1"))
    assert 0 < shuffled_bytes(read[0]) < size / 10
    assert read[0].count() == 3_000 and read[0].where("trusted").count() == 60


def test_texts_without_a_label_are_not_shuffled(docs, large_joins, monkeypatch):
    size, read, learn = docs.agg(F.sum(F.length("text"))).first()[0], [], toxicity.learn
    monkeypatch.setattr(toxicity, "learn", lambda df: read.append(df) or learn(df))
    jobs.toxicity_scores(docs, docs.where("doc_id % 50 = 1").select("doc_id", F.lit(1).alias("toxic")))
    assert 0 < shuffled_bytes(read[0]) < size / 10 and read[0].count() > 0
