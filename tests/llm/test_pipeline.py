"""Every stage of the corpus pipeline on made-up documents with repeated rows, nulls and clashing columns."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, spans string, passages int, row int"


def sentence(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choices("abdeilmnorst", k=rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def made():
    rnd = random.Random(9)
    question, shared = sentence(rnd, 12), sentence(rnd, 60)
    texts = {i: sentence(rnd, rnd.randint(30, 90)) for i in range(40)}
    texts[5] = texts[4]  # an exact copy
    texts[11] = f"{texts[11]} {shared}"
    texts[12] = f"{texts[12]} {shared}"  # a passage that an earlier document has
    texts[20] = f"{texts[20]} {question} {sentence(rnd, 5)}"  # a benchmark passage
    texts[30], texts[31] = None, ""
    return texts, question


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts, question = made
    # The label is made up: even documents are called toxic if a made-up insult is in them.
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", question), (None, "x")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, made):
    rows = [(i, text, "en", "web", len(text or ""), "clash", "clash", 7, 8) for i, text in made[0].items()]
    return spark.createDataFrame([*rows, rows[1], (None, made[0][7], "en", None, None, None, None, None, None)], SCHEMA)


def texts_of(df) -> dict:
    found: dict = {}
    for row in df.collect():
        found.setdefault(row.doc_id, []).append(row.text)
    return found


def test_every_stage_keeps_whole_documents(spark, docs, folder, made):
    texts, question = made
    kept, left = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, folder), "test-stage")
        assert left.schema.names == docs.schema.names
        kept[name] = texts_of(left)
    assert kept["toxicity"] == texts_of(docs)
    unique = kept["near-duplicates"]
    assert 5 not in unique and unique[4] == [texts[4]]
    assert unique[1] == [texts[1]]  # of two equal rows one stays, with its text
    assert {i for i in texts if i not in unique} == {5, 31}  # texts without words are alike
    cut = kept["repeated strings"]
    assert cut[1] == [texts[1]] and cut[11] == [texts[11]]
    assert len(cut[12][0]) < len(texts[12]) - 200 and texts[12].startswith(cut[12][0][:100])
    clean = kept["benchmark passages"]
    assert question not in clean[20][0] and clean[20][0].startswith(texts[20][:100])
    assert {i: t for i, t in clean.items() if i != 20} == {i: t for i, t in cut.items() if i != 20}
    assert left.where("digest = 'clash' AND spans = 'clash' AND passages = 7 AND row = 8").count() == left.count() - len(clean.get(None, []))
    assert left.where("n_chars != length(text)").isEmpty()


def test_stages_take_empty_tables(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).isEmpty()
