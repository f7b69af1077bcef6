"""Corpus operators against their plainest definitions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikewatch.llm import bpe, decontamination, jobs, licenses, quality, simhash, substrings, token_counts, token_files, toxicity, warc
from spikewatch.llm.common import tokenizer_file
from tests.llm import plain

TOKENIZER = "word_bpe_49k.json"


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages, repeated lines and odd texts."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abdeinorstäß") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rnd.choices(words, k=rnd.randint(1, 250))) for _ in range(40)]
    passage = " ".join(rnd.choices(words, k=40))
    texts += [f"{t}\n{passage} {i}" for i, t in enumerate(texts[:8])]
    texts += texts[3:8]
    texts += [texts[1] + " x", passage, None, "", " \n\t ", "same line\n" * 60, "Der " * 300, "a\x00b ###", "naïve 日本語 🎉 I'm <|endoftext|> ΣΑΣ", passage * 90]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", 1) for k, t in made_up_texts().items()]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, key string, spans int").repartition(4)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_encoding_and_decoding_match_the_library(docs, none):
    path = tokenizer_file(TOKENIZER)
    library = Tokenizer.from_file(path)
    got = rows(bpe.decode(bpe.encode(docs, path), path), "doc_id", "ids", "decoded")
    for key, text in made_up_texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[key] == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode(none, path).count() == 0


def test_token_files_keep_order_and_ids(docs, none):
    path = tokenizer_file(TOKENIZER)
    library = Tokenizer.from_file(path)
    got = rows(token_files.read_token_files(token_files.write_token_files(docs, path, 1)), "key", "start", "n_tokens", "ids_crc32")
    start = 0
    for key, text in made_up_texts().items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[key] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(none, path, 1)).count() == 0


@pytest.mark.parametrize("ids", [[0], [5] * 100, [2**32 - 1, 0, 7], list(range(1000)) + [2**31] * 3])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack_block(b"xx" + token_files.pack_block(ids), 2) == ids).all()


@pytest.mark.parametrize("group_bytes", [substrings.BLOCK_BYTES, 500, 0])
def test_repeated_strings(docs, none, group_bytes):
    found = docs.drop("spans").join(substrings.repeated_spans(docs, group_bytes=group_bytes), "doc_id", "left")
    got = rows(found.withColumn("kept", substrings.without_spans("text", "spans")), "doc_id", "spans", "kept")
    for key, (removed, runs, kept) in plain.repeated_strings(made_up_texts(), 100).items():
        spans, rest = got[key]
        assert (sum(s.stop - s.start for s in spans or []), len(spans or []), bytes(rest)) == (removed, runs, kept)
    assert substrings.repeated_spans(none).count() == 0


def test_text_around_one_landmark_is_bounded(spark):
    # Made-up boilerplate with another number in each document.
    texts = [(i, f"This notice was sent to customer {i:06d} of the shop, who may answer it within thirty days. " * 2) for i in range(400)]
    docs = spark.createDataFrame(texts, "key long, text string").select("key", F.col("text").cast("binary")).repartition(4)
    found = substrings._repeated_blocks(docs, 100, substrings.LANDMARK, 5_000)
    blocks = substrings._blocks(docs.join(found, "key").select("key", "text", "same", "other"), 100)
    assert blocks.groupBy("value").agg(F.sum(F.length("block")).alias("n")).agg(F.max("n")).first()[0] <= 5_000


def test_sorting_many_blocks_takes_little_memory():
    # Made-up bytes: pairs of blocks under one landmark, the second with a repeat of the first.
    data = random.Random(6).randbytes(5 << 20)
    parts = [data[i : i + 2_000] for i in range(0, len(data), 2_000)]
    rows = [row for i, part in enumerate(parts) for row in ((i, i, 0, len(part), part), (i, i + len(parts), 0, 150, part[:150]))]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    batch = pa.RecordBatch.from_arrays(columns, names=["value", "key", "start", "stop", "block"])
    tracemalloc.start()
    try:
        found = [row for made in substrings._block_spans(iter([batch]), 100) for row in made.to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
    assert sorted(row["key"] for row in found) == [i + len(parts) for i in range(len(parts))]
    assert {(row["start"], row["stop"]) for row in found} == {(0, 150)}


def test_suffix_sorting_in_small_buckets():
    rnd = random.Random(5)
    for length in (8, 40, 100):
        base = [bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(0, 300))) for _ in range(4)]
        blocks = [rnd.choice(base)[rnd.randint(0, 50) :] + rnd.choice(base) for _ in range(10)] + [b"a" * 250]
        seen = set()
        for block, found in zip(blocks, substrings.repeated_starts(blocks, None, length, bucket=60), strict=True):
            for i in range(len(block)):
                piece = block[i : i + length]
                assert found[i] == (len(piece) == length and piece in seen)
                if len(piece) == length:
                    seen.add(piece)


@pytest.mark.parametrize("part_rows", [20_000, 3])
def test_near_duplicate_groups(docs, none, part_rows):
    got = rows(simhash.near_duplicate_groups(docs, part_rows=part_rows), "doc_id", "bits", "component_id")
    texts = made_up_texts()
    for key, group in plain.near_groups(texts).items():
        assert (got[key][0] % 2**64, got[key][1]) == (plain.simhash(texts[key]), group)
    assert simhash.near_duplicate_groups(none).count() == 0


def test_long_chains_become_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in simhash.connected(chain).collect()} == {0}


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_benchmark_passages(spark, docs, none, block_bytes):
    texts = made_up_texts()
    items = {1: " ".join((texts[2] or "").split()[5:30]), 2: "same line", 3: None, 4: "...", 12: texts[50 - 1], 7: "nowhere to be found at all"}
    tests = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.with_test_passages(docs, tests, block_bytes=block_bytes, cut=True)
    got = rows(found, "doc_id", "passages.n_words", decontamination.n_hit(), "passages.items")
    assert got == plain.benchmark_hits(texts, items)
    cut = found.withColumn("text", decontamination.without_passages())
    hit = decontamination.n_hit() > 0
    assert rows(cut.where(hit), "doc_id", "text") == rows(found.where(hit), "doc_id", "passages.rest")
    assert found.where(~hit & F.col("passages.rest").isNotNull()).count() == 0
    again = decontamination.with_test_passages(cut.where("doc_id = 2"), tests)
    assert again.select(decontamination.n_hit()).first()[0] == 0
    assert decontamination.with_test_passages(none, tests).count() == 0
    assert decontamination.with_test_passages(docs, tests.where("false")).select(decontamination.n_hit()).distinct().collect() == [(0,)]


def test_index_finds_no_words_that_its_text_lacks():
    index = decontamination.FmIndex(np.array([1, 2, 3, 1, 2, 0]))
    low, high = index.search(np.array([[1, 2], [1, 4], [4, 1], [900, 2], [2, 3]]))
    assert (high - low).tolist() == [2, 0, 0, 0, 1]


def test_quality_measures_and_verdicts(docs, none):
    got = rows(quality.assess(docs, docs.where("doc_id < 30")), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept")
    for key, text in made_up_texts().items():
        assert got[key][:5] == plain.quality_measures(text)
    assert got[0][5] == (got[0][0] >= 20)
    assert quality.assess(none, docs).count() == 0 and quality.assess(docs, none).count() == docs.count()


def test_all_trusted_documents_set_the_threshold(spark):
    # Made-up texts of 25 numbers, more of them than a sample would take.
    words = "concat_ws(' ', transform(sequence(1, 25), i -> pmod(hash(id, i), 50 + id % 1000)))"
    made = spark.range(130_000).select(F.col("id").alias("doc_id"), F.expr(words).alias("text"))
    found = quality.assess(made, made.select("doc_id")).where("NOT base_failed")
    threshold, n = found.agg(F.percentile("score", F.lit(quality.TRUSTED_LOSS)), F.count("*")).first()
    assert n > 100_000 and found.where(F.col("kept") != (F.col("score") >= threshold)).isEmpty()


def test_percentile_equals_that_of_sorted_scores(spark):
    rnd = random.Random(8)
    for scores in ([], [3.5], [1.0, 2.0], [0.0] * 50 + [1e-9, 7.0], [rnd.gauss(0, 1) for _ in range(3000)]):
        df = spark.createDataFrame([(s,) for s in scores], "score double")
        for share in (0.0, 0.005, 0.37, 1.0):
            assert quality.percentile(df, share) == df.agg(F.percentile("score", F.lit(share))).first()[0]


def test_toxicity_is_learned_from_all_labelled_documents(spark, monkeypatch):
    made = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    learn, rows = toxicity.learn, []
    monkeypatch.setattr(toxicity, "learn", lambda df: rows.append(df.count()) or learn(df))
    assert jobs.toxicity_scores(made, made).count() == 200_000
    assert rows == [made.where(jobs.fold().isin(1, 2, 3)).count()] and rows[0] > 100_000


def test_archives_store_each_payload_once(docs, none):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.when(F.col("doc_id") % 2 == 0, F.lit("http://a b\r\n/")).alias("url"), F.col("text").alias("html"))
    found = warc.read_archives(warc.write_archives(pages))
    got = rows(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    for key, row in plain.archive_rows(made_up_texts()).items():
        payload = (made_up_texts()[key] or "").encode() if row[2] == "response" else None
        assert got[key] == (*row, payload)
    small = warc.read_archives(warc.write_archives(pages, min_bytes=10**9))
    assert small.where("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_license_notices(spark):
    texts = {
        1: "Some text.\nReleased under the MIT License.\nMore text.",
        2: "This work is licensed under the GNU General Public License, version 3.",
        3: "Ask for a driving licence, please. There is no copyright here.",
        4: None,
        5: "",
        6: "Licensed under the Apache License, Version 2.0.\n\n\n\n\nLicensed under CC BY-NC 4.0.",
    }
    got = rows(licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "doc_id", "licenses.name")
    assert got == {1: (["MIT"],), 2: (["GPL-3.0"],), 3: ([],), 4: ([],), 5: ([],), 6: (["Apache-2.0", "CC-BY-NC-4.0"],)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""


def test_license_notices_across_and_within_lines(spark):
    filler = "some more words of a long line " * 40
    texts = {1: MIT, 2: BSD, 3: f"{filler}Released under the MIT License. {filler}", 4: MIT.replace("\n", "\n# "), 5: f"{filler}{' '.join(BSD.split())} {filler}"}
    got = rows(licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "doc_id", "licenses.name")
    assert got == {1: (["MIT"],), 2: (["BSD-3-Clause"],), 3: (["MIT"],), 4: (["MIT"],), 5: (["BSD-3-Clause"],)}


def test_all_licenses_of_a_text_are_found(spark):
    texts = {
        1: "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.",
        2: "Licensed under CC BY 4.0. This work is licensed under the GNU General Public License, version 2.",
        3: f"{BSD}\n{MIT}\nLicensed under CC BY-SA 4.0.",
    }
    got = rows(licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "doc_id", "licenses.name")
    assert got == {1: (["MIT", "Apache-2.0"],), 2: (["CC-BY-4.0", "GPL-2.0"],), 3: (["BSD-3-Clause", "MIT", "CC-BY-SA-4.0"],)}


def test_toxic_words_are_learned(spark, none):
    rnd = random.Random(4)
    data = []
    for i in range(600):
        words = ["".join(rnd.choice("aeinorst") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(5, 80))]
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rnd.randrange(len(words)), rnd.choice(["grumblux", "zwackel"]))  # made-up insults
        data.append((i, " ".join(words), toxic, i % 7 == 0))
    df = spark.createDataFrame(data, "doc_id int, text string, toxic int, tune boolean")
    model = toxicity.fit(df.where("doc_id < 400"))
    held = df.where("doc_id >= 400").join(toxicity.toxicity(df.where("doc_id >= 400"), model), "doc_id")
    right = held.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    assert toxicity.fit(df.where("false")).letters.count() == 0


@pytest.mark.parametrize("common", [0, 100, 1 << 19])
def test_every_letter_sequence_counts(docs, common):
    labelled = docs.select("doc_id", "text", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit(False).alias("tune"))
    model = toxicity.fit(labelled.where("doc_id < 30"))
    counts: dict[str, list[int]] = {}
    for key, text in made_up_texts().items():
        for word in toxicity.LETTERS.findall((text or "").lower()) if key < 30 else ():
            for sequence in toxicity.sequences(word):
                counts.setdefault(sequence, [0, 0])[key % 3 != 0] += 1
    seen, unseen = plain.kneser_ney({s: tuple(n) for s, n in counts.items()}, toxicity.DISCOUNT, toxicity.PRIOR)
    assert {r.sequence: r.seen for r in model.letters.collect()} == pytest.approx(seen)

    def word_evidence(word):
        parts = toxicity.sequences(word)
        return sum(seen.get(p, unseen.get(p[:-1], 0.0)) for p in parts) / len(parts)

    want = {k: max(map(word_evidence, toxicity.LETTERS.findall((t or "").lower())), default=0.0) for k, t in made_up_texts().items()}
    assert {r.doc_id: r.evidence for r in toxicity.evidence(docs, model, common=common).collect()} == pytest.approx(want)


def test_rare_sequences_are_kept_beside_many_others(spark):
    # Made-up words with very many different letter sequences, all more frequent than those of the toxic word.
    letters = [chr(0x4E00 + i) for i in range(20_000)]
    rnd = random.Random(6)
    data = [("".join(rnd.choices(letters, k=200)), 0, False) for _ in range(750)] * 2 + [("grumblux", 1, False)]
    model = toxicity.fit(spark.createDataFrame(data, "text string, toxic int, tune boolean").repartition(8))
    assert model.letters.where(F.col("sequence").isin(toxicity.sequences("grumblux"))).count() == 9


def test_token_totals_follow_changes_and_ignore_repeated_commits(spark, tmp_path):
    schema = "source string, lang string, tokenizer_version string, change string, n_tokens long, old_tokens long"
    ledger = str(tmp_path / "ledger")
    first = [("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", None, None), ("b", "en", "v1", "insert", 1, None)]
    second = [("a", "en", "v1", "revise", 7, 10), ("b", "en", "v1", "delete", None, 1), ("a", "en", "v2", "insert", 8, None)]
    for name, batch in (("1", first), ("2", second), ("2", second), ("1", first)):
        token_counts.commit(ledger, name, spark.createDataFrame(batch, schema))
    got = {tuple(r) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {("a", "en", "v1", 2, 12), (None, "en", "v1", 1, 0), ("a", "en", "v2", 1, 8)}


def test_a_failed_commit_counts_once_when_repeated(spark, tmp_path, monkeypatch):
    schema = "source string, lang string, tokenizer_version string, change string, n_tokens long, old_tokens long"
    rollup = str(tmp_path / "rollup")
    assert token_counts.totals(spark, rollup).count() == 0
    write, calls = token_counts._write_whole, []

    def failing(path, content):
        calls.append(path)
        if len(calls) in fail_at:
            raise OSError("made-up failure")
        write(path, content)

    monkeypatch.setattr(token_counts, "_write_whole", failing)
    # Batch 0 fails before its version file, batch 1 after it, before its mark.  Batch 2 comes before batch 1 is repeated.
    fail_at = {1, 5}
    for batch, fails in ((0, True), (0, False), (1, True), (2, False), (1, False), (0, False), (3, False), (4, False)):
        changes = spark.createDataFrame([("a", "en", "v1", "insert", 10**batch, None)], schema)
        with pytest.raises(OSError) if fails else nullcontext():
            token_counts.commit(rollup, f"batch {batch}", changes)
    assert token_counts.latest_version(rollup) == 5
    assert token_counts.totals(spark, rollup).collect() == [("a", "en", "v1", 5, 11111)]
