"""Piece encoding, fill-in-the-middle and the filter audit against plain definitions, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spikewatch.llm import filter_audit, infilling, jobs, pieces
from spikewatch.llm.common import tokenizer_file
from tests.llm.test_operators import made_up_texts

MODEL = "piece_bpe_32k.model"


def texts() -> dict[int, str | None]:
    """The usual made-up texts and some with odd blanks, marks, bytes and scripts."""
    rnd = random.Random(5)
    odd = ["  two  blanks   and\ttabs\n\n", "▁own mark", "a<P>b", "<S", "zero\x00byte", "𝕏 ﬁ ｱ​ end", "x" * 5000, "abcab" * 900 + "é" * 700, " ", "\n", "AAAA BB $ " * 90]
    odd += ["".join(rnd.choices("ab \n.<SPM>é日🎉", k=rnd.randint(1, 3000))) for _ in range(30)]
    return made_up_texts() | dict(enumerate(odd, 1000))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "de", None)[k % 3], "clash", 1) for k, t in texts().items()]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, failed int").repartition(4)


def test_pieces_match_the_library(docs):
    path = tokenizer_file(MODEL)
    library = SentencePieceProcessor(model_file=path)
    coded = pieces.encode(docs, path)
    got = {r.doc_id: r for r in coded.collect()}
    for key, text in texts().items():
        ids = library.encode(text or "")
        assert got[key].ids == ids and got[key].checked and got[key].decoded == library.decode(ids)
    again = pieces.decode(coded, path).join(coded.select("doc_id", F.col("decoded").alias("first")), "doc_id")
    assert again.where("decoded = first").count() == len(got)
    assert pieces.encode(docs.where("false"), path).count() == 0


def test_short_and_long_words_are_joined_alike():
    table, rnd = pieces.PieceTable(tokenizer_file(MODEL)), random.Random(2)
    for _ in range(3000):
        word = " " + "".join(rnd.choices("  theandinrso.é", k=rnd.randint(0, 60)))
        assert table.join_few(word) == table.join_many(word), word


def test_any_ids_decode_like_the_library():
    table, rnd = pieces.PieceTable(tokenizer_file(MODEL)), random.Random(1)
    for _ in range(3000):
        # Many single bytes, so that characters are cut short.
        ids = [rnd.randrange(3, 259) if rnd.random() < 0.6 else rnd.randrange(32000) for _ in range(rnd.randint(0, 12))]
        assert table.decode(ids) == table.library.decode(ids), ids


def plain_infill(key: int, text: str) -> tuple:
    """The same by regular expression over the whole text."""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def test_middles_move_and_return(docs):
    made = infilling.infill(docs).withColumn("restored", infilling.restored())
    got = {r[0]: tuple(r[1:]) for r in made.collect()}
    for key, text in texts().items():
        assert got[key] == (*plain_infill(key, text or ""), text or "")
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    assert infilling.infill(docs.where("false")).count() == 0


@pytest.mark.parametrize("block", [1, 3, 64, 5000])
def test_cuts_are_found_in_blocks_of_any_size(block):
    for text in ["", "a", "Ab1 cd", "é日🎉ab" * 50, "word " * 300]:
        blocks, units = infilling.TextBlocks(text.encode(), block), re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert blocks.n_units == len(units)
        for n in range(len(units) + 1):
            start = "".join(units[:n])
            assert blocks.after(n) == (len(start.encode()), len(start))


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Apply every order of the filters to all documents, one filter after the other."""

    def fails(key: int, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any(k < key and (t or "") == text for k, t, _ in rows),
        }
        return {name for name, failed in rules.items() if failed}

    failed = [(lang or "", fails(key, text or ""), *labels.get(key, (0, 0))) for key, text, lang in rows]
    out = {}
    for part in {f[0] for f in failed}:
        mine = [f[1:] for f in failed if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone, kept = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                everyone = [d for d in mine if name in d[0]]
                shapley[name] += len(gone)
                out[part, order, step] = [
                    len(kept), len(gone), len(everyone) - len(gone), sum(d[0] == {name} for d in mine), sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
                left = kept
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("share", [filter_audit.PREFIX_SHARE, 0, 1])
def test_filter_audit_equals_applying_the_filters(spark, docs, monkeypatch, share):
    monkeypatch.setattr(filter_audit, "PREFIX_SHARE", share)
    # Repeated rows, and copies of one text in many partitions.
    copies = spark.range(2000, 2300, numPartitions=8).selectExpr("id AS doc_id", "repeat('same words here ', 90) AS text", "'en' AS lang", "'' AS key", "0 AS failed")
    every = docs.unionByName(copies).unionByName(docs.where("doc_id % 5 = 0"))
    rows = [tuple(r) for r in every.select("doc_id", "text", "lang").collect()]
    labels = {key: (key % 2, int(key % 7 == 0)) for key, *_ in rows if key % 3}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(every, table).collect()}
    assert got == plain_audit(rows, labels)
    assert filter_audit.audit(every.where("false"), table).count() == 0


@pytest.mark.parametrize("job", [jobs.encode_pieces, jobs.move_middles, jobs.audit_filters])
def test_jobs_read_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
