"""The corpus operators applied to the tables of a data folder.

Every job takes the Spark session and the folder, reads its whole tables
and returns a DataFrame with one row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import (
    bpe,
    decontamination,
    filter_audit,
    infilling,
    licenses,
    pieces,
    quality,
    simhash,
    substrings,
    token_files,
    toxicity,
    warc,
)
from spikewatch.llm.common import split_by_keys, table, tokenizer_file
from spikewatch.sources.store import stored

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
FOLDS = 5


def fold(key: str = "doc_id") -> Column:
    """Fold of a document, 0 to 4, by a checksum of its id.  Fold 0 is held out from learning."""
    return F.crc32(F.col(key).cast("string")) % FOLDS


def text_digest(text: str | Column) -> Column:
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return checksums of ids and text."""
    coded = bpe.encode(table(spark, folder, "documents"), tokenizer_file(TOKENIZER), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), text_digest(ids).alias("ids_sha256"), text_digest("decoded").alias("decoded_sha256"))


def toxicity_scores(documents: DataFrame, labels: DataFrame, *keys: str) -> DataFrame:
    """``doc_id``, further columns ``keys`` and the toxicity ``score`` of every document.

    Learns from all labelled documents outside fold 0, of which fold 4 sets the cut.
    """
    tune = fold() == FOLDS - 1
    marks = labels.select("doc_id", "toxic").where(fold() != 0)
    rows = documents.select("doc_id", "text").where((fold() != 0) & ~tune)
    labelled = marks.where(~tune & F.col("toxic").isNotNull())
    model = toxicity.learn(split_by_keys(rows, labelled)[0].join(labelled, "doc_id"))
    # Every text is read once for its evidence, which both the cut and the scores come from.
    keyed = documents.select(F.struct("doc_id", *keys).alias("key"), "text")
    found = stored(toxicity.evidence(keyed, model, "key").select("key.*", "evidence"), "toxicity")
    model = toxicity.with_cut(model, found.join(marks.where(tune), "doc_id"))
    return found.select("doc_id", *keys, toxicity.score(model))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def assess_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document; documents labelled good are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return quality.assess(table(spark, folder, "documents"), trusted)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier in the corpus; returns sizes and a checksum of the rest."""
    documents = table(spark, folder, "documents").select("doc_id", "text").where("doc_id IS NOT NULL")
    cut = documents.join(substrings.repeated_spans(documents), "doc_id", "left")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        text_digest(substrings.without_spans("text", "spans")).alias("kept_sha256"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and read the archives back."""
    return warc.read_archives(warc.write_archives(table(spark, folder, "pages")), payloads=False)


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back."""
    manifest = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(TOKENIZER), END_ID)
    return token_files.read_token_files(manifest).withColumnRenamed("key", "doc_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_test_passages(documents, table(spark, folder, "benchmark"))
    hit = decontamination.n_hit()
    return found.select("doc_id", "passages.n_words", hit.alias("n_hit"), "passages.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        text_digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of it and of the text rebuilt from it."""
    made = infilling.infill(table(spark, folder, "documents"))
    digests = {"output_sha256": text_digest("output"), "restored_sha256": text_digest(infilling.restored())}
    return made.withColumns(digests).drop("output")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model, decode it again, and return checksums of ids and text."""
    coded = pieces.encode(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), text_digest(ids).alias("ids_sha256"),
        text_digest("decoded").alias("decoded_sha256"), F.col("checked").alias("matches_library"),
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
