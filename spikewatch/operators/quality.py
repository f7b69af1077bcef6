"""Data-quality checks of log files, broker records and company ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.fields import (
    cik_was_repaired,
    decoded,
    event_time,
    field,
    first_field,
    is_header,
    is_valid_text,
    repaired_cik,
    split_line,
)
from spikewatch.operators.parse import parse_logs

# Where a log file's date appears in its path.
PATH_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def repair_audit(requests: DataFrame) -> DataFrame:
    """Per resulting company id: requests and how many had their id repaired.

    Expects requests parsed with ``audit=True``.
    """
    return requests.groupBy("cik").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("repaired")).alias("repaired")
    )


def agent_filed(requests: DataFrame) -> DataFrame:
    """Requests whose accession was filed by another id than the company's.

    The first ten digits of the accession are the filer id; when it differs
    from the company id the document came through a filing agent.
    """
    with_filer = requests.where(F.col("cik").isNotNull() & F.col("accession").rlike("^[0-9]{10}")).select(
        "cik", F.substring("accession", 1, 10).cast("long").alias("filer")
    )
    return (
        with_filer.where(F.col("cik").cast("long") != F.col("filer"))
        .groupBy("filer")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cik").alias("companies"))
    )


def file_validation(lines: DataFrame) -> DataFrame:
    """Per log file: line counts, headers, damaged lines, bad times and ids, repeats.

    One pass over the lines: each line is parsed where it is read, reduced
    to its flags and a 128-bit hash of its text, and grouped per file by that
    hash, so the text itself is never shuffled.  Exact repeats collapse in the
    map-side combine.  Per file, the number of groups is the number of
    distinct lines.
    """
    p = F.col("_parts")
    path_day = F.to_date(F.regexp_extract("file_name", PATH_DATE_PATTERN, 1))
    when = event_time(field(p, 1), field(p, 2))
    marked = lines.select("file_name", "value", split_line("value").alias("_parts")).select(
        "file_name",
        F.xxhash64("value").alias("hash"),
        F.xxhash64(F.lit(1), "value").alias("hash2"),
        is_header(p).cast("int").alias("header"),
        (F.col("value") == "").cast("int").alias("empty"),
        (F.size(p) < 14).cast("int").alias("short"),
        when.isNull().cast("int").alias("bad_time"),
        repaired_cik(field(p, 4), field(p, 5)).isNull().cast("int").alias("null_cik"),
        cik_was_repaired(field(p, 4)).cast("int").alias("repaired"),
        F.coalesce(F.to_date(when) != path_day, F.lit(False)).cast("int").alias("other_day"),
    )
    flags = ("header", "empty", "short", "bad_time", "null_cik", "repaired", "other_day")
    distinct_lines = marked.groupBy("file_name", "hash", "hash2").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in flags]
    )
    request = F.lit(1) - F.col("header")
    per_file = distinct_lines.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("n") * F.col("header")).alias("headers"),
        *[F.sum(F.col("n") * request * F.col(c)).alias(c) for c in flags[1:]],
        (F.sum(F.col("n") * request) - F.sum(request)).alias("repeated"),
    )
    return per_file.select(
        "file_name",
        *[F.col(c).cast("long").alias(c) for c in ("lines", "headers", "empty", "short", "bad_time")],
        *[F.col(c).cast("long").alias(c) for c in ("null_cik", "repaired", "repeated", "other_day")],
    )


def quarantine_reason() -> F.Column:
    """'bad_time' without an event time, else 'bad_cik' without a company id."""
    return (
        F.when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("cik").isNull(), F.lit("bad_cik"))
    )


def with_quarantine(lines: DataFrame) -> DataFrame:
    """Parsed requests with the ``side`` they belong to: ``clean`` or ``quarantine``.

    Lines that cannot be timed or attributed go to the quarantine and have a
    ``reason``; only they keep ``file_name`` and ``value``.  Header lines
    are left out.
    """
    parsed = parse_logs(lines, keep=("file_name", "value")).withColumn("reason", quarantine_reason())
    bad = F.col("reason").isNotNull()
    return parsed.withColumns({
        "side": F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")),
        "file_name": F.when(bad, F.col("file_name")),
        "value": F.when(bad, F.col("value")),
    })


def message_validation(requests_and_headers: DataFrame, delay: int = 30) -> DataFrame:
    """Per broker partition: records, headers, undecodable, mismatched, bad and late.

    Expects the records with ``line`` (decoded), ``valid`` (payload is
    UTF-8), ``header``, ``key_text`` and, for requests, ``event_time`` and
    ``cik``; see :func:`validated_records`.
    """
    lag = F.unix_micros("timestamp") - F.unix_micros("event_time")
    req = ~F.col("header")
    agg = requests_and_headers.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("header")).alias("headers"),
        F.count_if(~F.col("valid")).alias("undecodable"),
        F.count_if(F.col("key_text") != first_field("line")).alias("key_mismatch"),
        F.count_if(req & F.col("event_time").isNull()).alias("bad_time"),
        F.count_if(req & F.col("cik").isNull()).alias("null_cik"),
        F.count_if(req & (lag > F.lit(delay * 1_000_000))).alias("late"),
        F.max(F.when(req, lag)).alias("max_lag_micros"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return agg.select(
        "partition", "records", "headers", "undecodable", "key_mismatch", "bad_time", "null_cik", "late",
        F.expr("max_lag_micros div 1000000").alias("max_lag_seconds"),
        "min_offset", "max_offset",
    )


def validated_records(messages: DataFrame) -> DataFrame:
    """Broker records with the decoded line, header flag and parsed time and id."""
    lined = messages.select(
        "partition",
        "offset",
        "timestamp",
        decoded("value").alias("line"),
        is_valid_text("value").alias("valid"),
        decoded("key").alias("key_text"),
    ).withColumn("_parts", split_line("line"))
    p = F.col("_parts")
    return lined.select(
        "partition", "offset", "timestamp", "line", "valid", "key_text",
        is_header(p).alias("header"),
        event_time(field(p, 1), field(p, 2)).alias("event_time"),
        repaired_cik(field(p, 4), field(p, 5)).alias("cik"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Records stored more than once: the same key and value bytes at several offsets."""
    requests = messages.where(~is_header(split_line(decoded("value"))))
    return (
        requests.groupBy("partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "partition",
            decoded("key").alias("key"),
            decoded("value").alias("value"),
            "copies",
            "first_offset",
            "last_offset",
        )
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each distinct (key, value) record once, from its smallest (partition, offset)."""
    requests = messages.where(~is_header(split_line(decoded("value"))))
    first = requests.groupBy("key", "value").agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("first")
    )
    return first.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        decoded("value").alias("value"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct keys per broker partition and arrival hour."""
    return messages.groupBy("partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("value")).cast("long").alias("bytes"),
        F.count_distinct("key").alias("keys"),
    )
