"""Data-quality jobs over history files, broker records and company ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.config import DEFAULTS, fresh_path, use_utc
from spikewatch.operators import quality as qa
from spikewatch.operators.parse import RECORD_COLUMNS, REQUEST_COLUMNS, parse_messages
from spikewatch.plans import common
from spikewatch.plans.sql_parts import HISTORY, LIVE, decoded, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.logs import stream_messages
from spikewatch.sources.store import read_if_exists
from spikewatch.streaming.live import first_delivery_sink, live_records
from spikewatch.streaming.runner import run_available

_H = with_ctes(HISTORY)


def cik_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per company id: requests and how many got their id from the accession."""
    return qa.repair_audit(common.history(spark, folder, audit=True, columns=("cik",)))


CIK_REPAIR_AUDIT_SQL = _H + """
SELECT cik, count(*) AS requests, count(*) FILTER (WHERE repaired) AS repaired FROM history GROUP BY cik"""


def agent_filed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for documents that a filing agent filed on a company's behalf."""
    return qa.agent_filed(common.history(spark, folder, columns=("cik", "accession")))


AGENT_FILED_REQUESTS_SQL = _H + """
SELECT CAST(substring(accession, 1, 10) AS BIGINT) AS filer, count(*) AS requests, count(DISTINCT cik) AS companies
FROM history
WHERE cik IS NOT NULL AND regexp_matches(accession, '^[0-9]{10}')
  AND cik <> CAST(substring(accession, 1, 10) AS BIGINT)
GROUP BY 1"""


def log_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per history file: lines, headers, damaged lines, bad times and ids, repeats, other days."""
    use_utc(spark)
    return qa.file_validation(tables.log_lines(spark, folder))


LOG_FILE_VALIDATION_SQL = _H + """
, lines AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE string_split(value, ',')[1] = 'ip') AS headers
    FROM log_lines GROUP BY file_name
), req AS (
    SELECT file_name,
           count(*) FILTER (WHERE value = '') AS empty,
           count(*) FILTER (WHERE n_fields < 14) AS short,
           count(*) FILTER (WHERE event_time IS NULL) AS bad_time,
           count(*) FILTER (WHERE cik IS NULL) AS null_cik,
           count(*) FILTER (WHERE repaired) AS repaired,
           count(*) - count(DISTINCT value) AS repeated,
           count(*) FILTER (WHERE event_time IS NOT NULL AND CAST(event_time AS DATE)
                  <> CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS other_day
    FROM history GROUP BY file_name
)
SELECT l.file_name, l.lines, l.headers, coalesce(r.empty, 0) AS empty, coalesce(r.short, 0) AS short,
       coalesce(r.bad_time, 0) AS bad_time, coalesce(r.null_cik, 0) AS null_cik,
       coalesce(r.repaired, 0) AS repaired, coalesce(r.repeated, 0) AS repeated,
       coalesce(r.other_day, 0) AS other_day
FROM lines l LEFT JOIN req r USING (file_name)"""


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean requests and the quarantine of unusable lines; return the quarantine.

    The input is parsed and written once, to a table partitioned by ``side``:
    ``clean`` requests, and ``quarantine`` for rejected lines with their
    reason.
    """
    use_utc(spark)
    path = fresh_path(spark, "requests")
    requests = qa.with_quarantine(tables.log_lines(spark, folder))
    requests.write.partitionBy("side").parquet(path)
    found = spark.read.schema(requests.schema).parquet(path)
    return found.where("side = 'quarantine'").select("file_name", "value", "reason")


QUARANTINE_BAD_LINES_SQL = _H + """
SELECT file_name, value, CASE WHEN event_time IS NULL THEN 'bad_time' ELSE 'bad_cik' END AS reason
FROM history WHERE event_time IS NULL OR cik IS NULL"""


def message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker partition: records, headers, undecodable and mismatched records, bad and late rows."""
    use_utc(spark)
    return qa.message_validation(qa.validated_records(tables.log_messages(spark, folder)), DEFAULTS.delay)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Live records stored at several offsets with identical key and value."""
    return qa.duplicate_deliveries(tables.log_messages(spark, folder))


def dedup_live_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly-once view of the live feed, built by a streaming deduplication."""
    use_utc(spark)
    root = fresh_path(spark, "dedup")
    records = stream_messages(spark, "parquet", path=tables.table_path(folder, "log_messages"))
    run_available(live_records(records), first_delivery_sink(f"{root}/out"), f"{root}/checkpoint")
    stored = read_if_exists(spark, f"{root}/out")
    if stored is None:
        return spark.createDataFrame([], "partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING")
    return stored.select("partition", "offset", "timestamp", "value")


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and distinct keys per broker partition and arrival hour."""
    use_utc(spark)
    return qa.partition_load(tables.log_messages(spark, folder))


PARTITION_LOAD_SQL = """
SELECT "partition", CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS hour, count(*) AS records,
       CAST(sum(octet_length(value)) AS BIGINT) AS bytes, count(DISTINCT key) AS keys
FROM log_messages GROUP BY ALL"""


def parse_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Live records parsed into typed requests and appended to a table by a stream.

    The file sink and the checkpoint together make the append exactly once:
    a restarted query resumes after the last committed batch.
    """
    use_utc(spark)
    root = fresh_path(spark, "live-requests")
    records = stream_messages(spark, "parquet", path=tables.table_path(folder, "log_messages"))
    run_available(parse_messages(records), f"{root}/out", f"{root}/checkpoint")
    columns = [*RECORD_COLUMNS, *REQUEST_COLUMNS]
    stored = read_if_exists(spark, f"{root}/out")
    if stored is None:
        return spark.createDataFrame([], parse_messages(tables.log_messages(spark, folder)).schema).select(*columns)
    return stored.select(*columns)


PARSE_LOG_MESSAGES_SQL = with_ctes(LIVE) + f"""
SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", {', '.join(REQUEST_COLUMNS)} FROM live"""

DUPLICATE_DELIVERIES_SQL = with_ctes(LIVE) + f"""
SELECT "partition", min({decoded("key")}) AS key, min(line) AS value,
       count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM live GROUP BY "partition", key, line HAVING count(*) >= 2"""

DEDUP_LIVE_MESSAGES_SQL = with_ctes(LIVE) + """
SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", line AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY key, line ORDER BY "partition", "offset") AS copy FROM live
) WHERE copy = 1"""

MESSAGE_VALIDATION_SQL = f"""
WITH recs AS (
    SELECT "partition", "offset", "timestamp", key,
           {decoded("value")} AS line,
           try(decode(value)) IS NOT NULL AS valid
    FROM log_messages
), parts AS (SELECT *, string_split(line, ',') AS f FROM recs),
typed AS (
    SELECT *, f[1] = 'ip' AS header,
           CASE WHEN regexp_full_match(f[2] || ' ' || f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(f[2] || ' ' || f[3], '%Y-%m-%d %H:%M:%S') END AS event_time,
           TRY_CAST(NULLIF(regexp_extract(trim(CASE WHEN length(f[5]) > 9 THEN substring(f[6], 4, 7) ELSE f[5] END),
                    '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS cik
    FROM parts
)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE header) AS headers,
       count(*) FILTER (WHERE NOT valid) AS undecodable,
       count(*) FILTER (WHERE {decoded("key")} <> f[1]) AS key_mismatch,
       count(*) FILTER (WHERE NOT header AND event_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE NOT header AND cik IS NULL) AS null_cik,
       count(*) FILTER (WHERE NOT header AND epoch_us("timestamp") - epoch_us(event_time) > 30000000) AS late,
       CAST(trunc(max(CASE WHEN NOT header THEN epoch_us("timestamp") - epoch_us(event_time) END) / 1000000) AS BIGINT)
           AS max_lag_seconds,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM typed GROUP BY "partition\""""
