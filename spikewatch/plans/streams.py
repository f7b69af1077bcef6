"""Streaming jobs over the live records: rates, distinct clients, sessions, top companies.

Each job runs a Structured Streaming query over the records available now
(``availableNow``), writes its output through an exactly-once sink under a
new folder of the shared storage, and returns that output as a batch
DataFrame.  In production the same transforms run with a processing-time
trigger against the broker topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.config import DEFAULTS, fresh_path, use_utc
from spikewatch.operators.traffic import top_per_group
from spikewatch.plans.sql_parts import LIVE, window_end, window_start, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.logs import stream_messages
from spikewatch.sources.store import read_if_exists
from spikewatch.streaming.live import client_sessions, closed_window_counts, distinct_clients, requests_per_minute
from spikewatch.streaming.runner import BatchSink, run_available, time_range


def _run(spark: SparkSession, folder: str, name: str, build, sink=None, schema: str | None = None) -> DataFrame:
    use_utc(spark)
    root = fresh_path(spark, name)
    records = stream_messages(spark, "parquet", path=tables.table_path(folder, "log_messages"))
    stream = build(records)
    run_available(stream, sink(f"{root}/out") if sink else f"{root}/out", f"{root}/checkpoint")
    stored = read_if_exists(spark, f"{root}/out")
    if stored is None:  # no window has closed yet
        return spark.createDataFrame([], schema or stream.schema)
    return stored


def stream_requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Live requests and distinct companies per closed one-minute window."""
    return _run(spark, folder, "requests-per-minute", lambda r: requests_per_minute(r, DEFAULTS.delay, 60)).select(
        "start", "end", "requests", "companies"
    )


def stream_distinct_ips_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients per closed 5-minute live window."""
    out = _run(spark, folder, "distinct-clients", lambda r: distinct_clients(r, DEFAULTS.delay, DEFAULTS.window))
    return out.select("start", "end", "ips_estimate", "requests")


def stream_ip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Live client sessions closed by ten minutes of silence."""
    # Sessions of one client merge within each task before the shuffle.
    name = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        sessions = _run(spark, folder, "client-sessions", lambda r: client_sessions(r, DEFAULTS.delay, 600))
    finally:
        spark.conf.set(name, before)
    return sessions.select("ip", "session_start", "session_end", "requests")


RANKED_SCHEMA = "start timestamp, rank int, cik int, cnt long"


def ranked_windows(table: str, k: int = 5) -> BatchSink:
    """A ``foreachBatch`` sink that keeps the ``k`` busiest companies of each closed window.

    A window's counts are emitted together, in the micro-batch that closes
    it, so ranking inside the batch ranks the whole window.  The append is
    keyed by window start: a replayed batch whose windows are stored already
    is skipped; only the stored windows of the batch's time range are read.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            low, high = time_range(batch, "start")
            if low is None:
                return
            ranked = top_per_group(batch, "start", [F.col("cnt").desc(), F.col("cik").asc()], k).select(
                "start", F.col("rank").cast("int"), "cik", "cnt"
            )
            stored = read_if_exists(batch.sparkSession, table)
            if stored is not None:
                done = stored.where(F.unix_micros("start").between(low, high)).select("start").distinct()
                ranked = ranked.join(done, "start", "left_anti")
            ranked.write.mode("append").parquet(table)
        finally:
            batch.unpersist()

    return sink


def stream_top_ciks_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The five most requested companies of each closed live window, from the stream."""
    return _run(spark, folder, "top-companies", closed_window_counts, ranked_windows, RANKED_SCHEMA).select(
        "start", "rank", "cik", "cnt"
    )


_CLOSED = "(SELECT max(event_time) FROM live WHERE cik IS NOT NULL) - INTERVAL 30 SECOND"
_CLOSED_ANY = "(SELECT max(event_time) FROM live WHERE event_time IS NOT NULL) - INTERVAL 30 SECOND"

STREAM_REQUESTS_PER_MINUTE_SQL = with_ctes(LIVE) + f"""
SELECT * FROM (
    SELECT {window_start("event_time", 60)} AS "start", {window_end("event_time", 60)} AS "end",
           count(*) AS requests, count(DISTINCT cik) AS companies
    FROM live WHERE event_time IS NOT NULL GROUP BY 1, 2
) WHERE "end" <= {_CLOSED_ANY}"""

STREAM_TOP_CIKS_PER_WINDOW_SQL = with_ctes(LIVE) + f"""
, counts AS (
    SELECT {window_start("event_time")} AS "start", {window_end("event_time")} AS "end", cik, count(*) AS cnt
    FROM live WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY ALL
)
SELECT "start", rank, cik, cnt FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY "start" ORDER BY cnt DESC, cik) AS INTEGER) AS rank
    FROM counts WHERE "end" <= {_CLOSED}
) WHERE rank <= 5"""

STREAM_IP_SESSIONS_SQL = with_ctes(LIVE) + f"""
, timed AS (SELECT ip, event_time FROM live WHERE event_time IS NOT NULL AND ip IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)) < 600
                   THEN 0 ELSE 1 END AS opens
    FROM timed
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY event_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM marked
)
SELECT * FROM (
    SELECT ip, min(event_time) AS session_start, max(event_time) + INTERVAL 600 SECOND AS session_end,
           count(*) AS requests
    FROM numbered GROUP BY ip, s
) WHERE session_end <= {_CLOSED_ANY}"""
