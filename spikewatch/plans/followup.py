"""Live jobs around the alerts: earlier, corrected, checked and followed up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spikewatch.config import DEFAULTS, fresh_path, use_utc
from spikewatch.operators.baseline import build_baseline
from spikewatch.operators.windows import with_slot
from spikewatch.plans.alerting import ALERT_SCHEMA
from spikewatch.plans.sql_parts import ALERTS, BASELINE, HISTORY, LIVE, LIVE_COUNTS, window_end, window_start, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.logs import stream_messages
from spikewatch.sources.store import read_baseline, read_if_exists, write_baseline
from spikewatch.streaming import clocks
from spikewatch.streaming import corrections as co
from spikewatch.streaming.early import early_alert_sink, running_counts
from spikewatch.streaming.live import alert_sink, closed_slot_counts, followed_counts
from spikewatch.streaming.runner import merge_by_key, run_available

_ALL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS)

EARLY_SCHEMA = (
    "stream_start timestamp, stream_end timestamp, cik int, raised_at timestamp, raised_count long, "
    "avg_cnt double, big_cnt double, lead_seconds double"
)
CORRECTION_LOG_SCHEMA = (
    "stream_start timestamp, stream_end timestamp, cik int, kind string, first_count long, stream_count long, "
    "corrected_at timestamp, avg_cnt double, big_cnt double, batch long, day date"
)
CLOCK_SCHEMA = (
    "partition int, offset long, timestamp timestamp, ip string, event_time timestamp, cik int, clock string, skew_seconds double"
)
FOLLOWUP_SCHEMA = (
    "stream_start timestamp, stream_end timestamp, cik int, stream_count long, requests_after long, clients_after long, new_clients long"
)


def _published_baseline(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The baseline of the history, stored under ``root`` once for the whole run of a stream."""
    use_utc(spark)
    write_baseline(build_baseline(tables.log_lines(spark, folder), DEFAULTS.window), f"{root}/baseline")
    return read_baseline(spark, f"{root}/baseline")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return stream_messages(spark, "parquet", path=tables.table_path(folder, "log_messages"))


def _table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table that a stream wrote, empty if it had nothing to write."""
    empty = spark.createDataFrame([], schema)
    found = read_if_exists(spark, path, empty.schema)
    return empty if found is None else found.select(*empty.columns)


def early_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised by the request that takes a window over its threshold, while the window is open."""
    root = fresh_path(spark, "early-alerts")
    baseline = _published_baseline(spark, folder, root)
    store = merge_by_key(f"{root}/alerts", ["stream_start", "cik"], time_col="stream_start")
    run_available(running_counts(_records(spark, folder)), early_alert_sink(baseline, store), f"{root}/checkpoint")
    return _table(spark, f"{root}/alerts", EARLY_SCHEMA)


EARLY_ALERTS_SQL = _ALL + f"""
, arrivals AS (
    SELECT a.stream_start, a.stream_end, a.cik, a.avg_cnt, a.big_cnt, l."timestamp" AS raised_at,
           row_number() OVER (PARTITION BY a.stream_start, a.cik ORDER BY l."timestamp", l."partition", l."offset") AS raised_count
    FROM alerts a JOIN live l ON l.cik = a.cik AND {window_start("l.event_time")} = a.stream_start
)
SELECT stream_start, stream_end, cik, raised_at, raised_count, avg_cnt, big_cnt,
       (epoch_us(stream_end) + 30000000 - epoch_us(raised_at)) / 1e6 AS lead_seconds
FROM arrivals WHERE raised_count > big_cnt AND raised_count - 1 <= big_cnt"""


def correct_alerts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the correcting alert job under ``root`` and return its stored alerts, first ones and corrections."""
    baseline = _published_baseline(spark, folder, root)
    run_available(_records(spark, folder), co.correction_sink(baseline, root), f"{root}/checkpoint")
    return _table(spark, f"{root}/alerts", CORRECTION_LOG_SCHEMA)


def alert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that late requests changed or raised after their window was closed."""
    return co.corrections(correct_alerts(spark, folder, fresh_path(spark, "alert-corrections")))


ALERT_CORRECTIONS_SQL = _ALL + f"""
, lateness AS (
    SELECT {window_start("event_time")} AS stream_start, cik,
           count(*) FILTER (WHERE "timestamp" <= {window_end("event_time")} + INTERVAL 30 SECOND) AS first_count,
           max("timestamp") FILTER (WHERE "timestamp" > {window_end("event_time")} + INTERVAL 30 SECOND) AS corrected_at
    FROM live WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY ALL
)
SELECT a.stream_start, a.stream_end, a.cik, CASE WHEN l.first_count > a.big_cnt THEN 'changed' ELSE 'new' END AS kind,
       l.first_count, a.stream_count, l.corrected_at, a.avg_cnt, a.big_cnt
FROM alerts a JOIN lateness l ON l.stream_start = a.stream_start AND l.cik = a.cik
WHERE l.corrected_at IS NOT NULL"""


def detect_alerts_with_clock_check(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Set requests with a wrong clock aside in ``root/set-aside`` and raise alerts from the others.

    Returns the alerts; read the requests set aside from their table.  The
    two streams read the topic on their own, so neither waits for the other.
    """
    baseline = _published_baseline(spark, folder, root)
    run_available(clocks.wrong_clocks(_records(spark, folder)), f"{root}/set-aside", f"{root}/checkpoint-clocks")
    store = merge_by_key(f"{root}/alerts", ["stream_start", "stream_cik"], time_col="stream_start")
    counts = closed_slot_counts(_records(spark, folder), check_clocks=True)
    run_available(counts, alert_sink(baseline, store), f"{root}/checkpoint-alerts")
    return _table(spark, f"{root}/alerts", ALERT_SCHEMA)


def wrong_clock_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Live requests set aside because their event time cannot be true."""
    root = fresh_path(spark, "wrong-clocks")
    detect_alerts_with_clock_check(spark, folder, root)
    return _table(spark, f"{root}/set-aside", CLOCK_SCHEMA)


WRONG_CLOCK_REQUESTS_SQL = with_ctes(LIVE) + """
, skews AS (
    SELECT "partition", "offset", "timestamp", ip, event_time, cik, (epoch_us(event_time) - epoch_us("timestamp")) / 1e6 AS skew
    FROM live
)
SELECT "partition", "offset", "timestamp", ip, event_time, cik, CASE WHEN skew > 0 THEN 'ahead' ELSE 'behind' END AS clock, skew AS skew_seconds
FROM skews WHERE skew > 30 OR skew < -86400"""


def alert_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and clients that a company gets in the half hour after each alert."""
    root = fresh_path(spark, "alert-followup")
    baseline = _published_baseline(spark, folder, root)
    store = merge_by_key(f"{root}/alerts", ["stream_start", "cik"], time_col="stream_start")

    def sink(batch: DataFrame, batch_id: int) -> None:
        followed = batch.select("stream_start", "cik", "requests_after", "clients_after", "new_clients")
        alert_sink(baseline, lambda alerts, number: store(alerts.drop("stream_cik").join(followed, ["stream_start", "cik"]), number))(
            with_slot(batch, "stream_start", "stream_end"), batch_id
        )

    run_available(followed_counts(_records(spark, folder)), sink, f"{root}/checkpoint")
    return _table(spark, f"{root}/alerts", FOLLOWUP_SCHEMA)


ALERT_FOLLOWUP_SQL = _ALL + f"""
, due AS (
    SELECT stream_start, stream_end, cik, stream_count FROM alerts
    WHERE stream_end + INTERVAL 1800 SECOND <= (SELECT max(event_time) FROM live WHERE cik IS NOT NULL) - INTERVAL 30 SECOND
), around AS (
    SELECT d.stream_start, d.cik, l.ip, count(*) FILTER (WHERE l.event_time >= d.stream_end) AS later,
           count(*) FILTER (WHERE l.event_time < d.stream_end) AS during
    FROM due d JOIN live l ON l.cik = d.cik AND l.event_time >= d.stream_start
         AND l.event_time < d.stream_end + INTERVAL 1800 SECOND
    GROUP BY ALL
)
SELECT d.stream_start, d.stream_end, d.cik, d.stream_count, CAST(sum(a.later) AS BIGINT) AS requests_after,
       count(*) FILTER (WHERE a.later > 0) AS clients_after, count(*) FILTER (WHERE a.later > 0 AND a.during = 0) AS new_clients
FROM due d JOIN around a ON a.stream_start = d.stream_start AND a.cik = d.cik
GROUP BY ALL"""
