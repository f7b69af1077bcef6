"""Traffic jobs: daily and hourly volumes, popular companies and documents, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.config import DEFAULTS, use_utc
from spikewatch.operators import sketches as sk
from spikewatch.operators import traffic as tr
from spikewatch.operators.parse import parse_logs
from spikewatch.operators.windows import window_counts
from spikewatch.plans import common
from spikewatch.plans.sql_parts import HISTORY, LIVE, with_ctes
from spikewatch.sources import tables

_H = with_ctes(HISTORY)


def daily_requests_per_cik(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes, crawler and OK requests per company and history day."""
    return tr.daily_requests(common.history(spark, folder, columns=("event_time", "cik", "size", "crawler", "code")))


DAILY_REQUESTS_PER_CIK_SQL = _H + """
SELECT CAST(event_time AS DATE) AS day, cik, count(*) AS requests, CAST(sum(size) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE crawler = 1) AS crawler_requests, count(*) FILTER (WHERE code = 200) AS ok_requests
FROM history WHERE event_time IS NOT NULL GROUP BY ALL"""


def top_ciks_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested companies of each history day."""
    return tr.top_companies_per_day(common.history(spark, folder, columns=("event_time", "cik")), 10)


TOP_CIKS_PER_DAY_SQL = _H + """
SELECT day, rank, cik, requests FROM (
    SELECT day, cik, requests,
           CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, cik) AS INTEGER) AS rank
    FROM (SELECT CAST(event_time AS DATE) AS day, cik, count(*) AS requests FROM history
          WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests by hour of day and day type, with the mean per day."""
    return tr.hourly_profile(common.history(spark, folder, columns=("event_time",)))


HOURLY_TRAFFIC_PROFILE_SQL = _H + """
, typed AS (
    SELECT CASE WHEN dayofweek(event_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
           CAST(hour(event_time) AS INTEGER) AS hour, CAST(event_time AS DATE) AS day
    FROM history WHERE event_time IS NOT NULL
), days AS (SELECT day_type, count(DISTINCT day) AS days FROM typed GROUP BY day_type)
SELECT t.day_type, t.hour, count(*) AS requests, min(d.days) AS days, count(*) / min(d.days) AS mean_per_day
FROM typed t JOIN days d USING (day_type) GROUP BY t.day_type, t.hour"""


def distinct_ips_per_cik_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct client addresses per company and history day."""
    return tr.distinct_clients_per_day(common.history(spark, folder, columns=("ip", "event_time", "cik")))


DISTINCT_IPS_PER_CIK_DAY_SQL = _H + """
SELECT CAST(event_time AS DATE) AS day, cik, count(DISTINCT ip) AS ips, count(*) AS requests
FROM history WHERE event_time IS NOT NULL AND cik IS NOT NULL AND ip IS NOT NULL GROUP BY ALL"""


def status_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per history day and response code, with the code's share."""
    return tr.status_mix(common.history(spark, folder, columns=("event_time", "code")))


STATUS_CODE_MIX_SQL = _H + """
SELECT day, code, requests, requests / sum(requests) OVER (PARTITION BY day) AS share FROM (
    SELECT CAST(event_time AS DATE) AS day, code, count(*) AS requests FROM history
    WHERE event_time IS NOT NULL GROUP BY ALL)"""


def document_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most requested filings of each history day."""
    return tr.document_popularity(common.history(spark, folder, columns=("ip", "event_time", "accession")), 20)


DOCUMENT_POPULARITY_SQL = _H + """
SELECT day, rank, accession, requests, ips FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, accession) AS INTEGER) AS rank
    FROM (SELECT CAST(event_time AS DATE) AS day, accession, count(*) AS requests, count(DISTINCT ip) AS ips
          FROM history WHERE event_time IS NOT NULL AND accession IS NOT NULL AND accession <> ''
          GROUP BY ALL)
) WHERE rank <= 20"""


def missing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred filings with the most not-found responses in the history."""
    return tr.missing_documents(common.history(spark, folder, columns=("cik", "accession", "code")), 100)


MISSING_DOCUMENTS_SQL = _H + """
SELECT CAST(row_number() OVER (ORDER BY not_found DESC, accession) AS INTEGER) AS rank, accession, not_found, companies
FROM (SELECT accession, count(*) AS not_found, count(DISTINCT cik) AS companies
      FROM history WHERE code = 404 AND accession <> '' GROUP BY ALL)
QUALIFY rank <= 100"""


def extension_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per file-extension field over the history."""
    return tr.extension_mix(common.history(spark, folder, columns=("extention",)))


EXTENSION_MIX_SQL = _H + """
SELECT extention, count(*) AS requests, count(*) / (SELECT count(*) FROM history) AS share
FROM history GROUP BY extention"""


def company_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last request, active days and requests per phase of each company."""
    return tr.activity_span(common.both_phases(spark, folder, columns=("event_time", "cik")))


_BOTH = with_ctes(HISTORY, LIVE) + """
, both_ AS (
    SELECT 'history' AS phase, ip, event_time, cik FROM history
    UNION ALL SELECT 'live' AS phase, ip, event_time, cik FROM live
)"""

COMPANY_ACTIVITY_SPAN_SQL = _BOTH + """
SELECT cik, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days,
       count(*) FILTER (WHERE phase = 'history') AS history_requests,
       count(*) FILTER (WHERE phase = 'live') AS live_requests
FROM both_ WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY cik"""


def approx_top_ciks(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that take at least 1% of all history requests."""
    return sk.heavy_hitters(common.history(spark, folder, columns=("cik",)), 0.01)


APPROX_TOP_CIKS_SQL = _H + """
SELECT cik, count(*) AS requests_estimate, count(*) / (SELECT count(*) FROM history) AS share
FROM history WHERE cik IS NOT NULL GROUP BY cik
HAVING count(*) >= 0.01 * (SELECT count(*) FROM history)"""


def approx_window_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each company's window counts."""
    counts = window_counts(common.history(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)
    return sk.count_quantiles(counts)


def lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-lag percentiles per broker partition."""
    return sk.lag_quantiles(common.live(spark, folder, columns=("event_time",)))


def approx_distinct_ips_per_cik_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients per company and day, history and live together."""
    return sk.approx_clients_per_day(common.both_phases(spark, folder, ("ip", "event_time", "cik")))


def sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the parsed history requests."""
    columns = ["ip", "event_time", "cik", "accession", "code", "size"]
    lines = sk.bernoulli_sample(tables.log_lines(spark, folder), 0.01, seed=42)
    use_utc(spark)
    return parse_logs(lines, columns=columns)


def co_read_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's ten closest peers: those that the same clients look up on the same day."""
    return tr.co_read(common.history(spark, folder, columns=("ip", "event_time", "cik")))


CO_READ_COMPANIES_SQL = with_ctes(HISTORY) + """
, seen AS (
    SELECT DISTINCT CAST(event_time AS DATE) AS day, ip, cik FROM history WHERE event_time IS NOT NULL AND cik IS NOT NULL
), readers AS (
    SELECT * FROM seen SEMI JOIN (SELECT day, ip FROM seen GROUP BY ALL HAVING count(*) <= 50) USING (day, ip)
), pairs AS (
    SELECT a.cik, b.cik AS peer_cik, count(*) AS common
    FROM readers a JOIN readers b ON a.day = b.day AND a.ip = b.ip AND a.cik <> b.cik GROUP BY ALL
)
SELECT cik, CAST(row_number() OVER (PARTITION BY cik ORDER BY common DESC, peer_cik) AS INTEGER) AS rank, peer_cik, common,
       common / (SELECT count(*) FROM readers r WHERE r.cik = pairs.cik) AS share
FROM pairs QUALIFY rank <= 10"""
