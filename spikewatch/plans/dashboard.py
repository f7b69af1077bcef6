"""Dashboard jobs: alerts with tickers, leaderboards and the ticker dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.config import DEFAULTS
from spikewatch.operators import report as rp
from spikewatch.operators.traffic import listed_daily_traffic
from spikewatch.plans import common
from spikewatch.plans.sql_parts import ALERTS, BASELINE, HISTORY, LIVE, LIVE_COUNTS, with_ctes

_ALERT_CTES = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS)
_ALERT_LIST = "stream_start, stream_end, stream_cik, stream_count, start_time, end_time, cik, avg_cnt, big_cnt"


def alerts_with_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts of listed companies, with ticker and name."""
    enriched = rp.with_tickers(common.batch_alerts(spark, folder), common.tickers(spark, folder))
    return enriched.select(*_ALERT_LIST.split(", "), "ticker", "name")


ALERTS_WITH_TICKERS_SQL = _ALERT_CTES + f"""
SELECT {', '.join('a.' + c for c in _ALERT_LIST.split(', '))}, t.ticker, t.name
FROM alerts a JOIN cik_tickers t ON a.cik = t.cik"""


def top_alerts_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 largest alerts of the live period, ranked."""
    return rp.top_alerts(common.batch_alerts(spark, folder), DEFAULTS.k)


TOP_ALERTS_ALL_TIME_SQL = _ALERT_CTES + f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY stream_count DESC, stream_cik, stream_start) AS INTEGER) AS rank,
           {_ALERT_LIST}
    FROM alerts
) WHERE rank <= 50"""


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of the most recent alert window."""
    return rp.latest(common.stored_alerts(spark, folder), "window")


LATEST_ALERTS_SQL = _ALERT_CTES + f"""
SELECT {_ALERT_LIST} FROM alerts WHERE stream_end = (SELECT max(stream_end) FROM alerts)"""


def _board(spark: SparkSession, folder: str, latest_by: str) -> DataFrame:
    return rp.leaderboard(common.stored_alerts(spark, folder), common.tickers(spark, folder), DEFAULTS.k, latest_by)


def alert_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The board: 50 busiest listed alerts of the latest alert window."""
    return _board(spark, folder, "window")


def alert_leaderboard_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The board with "latest" read as the greatest slot label, which mixes days."""
    return _board(spark, folder, "slot")


def _board_sql(latest_column: str) -> str:
    return _ALERT_CTES + f"""
, newest AS (SELECT * FROM alerts WHERE {latest_column} = (SELECT max({latest_column}) FROM alerts))
SELECT t.ticker, t.name, a.stream_cik, a.stream_count, a.start_time, a.end_time, a.avg_cnt, a.big_cnt
FROM newest a JOIN cik_tickers t ON a.cik = t.cik
ORDER BY a.stream_count DESC, a.cik, a.stream_start, t.ticker NULLS FIRST
LIMIT 50"""


ALERT_LEADERBOARD_SQL = _board_sql("stream_end")
ALERT_LEADERBOARD_BY_SLOT_SQL = _board_sql("end_time")


def leaderboard_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Live count and historic mean of each board row, as two chart series."""
    return rp.comparison(alert_leaderboard(spark, folder))


LEADERBOARD_CHART_SERIES_SQL = f"""
WITH board AS ({ALERT_LEADERBOARD_SQL})
SELECT ticker, 'stream_count' AS series, CAST(stream_count AS DOUBLE) AS value FROM board
UNION ALL
SELECT ticker, 'avg_cnt' AS series, avg_cnt AS value FROM board"""


def leaderboard_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of the board: the five busiest listed alerts of every live window."""
    return rp.board_per_window(common.batch_alerts(spark, folder), common.tickers(spark, folder), 5)


LEADERBOARD_BY_WINDOW_SQL = _ALERT_CTES + """
SELECT stream_end, rank, ticker, name, stream_cik, stream_count, avg_cnt FROM (
    SELECT a.stream_end, a.stream_cik, a.stream_count, a.avg_cnt, t.ticker, t.name,
           CAST(row_number() OVER (PARTITION BY a.stream_end
                ORDER BY a.stream_count DESC, a.cik, t.ticker NULLS FIRST) AS INTEGER) AS rank
    FROM alerts a JOIN cik_tickers t ON a.cik = t.cik
) WHERE rank <= 5"""


def unlisted_alerting_ciks(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that alerted but have no ticker, so the board never shows them."""
    return rp.unlisted_alerting(common.batch_alerts(spark, folder), common.tickers(spark, folder))


UNLISTED_ALERTING_CIKS_SQL = _ALERT_CTES + """
SELECT cik, count(*) AS alerts, max(stream_count) AS max_count, max(stream_end) AS last_end
FROM alerts WHERE cik NOT IN (SELECT cik FROM cik_tickers) GROUP BY cik"""


def ticker_dimension_check(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose ticker rows are repeated, ambiguous, untrimmed or unnamed."""
    return rp.ticker_problems(common.tickers(spark, folder))


TICKER_DIMENSION_CHECK_SQL = """
WITH rows_ AS (SELECT cik, ticker, name, count(*) AS n FROM cik_tickers GROUP BY ALL),
per AS (
    SELECT cik, sum(n) AS rows, count(DISTINCT ticker) AS tickers, sum(n) - count(*) AS repeated_rows,
           sum(CASE WHEN name <> trim(name) THEN n ELSE 0 END) AS untrimmed,
           sum(CASE WHEN name IS NULL THEN n ELSE 0 END) AS null_names
    FROM rows_ GROUP BY cik
)
SELECT cik, CAST(rows AS BIGINT) AS rows, tickers, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(untrimmed AS BIGINT) AS untrimmed, CAST(null_names AS BIGINT) AS null_names
FROM per WHERE tickers >= 2 OR repeated_rows > 0 OR untrimmed > 0 OR null_names > 0"""


def clean_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per company and ticker, with a trimmed name."""
    return rp.clean_tickers(common.tickers(spark, folder))


CLEAN_TICKERS_SQL = "SELECT cik, ticker, min(trim(name)) AS name FROM cik_tickers GROUP BY cik, ticker"


def listed_company_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Daily history and live requests of listed companies, with ticker and name."""
    both = common.both_phases(spark, folder, columns=("event_time", "cik"))
    return listed_daily_traffic(both, common.tickers(spark, folder))


LISTED_COMPANY_DAILY_TRAFFIC_SQL = with_ctes(HISTORY, LIVE) + """
, both_ AS (
    SELECT event_time, cik FROM history UNION ALL SELECT event_time, cik FROM live
), daily AS (
    SELECT CAST(event_time AS DATE) AS day, cik, count(*) AS requests
    FROM both_ WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY ALL
)
SELECT d.day, d.cik, t.ticker, t.name, d.requests
FROM daily d JOIN (SELECT DISTINCT cik, ticker, name FROM cik_tickers) t ON d.cik = t.cik"""
