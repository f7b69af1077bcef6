"""Client jobs: robot indicators, scrapers, bulk downloads and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.config import use_utc
from spikewatch.operators import clients as cl
from spikewatch.operators import audiences, groups, paths
from spikewatch.operators.parse import parse_logs
from spikewatch.plans import common
from spikewatch.plans.sql_parts import HISTORY, LIVE, window_start, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.store import stored

_H = with_ctes(HISTORY)


def robot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: requests and how often the crawler, referrer, agent and index flags are set."""
    columns = ("ip", "event_time", "crawler", "norefer", "noagent", "idx")
    return cl.robot_signals(common.history(spark, folder, columns=columns))


ROBOT_SIGNALS_SQL = _H + """
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE crawler = 1) AS crawler,
       count(*) FILTER (WHERE norefer = 1) AS norefer, count(*) FILTER (WHERE noagent = 1) AS noagent,
       count(*) FILTER (WHERE idx = 1) AS idx, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM history WHERE ip IS NOT NULL GROUP BY ip"""


def ip_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 clients that touch the most companies."""
    return cl.fanout(common.history(spark, folder, columns=("ip", "cik")), 100)


IP_FANOUT_SQL = _H + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY companies DESC, requests DESC, ip) AS INTEGER) AS rank,
           ip, companies, requests
    FROM (SELECT ip, count(DISTINCT cik) AS companies, count(*) AS requests FROM history
          WHERE ip IS NOT NULL GROUP BY ip)
) WHERE rank <= 100"""


def bulk_downloaders(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with more than 100 requests in one 5-minute window, history or live."""
    return cl.bulk_downloads(common.both_phases(spark, folder, ("ip", "event_time", "cik")), 300, 100)


BULK_DOWNLOADERS_SQL = with_ctes(HISTORY, LIVE) + f"""
, both_ AS (
    SELECT 'history' AS phase, ip, event_time, cik FROM history
    UNION ALL SELECT 'live' AS phase, ip, event_time, cik FROM live
)
SELECT phase, ip, {window_start("event_time")} AS "start", count(*) AS requests, count(DISTINCT cik) AS companies
FROM both_ WHERE event_time IS NOT NULL AND ip IS NOT NULL
GROUP BY ALL HAVING count(*) > 100"""


def ip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """History client sessions split by more than 30 minutes of silence."""
    use_utc(spark)
    requests = parse_logs(tables.log_lines(spark, folder), columns=("ip", "event_time", "cik"))
    return cl.sessions(requests, 1800)


IP_SESSIONS_SQL = _H + """
, timed AS (SELECT ip, event_time, cik FROM history WHERE event_time IS NOT NULL AND ip IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)) <= 1800
                   THEN 0 ELSE 1 END AS opens
    FROM timed
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY event_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM marked
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       count(DISTINCT cik) AS companies
FROM numbered GROUP BY ip, s"""


def reading_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Two or three companies that at least five history sessions turned to in the same order."""
    found = paths.reading_paths(common.history(spark, folder, columns=("ip", "event_time", "cik")))
    ciks = [F.get("path", F.lit(n)).alias(name) for n, name in enumerate(("first_cik", "second_cik", "third_cik"))]
    return found.select(*ciks, "sessions", "continued")


READING_PATHS_SQL = _H + """
, timed AS (SELECT ip, event_time, cik FROM history WHERE event_time IS NOT NULL AND ip IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN epoch(event_time) - epoch(max(event_time) OVER (
                       PARTITION BY ip ORDER BY event_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) <= 1800
                   THEN NULL ELSE event_time END AS opened
    FROM timed
), numbered AS (
    SELECT ip, cik, event_time, max(opened) OVER (PARTITION BY ip ORDER BY event_time) AS session FROM marked
), visits AS (
    SELECT ip, session, cik, min(event_time) AS seen FROM numbered WHERE cik IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT ip, session, cik, row_number() OVER (PARTITION BY ip, session ORDER BY seen, cik) AS n FROM visits
), single AS (
    SELECT cik AS first_cik, count(*) AS sessions FROM placed GROUP BY ALL
), steps AS (
    SELECT a.ip, a.session, a.cik AS first_cik, b.cik AS second_cik, b.n
    FROM placed a JOIN placed b ON a.ip = b.ip AND a.session = b.session AND b.n BETWEEN a.n + 1 AND a.n + 3
), double AS (
    SELECT first_cik, second_cik, count(*) AS sessions FROM steps GROUP BY ALL
), triple AS (
    SELECT first_cik, second_cik, c.cik AS third_cik, count(*) AS sessions
    FROM steps s JOIN placed c ON s.ip = c.ip AND s.session = c.session AND c.n BETWEEN s.n + 1 AND s.n + 3
    GROUP BY ALL
)
SELECT first_cik, second_cik, NULL AS third_cik, d.sessions, d.sessions / s.sessions AS continued
FROM double d JOIN single s USING (first_cik) WHERE d.sessions >= 5
UNION ALL
SELECT first_cik, second_cik, third_cik, t.sessions, t.sessions / d.sessions
FROM triple t JOIN double d USING (first_cik, second_cik) WHERE t.sessions >= 5"""


def coordinated_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of clients that look up largely the same companies, as crawlers spread over many addresses do."""
    return groups.coordinated_clients(common.history(spark, folder, columns=("ip", "cik")))


def audience_overlap(spark: SparkSession, folder: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """How many clients the 50 most read companies share, over a period or the whole history.

    The daily sketches are stored; any other period can be read from them
    without the log.
    """
    requests = common.history(spark, folder, columns=("ip", "event_time", "cik"))
    daily = stored(audiences.daily_audiences(requests), "daily-audiences")
    return audiences.shared_audiences(audiences.audiences(daily, first_day, last_day))
