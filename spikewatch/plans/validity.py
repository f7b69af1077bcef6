"""Jobs that ask whether the baseline is, or was, the right one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.config import DEFAULTS
from spikewatch.operators.parse import attributed, dated
from spikewatch.operators.shifts import change_points
from spikewatch.operators.validity import baseline_versions, spikes_without_hindsight
from spikewatch.operators.windows import window_counts
from spikewatch.plans import common
from spikewatch.plans.sql_parts import HISTORY, LIVE, slot, window_end, window_start, with_ctes
from spikewatch.sources.store import stored


def alerts_by_valid_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the whole record, each window compared with the baseline published the night before.

    Every published baseline stays in a table with its days of validity.
    """
    requests = attributed(common.both_phases(spark, folder, columns=["event_time", "cik"]))
    counts = stored(window_counts(requests, DEFAULTS.window), "record-counts")
    return spikes_without_hindsight(counts, stored(baseline_versions(counts), "baseline-versions"), DEFAULTS.factor)


ALERTS_BY_VALID_BASELINE_SQL = with_ctes(HISTORY, LIVE) + f"""
, record AS (SELECT event_time, cik FROM history UNION ALL SELECT event_time, cik FROM live),
counts AS (
    SELECT {window_start("event_time")} AS "start", {window_end("event_time")} AS "end", cik, count(*) AS cnt
    FROM record WHERE event_time IS NOT NULL AND cik IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT c."start", c."end", c.cik, c.cnt, count(*) AS days, avg(e.cnt) AS avg_cnt
    FROM counts c JOIN counts e ON e.cik = c.cik AND {slot('e."start"')} = {slot('c."start"')}
         AND CAST(e."start" AS DATE) < CAST(c."start" AS DATE)
    GROUP BY ALL
)
SELECT *, 4 * avg_cnt AS big_cnt FROM compared WHERE cnt > 4 * avg_cnt"""


def traffic_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose daily traffic has shifted to another level, and since when."""
    requests = dated(common.history(spark, folder, columns=("event_time", "cik")))
    daily = requests.groupBy("cik", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("cnt"))
    daily = stored(daily, "daily-counts")
    return change_points(daily, daily.select(F.array_sort(F.collect_set("day"))).scalar())


TRAFFIC_CHANGE_POINTS_SQL = with_ctes(HISTORY) + """
, days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS place, count(*) OVER () AS n
    FROM (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM history WHERE event_time IS NOT NULL)
), series AS (
    SELECT c.cik, d.day, d.place, d.n, count(h.cik) AS cnt
    FROM (SELECT DISTINCT cik FROM history WHERE cik IS NOT NULL AND event_time IS NOT NULL) c CROSS JOIN days d
    LEFT JOIN history h ON h.cik = c.cik AND CAST(h.event_time AS DATE) = d.day
    GROUP BY ALL
), cuts AS (
    SELECT a.cik, b.day AS change_day, avg(a.cnt) FILTER (WHERE a.day < b.day) AS mean_before,
           avg(a.cnt) FILTER (WHERE a.day >= b.day) AS mean_after,
           1 - (var_pop(a.cnt) FILTER (WHERE a.day < b.day) * (b.place - 1)
                + var_pop(a.cnt) FILTER (WHERE a.day >= b.day) * (b.n - b.place + 1))
               / nullif(var_pop(a.cnt) * b.n, 0) AS explained
    FROM series a JOIN days b ON b.place BETWEEN 8 AND b.n - 6
    GROUP BY a.cik, b.day, b.place, b.n
)
SELECT cik, min_by(change_day, change_day) AS change_day, min_by(mean_before, change_day) AS mean_before,
       min_by(mean_after, change_day) AS mean_after, min_by(explained, change_day) AS explained
FROM (SELECT *, max(explained) OVER (PARTITION BY cik) AS best FROM cuts)
WHERE explained >= best - 0.000000001 AND best > 0.300001
GROUP BY cik"""
