"""History jobs: parsing, window counts and the baselines learnt from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.config import DEFAULTS, fresh_path, use_utc
from spikewatch.operators import baseline as base
from spikewatch.operators.parse import REQUEST_COLUMNS, dated
from spikewatch.operators.windows import sliding_counts, window_counts
from spikewatch.plans import common
from spikewatch.plans.incremental import BaselineState
from spikewatch.plans.sql_parts import BASELINE, HISTORY, slot, window_end, window_start, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.store import read_baseline, write_baseline


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """History log lines as typed requests (headers dropped, ids repaired)."""
    return common.history(spark, folder).select(*REQUEST_COLUMNS)


PARSE_LOG_LINES_SQL = with_ctes(HISTORY) + f"SELECT {', '.join(REQUEST_COLUMNS)} FROM history"


def history_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per company in every 5-minute history window."""
    return window_counts(common.history(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)


HISTORY_WINDOW_COUNTS_SQL = with_ctes(HISTORY, BASELINE) + 'SELECT "start", "end", cik, cnt FROM history_counts'


def build_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the baseline from the history, publish it to a new location, read it back."""
    use_utc(spark)
    path = fresh_path(spark, "baseline")
    write_baseline(base.build_baseline(tables.log_lines(spark, folder), DEFAULTS.window), path)
    return read_baseline(spark, path)


BUILD_BASELINE_SQL = with_ctes(HISTORY, BASELINE) + "SELECT start_time, end_time, cik, avg_cnt FROM baseline"


def weekday_weekend_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline kept apart for weekdays and weekends."""
    counts = window_counts(common.history(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)
    return base.day_type_baseline(counts)


WEEKDAY_WEEKEND_BASELINE_SQL = with_ctes(HISTORY, BASELINE) + f"""
SELECT CASE WHEN dayofweek("start") IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, avg(cnt) AS avg_cnt
FROM history_counts GROUP BY ALL"""


def zero_filled_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean requests per slot over all history days, quiet days counting zero."""
    counts = common.history_counts(spark, folder)
    # Windows never cross midnight, so the history dates are the dates of the window starts.
    days = counts.select(F.count_distinct(F.to_date("start"))).scalar()
    return base.zero_filled_baseline(counts, days)


ZERO_FILLED_BASELINE_SQL = with_ctes(HISTORY, BASELINE) + f"""
SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, CAST(sum(cnt) AS BIGINT) AS total,
       sum(cnt) / (SELECT count(DISTINCT CAST(event_time AS DATE)) FROM history WHERE event_time IS NOT NULL) AS avg_cnt
FROM history_counts GROUP BY ALL"""


def slot_count_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, deviation and maximum of each slot's window counts."""
    counts = window_counts(common.history(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)
    return base.slot_spread(counts)


SLOT_COUNT_SPREAD_SQL = with_ctes(HISTORY, BASELINE) + f"""
SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, count(*) AS active_days,
       avg(cnt) AS avg_cnt, CAST(median(cnt) AS DOUBLE) AS median_cnt, stddev_samp(cnt) AS stddev_cnt,
       max(cnt) AS max_cnt
FROM history_counts GROUP BY ALL"""


def historical_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """History windows above four times the history baseline of their slot."""
    counts = window_counts(common.history(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)
    return base.history_spikes(counts, DEFAULTS.factor)


HISTORICAL_SPIKES_SQL = with_ctes(HISTORY, BASELINE) + f"""
SELECT c."start", c."end", c.cik, c.cnt, b.start_time, b.end_time, b.avg_cnt, b.avg_cnt * 4 AS big_cnt
FROM history_counts c JOIN baseline b
  ON c.cik = b.cik AND {slot('c."start"')} = b.start_time AND {slot('c."end"')} = b.end_time
WHERE c.cnt > b.avg_cnt * 4"""


def ewma_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted mean of each slot's daily counts, newest days weighing most."""
    counts = common.history_counts(spark, folder)
    last_day = counts.select(F.max(F.to_date("start"))).scalar()
    return base.ewma_baseline(counts, last_day)


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per company in 15-minute windows sliding by 5 minutes."""
    return sliding_counts(common.history(spark, folder, columns=("event_time", "cik")), length=900, step=300)


SLIDING_WINDOW_COUNTS_SQL = with_ctes(HISTORY) + f"""
, shifted AS (
    SELECT make_timestamp((epoch_us(event_time) // 300000000 - k) * 300000000) AS "start", cik
    FROM history, range(3) t(k) WHERE event_time IS NOT NULL
)
SELECT "start", "start" + INTERVAL 900 SECOND AS "end", cik, count(*) AS cnt FROM shifted GROUP BY ALL"""


def incremental_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the baseline day by day, then replay one day to show it is skipped.

    The history is split by UTC day of the event time and each day is
    merged into stored per-slot sums; a day that was merged before is
    skipped.  Each merge publishes a new state version, so readers never
    see a half-written state.
    """
    requests = dated(common.history(spark, folder, columns=("event_time", "cik")))
    root = fresh_path(spark, "incremental-baseline")
    # Daily window counts land once in a day-partitioned table, as daily
    # batches would; each merge then reads only its own partition.
    staged = f"{root}/daily-counts"
    window_counts(requests, DEFAULTS.window).withColumn("day", F.to_date("start")).write.partitionBy("day").parquet(
        staged
    )
    counts = spark.read.parquet(staged)
    state = BaselineState(spark, f"{root}/state")
    days = [row.day for row in counts.select("day").distinct().orderBy("day").collect()]
    for day in days:
        state.merge(counts.where(F.col("day") == F.lit(day)))
    if days:
        state.merge(counts.where(F.col("day") == F.lit(days[0])))
    published = f"{root}/published"
    write_baseline(state.baseline(), published)
    return spark.read.parquet(published)


INCREMENTAL_BASELINE_SQL = with_ctes(HISTORY, BASELINE) + f"""
SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, CAST(sum(cnt) AS BIGINT) AS total,
       count(*) AS windows, sum(cnt) / count(*) AS avg_cnt
FROM history_counts GROUP BY ALL"""

EWMA_BASELINE_SQL = with_ctes(HISTORY, BASELINE) + f"""
, daily AS (
    SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, CAST("start" AS DATE) AS day, cnt
    FROM history_counts WHERE cik IS NOT NULL
), bounds AS (
    SELECT start_time, end_time, cik, min(day) AS first_day FROM daily GROUP BY ALL
), last AS (
    SELECT max(CAST(event_time AS DATE)) AS last_day FROM history WHERE event_time IS NOT NULL
), weighted AS (
    SELECT d.start_time, d.end_time, d.cik,
           sum(CASE WHEN d.day = b.first_day THEN 1.0 ELSE 0.3 END
               * pow(0.7, datediff('day', d.day, l.last_day)) * d.cnt) AS ewma_cnt,
           datediff('day', min(b.first_day), min(l.last_day)) + 1 AS days
    FROM daily d JOIN bounds b USING (start_time, end_time, cik), last l
    GROUP BY ALL
)
SELECT start_time, end_time, cik, ewma_cnt, CAST(days AS BIGINT) AS days FROM weighted"""
