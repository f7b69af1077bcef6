"""Live jobs: alert detection in batch and streaming form, and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spikewatch.config import DEFAULTS, fresh_path, use_utc
from spikewatch.operators import alerts as al
from spikewatch.operators import baseline as base
from spikewatch.operators.baseline import build_baseline as learn_baseline
from spikewatch.operators.traffic import new_companies
from spikewatch.operators.windows import with_slot
from spikewatch.plans import baselines, common
from spikewatch.plans.sql_parts import ALERTS, BASELINE, HISTORY, LIVE, LIVE_COUNTS, slot, window_start, with_ctes
from spikewatch.sources import tables
from spikewatch.sources.logs import stream_messages
from spikewatch.sources.store import read_baseline, read_if_exists, stored, write_baseline
from spikewatch.streaming.lateness import dropped_records
from spikewatch.streaming.live import alert_sink, closed_slot_counts, closed_window_counts
from spikewatch.streaming.runner import merge_by_key, run_available

ALERT_SCHEMA = StructType(
    [
        StructField("stream_start", TimestampType()),
        StructField("stream_end", TimestampType()),
        StructField("stream_cik", IntegerType()),
        StructField("stream_count", LongType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("cik", IntegerType()),
        StructField("avg_cnt", DoubleType()),
        StructField("big_cnt", DoubleType()),
    ]
)

COUNT_SCHEMA = StructType(
    [
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
        StructField("cik", IntegerType()),
        StructField("cnt", LongType()),
    ]
)

ALERT_KEY = ["stream_start", "stream_cik"]

_ALERT_LIST = ", ".join(ALERT_SCHEMA.fieldNames())


def detect_alerts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: alerts over the whole live table, every window counted."""
    return common.batch_alerts(spark, folder)


DETECT_ALERTS_BATCH_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS) + f"SELECT {_ALERT_LIST} FROM alerts"


def _live_records(spark: SparkSession, folder: str) -> DataFrame:
    return stream_messages(spark, "parquet", path=tables.table_path(folder, "log_messages"))


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    found = read_if_exists(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_alert_stream(spark: SparkSession, folder: str, root: str, replays: int = 0) -> DataFrame:
    """Run the live alert job over the records available now; return the alert table.

    The baseline is learnt from the history once, published under ``root``
    and looked up whenever windows close.  Alerts are merged into
    ``root/alerts`` keyed on (stream_start, stream_cik).  ``replays`` extra
    runs re-deliver every micro-batch from a fresh checkpoint, as after a
    lost checkpoint; the key merge keeps the table unchanged.
    """
    use_utc(spark)
    write_baseline(learn_baseline(tables.log_lines(spark, folder), DEFAULTS.window), f"{root}/baseline")
    baseline = read_baseline(spark, f"{root}/baseline")
    al.check_window(baseline, DEFAULTS.window)
    sink = alert_sink(baseline, merge_by_key(f"{root}/alerts", ALERT_KEY, time_col="stream_start"))
    for attempt in range(replays + 1):
        run_available(closed_slot_counts(_live_records(spark, folder)), sink, f"{root}/checkpoint-{attempt}")
    return _read_table(spark, f"{root}/alerts", ALERT_SCHEMA)


def detect_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming alerts of closed windows, appended once each to the alert table."""
    return run_alert_stream(spark, folder, fresh_path(spark, "alerts-stream"))


def store_alerts_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after the whole live feed is delivered twice."""
    return run_alert_stream(spark, folder, fresh_path(spark, "alerts-idempotent"), replays=1)


def _closed_cut(live: DataFrame) -> F.Column:
    """Greatest event time of attributed live requests minus the watermark delay."""
    newest = al.attributed(live).select(F.max("event_time")).scalar()
    return newest - F.expr(f"INTERVAL {DEFAULTS.delay} SECONDS")


CLOSED_WINDOW_ALERTS_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS) + f"""
SELECT {_ALERT_LIST} FROM alerts
WHERE stream_end <= (SELECT max(event_time) FROM live WHERE cik IS NOT NULL) - INTERVAL 30 SECOND"""

DETECT_ALERTS_STREAM_SQL = CLOSED_WINDOW_ALERTS_SQL
STORE_ALERTS_IDEMPOTENT_SQL = CLOSED_WINDOW_ALERTS_SQL


def live_window_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-company counts of closed live windows, from the stream."""
    use_utc(spark)
    root = fresh_path(spark, "live-counts")
    run_available(closed_window_counts(_live_records(spark, folder)), f"{root}/out", f"{root}/checkpoint")
    return _read_table(spark, f"{root}/out", COUNT_SCHEMA)


LIVE_WINDOW_COUNTS_STREAM_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS) + """
SELECT stream_start AS "start", stream_end AS "end", cik, stream_count AS cnt FROM live_counts
WHERE stream_end <= (SELECT max(event_time) FROM live WHERE cik IS NOT NULL) - INTERVAL 30 SECOND"""


def live_windows_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every live window with a baseline, next to it, with the ratio."""
    counts = common.live_counts(spark, folder)
    return al.live_vs_baseline(counts, common.baseline(spark, folder))


LIVE_WINDOWS_VS_BASELINE_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS) + """
SELECT l.stream_start, l.stream_end, l.cik, l.stream_count, l.start_time, l.end_time, b.avg_cnt,
       l.stream_count / b.avg_cnt AS ratio
FROM live_slots l JOIN baseline b
  ON l.cik = b.cik AND l.start_time = b.start_time AND l.end_time = b.end_time"""


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and alerting companies for threshold factors 2 to 10."""
    counts = common.live_counts(spark, folder)
    return al.threshold_sweep(counts, common.baseline(spark, folder), range(2, 11))


ALERT_THRESHOLD_SWEEP_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS) + """
, matched AS (
    SELECT l.cik, l.stream_count, b.avg_cnt FROM live_slots l JOIN baseline b
      ON l.cik = b.cik AND l.start_time = b.start_time AND l.end_time = b.end_time
)
SELECT CAST(f.factor AS INTEGER) AS factor,
       count(m.cik) AS alerts, count(DISTINCT m.cik) AS companies
FROM range(2, 11) f(factor) LEFT JOIN matched m ON m.stream_count > f.factor * m.avg_cnt
GROUP BY f.factor"""


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Touching alert windows of a company merged into spike episodes."""
    return al.episodes(common.batch_alerts(spark, folder))


ALERT_EPISODES_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS) + """
, marked AS (
    SELECT cik, stream_start, stream_end, stream_count,
           CASE WHEN lag(stream_end) OVER (PARTITION BY cik ORDER BY stream_start) = stream_start
                THEN 0 ELSE 1 END AS new_episode
    FROM alerts
), numbered AS (
    SELECT *, sum(new_episode) OVER (PARTITION BY cik ORDER BY stream_start
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM marked
)
SELECT cik, min(stream_start) AS episode_start, max(stream_end) AS episode_end, count(*) AS windows,
       CAST(sum(stream_count) AS BIGINT) AS requests, max(stream_count) AS peak_count
FROM numbered GROUP BY cik, episode"""


def baseline_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per live day: company windows, those with a baseline, and alerts."""
    counts = common.live_counts(spark, folder)
    return al.coverage(counts, common.baseline(spark, folder), DEFAULTS.factor)


BASELINE_COVERAGE_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS) + """
SELECT CAST(l.stream_start AS DATE) AS day, count(*) AS windows, count(b.avg_cnt) AS with_baseline,
       count(*) FILTER (WHERE l.stream_count > b.avg_cnt * 4) AS alerts
FROM live_slots l LEFT JOIN baseline b
  ON l.cik = b.cik AND l.start_time = b.start_time AND l.end_time = b.end_time
GROUP BY 1"""


def new_ciks_in_live(spark: SparkSession, folder: str) -> DataFrame:
    """Companies requested live that the history never saw, so they cannot alert."""
    live = common.live(spark, folder, columns=("event_time", "cik"))
    return new_companies(live, common.history(spark, folder, columns=("cik",)))


NEW_CIKS_IN_LIVE_SQL = with_ctes(HISTORY, LIVE) + """
SELECT cik, count(*) AS live_requests, min(event_time) AS first_seen
FROM live WHERE event_time IS NOT NULL AND cik IS NOT NULL
  AND cik NOT IN (SELECT cik FROM history WHERE cik IS NOT NULL)
GROUP BY cik"""


def stream_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming alerts against a batch recomputation over the closed windows.

    Expected to be empty: a row names an alert found by only one side, or
    found by both with different counts.
    """
    stream = detect_alerts_stream(spark, folder).select(*ALERT_KEY, F.col("stream_count").alias("s_count"))
    live = common.live(spark, folder, columns=("event_time", "cik"))
    batch = (
        common.batch_alerts(spark, folder)
        .where(F.col("stream_end") <= _closed_cut(live))
        .select(*ALERT_KEY, F.col("stream_count").alias("b_count"))
    )
    joined = stream.join(batch, ALERT_KEY, "full_outer")
    side = (
        F.when(F.col("b_count").isNull(), F.lit("stream_only"))
        .when(F.col("s_count").isNull(), F.lit("batch_only"))
        .when(F.col("s_count") != F.col("b_count"), F.lit("count_differs"))
    )
    return joined.select(
        side.alias("side"), *ALERT_KEY, F.col("s_count").alias("stream_count"), F.col("b_count").alias("batch_count")
    ).where(F.col("side").isNotNull())


def late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Live requests that the streaming alert job discards as late if it runs four times a day."""
    use_utc(spark)
    return dropped_records(spark, tables.log_messages(spark, folder), hours=6)


def alert_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The clients and the filing behind each alert, and whether it hangs on one client."""
    live = common.live(spark, folder, columns=("event_time", "cik", "ip", "accession", "crawler"))
    clients = stored(al.client_counts(live, DEFAULTS.window), "live-clients")
    counts = clients.groupBy("stream_start", "stream_end", "cik").agg(F.sum("n").alias("stream_count"))
    slots = with_slot(counts, "stream_start", "stream_end")
    matched = al.match_baseline(slots, common.baseline(spark, folder))
    return al.alert_sources(al.spikes(al.with_threshold(matched, DEFAULTS.factor)), clients)


ALERT_SOURCES_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS) + f"""
, behind AS (
    SELECT a.stream_start, a.cik, a.stream_count, a.big_cnt, l.ip, l.accession, l.crawler
    FROM alerts a JOIN live l ON l.cik = a.cik AND {window_start("l.event_time")} = a.stream_start
), clients AS (
    SELECT stream_start, cik, ip, count(*) AS n,
           row_number() OVER (PARTITION BY stream_start, cik ORDER BY count(*) DESC, ip) AS place
    FROM behind GROUP BY stream_start, cik, ip
), filings AS (
    SELECT stream_start, cik, accession,
           row_number() OVER (PARTITION BY stream_start, cik ORDER BY count(*) DESC, accession) AS place
    FROM behind WHERE accession IS NOT NULL GROUP BY stream_start, cik, accession
)
SELECT b.stream_start, b.cik, b.stream_count, b.big_cnt, count(DISTINCT b.ip) AS clients, any_value(c.ip) AS top_ip,
       any_value(c.n) AS top_count, any_value(c.n) / b.stream_count AS top_share,
       count(*) FILTER (WHERE b.crawler = 1) AS crawler_count, any_value(f.accession) AS top_accession,
       b.stream_count - any_value(c.n) > b.big_cnt AS broad
FROM behind b
JOIN clients c ON c.stream_start = b.stream_start AND c.cik = b.cik AND c.place = 1
LEFT JOIN filings f ON f.stream_start = b.stream_start AND f.cik = b.cik AND f.place = 1
GROUP BY b.stream_start, b.cik, b.stream_count, b.big_cnt"""


def baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Four kinds of baselines against the live windows: coverage, mean error and alerts."""
    history = common.history_counts(spark, folder)
    dates = history.select(F.count_distinct(F.to_date("start")), F.max(F.to_date("start"))).toDF("days", "last_day")
    usual = base.slot_baseline(history).withColumnRenamed("avg_cnt", "mean")
    for name, baseline, value in (
        ("zero_filled", base.zero_filled_baseline(history, dates.select("days").scalar()), "avg_cnt"),
        ("ewma", base.ewma_baseline(history, dates.select("last_day").scalar()), "ewma_cnt"),
    ):
        usual = usual.join(baseline.select(*base.SLOT_KEY, F.col(value).alias(name)), list(base.SLOT_KEY))
    by_day_type = base.day_type_baseline(history).select("day_type", *base.SLOT_KEY, F.col("avg_cnt").alias("by_day_type"))
    return al.compare_baselines(common.live_counts(spark, folder), usual, by_day_type, DEFAULTS.factor)


BASELINE_COMPARISON_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS) + f"""
, compared AS (
    SELECT l.stream_count AS n, m.avg_cnt AS mean, d.avg_cnt AS day_type, z.avg_cnt AS zero_filled, e.ewma_cnt AS ewma
    FROM live_slots l
    LEFT JOIN baseline m ON m.cik = l.cik AND m.start_time = l.start_time
    LEFT JOIN ({baselines.WEEKDAY_WEEKEND_BASELINE_SQL}) d ON d.cik = l.cik AND d.start_time = l.start_time
         AND d.day_type = CASE WHEN dayofweek(l.stream_start) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
    LEFT JOIN ({baselines.ZERO_FILLED_BASELINE_SQL}) z ON z.cik = l.cik AND z.start_time = l.start_time
    LEFT JOIN ({baselines.EWMA_BASELINE_SQL}) e ON e.cik = l.cik AND e.start_time = l.start_time
)
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS baseline, count({name}) AS windows,
       avg(abs(n - {name})) FILTER (WHERE mean + day_type + zero_filled + ewma IS NOT NULL) AS mean_abs_error,
       count(*) FILTER (WHERE n > 4 * {name} + 0.000001) AS alerts
FROM compared""" for name in ("mean", "day_type", "zero_filled", "ewma"))


def refresh_alerts(counts: DataFrame, baseline: DataFrame, name: str, table: str) -> None:
    """Store the alerts of live window counts under a named baseline, beside those of other baselines.

    Alerts that the table already holds for this baseline are skipped, so a
    refresh can be repeated.
    """
    alerts = al.spikes(al.with_threshold(al.match_baseline(counts, baseline), DEFAULTS.factor))
    sink = merge_by_key(table, ["baseline", *ALERT_KEY], time_col="stream_start")
    sink(alerts.withColumn("baseline", F.lit(name)), 0)


def alert_table_refresh(spark: SparkSession, folder: str, published: str = "2024-03-22") -> DataFrame:
    """The alert table after a new baseline is published and all alerts are computed again.

    The old baseline knows the history before the day ``published``, the
    new one all of it.  Both stay readable, each at its own location.
    """
    root = fresh_path(spark, "alert-refresh")
    history = common.history_counts(spark, folder)
    live = stored(common.live_counts(spark, folder), "live-counts")
    for name, known in (("old", history.where(F.col("start") < F.lit(published).cast("timestamp"))), ("new", history)):
        write_baseline(base.slot_baseline(known), f"{root}/baseline-{name}")
        refresh_alerts(live, read_baseline(spark, f"{root}/baseline-{name}"), name, f"{root}/alerts")
    return _read_table(spark, f"{root}/alerts", StructType([StructField("baseline", StringType()), *ALERT_SCHEMA]))


ALERT_TABLE_REFRESH_SQL = with_ctes(HISTORY, BASELINE, LIVE, LIVE_COUNTS, ALERTS) + f"""
, old_baseline AS (
    SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, avg(cnt) AS avg_cnt
    FROM history_counts WHERE "start" < TIMESTAMP '2024-03-22' GROUP BY ALL
)
SELECT 'new' AS baseline, {_ALERT_LIST} FROM alerts
UNION ALL
SELECT 'old', l.stream_start, l.stream_end, l.cik, l.stream_count, b.start_time, b.end_time, b.cik, b.avg_cnt, b.avg_cnt * 4
FROM live_slots l JOIN old_baseline b ON l.cik = b.cik AND l.start_time = b.start_time AND l.end_time = b.end_time
WHERE l.stream_count > b.avg_cnt * 4"""
