"""Inputs shared by the jobs: parsed history, parsed live traffic, baseline, alerts.

Every job takes the Spark session and the folder that holds the input
tables, pins the session to UTC (slots and days are UTC) and returns a
DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spikewatch.config import DEFAULTS, Settings, use_utc
from spikewatch.operators.alerts import detect_spikes
from spikewatch.operators.alerts import live_counts as count_live
from spikewatch.operators.baseline import build_baseline
from spikewatch.operators.parse import REQUEST_COLUMNS, parse_logs, parse_messages
from spikewatch.operators.traffic import tagged
from spikewatch.operators.windows import window_counts
from spikewatch.sources import tables
from spikewatch.sources.store import stored

# Columns both phases share, for jobs that read history and live traffic together.
SHARED_COLUMNS = ["ip", "event_time", "cik", "accession", "code", "size", "crawler"]


def history(
    spark: SparkSession, folder: str, audit: bool = False, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parsed requests of the history log lines (only ``columns`` are parsed)."""
    use_utc(spark)
    return parse_logs(tables.log_lines(spark, folder), audit=audit, columns=columns)


def live(spark: SparkSession, folder: str, audit: bool = False, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Parsed requests of the live broker records (only ``columns`` are parsed)."""
    use_utc(spark)
    return parse_messages(tables.log_messages(spark, folder), audit=audit, columns=columns)


def both_phases(spark: SparkSession, folder: str, columns: Sequence[str] = SHARED_COLUMNS) -> DataFrame:
    """History and live requests together, with a ``phase`` column."""
    return tagged(
        history(spark, folder, columns=columns), live(spark, folder, columns=columns), list(columns)
    )


def baseline(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Baseline built from the history log lines."""
    use_utc(spark)
    return build_baseline(tables.log_lines(spark, folder), settings.window)


def batch_alerts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Alerts over the whole live table, every window counted (a backfill)."""
    use_utc(spark)
    requests = parse_messages(tables.log_messages(spark, folder), columns=("event_time", "cik"))
    return detect_spikes(requests, baseline(spark, folder, settings), settings.window, settings.factor)


def live_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per company and live window, with the slot of each window."""
    return count_live(live(spark, folder, columns=("event_time", "cik")), DEFAULTS.window)


def stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of :func:`batch_alerts` as a table, for jobs that read them more than once."""
    return stored(batch_alerts(spark, folder), "alerts")


def history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts of the history as a table, for jobs that read them more than once."""
    requests = history(spark, folder, columns=("event_time", "cik"))
    return stored(window_counts(requests, DEFAULTS.window), "history-counts")


def tickers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.cik_tickers(spark, folder)
