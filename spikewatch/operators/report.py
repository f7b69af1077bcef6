"""Leaderboards and enrichment of alerts for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Columns of a leaderboard row, in order.
BOARD_COLUMNS = (
    "ticker", "name", "stream_cik", "stream_count", "start_time", "end_time", "avg_cnt", "big_cnt",
)

_LATEST_COLUMN = {"window": "stream_end", "slot": "end_time"}


def latest(alerts: DataFrame, latest_by: str = "window") -> DataFrame:
    """Alerts of the most recent alert window; empty in, empty out.

    ``latest_by="window"`` keeps the alerts whose ``stream_end`` is the
    greatest.  ``latest_by="slot"`` compares the ``end_time`` text, so
    alerts of different days in the highest slot are mixed and the slot
    ending ``00:00:00`` never wins.
    The maximum is a scalar subquery: one global aggregate, no join.
    """
    column = _LATEST_COLUMN[latest_by]
    newest = alerts.select(F.max(column)).scalar()
    return alerts.where(F.col(column) == newest)


def with_tickers(alerts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Inner join to the ticker dimension on ``cik``.

    An unlisted company disappears and a company with n dimension rows
    appears n times.  The dimension is a fixed list of listed companies;
    the planner broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffled join otherwise.
    """
    return alerts.join(tickers.select("cik", "ticker", "name"), "cik", "inner")


def board_order(*extra: str) -> list[F.Column]:
    """Busiest first, then company, window start and ticker (NULL first)."""
    return [
        F.col("stream_count").desc(),
        F.col("cik").asc(),
        *[F.col(c).asc() for c in extra],
        F.col("ticker").asc_nulls_first(),
    ]


def top_alerts(alerts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` alerts with the largest live counts, ranked 1..k.

    Ties are broken by company and window start.  The limit runs as a
    per-partition top-k followed by a merge of at most k rows per
    partition; the rank is numbered on those k rows only.
    """
    order = [F.col("stream_count").desc(), F.col("stream_cik").asc(), F.col("stream_start").asc()]
    top = alerts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in alerts.columns])


def leaderboard(alerts: DataFrame, tickers: DataFrame, k: int = 50, latest_by: str = "window") -> DataFrame:
    """The dashboard board: the busiest ``k`` listed alerts of the latest window.

    The latest alerts are chosen before the ticker join and the limit is
    applied after it, so the board is empty when no latest alert is listed.
    """
    board = with_tickers(latest(alerts, latest_by), tickers)
    return board.orderBy(*board_order("stream_start")).limit(k).select(*BOARD_COLUMNS)


def comparison(board: DataFrame) -> DataFrame:
    """Two values per board row, the live count and the historic mean.

    This is the data behind the dashboard's bar chart: one row per
    (ticker, series) with series ``stream_count`` or ``avg_cnt``.
    """
    return board.select(
        "ticker", F.col("stream_count").cast("double").alias("stream_count"), F.col("avg_cnt").cast("double")
    ).unpivot("ticker", ["stream_count", "avg_cnt"], "series", "value")


def board_per_window(alerts: DataFrame, tickers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest listed alerts of every live window, ranked 1..k.

    A window has at most one alert per company, so each ranking partition
    is bounded by the number of listed companies.
    """
    listed = with_tickers(alerts, tickers)
    by_window = Window.partitionBy("stream_end").orderBy(*board_order())
    return (
        listed.withColumn("rank", F.row_number().over(by_window))
        .where(F.col("rank") <= k)
        .select("stream_end", "rank", "ticker", "name", "stream_cik", "stream_count", "avg_cnt")
    )


def unlisted_alerting(alerts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Companies with alerts but no ticker row, which the board never shows."""
    unlisted = alerts.join(tickers.select("cik"), "cik", "left_anti")
    return unlisted.groupBy("cik").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("stream_count").alias("max_count"),
        F.max("stream_end").alias("last_end"),
    )


def ticker_problems(tickers: DataFrame) -> DataFrame:
    """Companies whose dimension rows need attention.

    Flags several tickers, rows stored twice, names with leading or trailing
    spaces and missing names.  Rows are first grouped as whole rows (NULLs
    compare equal there), then per company.
    """
    rows = tickers.groupBy("cik", "ticker", "name").agg(F.count(F.lit(1)).alias("n"))
    per_cik = rows.groupBy("cik").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("name") != F.trim("name"), F.col("n")).otherwise(F.lit(0))).alias("untrimmed"),
        F.sum(F.when(F.col("name").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_names"),
    )
    return per_cik.where(
        (F.col("tickers") >= 2) | (F.col("repeated_rows") > 0) | (F.col("untrimmed") > 0) | (F.col("null_names") > 0)
    ).select(
        "cik",
        F.col("rows").cast("long"),
        "tickers",
        F.col("repeated_rows").cast("long"),
        F.col("untrimmed").cast("long"),
        F.col("null_names").cast("long"),
    )


def clean_tickers(tickers: DataFrame) -> DataFrame:
    """One row per (cik, ticker) with a trimmed name.

    Case and inner characters are kept; among several trimmed names the
    smallest in code-point order wins, and NULL only when all are NULL.
    """
    return tickers.groupBy("cik", "ticker").agg(F.min(F.trim("name")).alias("name"))
