"""Comparing live windows with the baseline and raising alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.baseline import SLOT_KEY, day_type
from spikewatch.operators.parse import attributed
from spikewatch.operators.windows import window_counts, with_slot

# Columns of an alert row, in order.
ALERT_COLUMNS = (
    "stream_start", "stream_end", "stream_cik", "stream_count",
    "start_time", "end_time", "cik", "avg_cnt", "big_cnt",
)


def with_lateness(requests: DataFrame, delay: int = 30, time_col: str = "event_time") -> DataFrame:
    """Event-time watermark trailing the greatest event time by ``delay`` seconds.

    Rows without a company id are dropped first: they can never match a
    baseline, and dropping them here keeps the watermark defined by the rows
    that are actually counted.
    """
    return attributed(requests).withWatermark(time_col, f"{delay} seconds")


def live_counts(requests: DataFrame, window: int = 300) -> DataFrame:
    """Live requests per company and window, labelled with their slot.

    Columns: stream_start, stream_end, cik, stream_count, start_time, end_time.
    """
    counts = window_counts(attributed(requests), window)
    return with_slot(counts).select(
        F.col("start").alias("stream_start"),
        F.col("end").alias("stream_end"),
        "cik",
        F.col("cnt").alias("stream_count"),
        "start_time",
        "end_time",
    )


def match_baseline(counts: DataFrame, baseline: DataFrame, how: str = "inner") -> DataFrame:
    """Join live window counts to the baseline of their slot and company.

    An equi-join on (cik, start_time, end_time) after both sides are
    aggregated; it is many-to-one and keeps no state in a stream.  The join
    strategy is left to the planner: the baseline grows with the number of
    companies (up to 288 rows each), so it is not forced into a broadcast.
    """
    return counts.join(baseline.select(*SLOT_KEY, "avg_cnt"), list(SLOT_KEY), how)


def check_window(baseline: DataFrame, window: int) -> None:
    """Fail fast when a stored baseline was learnt with another window length.

    Slot labels of different window lengths never match, so a mismatch
    would silently produce no alerts.  One baseline row is enough to tell.
    """
    row = baseline.select("start_time", "end_time").limit(1).collect()
    if not row:
        return
    start, end = (sum(int(p) * m for p, m in zip(t.split(":"), (3600, 60, 1))) for t in row[0])
    if (end - start) % 86400 != window % 86400:
        slot = (end - start) % 86400
        raise ValueError(f"the baseline has {slot}-second slots, the job counts {window}-second windows")


def with_threshold(matched: DataFrame, factor: float = 4) -> DataFrame:
    """The alert columns, with ``big_cnt = avg_cnt * factor``."""
    return matched.select(
        "stream_start",
        "stream_end",
        F.col("cik").alias("stream_cik"),
        "stream_count",
        "start_time",
        "end_time",
        "cik",
        "avg_cnt",
        (F.col("avg_cnt") * F.lit(float(factor))).alias("big_cnt"),
    )


def spikes(scored: DataFrame) -> DataFrame:
    """Keep the windows whose live count is strictly above the threshold."""
    return scored.where(F.col("stream_count") > F.col("big_cnt"))


def detect_spikes(
    requests: DataFrame,
    baseline: DataFrame,
    window: int = 300,
    factor: float = 4,
) -> DataFrame:
    """Alerts of a table of live requests against a baseline; every window counts, whatever its lateness."""
    return spikes(with_threshold(match_baseline(live_counts(requests, window), baseline), factor))


def live_vs_baseline(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every live window that has a baseline, with its ratio to the baseline."""
    return match_baseline(counts, baseline).select(
        "stream_start",
        "stream_end",
        "cik",
        "stream_count",
        "start_time",
        "end_time",
        "avg_cnt",
        (F.col("stream_count") / F.col("avg_cnt")).alias("ratio"),
    )


def threshold_sweep(counts: DataFrame, baseline: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Number of alerts and alerting companies for each threshold factor.

    The windows that have a baseline are matched once; each is then counted
    for every factor it exceeds.  Factors without alerts still get a row.
    """
    spark = counts.sparkSession
    grid = spark.createDataFrame([(int(f),) for f in factors], "factor INT")
    matched = match_baseline(counts, baseline).select("cik", "stream_count", "avg_cnt")
    exceeded = matched.select(
        "cik", F.explode(F.array(*[F.lit(int(f)) for f in factors])).alias("factor"), "stream_count", "avg_cnt"
    ).where(F.col("stream_count") > F.col("factor") * F.col("avg_cnt"))
    per_factor = exceeded.groupBy("factor").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("cik").alias("companies")
    )
    return (
        grid.join(per_factor, "factor", "left")
        .select(
            "factor",
            F.coalesce("alerts", F.lit(0)).alias("alerts"),
            F.coalesce("companies", F.lit(0)).alias("companies"),
        )
    )


def client_counts(requests: DataFrame, window: int = 300) -> DataFrame:
    """Live requests per window, company, client and filing, and how many of them carry the crawler flag."""
    start = F.window("event_time", f"{window} seconds").alias("w")
    counts = attributed(requests).groupBy(start, "cik", "ip", "accession").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("crawler") == 1).alias("crawlers")
    )
    return counts.select(F.col("w.start").alias("stream_start"), F.col("w.end").alias("stream_end"), "cik", "ip", "accession", "n", "crawlers")


def alert_sources(alerts: DataFrame, clients: DataFrame) -> DataFrame:
    """Who is behind each alert, from the :func:`client_counts` of the same requests.

    Clients and filings are counted in one aggregation, as two kinds of
    values of the same rows.  An alert is ``broad`` if it would stand
    without its busiest client.  Of equals, the smallest text is on top.
    """
    alert = alerts.select("stream_start", "cik", "stream_count", "big_cnt")
    behind = clients.drop("stream_end").join(alert, ["stream_start", "cik"])
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in ("ip", "accession")])
    counts = behind.select(*alert.columns, F.inline(kinds), "n", "crawlers")
    counts = counts.groupBy(*alert.columns, "kind", "name").agg(F.sum("n").alias("n"), F.sum("crawlers").alias("crawlers"))
    is_client, top = F.col("kind") == "ip", F.struct(-F.col("n"), "name")
    per_alert = counts.groupBy(*alert.columns).agg(
        F.count(F.when(is_client, F.col("name"))).alias("clients"),
        F.min(F.when(is_client, top)).alias("client"),
        F.sum(F.when(is_client, F.col("crawlers"))).alias("crawler_count"),
        F.min(F.when(~is_client & F.col("name").isNotNull(), top)).alias("filing"),
    )
    top_count = -F.col("client.col1")
    return per_alert.select(
        *alert.columns,
        "clients",
        F.col("client.name").alias("top_ip"),
        top_count.alias("top_count"),
        (top_count / F.col("stream_count")).alias("top_share"),
        "crawler_count",
        F.col("filing.name").alias("top_accession"),
        (F.col("stream_count") - top_count > F.col("big_cnt")).alias("broad"),
    )


def compare_baselines(counts: DataFrame, usual: DataFrame, by_day_type: DataFrame, factor: float = 4) -> DataFrame:
    """How well each baseline foretells the live windows, and how many alerts it would raise.

    ``usual`` has a column for each baseline of a slot (``mean``,
    ``zero_filled``, ``ewma``), ``by_day_type`` the one kept apart for
    weekdays and weekends.  The error only covers windows
    for which all baselines have a value.  There is always one row for each
    baseline: the counts come from one aggregate over all windows.
    """
    matched = counts.withColumn("day_type", day_type("stream_start")).join(usual, list(SLOT_KEY), "left")
    matched = matched.join(by_day_type, ["day_type", *SLOT_KEY], "left")
    columns = {"mean": "mean", "day_type": "by_day_type", "zero_filled": "zero_filled", "ewma": "ewma"}
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns.values()))
    count = F.col("stream_count")
    totals = matched.agg(*[
        F.struct(
            F.lit(name).alias("baseline"),
            F.count(c).alias("windows"),
            F.avg(F.when(complete, F.abs(count - F.col(c)))).alias("mean_abs_error"),
            # The margin keeps rounding in the means from deciding on an alert.
            F.count_if(count - F.lit(float(factor)) * F.col(c) > 1e-6).alias("alerts"),
        ).alias(c)
        for name, c in columns.items()
    ])
    return totals.select(F.inline(F.array(*columns.values())))


def episodes(alerts: DataFrame) -> DataFrame:
    """Merge touching alert windows of a company into spike episodes.

    A company's alerts are ordered by window; a new episode starts where a
    window does not begin at the previous one's end.  Each company holds at
    most one alert per live window, so the per-company ordering is bounded
    by the length of the live period, not by the traffic volume.
    """
    by_cik = Window.partitionBy("cik").orderBy("stream_start")
    starts = alerts.select("cik", "stream_start", "stream_end", "stream_count").withColumn(
        "new_episode",
        F.when(F.lag("stream_end").over(by_cik) == F.col("stream_start"), F.lit(0)).otherwise(F.lit(1)),
    )
    numbered = starts.withColumn(
        "episode", F.sum("new_episode").over(by_cik.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("cik", "episode").agg(
        F.min("stream_start").alias("episode_start"),
        F.max("stream_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("stream_count").alias("requests"),
        F.max("stream_count").alias("peak_count"),
    ).drop("episode")


def coverage(counts: DataFrame, baseline: DataFrame, factor: float = 4) -> DataFrame:
    """Per live day: windows, windows with a baseline, and alerts."""
    matched = match_baseline(counts, baseline, how="left")
    return matched.groupBy(F.to_date("stream_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count("avg_cnt").alias("with_baseline"),
        F.count_if(F.col("stream_count") > F.col("avg_cnt") * F.lit(float(factor))).alias("alerts"),
    )
