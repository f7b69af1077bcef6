"""Baselines: each company's usual request count per slot of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.parse import parse_logs
from spikewatch.operators.windows import window_counts, with_slot

SLOT_KEY = ("start_time", "end_time", "cik")


def slot_baseline(counts: DataFrame) -> DataFrame:
    """Mean window count per slot and company.

    Only windows with at least one request are averaged, so quiet days do not
    lower the mean and ``avg_cnt >= 1``.  Weekdays and weekends are pooled.
    """
    return with_slot(counts).groupBy(*SLOT_KEY).agg(F.avg("cnt").alias("avg_cnt"))


def build_baseline(lines: DataFrame, window: int = 300) -> DataFrame:
    """Baseline of a history of raw log lines (``value`` column).

    Header lines are skipped wherever they occur, every other line counts,
    and lines without a usable event time are ignored.  Columns:
    start_time, end_time, cik, avg_cnt.
    """
    requests = parse_logs(lines, columns=("event_time", "cik"))
    return slot_baseline(window_counts(requests, window))


def day_type(ts: str = "start") -> F.Column:
    """'weekend' for a Saturday or Sunday (UTC date), else 'weekday'."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def day_type_baseline(counts: DataFrame) -> DataFrame:
    """Baseline kept apart for weekdays and weekends instead of pooling them."""
    return (
        with_slot(counts)
        .withColumn("day_type", day_type("start"))
        .groupBy("day_type", *SLOT_KEY)
        .agg(F.avg("cnt").alias("avg_cnt"))
    )


def zero_filled_baseline(counts: DataFrame, days: F.Column) -> DataFrame:
    """Mean requests per slot over all ``days`` history days, quiet days as zero.

    ``days`` is the number of history dates (a scalar column, for example a
    scalar subquery), so the mean is ``total / days``.
    """
    return (
        with_slot(counts)
        .groupBy(*SLOT_KEY)
        .agg(F.sum("cnt").alias("total"))
        .withColumn("avg_cnt", F.col("total") / days)
    )


def slot_spread(counts: DataFrame) -> DataFrame:
    """Distribution of the window counts of each slot and company.

    A group holds at most one value per history day, so the exact median
    only ever buffers a bounded number of values per group.
    """
    return (
        with_slot(counts)
        .groupBy(*SLOT_KEY)
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.avg("cnt").alias("avg_cnt"),
            F.median("cnt").cast("double").alias("median_cnt"),
            F.stddev_samp("cnt").alias("stddev_cnt"),
            F.max("cnt").alias("max_cnt"),
        )
    )


def history_spikes(counts: DataFrame, factor: float = 4) -> DataFrame:
    """History windows above ``factor`` times the history baseline of their slot.

    The baseline is a windowed mean over the (slot, company) partition, which
    holds one row per history day, so no second aggregation and no join are
    needed: the counts are shuffled once by (company, slot).
    """
    by_slot = Window.partitionBy(*SLOT_KEY)
    return (
        with_slot(counts)
        .where(F.col("cik").isNotNull())
        .withColumn("avg_cnt", F.avg("cnt").over(by_slot))
        .withColumn("big_cnt", F.col("avg_cnt") * F.lit(float(factor)))
        .where(F.col("cnt") > F.col("big_cnt"))
        .select("start", "end", "cik", "cnt", "start_time", "end_time", "avg_cnt", "big_cnt")
    )


def ewma_baseline(counts: DataFrame, last_day: F.Column, alpha: float = 0.3) -> DataFrame:
    """Recency-weighted baseline per slot and company.

    For the daily counts c_d of a slot, from its first active date to
    ``last_day``, the recurrence ``s = alpha * c_d + (1 - alpha) * s`` started
    at the first count unrolls into a weighted sum:

        s = (1-alpha)^(L-f) * c_f + sum over later active d of alpha * (1-alpha)^(L-d) * c_d

    (quiet days add zero).  That is a plain aggregation, so it needs no
    per-group ordering and no sequential loop.
    """
    keep = 1.0 - alpha
    daily = (
        with_slot(counts)
        .where(F.col("cik").isNotNull())
        .select(*SLOT_KEY, F.to_date("start").alias("day"), "cnt")
        .withColumn("age", F.datediff(last_day, F.col("day")))
    )
    agg = daily.groupBy(*SLOT_KEY).agg(
        F.sum(F.lit(alpha) * F.pow(F.lit(keep), F.col("age")) * F.col("cnt")).alias("weighted"),
        F.max("age").alias("first_age"),
        F.min_by("cnt", "day").alias("first_cnt"),
    )
    # The first day was weighted with alpha above; its true weight has no alpha.
    correction = (F.lit(1.0) - F.lit(alpha)) * F.pow(F.lit(keep), F.col("first_age")) * F.col("first_cnt")
    return agg.select(
        *SLOT_KEY,
        (F.col("weighted") + correction).alias("ewma_cnt"),
        (F.col("first_age") + 1).cast("long").alias("days"),
    )

