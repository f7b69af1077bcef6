"""Approximate summaries: heavy hitters, quantiles, distinct counts, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.sources.store import stored

# Relative rank error of the quantile sketches is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000

# Relative standard deviation of the distinct-count sketch; at 1% the
# estimate is within 5% for practically every group.
DISTINCT_RSD = 0.01

# The same precision for a sketch that starts small and grows with its group, as log2 of its largest size.
DISTINCT_LOG_SIZE = 13


def heavy_hitters(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies that take at least ``share`` of all requests.

    Company ids are few compared with requests, so the per-company counts
    come from an ordinary two-phase aggregation (one partial row per task
    and company) and are exact; the share is relative to all requests,
    NULL ids included.
    """
    counts = requests.groupBy("cik").agg(F.count(F.lit(1)).alias("requests_estimate"))
    counts = stored(counts, "company-counts")
    total = counts.select(F.sum("requests_estimate")).scalar()
    return (
        counts.where(F.col("cik").isNotNull())
        .withColumn("share", F.col("requests_estimate") / total)
        .where(F.col("share") >= F.lit(share))
    )


def count_quantiles(counts: DataFrame) -> DataFrame:
    """Per company: number of windows and approximate p50, p95, p99 of the counts."""
    q = F.percentile_approx("cnt", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = counts.where(F.col("cik").isNotNull()).groupBy("cik").agg(
        F.count(F.lit(1)).alias("windows"), q.alias("q")
    )
    return agg.select(
        "cik", "windows", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def lag_quantiles(requests: DataFrame) -> DataFrame:
    """Per broker partition: approximate percentiles of the arrival lag in seconds."""
    lagged = requests.where(F.col("event_time").isNotNull()).withColumn(
        "lag", (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = lagged.groupBy("partition").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select(
        "partition", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def approx_clients_per_day(both: DataFrame) -> DataFrame:
    """Approximate distinct clients per company and UTC day.

    Most companies have few clients a day, so the sketches start as short
    lists and only grow with their group.
    """
    return (
        both.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull() & F.col("ip").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "cik")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", DISTINCT_LOG_SIZE)).alias("ips_estimate"), F.count(F.lit(1)).alias("requests"))
    )


def bernoulli_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each stored row kept with probability ``fraction``.

    The draw is a hash of the seed, the file name and the row's number in
    the file, so a seed gives the same sample on any number of cores.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return lines.where(F.pmod(draw, F.lit(1 << 40)) < int(fraction * (1 << 40)))
