"""Readers that companies share, from small stored summaries instead of the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the clients that a sketch holds; larger audiences are estimated from that many (about 1.6 % error).
SKETCH_LOG_SIZE = 12


def daily_audiences(requests: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """A sketch of each company's clients on each UTC day: day, cik, ``audience``."""
    seen = requests.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull() & F.col("ip").isNotNull())
    return seen.groupBy(F.to_date("event_time").alias("day"), "cik").agg(F.theta_sketch_agg("ip", log_size).alias("audience"))


def audiences(daily: DataFrame, first_day: str | None = None, last_day: str | None = None, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Each company's clients over a period (both days included; open if not given), merged from its daily sketches."""
    if first_day is not None:
        daily = daily.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        daily = daily.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = daily.groupBy("cik").agg(F.theta_union_agg("audience", log_size).alias("audience"))
    return merged.withColumn("clients", F.theta_sketch_estimate("audience"))


def shared_audiences(merged: DataFrame, top: int = 50) -> DataFrame:
    """Shared clients of every two of the ``top`` companies with the largest audiences.

    Columns: cik, other_cik (the larger id), clients, other_clients, shared
    (estimates) and ``share``, of the smaller audience.
    """
    largest = merged.orderBy(F.col("clients").desc(), "cik").limit(top)
    board = largest.agg(F.array_sort(F.collect_list(F.struct("cik", "clients", "audience"))).alias("all"))
    left = board.select("all", F.posexplode("all").alias("place", "one"))
    pairs = left.select("one", F.explode(F.slice("all", F.col("place") + 2, F.lit(top))).alias("two"))
    shared = F.theta_sketch_estimate(F.theta_intersection("one.audience", "two.audience"))
    counted = pairs.select(
        F.col("one.cik").alias("cik"), F.col("two.cik").alias("other_cik"),
        F.col("one.clients").alias("clients"), F.col("two.clients").alias("other_clients"), shared.alias("shared"),
    )
    return counted.withColumn("share", F.col("shared") / F.least("clients", "other_clients"))
