"""Client behaviour: robots, scrapers, bulk downloads and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.config import GROUPING_TASKS
from spikewatch.sources.store import stored


def robot_signals(requests: DataFrame) -> DataFrame:
    """Per client address: request count and how often each robot flag is set."""
    return (
        requests.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("crawler") == 1).alias("crawler"),
            F.count_if(F.col("norefer") == 1).alias("norefer"),
            F.count_if(F.col("noagent") == 1).alias("noagent"),
            F.count_if(F.col("idx") == 1).alias("idx"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def fanout(requests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients that request the most distinct companies."""
    per_ip = (
        requests.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count_distinct("cik").alias("companies"), F.count(F.lit(1)).alias("requests"))
    )
    order = [F.col("companies").desc(), F.col("requests").desc(), F.col("ip").asc()]
    top = per_ip.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "ip", "companies", "requests"
    )


def bulk_downloads(both: DataFrame, seconds: int = 300, threshold: int = 100) -> DataFrame:
    """Clients with more than ``threshold`` requests in one window, per phase."""
    return (
        both.where(F.col("event_time").isNotNull() & F.col("ip").isNotNull())
        .select("phase", "ip", F.window("event_time", f"{seconds} seconds").alias("w"), "cik")
        .repartition(GROUPING_TASKS, "phase", "ip", "w")
        .groupBy("phase", "ip", "w")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cik").alias("companies"))
        .where(F.col("requests") > threshold)
        .select("phase", "ip", F.col("w.start").alias("start"), "requests", "companies")
    )


def session_companies(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """Requests per client session and company; a session ends after more than ``gap`` seconds without a request.

    Columns: ip, session (its number among those of the client), cik, and
    ``first``, ``last`` and ``n`` of the requests.  A company can have several
    rows in a session.

    A busy client can hold a large share of all requests, so requests are
    never ordered one by one per client.  Instead:

    1. Requests are aggregated per client, ``gap``-second bucket and company
       into a table on shared storage.  No two requests inside one bucket
       are more than ``gap`` apart, so a bucket never splits a session.
    2. Bucket summaries (first time, last time) are ordered per client; a
       bucket opens a new session when its first request comes more than
       ``gap`` seconds after the previous bucket's last one.  A client has at
       most one bucket per ``gap`` seconds of history, so this ordering is
       bounded by the time span, not by the traffic.
    3. The per-company rows are joined to the session of their bucket.
    """
    per_company = (
        requests.where(F.col("event_time").isNotNull() & F.col("ip").isNotNull())
        .select("ip", F.floor(F.unix_seconds("event_time") / gap).alias("bucket"), "cik", "event_time")
        .repartition(GROUPING_TASKS, "ip", "bucket", "cik")
        .groupBy("ip", "bucket", "cik")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    per_company = stored(per_company, "client-buckets")
    buckets = per_company.groupBy("ip", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_ip = Window.partitionBy("ip").orderBy("bucket")
    gap_before = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_ip))
    opened = buckets.withColumn("opens", F.when(gap_before <= gap, F.lit(0)).otherwise(F.lit(1)))
    numbered = opened.select(
        "ip",
        "bucket",
        F.sum("opens").over(by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session"),
    )
    return per_company.join(numbered, ["ip", "bucket"]).drop("bucket")


def sessions(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """Client sessions with their times, requests and distinct companies."""
    return (
        session_companies(requests, gap)
        .groupBy("ip", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").cast("long").alias("requests"),
            F.count_distinct("cik").alias("companies"),
        )
        .drop("session")
    )
