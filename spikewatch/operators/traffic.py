"""Traffic summaries of requests per day, company, document and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.baseline import day_type
from spikewatch.operators.parse import attributed
from spikewatch.sources.store import stored


def top_per_group(df: DataFrame, group: str, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered as ``rank``.

    Spark plans a row-number filter over a window as a group limit that is
    applied before the shuffle as well as after it, so each task only sends
    its own top ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_requests(requests: DataFrame) -> DataFrame:
    """Per UTC day and company: requests, bytes served, crawler and OK requests."""
    return (
        requests.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "cik")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("size").alias("bytes"),
            F.count_if(F.col("crawler") == 1).alias("crawler_requests"),
            F.count_if(F.col("code") == 200).alias("ok_requests"),
        )
    )


def top_companies_per_day(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested companies of each UTC day."""
    counts = (
        requests.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "cik")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_per_group(counts, "day", [F.col("requests").desc(), F.col("cik").asc()], k).select(
        "day", "rank", "cik", "requests"
    )


def hourly_profile(requests: DataFrame) -> DataFrame:
    """Requests by day type and hour, with the mean per day of that type.

    Requests are first counted per date and hour (a table of at most 24 rows
    per date).  The first hour of each date stands for the date, so the
    dates of a day type are a sum over the profile.
    """
    per_hour = (
        requests.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day_type", day_type("day"))
        .withColumn("opens_day", F.row_number().over(Window.partitionBy("day").orderBy("hour")) == 1)
    )
    profile = per_hour.groupBy("day_type", "hour").agg(F.sum("n").alias("requests"), F.count_if("opens_day").alias("opened"))
    return profile.withColumn("days", F.sum("opened").over(Window.partitionBy("day_type"))).select(
        "day_type",
        F.col("hour").cast("int"),
        F.col("requests").cast("long"),
        "days",
        (F.col("requests") / F.col("days")).alias("mean_per_day"),
    )


def distinct_clients_per_day(requests: DataFrame) -> DataFrame:
    """Exact number of distinct client addresses per company and UTC day."""
    return (
        requests.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull() & F.col("ip").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "cik")
        .agg(F.count_distinct("ip").alias("ips"), F.count(F.lit(1)).alias("requests"))
    )


def status_mix(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and response code, with the code's share of the day."""
    counts = (
        requests.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("requests") / day_total)


def document_popularity(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested filings (accessions) of each UTC day."""
    counts = (
        requests.where(F.col("event_time").isNotNull() & F.col("accession").isNotNull() & (F.col("accession") != ""))
        .groupBy(F.to_date("event_time").alias("day"), "accession")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips"))
    )
    order = [F.col("requests").desc(), F.col("accession").asc()]
    return top_per_group(counts, "day", order, k).select("day", "rank", "accession", "requests", "ips")


def missing_documents(requests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` filings (accessions) most often requested but not found, ranked."""
    missed = requests.where((F.col("code") == 404) & (F.col("accession") != ""))
    counts = missed.groupBy("accession").agg(F.count("*").alias("not_found"), F.count_distinct("cik").alias("companies"))
    order = [F.col("not_found").desc(), F.col("accession").asc()]
    top = counts.orderBy(*order).limit(k)  # at most k rows are numbered
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "accession", "not_found", "companies")


def extension_mix(requests: DataFrame) -> DataFrame:
    """Requests per file-extension field, with the share of all requests."""
    counts = requests.groupBy("extention").agg(F.count(F.lit(1)).alias("requests"))
    counts = stored(counts, "extension-counts")
    total = counts.select(F.sum("requests")).scalar()
    return counts.withColumn("share", F.col("requests") / total)


def tagged(history: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """History and live requests in one relation, with a ``phase`` column."""
    return history.select(F.lit("history").alias("phase"), *columns).unionByName(
        live.select(F.lit("live").alias("phase"), *columns)
    )


def activity_span(both: DataFrame) -> DataFrame:
    """Per company: first and last request, active days and requests per phase."""
    return (
        both.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull())
        .groupBy("cik")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.count_if(F.col("phase") == "history").alias("history_requests"),
            F.count_if(F.col("phase") == "live").alias("live_requests"),
        )
    )


def listed_daily_traffic(both: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requests per UTC day of listed companies, one row per ticker of the company."""
    daily = (
        both.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "cik")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    listed = tickers.select("cik", "ticker", "name").distinct()
    return daily.join(listed, "cik").select("day", "cik", "ticker", "name", "requests")


def co_read(requests: DataFrame, k: int = 10, most: int = 50) -> DataFrame:
    """The ``k`` companies that most readers of a company looked up on the same day.

    A reader is a client on one UTC day.  Readers of more than ``most``
    companies are taken for robots and left out, which also bounds the pairs
    that a reader adds.  A pair is counted once, smaller id first, and the
    pair of a company with itself counts its readers.
    """
    readers = (
        attributed(requests)
        .groupBy(F.to_date("event_time").alias("day"), "ip")
        .agg(F.sort_array(F.collect_set("cik")).alias("ciks"))
        .where(F.size("ciks") <= most)
    )
    one = readers.select("ciks", F.posexplode("ciks").alias("at", "cik"))
    pairs = one.select("cik", F.explode(F.slice("ciks", F.col("at") + 1, most)).alias("peer_cik"))
    counts = pairs.groupBy("cik", "peer_cik").agg(F.count(F.lit(1)).alias("common"))
    there, back = F.struct("cik", "peer_cik"), F.struct(F.col("peer_cik").alias("cik"), F.col("cik").alias("peer_cik"))
    own = F.col("peer_cik") == F.col("cik")
    both = counts.select(F.inline(F.when(own, F.array(there)).otherwise(F.array(there, back))), "common")
    # The company itself comes first and brings the number of its readers.
    ranked = top_per_group(both, "cik", [own.desc(), F.col("common").desc(), F.col("peer_cik").asc()], k + 1)
    n_readers = F.first("common").over(Window.partitionBy("cik").orderBy("rank"))
    return ranked.withColumn("share", F.col("common") / n_readers).where("rank > 1").select(
        "cik", (F.col("rank") - 1).alias("rank"), "peer_cik", "common", "share"
    )


def new_companies(live: DataFrame, history: DataFrame) -> DataFrame:
    """Companies requested live that never appear in the history."""
    seen = history.where(F.col("cik").isNotNull()).select("cik").distinct()
    live_ciks = (
        live.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull())
        .groupBy("cik")
        .agg(F.count(F.lit(1)).alias("live_requests"), F.min("event_time").alias("first_seen"))
    )
    return live_ciks.join(seen, "cik", "left_anti")
