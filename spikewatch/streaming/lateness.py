"""Which live requests a watermarked window count drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spikewatch.config import DEFAULTS, Settings, fresh_path
from spikewatch.operators.alerts import with_lateness
from spikewatch.operators.parse import attributed, parse_messages
from spikewatch.sources.logs import MESSAGE_SCHEMA, stream_messages
from spikewatch.sources.store import read_if_exists
from spikewatch.streaming.runner import run_available


def counted_records(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The records that the closed windows of a stream hold.

    The windows open, close and drop late rows exactly as those of the alert
    job do; they are only counted per record, not per company.
    """
    requests = with_lateness(parse_messages(records, columns=("event_time", "cik")), settings.delay)
    window = F.window("event_time", f"{settings.window} seconds").alias("w")
    return requests.groupBy(window, "partition", "offset").agg(F.count(F.lit(1)).alias("n")).select("partition", "offset", "n")


def dropped_records(spark: SparkSession, records: DataFrame, hours: int = 6, settings: Settings = DEFAULTS) -> DataFrame:
    """Stored live requests that a stream drops as late if it runs every ``hours`` hours.

    The records are delivered to a real stream in order of arrival, one
    period at a time, and what its closed windows lack was dropped.  Requests of windows
    still open at the end are not judged.  Columns: partition, offset,
    timestamp, event_time, cik, window_end and ``lag_seconds``, from event to arrival.
    """
    root = fresh_path(spark, "late-records")
    period = F.floor(F.unix_seconds("timestamp") / (hours * 3600))
    records.withColumn("period", period).repartition("period").write.partitionBy("period").parquet(f"{root}/records")
    arrived = spark.read.schema(StructType([*MESSAGE_SCHEMA, StructField("period", LongType())])).parquet(f"{root}/records")
    periods = sorted(r.period for r in arrived.select("period").distinct().collect())
    for number in periods:
        batch = arrived.where(F.col("period") == number).drop("period")
        batch.write.mode("append").parquet(f"{root}/inbox")
        run_available(counted_records(stream_messages(spark, "parquet", path=f"{root}/inbox"), settings), f"{root}/counted", f"{root}/checkpoint")
    requests = attributed(parse_messages(records, columns=("event_time", "cik")))
    newest = requests.select(F.max("event_time")).scalar()
    end = F.timestamp_seconds((F.floor(F.unix_seconds("event_time") / settings.window) + 1) * settings.window)
    closed = requests.withColumn("window_end", end).where(F.col("window_end") <= newest - F.expr(f"INTERVAL {settings.delay} SECONDS"))
    counted = read_if_exists(spark, f"{root}/counted", "partition int, offset long, n long")
    if counted is not None:
        closed = closed.join(counted.select("partition", "offset"), ["partition", "offset"], "left_anti")
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return closed.select("partition", "offset", "timestamp", "event_time", "cik", "window_end", lag.alias("lag_seconds"))
